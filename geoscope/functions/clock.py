"""Clock arithmetic on epoch milliseconds.

All functions work on the integer milliseconds directly, so their results
never depend on the session time zone and are defined before 1970 too.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_millis(utc_time="utc_time", offset_seconds="timezone_offset") -> Column:
    """Local wall-clock time in epoch ms: UTC time shifted by the row's own offset."""
    return _col(utc_time) + _col(offset_seconds) * F.lit(1000)


def hour_of_day(millis) -> Column:
    """Hour 0..23 of an epoch-ms instant read on the UTC clock (floor modulo one day)."""
    return (F.pmod(_col(millis), F.lit(MS_PER_DAY)) / MS_PER_HOUR).cast("long")


def day_number(millis) -> Column:
    """Days since 1970-01-01, floor-divided, so negative times fall before 1970."""
    m = _col(millis)
    return ((m - F.pmod(m, F.lit(MS_PER_DAY))) / MS_PER_DAY).cast("long")


def iso_weekday(millis) -> Column:
    """Weekday 1 (Monday) .. 7 (Sunday) of the day holding an epoch-ms instant."""
    return (F.pmod(day_number(millis) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def calendar_date(millis) -> Column:
    """Calendar date of an epoch-ms instant on the UTC clock."""
    return F.date_from_unix_date(day_number(millis).cast("int"))


def local_hour(utc_time="utc_time", offset_seconds="timezone_offset") -> Column:
    """Local hour of day of a post, 0..23; null when the offset is null."""
    return hour_of_day(local_millis(utc_time, offset_seconds))
