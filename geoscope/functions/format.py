"""Formatting of typed rows as tab-separated text lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_text(c) -> Column:
    """A value as feed text: null becomes the empty field.

    Doubles use Spark's shortest round-trip representation, which reads back
    to the same double.
    """
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def tab_line(*cols) -> Column:
    """Joins values with single tabs; nulls become empty fields so positions never shift."""
    return F.concat_ws("\t", *[field_text(c) for c in cols])


def has_line_break_or_tab(c) -> Column:
    """True when a string holds a tab, line feed or carriage return."""
    return _col(c).rlike("[\t\n\r]")
