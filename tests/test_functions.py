import pytest
from pyspark.sql import functions as F

from geoscope.functions import (
    calendar_date, code_point_length, iso_weekday, local_hour,
    token_count, tokenize, utf16_length, utf16_length_at_least,
)

EMOJI = "\U0001F600"


@pytest.mark.parametrize("text,tokens,units", [
    ("a b", ["a", "b"], 3),
    ("a  b", ["a", "", "b"], 4),
    (" a", ["", "a"], 2),
    ("a  ", ["a"], 3),
    ("", [""], 0),
    ("  ", [], 2),
    ("a" + EMOJI, ["a" + EMOJI], 3),
    ("a b​c", ["a b​c"], 5),
])
def test_tokens_and_utf16_length(spark, text, tokens, units):
    row = spark.createDataFrame([(text,)], "s string").select(
        tokenize("s").alias("t"), token_count("s").alias("n"), utf16_length("s").alias("u"),
        code_point_length("s").alias("cp"), utf16_length_at_least("s", 2).alias("two"),
        utf16_length_at_least("s", 3).alias("three")).first()
    assert row.t == tokens
    assert (row.two, row.three) == (units >= 2, units >= 3)
    assert row.n == len(tokens)
    assert row.u == units


def test_null_text(spark):
    row = spark.createDataFrame([(None,)], "s string").select(
        tokenize("s").alias("t"), token_count("s").alias("n"), utf16_length("s").alias("u")).first()
    assert row.t is None and row.n is None and row.u is None


@pytest.mark.parametrize("tz", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_clock_ignores_session_time_zone(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(-1, 0), (0, 0), (1704067200000, -21600), (1704067200000, 19800), (5, None)],
                                   "utc_time long, timezone_offset long")
        rows = df.select(local_hour().alias("h"),
                         iso_weekday(F.col("utc_time") + F.col("timezone_offset") * 1000).alias("wd"),
                         calendar_date(F.col("utc_time")).alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r.h for r in rows] == [23, 0, 18, 5, None]
    # 1969-12-31 is a Wednesday, 1970-01-01 a Thursday, 2023-12-31 a Sunday, 2024-01-01 a Monday.
    assert [r.wd for r in rows] == [3, 4, 7, 1, None]
    assert str(rows[0].d) == "1969-12-31" and str(rows[2].d) == "2024-01-01"
