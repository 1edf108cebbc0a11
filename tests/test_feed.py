import os

import pytest
from pyspark.errors import PySparkException
from geoscope.sources import sinks
from tests.conftest import make_posts

# A made-up feed line for the tests; the text field starts with a quote and ends with a backslash.
GOOD = "\t".join(["1704067200000", "United States", "US", "city", "Austin, TX", "en", "ann", "s1", "-21600", "10",
                  "\"quoted text\\", "30.25", "-97.75"])


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_export_rejects_tabs(spark):
    posts = make_posts(spark, [dict(tweet_text="a\tb")])
    with pytest.raises(PySparkException):
        sinks.export_post_lines(posts).collect()


def test_write_tsv_keeps_raw_text(spark, scratch):
    df = spark.createDataFrame([(1, "\"quoted"), (2, ""), (3, "  spaced  "), (4, None)], "k long, s string")
    path = f"{scratch}/tsv"
    sinks.write_tsv(df, ["k", "s"], path, order_by=["k"])
    got = [r.value for r in spark.read.text(path).collect()]
    assert got == ["1\t\"quoted", "2\t", "3\t  spaced  ", "4\t"]
    assert len([p for p in os.listdir(path) if p.startswith("part-")]) == 1
    with pytest.raises(Exception):
        sinks.write_tsv(df, ["k", "s"], path)


def test_read_stop_words_exact(spark):
    from geoscope.sources.tables import read_stop_words

    stops = spark.createDataFrame([("The",), ("the",), ("the",), ("and ",), (" a",), ("",)], "term string")
    assert sorted(r.term for r in read_stop_words(stops).collect()) == ["", " a", "The", "and ", "the"]


def test_global_view(spark, mini):
    name = sinks.register_view(mini, "tweets_test")
    assert name == "global_temp.tweets_test"
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 8
