import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from geoscope.schema import POST_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("geoscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


# The eight-post table used by the golden tests.  Rows are invented for the tests.
MINI_ROWS = [
    (1704067200000, "United States", "US", "city", "Austin, TX", "en", "ann", "s1", -21600, 10,
     "Good coffee good day", 30.25, -97.75),
    (1704070800000, "United States", "US", "city", "Austin, TX", "en", "bob", "s2", -21600, 20,
     "the coffee", 30.5, -97.5),
    (1704067200000, "United States", "US", "city", "Boston, MA", "en", "cy", "s3", -18000, 30,
     "good coffee", 42.25, -71.0),
    (1704069000000, "United States", "US", "city", "Boston, MA", "en", "cy", "s3", -18000, 30,
     "The  coffee ", 42.5, -71.25),
    (1704067200000, "United States", "US", "admin", "Texas, USA", "es", "dee", "s4", -21600, 0,
     "a good día", 31.0, -100.0),
    (1704150000000, "Norway", "NO", "city", "Oslo", "no", "eli", "s5", 3600, 5,
     "\"god kaffe \U0001F600", 60.0, 10.75),
    (1704069000000, "India", "IN", "city", "Pune", "en", "ann", "s6", 19800, 10, "rain", 18.5, 73.75),
    (1704067200000, "United States", "US", "city", "Waco, TX", "en", "fay", "s7", -21600, 1,
     "the x", 31.5, -97.25),
]


@pytest.fixture()
def mini(spark):
    return spark.createDataFrame(MINI_ROWS, POST_SCHEMA)


@pytest.fixture()
def mini_stops(spark):
    return spark.createDataFrame([("the",), ("a",)], "term string")


def make_posts(spark, rows):
    """Posts from partial dicts; unspecified columns get neutral values."""
    base = dict(utc_time=0, country_name="C", country_code="CC", place_type="city", place_name="P",
                language="en", username="u", user_screen_name="", timezone_offset=0, number_of_friends=0,
                tweet_text="", latitude=0.0, longitude=0.0)
    full = [tuple({**base, **r}[f.name] for f in POST_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(full, POST_SCHEMA)
