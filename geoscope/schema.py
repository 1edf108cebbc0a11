"""The typed post schema shared by every job.

A post is one line of the tab-separated feed: thirteen fields in a fixed
order.  Times are epoch milliseconds in UTC, the offset is in seconds.
"""

from pyspark.sql import types as T

POST_FIELDS = [
    ("utc_time", T.LongType()),
    ("country_name", T.StringType()),
    ("country_code", T.StringType()),
    ("place_type", T.StringType()),
    ("place_name", T.StringType()),
    ("language", T.StringType()),
    ("username", T.StringType()),
    ("user_screen_name", T.StringType()),
    ("timezone_offset", T.LongType()),
    ("number_of_friends", T.IntegerType()),
    ("tweet_text", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
]

POST_COLUMNS = [name for name, _ in POST_FIELDS]

POST_SCHEMA = T.StructType([T.StructField(name, dtype, True) for name, dtype in POST_FIELDS])

# Fields that must parse as numbers, in schema order (1-based feed positions 1, 9, 10, 12, 13).
NUMERIC_FIELDS = ["utc_time", "timezone_offset", "number_of_friends", "latitude", "longitude"]

STOP_WORDS_SCHEMA = T.StructType([T.StructField("term", T.StringType(), True)])

QUERY_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType(), True),
    T.StructField("text", T.StringType(), True),
])
