"""Physical plan shape: scans, pushdown, broadcast bounds and map-side top-k."""

from geoscope.plans import reports, words
from geoscope.sources.tables import read_table


def _plan(df):
    """The physical plan as text, with scan metadata (pushed filters, read schema) in full."""
    conf = df.sparkSession.conf
    old = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", old)


def _posts(spark, data_root):
    return read_table(spark, f"{data_root}/sf0.001", "geoposts")


def test_profile_reads_disjoint_columns(spark, data_root):
    """Additive statistics and distinct counts are separate aggregations over disjoint columns."""
    plan = _plan(reports.corpus_profile(_posts(spark, data_root)))
    schemas = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert len(schemas) == 2
    text_scan = [x for x in schemas if "tweet_text" in x]
    key_scan = [x for x in schemas if "username" in x]
    assert len(text_scan) == 1 and len(key_scan) == 1
    assert "username" not in text_scan[0] and "tweet_text" not in key_scan[0]
    assert all("utc_time" not in x for x in schemas)


def test_filters_reach_the_scan(spark, data_root):
    plan = _plan(reports.city_counts(_posts(spark, data_root)))
    assert "PushedFilters: [IsNotNull(country_code), IsNotNull(place_type), EqualTo(country_code,US)" in plan


def test_stop_list_is_broadcast_and_city_top_k_is_map_side(spark, data_root):
    posts = _posts(spark, data_root)
    stops = read_table(spark, f"{data_root}/sf0.001", "stop_words")
    plan = _plan(words.top_city_terms(posts, stops))
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "WindowGroupLimit" in plan
    assert "LeftSemi" in plan
