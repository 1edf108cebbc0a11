"""Streaming jobs over a folder that receives Parquet files, with stops and restarts."""

import time

import pytest

from geoscope.plans import reports, words
from geoscope.schema import POST_SCHEMA
from geoscope.streaming import jobs, posts_stream
from tests.conftest import MINI_ROWS


def _drop_files(spark, folder, chunks, schema):
    """Writes one file per chunk; the file source reads files in modification-time order."""
    for rows in chunks:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.05)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_posts_by_country_survives_restart(spark, scratch):
    src = f"{scratch}/in"
    _drop_files(spark, src, [MINI_ROWS[:3], MINI_ROWS[3:5]], POST_SCHEMA)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    jobs.posts_by_country(posts_stream(spark, src, 1), out, ck).awaitTermination()
    _drop_files(spark, src, [MINI_ROWS[5:]], POST_SCHEMA)
    jobs.posts_by_country(posts_stream(spark, src, 1), out, ck).awaitTermination()
    expected = reports.posts_by_country(spark.createDataFrame(MINI_ROWS, POST_SCHEMA))
    assert _rows(jobs.read_posts_by_country(spark, out)) == _rows(expected)
    # Every trigger's table stays readable while the next one is written.
    assert sum(spark.read.parquet(f"{out}/epoch=0").toPandas()["n_posts"]) == 3
    assert jobs.read_posts_by_country(spark, f"{scratch}/not_started").count() == 0


def test_running_reports_match_batch(spark, scratch, mini, mini_stops):
    src = f"{scratch}/in"
    _drop_files(spark, src, [MINI_ROWS[:4], MINI_ROWS[4:]], POST_SCHEMA)
    s = posts_stream(spark, src, 1)
    jobs.local_hour_histogram(s, f"{scratch}/h", f"{scratch}/ckh").awaitTermination()
    jobs.city_ranking(posts_stream(spark, src, 1), f"{scratch}/c", f"{scratch}/ckc").awaitTermination()
    jobs.top_terms(posts_stream(spark, src, 1), mini_stops, f"{scratch}/t", f"{scratch}/ckt").awaitTermination()
    for q in jobs.corpus_profile(posts_stream(spark, src, 1), f"{scratch}/p", f"{scratch}/ckp"):
        q.awaitTermination()
    assert _rows(jobs.read_local_hour_histogram(spark, f"{scratch}/h")) == _rows(reports.local_hour_histogram(mini))
    assert _rows(jobs.read_city_ranking(spark, f"{scratch}/c")) == _rows(reports.city_ranking(mini))
    assert _rows(jobs.read_top_terms(spark, f"{scratch}/t")) == _rows(words.top_terms(mini, mini_stops))
    assert _rows(jobs.read_corpus_profile(spark, f"{scratch}/p")) == _rows(reports.corpus_profile(mini))


def test_dedup_across_batches(spark, scratch):
    src = f"{scratch}/in"
    _drop_files(spark, src, [MINI_ROWS[:4], MINI_ROWS[2:6], MINI_ROWS], POST_SCHEMA)
    out = f"{scratch}/out"
    jobs.dedup_posts(posts_stream(spark, src, 1), out, f"{scratch}/ck").awaitTermination()
    assert _rows(spark.read.parquet(out)) == sorted(MINI_ROWS)


def test_hourly_windows_keep_late_posts(spark, scratch):
    src = f"{scratch}/in"
    hour = 3_600_000
    base = 1_704_067_200_000
    rows1 = [(base + 10, "A"), (base + 20, "A"), (base + hour + 5, "B")]
    rows2 = [(base + 30 * hour, "A")]
    rows3 = [(base + 31 * hour, "A")]
    rows4 = [(base + 5, "A")]  # arrives long after its window has closed: still counted
    full = [dict(zip(["utc_time", "country_name"], r)) for r in rows1 + rows2 + rows3 + rows4]
    posts = [tuple({**{f.name: None for f in POST_SCHEMA.fields}, **d}[f.name] for f in POST_SCHEMA.fields)
             for d in full]
    _drop_files(spark, src, [posts[:3], posts[3:4], posts[4:5], posts[5:]], POST_SCHEMA)
    out = f"{scratch}/out"
    jobs.hourly_post_counts(posts_stream(spark, src, 1), out, f"{scratch}/ck").awaitTermination()
    got = sorted((r.country_name, r.n_posts, r.closed) for r in jobs.read_hourly_post_counts(spark, out).collect())
    assert got == [("A", 1, False), ("A", 1, False), ("A", 3, True), ("B", 1, True)]


@pytest.mark.parametrize("job", ["stream_posts_by_country", "stream_city_ranking"])
def test_jobs_module_streams(spark, data_root, job):
    from geoscope import jobs as runnable

    got = _rows(getattr(runnable, job)(spark, f"{data_root}/sf0.001"))
    batch = _rows(getattr(runnable, job.replace("stream_", ""))(spark, f"{data_root}/sf0.001"))
    assert got == batch


def test_dedup_digest_keeps_null_and_empty_apart(spark, scratch):
    from geoscope.plans import quality
    from tests.conftest import make_posts

    rows = [dict(tweet_text=None), dict(tweet_text=""), dict(tweet_text=""), dict(user_screen_name=None),
            dict(latitude=-0.0), dict(latitude=0.0), dict(latitude=None)]
    posts = make_posts(spark, rows)
    src = f"{scratch}/in"
    posts.coalesce(1).write.parquet(src)
    out = f"{scratch}/out"
    jobs.dedup_posts(posts_stream(spark, src), out, f"{scratch}/ck").awaitTermination()
    streamed = spark.read.parquet(out)
    batch = quality.dedup_posts(posts).drop("n_copies")
    assert streamed.count() == batch.count() == 4


def test_top_terms_across_many_batches(spark, scratch, mini_stops):
    """Terms rise into and fall out of the top k as batches arrive; the final table equals the batch one."""
    from tests.conftest import make_posts

    chunks = [
        [dict(country_code="US", tweet_text="aa bb cc")],
        [dict(country_code="US", tweet_text="dd dd dd ee")],
        [dict(country_code="US", tweet_text="aa ee ee ff")],
        [dict(country_code="US", tweet_text="ff ff ff ff gg")],
    ]
    src = f"{scratch}/in"
    for rows in chunks:
        make_posts(spark, rows).coalesce(1).write.mode("append").parquet(src)
        time.sleep(0.05)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    jobs.top_terms(posts_stream(spark, src, 1), mini_stops, out, ck, k=3).awaitTermination()
    everything = make_posts(spark, [r for c in chunks for r in c])
    assert _rows(jobs.read_top_terms(spark, out)) == _rows(words.top_terms(everything, mini_stops, k=3))
