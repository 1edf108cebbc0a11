from geoscope.plans import incremental
from tests.conftest import make_posts


def test_a_batch_stored_again_replaces_itself(spark, scratch):
    store = f"{scratch}/store"
    counts = lambda: sorted(tuple(r) for r in incremental.read_counts(spark, store).collect())
    incremental.store_batch(make_posts(spark, [dict(country_name="A"), dict(country_name="A"), dict(country_name="B")]), store, "first")
    for _ in range(2):
        incremental.store_batch(make_posts(spark, [dict(country_name="B"), dict(country_name="C")]), store, "feed/2")
        assert counts() == [("A", 2), ("B", 2), ("C", 1)]
    incremental.store_batch(make_posts(spark, [dict(country_name="C")]), store, "feed/2")
    assert counts() == [("A", 2), ("B", 1), ("C", 1)]
