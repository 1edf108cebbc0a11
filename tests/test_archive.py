import datetime
import os

from geoscope.plans import archive
from tests.conftest import make_posts

DAY = 86_400_000


def _posts(spark, *days_and_texts):
    return make_posts(spark, [dict(utc_time=day * DAY + 5, tweet_text=text) for day, text in days_and_texts])


def _archived(spark, path):
    return sorted(((r.utc_date - datetime.date(1970, 1, 1)).days, r.tweet_text) for r in archive.read_archive(spark, path).collect())


def _files(path):
    return {day: sorted(os.listdir(f"{path}/{day}")) for day in os.listdir(path) if day.startswith("utc_date=")}


def test_a_merge_rewrites_only_dates_with_new_posts(spark, scratch):
    path = f"{scratch}/archive"
    archive.merge_posts(spark, path, _posts(spark, (1, "a"), (1, "a"), (2, "b"), (-3, "early"), (900, "c")))
    before = _files(path)
    assert len(before) == 4
    archive.merge_posts(spark, path, _posts(spark, (1, "a"), (2, "late"), (2, "b"), (5, "new day")))
    after = _files(path)
    assert {day for day in after if after[day] != before.get(day)} == {"utc_date=1970-01-03", "utc_date=1970-01-06"}
    assert _archived(spark, path) == [(-3, "early"), (1, "a"), (2, "b"), (2, "late"), (5, "new day"), (900, "c")]


def test_merging_again_or_in_portions_changes_nothing(spark, scratch):
    base, feed = [(1, "a"), (2, "b")], [(2, "b"), (2, "c"), (3, "d"), (1, "A"), (1, "a ")]
    whole, portions = f"{scratch}/whole", f"{scratch}/portions"
    archive.merge_posts(spark, whole, _posts(spark, *base))
    archive.merge_posts(spark, whole, _posts(spark, *feed))
    once = _files(whole)
    archive.merge_posts(spark, whole, _posts(spark, *feed))
    assert _files(whole) == once
    for portion in ([feed[3]], base, feed[:2], feed[1:]):
        archive.merge_posts(spark, portions, _posts(spark, *portion))
    assert _archived(spark, portions) == _archived(spark, whole) == sorted({*base, *feed})


def test_nulls_are_equal_and_posts_without_time_have_a_folder(spark, scratch):
    posts = make_posts(spark, [dict(utc_time=None, latitude=None), dict(utc_time=1, latitude=None), dict(utc_time=1, latitude=float("nan"))])
    for _ in range(2):
        archive.merge_posts(spark, f"{scratch}/a", posts)
        assert archive.read_archive(spark, f"{scratch}/a").count() == 3
    archive.merge_posts(spark, f"{scratch}/none", posts.limit(0))
    assert archive.read_archive(spark, f"{scratch}/none").count() == 0


def test_archived_files_stay_when_posts_are_added_to_their_date(spark, scratch, monkeypatch):
    monkeypatch.setattr(archive, "POSTS_PER_FILE", 2)
    archive.merge_posts(spark, scratch + "/a", _posts(spark, (1, "a"), (1, "b"), (1, "a"), (1, "c")))
    before = set(_files(scratch + "/a")["utc_date=1970-01-02"])
    archive.merge_posts(spark, scratch + "/a", _posts(spark, (1, "late"), (1, "late"), (1, "a")))
    assert before < set(_files(scratch + "/a")["utc_date=1970-01-02"])
    assert _archived(spark, scratch + "/a") == [(1, "a"), (1, "b"), (1, "c"), (1, "late")]
