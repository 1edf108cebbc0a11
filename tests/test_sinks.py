"""Report writers: one headerless part file, lines in report order, no quoting, new folders only."""

import os

import pytest

from geoscope.plans import reports, words
from geoscope.sources import sinks


def _read(path):
    parts = sorted(p for p in os.listdir(path) if p.startswith("part-"))
    lines = []
    for p in parts:
        with open(os.path.join(path, p), encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    return parts, lines


def test_report_writers(spark, mini, mini_stops, scratch):
    reports.write_corpus_profile(mini, f"{scratch}/profile")
    parts, lines = _read(f"{scratch}/profile")
    assert len(parts) == 1
    assert lines == ["8", "6", "3", "6", "3", "18.5", "-100.0", "60.0", "73.75", "10", "2"]

    reports.write_posts_by_country(reports.posts_by_country(mini), f"{scratch}/countries")
    assert _read(f"{scratch}/countries")[1] == ["United States\t6", "India\t1", "Norway\t1"]

    reports.write_city_ranking(reports.city_ranking(mini), f"{scratch}/cities")
    assert _read(f"{scratch}/cities")[1] == ["Austin, TX\t2", "Boston, MA\t2", "Waco, TX\t1"]

    words.write_top_terms(words.top_terms(mini, mini_stops), f"{scratch}/terms")
    assert _read(f"{scratch}/terms")[1] == ["coffee\t4", "good\t4", "day\t1", "día\t1"]

    words.write_city_term_lines(words.city_term_lines(words.top_city_terms(mini, mini_stops)), f"{scratch}/city_lines")
    assert _read(f"{scratch}/city_lines")[1][2] == "Waco, TX\t1"

    reports.write_local_hour_histogram(reports.local_hour_histogram(mini), f"{scratch}/hours")
    assert sorted(_read(f"{scratch}/hours")[1]) == ["India\t6\t1", "Norway\t0\t1", "United States\t18\t3",
                                                   "United States\t19\t3"]
    reports.write_country_centroids(reports.country_centroids(mini, more_than=0), f"{scratch}/cent")
    assert "Norway\t60.0\t10.75" in _read(f"{scratch}/cent")[1]

    with pytest.raises(Exception):
        reports.write_posts_by_country(reports.posts_by_country(mini), f"{scratch}/countries")


def test_post_lines_writer(spark, mini, scratch):
    sinks.write_post_lines(mini, f"{scratch}/feed")
    lines = spark.read.text(f"{scratch}/feed").collect()
    assert len(lines) == 8 and all(len(r.value.split("\t")) == 13 for r in lines)
    with pytest.raises(Exception):
        sinks.write_post_lines(mini, f"{scratch}/feed")
