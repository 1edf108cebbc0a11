"""Every query that has reference SQL returns what DuckDB returns for that SQL."""

import datetime
import math

import duckdb
import pytest

from geoscope import jobs
from geoscope.plans.reference_sql import names, reference_sql

TABLES = ["geoposts", "post_lines", "place_queries", "stop_words"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    folder = f"{data_root}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", names())
def test_query_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    df = getattr(jobs, name)(spark, folder)
    rel = con.sql(reference_sql(name))
    assert list(df.columns) == list(rel.columns)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got == want
