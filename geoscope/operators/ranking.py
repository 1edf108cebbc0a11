"""Ordering operators: global positions, top-k, per-group top-k and ties.

Ties are always broken by a name so every ranking is deterministic.  The
top-k forms keep the k greatest ``(count, name)`` pairs, so at equal counts
the name sorting *later* wins the cut-off, matching the feed reports'
historical behaviour.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geoscope.sources.workdir import new_work_dir

def count_over(*keys) -> Column:
    """Rows per key, as a window column (no extra aggregation round trip)."""
    return F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("long")


def with_position(counts: DataFrame, count_col: str, name_col: str, position_col: str = "position",
                  group_cols=(), name_descending: bool = False) -> DataFrame:
    """Adds a 1-based position: ``count_col`` descending, then ``name_col`` ascending
    (descending with ``name_descending``), within each group of ``group_cols``.

    Without groups it sorts all rows in one task, so use it there on top-k
    results only; :func:`global_position` ranks whole tables.
    """
    name = F.desc_nulls_last(name_col) if name_descending else F.asc_nulls_first(name_col)
    spec = Window.partitionBy(*group_cols) if group_cols else Window
    order = spec.orderBy(F.desc(count_col), name)
    return counts.withColumn(position_col, F.row_number().over(order).cast("long"))


def global_position(counts: DataFrame, count_col: str, name_col: str, position_col: str = "position") -> DataFrame:
    """Global position by (count descending, name ascending, null name first), without one task sorting all rows.

    Rows are dealt over ranges of that order and stored once with their range
    number; each range then numbers its own rows from the size of those ahead.
    """
    spark = counts.sparkSession
    order = [F.desc(count_col), F.asc_nulls_first(name_col)]
    path = new_work_dir(spark, "positions")
    counts.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    # One row for each range.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (stored.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
             .select("_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_ahead")))
    own = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return stored.join(ahead, "_range").select(*counts.columns, (F.col("_ahead") + own).cast("long").alias(position_col))


def top_k(counts: DataFrame, count_col: str, name_col: str, k: int, position_col: str = "position") -> DataFrame:
    """The k greatest ``(count, name)`` pairs with their position (count desc, name asc).

    Planned as ``TakeOrderedAndProject``: each task keeps k rows, no full sort.
    """
    _check_k(k)
    best = counts.orderBy(F.desc(count_col), F.desc_nulls_last(name_col)).limit(k)
    return with_position(best, count_col, name_col, position_col)


def top_k_per_group(counts: DataFrame, group_cols, count_col: str, name_col: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Per group, the k greatest ``(count, name)`` pairs, ranked 1..k in that order.

    ``row_number() <= k`` lets Spark plan a ``WindowGroupLimit`` that trims
    every group to k rows on the map side, before the shuffle.
    """
    _check_k(k)
    order = Window.partitionBy(*group_cols).orderBy(F.desc(count_col), F.desc_nulls_last(name_col))
    ranked = counts.withColumn(rank_col, F.row_number().over(order))
    return ranked.filter(F.col(rank_col) <= k)


def within_tolerance(value: Column, best: Column, rel: float = 1e-12) -> Column:
    """True when ``value`` is within ``rel * max(1, |best|)`` of ``best``."""
    return (best - value) <= F.lit(rel) * F.greatest(F.lit(1.0), F.abs(best))


def best_with_ties(scores: DataFrame, group_col: str, score_col: str, rel: float = 1e-12) -> DataFrame:
    """Rows whose score is within the relative tolerance of their group's best."""
    best = F.max(score_col).over(Window.partitionBy(group_col))
    return (scores.withColumn("_best", best).filter(within_tolerance(F.col(score_col), F.col("_best"), rel))
            .drop("_best"))


def _check_k(k: int) -> None:
    if not isinstance(k, int) or k < 1:
        raise ValueError(f"k must be a positive integer, got {k!r}")
