"""Intermediate tables, size-checked broadcasts and connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoscope.operators.graph import components
from geoscope.sources.workdir import stored

__all__ = ["broadcast_if_small", "components", "set_aside", "stored"]

# Most bytes of rows that a job hands to every task; beyond it, joins shuffle.
BROADCAST_BYTES = 16 << 20


def broadcast_if_small(table: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """A stored table with a broadcast hint if its counted rows of at most ``row_bytes`` fit; else unchanged."""
    return F.broadcast(table) if table.count() * row_bytes <= max_bytes else table


def set_aside(table: DataFrame, used: list[str], replaced: list[str]) -> tuple[DataFrame, list[Column]]:
    """``table`` with all columns but ``used`` under names that no job takes, and the columns that give them back.

    Columns named as a result of the job (``replaced``) are left out.
    """
    kept = [c for c in table.columns if c not in (*used, *replaced)]
    names = [f"_kept_{i}" for i in range(len(kept))]
    renamed = table.select(*used, *(F.col(f"`{c}`").alias(n) for c, n in zip(kept, names)))
    return renamed, [F.col(n).alias(c) for c, n in zip(kept, names)]
