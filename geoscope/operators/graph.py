"""Connected components of a graph given as a table of edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscope.sources.workdir import stored


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of ``edges(a, b)``: every vertex with the root it shares with all it can reach.

    Each round replaces a vertex by its smallest neighbour and keeps only the
    edges between different replacements.  Vertex numbers must be hashes:
    their order is then random, and each round removes a constant share of
    the vertices.  Returns ``vertex, root``.
    """
    edges = stored(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    roots = None
    while not edges.isEmpty():
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = stored(both.groupBy("a").agg(F.min("b").alias("b"))
                         .select(F.col("a").alias("vertex"), F.least("a", "b").alias("parent")), "parents")
        pa, pb = (parents.toDF(c, f"p{c}") for c in "ab")
        edges = stored(edges.join(pa, "a").join(pb, "b").select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
                       .filter("a <> b").distinct(), "edges")
        if roots is None:
            roots = parents.withColumnRenamed("parent", "root")
        else:
            step = parents.select(F.col("vertex").alias("root"), "parent")
            roots = stored(roots.join(step, "root", "left").select("vertex", F.coalesce("parent", "root").alias("root")), "roots")
    return spark.createDataFrame([], "vertex long, root long") if roots is None else roots
