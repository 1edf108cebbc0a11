"""Writing reports and feed lines as raw text.

Text is written as is: no quoting or escaping, tabs between fields.  A value
holding a tab or line break would corrupt the layout, so writers fail on it.
Small reports go to one part file in order; large outputs keep their
partitioning and write in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoscope.functions.format import has_line_break_or_tab, tab_line
from geoscope.schema import POST_COLUMNS


def guard_text(df: DataFrame, cols) -> DataFrame:
    """Fails the job on any row whose given string columns hold a tab or line break."""
    bad = None
    for c in cols:
        cond = F.coalesce(has_line_break_or_tab(c), F.lit(False))
        bad = cond if bad is None else (bad | cond)
    if bad is None:
        return df
    msg = F.lit("value holds a tab or line break; it cannot be written as a tab-separated line")
    return df.filter(F.when(bad, F.raise_error(msg)).otherwise(F.lit(True)))


def write_lines(lines: DataFrame, path: str, line_col: str = "line", order_by=None, single_file: bool = True,
                mode: str = "errorifexists") -> None:
    """Writes one column of text lines to a new folder.

    With ``single_file`` the lines go to one headerless part file, in
    ``order_by`` order when given; use it for small reports only.
    """
    out = lines
    if order_by is not None:
        out = out.orderBy(*order_by)
    out = out.select(F.col(line_col).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode(mode).text(path)


def write_tsv(df: DataFrame, cols, path: str, order_by=None, single_file: bool = True,
              mode: str = "errorifexists") -> None:
    """Writes the given columns as tab-separated lines (null as an empty field)."""
    str_cols = [c for c in cols if dict(df.dtypes).get(c) == "string"]
    lines = guard_text(df, str_cols).withColumn("_line", tab_line(*cols))
    write_lines(lines, path, "_line", order_by=order_by, single_file=single_file, mode=mode)


def export_post_lines(posts: DataFrame) -> DataFrame:
    """Typed posts as raw feed lines: 13 fields joined by tabs, null as an empty field.

    Fails on a string holding a tab or line break.  Doubles are written in
    Spark's round-trip decimal form, so the ingest job reads them back exactly.
    """
    str_cols = [c for c, t in posts.select(*POST_COLUMNS).dtypes if t == "string"]
    return guard_text(posts, str_cols).select(tab_line(*POST_COLUMNS).alias("value"))


def write_post_lines(posts: DataFrame, path: str) -> None:
    """Writes :func:`export_post_lines` to a new folder, in parallel part files."""
    export_post_lines(posts).write.mode("errorifexists").text(path)


def register_view(posts: DataFrame, name: str = "tweets") -> str:
    """Registers the posts as a global temporary view; returns its qualified name."""
    posts.createOrReplaceGlobalTempView(name)
    return f"global_temp.{name}"
