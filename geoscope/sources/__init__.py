"""Sources and sinks: Parquet tables, raw feed lines, stop lists, queries and text reports."""
from geoscope.sources.sinks import (
    export_post_lines,
    guard_text,
    register_view,
    write_lines,
    write_post_lines,
    write_tsv,
)
from geoscope.sources.tables import query_terms, read_stop_words, read_stop_words_text, read_table

__all__ = [
    "export_post_lines",
    "guard_text",
    "query_terms",
    "read_stop_words",
    "read_stop_words_text",
    "read_table",
    "register_view",
    "write_lines",
    "write_post_lines",
    "write_tsv",
]
