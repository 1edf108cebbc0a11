"""Structured Streaming jobs and their file-stream sources."""

from geoscope.streaming import jobs
from geoscope.streaming.sources import (
    checkpoint_root,
    lines_stream,
    new_work_dir,
    parquet_stream,
    posts_stream,
    queries_stream,
)

__all__ = ["checkpoint_root", "jobs", "lines_stream", "new_work_dir", "parquet_stream", "posts_stream",
           "queries_stream"]
