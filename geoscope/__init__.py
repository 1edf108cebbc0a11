"""geoscope: reports and place prediction over geotagged short posts, on Spark.

Subpackages:

* ``geoscope.functions``: column expressions (tokens, UTF-16 length, clock, strict parsing, tab lines);
* ``geoscope.sources``: Parquet tables, raw feed ingest and quarantine, stop list, queries, text sinks;
* ``geoscope.operators``: rankings, bounded broadcast joins, the term pipeline;
* ``geoscope.plans``: the reports, word rankings, classifier, quality, time and sketch jobs;
* ``geoscope.streaming``: Structured Streaming forms with checkpointed, exactly-once sinks;
* ``geoscope.jobs``: every job as a function of (session, folder of tables).
"""

__version__ = "0.1.0"
