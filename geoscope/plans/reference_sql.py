"""Reference SQL (DuckDB dialect) that states what each query returns.

Each file in ``sql/`` is one query over the tables registered as views under
their own names (``geoposts``, ``post_lines``, ``place_queries``,
``stop_words``).  The tests run it next to the Spark plan and compare results.
It is written for clarity, not speed, and it emulates the JVM's lower-casing
of the Turkish dotted capital I and of a word-final Greek capital sigma.
"""

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files("geoscope.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of a query."""
    return resources.files("geoscope.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
