"""Predefined jobs and reports, each taking a SparkSession and a directory of ``<table>.parquet`` inputs.

Queries never modify the input directory. Those that write output use a new directory under
``spark.checkpoint.dir`` and return the data read back from it. Queries that need only the eight tables
also accept a published warehouse. The files in ``sql`` are DuckDB equivalents of some queries, and the
tests check that both produce the same results.
"""

from importlib import resources


def get_equivalent_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query. It reads from views named after the tables."""
    return (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
