"""Read raw input tables from Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linernotes.schemas import Table


def table_path(folder: str, table: Table) -> str:
    """Return a table's path, ``<folder>/<name>.parquet``, which may be a file or a directory."""
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or directory with the given table's schema."""
    return spark.read.schema(table.ddl).parquet(str(path))


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table from a data folder."""
    return read_parquet(spark, table_path(folder, table), table)
