"""Register a warehouse in the Spark catalog, so that any session sharing the catalog can query it with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linernotes import descriptions
from linernotes.operators.stacking import union_by_position
from linernotes.sources.catalog import CatalogNamespace
from linernotes.sources.warehouse import (
    CHECKED_RUN,
    NAMESPACES,
    materialize_tables,
    open_warehouse,
    get_materialized_files,
)


def publish_catalog(spark: SparkSession, folder: str, namespace: str) -> None:
    """Register the eight tables and both views in a namespace, with table and column comments.

    The entries last for the application with Spark's in-memory catalog, and persist with a metastore.
    The namespace is recorded in the warehouse metadata, so later jobs with access to this catalog
    refresh the entries after publishing their run. Republishing replaces only these ten entries.

    Appends still write only their own rows. Catalog tables cannot filter out superseded rows, so once
    registered, a merge or streaming micro-batch rewrites each table from the earliest run with a superseded row.
    """
    warehouse = open_warehouse(spark, folder)
    catalog_namespace = CatalogNamespace(warehouse.version.root, namespace)
    draft = warehouse.version.draft()
    catalog_namespace.check_replaceable()
    # Open every table so that a missing one fails the job before anything is written.
    dict(warehouse)
    materialize_tables(draft)
    draft.notes[NAMESPACES] = sorted({*draft.notes.get(NAMESPACES, ()), namespace})
    if warehouse.has_unique_keys:
        draft.notes[CHECKED_RUN] = draft.number
    catalog_namespace.create(get_materialized_files(draft.publish()))


def summarize_catalog(spark: SparkSession, namespace: str) -> DataFrame:
    """Profile the ten catalog entries using only SQL: type, commented columns, rows, nulls and total text length."""
    views = {
        row.viewName
        for row in spark.sql(f"SHOW VIEWS IN {namespace}").collect()
        if not row.isTemporary
    }

    def profile_table(name: str) -> DataFrame:
        columns = spark.sql(f"DESCRIBE {namespace}.{name}").collect()
        null_count_sql = " + ".join(
            f"count_if({column} IS NULL)" for column, _, _ in columns
        )
        text_length_sql = " + ".join(
            f"coalesce(sum(length({column})), 0)"
            for column, dtype, _ in columns
            if dtype == "string"
        )
        return spark.sql(
            f"SELECT '{name}' AS table_name, {name in views} AS is_view,"
            f" {sum(bool(comment) for _, _, comment in columns)} AS described_columns,"
            f" count(*) AS row_count, {null_count_sql} AS null_cells, {text_length_sql} AS text_chars FROM {namespace}.{name}"
        )

    return union_by_position(map(profile_table, descriptions.TABLE_DESCRIPTIONS))
