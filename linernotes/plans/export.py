"""Export the warehouse as CSV for other tools, verifying a lossless round trip before publishing."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, length, lit, when

from linernotes.concurrency import run_concurrently
from linernotes.operators.profiles import deduplicate_and_add_views
from linernotes.plans.checks import CELL_COUNT_COLUMNS, COMPARISON, publish_if_unchanged
from linernotes.schemas import Tables
from linernotes.sources.files import Location
from linernotes.sources.scratch import temporary_stage
from linernotes.sources.versions import Version

LAYOUT_FILE = "_layout.json"
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _observe_null_like_strings(df: DataFrame, observation: Observation) -> DataFrame:
    """Attach a ``longest`` metric, collected on write: the maximum length of any string resembling a null marker."""
    string_columns = [col(name) for name, dtype in df.dtypes if dtype == "string"]
    lengths = [
        when(column.startswith("\\N") & column.rlike(r"\A\\N+\z"), length(column))
        for column in string_columns
    ]
    return df.observe(observation, F.max(greatest(lit(0), *lengths)).alias("longest"))


def _choose_null_marker(observations: Iterable[Observation]) -> str:
    """Return a backslash followed by enough Ns to avoid colliding with any string in the data."""
    return "\\" + "N" * max(
        observation.get["longest"] or 1 for observation in observations
    )


def read_export(version: Version, name: str) -> DataFrame:
    """Read one exported dataset using the schema in its layout file."""
    (folder,) = version.folders(name)
    layout = json.loads((Location(version.spark, folder) / LAYOUT_FILE).read_text())
    ddl = ", ".join(f"{column} {dtype}" for column, dtype in layout["columns"].items())
    return version.spark.read.options(**CSV_OPTIONS, nullValue=layout["null"]).csv(
        folder, ddl
    )


def export_dataset(tables: Tables, out: str) -> Version:
    """Publish the distinct rows of the eight tables and both views as CSV files with RFC 4180 quoting.

    Each dataset has a ``_layout.json`` sidecar file with its schema and null marker.
    """
    spark = tables["reviews"].sparkSession
    draft = Version.latest(spark, out).draft()
    with temporary_stage(spark) as stage:
        relations = deduplicate_and_add_views(tables, stage)
        observations = {name: Observation() for name in relations}
        staging_tasks = [
            partial(stage, _observe_null_like_strings(df, observations[name]))
            for name, df in relations.items()
        ]
        datasets = dict(zip(relations, run_concurrently(spark, *staging_tasks)))
        null_marker = _choose_null_marker(observations.values())

        def write_dataset(name: str) -> None:
            folder = draft.path_for(name, replace=True)
            df = datasets[name]
            df.write.options(**CSV_OPTIONS, nullValue=null_marker).csv(folder)
            Location(spark, folder).create(
                LAYOUT_FILE,
                json.dumps({"columns": dict(df.dtypes), "null": null_marker}),
            )

        run_concurrently(spark, *(partial(write_dataset, name) for name in datasets))
        return publish_if_unchanged(
            draft, datasets, {name: read_export(draft, name) for name in datasets}
        )


def summarize_export(export: Version) -> DataFrame:
    """Return each exported dataset's read-back statistics and the number of rows that differ from the source."""
    return export.read(COMPARISON).select(
        "table_name", *CELL_COUNT_COLUMNS, "changed_rows"
    )
