"""Read and write JSON manifests, which record each listing page's scrape time and review URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from linernotes.operators.dedupe import latest_per_key
from linernotes.schemas import PAGE_MANIFESTS, Table
from linernotes.sources.versions import RUN_COLUMN, Draft, Version

DATASET = "manifests"
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def add_manifests(draft: Draft, manifests: DataFrame, append: bool) -> None:
    """Write manifests to a draft run as JSON Lines."""
    writer = manifests.select(*PAGE_MANIFESTS.columns).write.options(**JSON_OPTIONS)
    writer.json(draft.path_for(DATASET, replace=not append))


def write_manifests(manifests: DataFrame, folder: str, append: bool = False) -> None:
    """Publish manifests to a folder, replacing the existing ones unless ``append`` is set."""
    draft = Version.latest(manifests.sparkSession, folder).draft()
    add_manifests(draft, manifests, append)
    draft.publish()


def with_json_record(df: DataFrame, text_col: str, table: Table) -> DataFrame:
    """Parse a JSON text column into a ``record`` struct column.

    The record is null unless the text is exactly one valid JSON object with non-null key columns.
    Spark's parser ignores content after the first object, so the text is wrapped in an outer object
    to turn trailing content into a parse error.
    """
    wrapped = concat(lit('{"record":'), col(text_col), lit(',"is_alone":true}'))
    wrapper_schema = f"record struct<{table.ddl}>, is_alone boolean, damage string"
    parsed = from_json(wrapped, wrapper_schema, {"columnNameOfCorruptRecord": "damage"})
    is_valid = " AND ".join(
        [
            "is_alone",
            "damage IS NULL",
            *(f"record.{name} IS NOT NULL" for name in table.key),
        ]
    )
    # Unpack with a generator so that downstream filters do not make Spark parse the JSON again.
    parsed_df = df.select("*", inline(array(parsed)))
    return parsed_df.selectExpr(*df.columns, f"if({is_valid}, record, NULL) AS record")


def _read_all_manifests(version: Version) -> DataFrame:
    """Read every manifest in the ``*.json`` files, whether single-line or pretty-printed.

    Manifests have no nested objects and JSON strings cannot contain raw newlines, so a brace next to
    a line break always marks a record boundary. Splitting there keeps large files splittable.
    """
    chunks_df = version.read_files(
        DATASET, "value string", "text", pathGlobFilter="*.json", lineSep="\n{"
    )
    json_df = chunks_df.selectExpr(
        r"explode(split(if(value RLIKE r'\A\s*(\{|\z)', value, '{' || value), r'(?<=\})\s*\n')) AS text",
        "file_path",
        RUN_COLUMN,
    ).filter(r"text RLIKE r'\S'")
    if version.has_loose_files(DATASET):
        # A crawler interrupted while saving a manifest leaves an empty file. Treat it as corrupt.
        json_df = json_df.union(
            version.silent_files(DATASET, json_df).selectExpr("''", "file_path", "0")
        )
    return with_json_record(json_df, "text", PAGE_MANIFESTS).selectExpr(
        "record.page_scrape_ts_utc",
        "if(record IS NULL, raise_error('corrupt manifest in ' || file_path), record.page) AS page",
        "record.urls",
        RUN_COLUMN,
    )


def read_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest manifest for each page by scrape time, breaking ties by the latest run.

    A missing folder raises immediately. An empty file or corrupt JSON fails the job that reads it,
    with the file path in the error message.
    """
    manifests = _read_all_manifests(Version.latest(spark, folder, must_exist=True))
    return latest_per_key(manifests, ["page"], ["page_scrape_ts_utc", RUN_COLUMN]).drop(
        RUN_COLUMN
    )


def read_manifest_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Like ``read_manifests``, with each page's ``outcome`` in the last run: ``added``, ``replaced`` or ``kept``."""
    version = Version.latest(spark, folder, must_exist=True)
    pages_df = (
        _read_all_manifests(version)
        .groupBy("page")
        .agg(
            F.max(struct("page_scrape_ts_utc", RUN_COLUMN, "urls")).alias("survivor"),
            F.min(RUN_COLUMN).alias("first_run"),
        )
    )
    outcome = (
        when(col("first_run") == version.number, "added")
        .when(col("survivor")[RUN_COLUMN] == version.number, "replaced")
        .otherwise("kept")
    )
    return pages_df.select(
        "page", "survivor.page_scrape_ts_utc", "survivor.urls", outcome.alias("outcome")
    )
