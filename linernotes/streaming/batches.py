"""Shared streaming helpers for reading file sources and publishing each micro-batch exactly once.

None of the jobs sets a watermark, because a fetch can arrive weeks late and must still be processed.
State is therefore retained indefinitely and kept small: keys, timestamps and totals, never page content.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from linernotes.errors import LinerNotesError
from linernotes.schemas import Table
from linernotes.sources.files import Location
from linernotes.sources.scratch import Stage, temporary_stage
from linernotes.sources.versions import Draft, Version
from linernotes.sources.warehouse import publish_warehouse

BatchWriter = Callable[[DataFrame, Version, Draft, Stage], None]
"""Callback that takes a micro-batch, the latest published version, the draft to write to, and a staging function."""


def read_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or single file as a stream with the table's declared schema.

    ``files_per_batch`` caps the micro-batch size, which limits the work lost if the stream is interrupted.
    """
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    source = Location(spark, path)
    # The streaming file source rejects a single file path, so use a glob that matches only that file.
    return reader.parquet(
        re.sub(r"[^/]+$", r"{\g<0>}", source.path) if source.is_file() else source.path
    )


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger if ``every`` is given, or an available-now trigger otherwise."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def publish_batches(
    df: DataFrame,
    output_dir: str,
    write_batch: BatchWriter,
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes one run per micro-batch to ``output_dir`` and stores its checkpoint there.

    The query processes all available data and stops, unless ``every`` sets a trigger interval such as
    ``"5 minutes"``. Each run records its batch ID, so replaying a batch after a restart is idempotent.
    """
    spark = df.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = Version.latest(spark, output_dir)
        last_batch_id = latest_version.notes.get("batch", -1)
        if batch_id < last_batch_id:
            raise LinerNotesError(
                f"{output_dir} is at batch {last_batch_id}, but its checkpoint is at batch {batch_id}"
            )
        if batch_id == last_batch_id:
            # The batch is already published, but it must still be evaluated to advance the streaming state.
            batch_df.write.format("noop").mode("append").save()
            return
        draft = latest_version.draft()
        with temporary_stage(spark) as stage:
            write_batch(batch_df, latest_version, draft, stage)
        publish_warehouse(draft, batch=batch_id)

    writer = df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output_dir}/_checkpoint"
    )
    return with_trigger(writer, every).foreachBatch(publish_batch).start()
