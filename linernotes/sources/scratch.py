"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

Staging a DataFrame writes it there and reads it back. That cuts its lineage, survives the loss of
any executor, lets later steps read only the columns they need, and gives the planner a measured
size on which to base its choice of join.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from linernotes.errors import LinerNotesError
from linernotes.sources.files import ScratchFolder

Stage = Callable[[DataFrame], DataFrame]


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors.

    A checkpoint directory is required except in local mode, which falls back to the
    ``LINERNOTES_SCRATCH_DIR`` environment variable and then to ``staging`` under Spark's warehouse directory.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise LinerNotesError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return (
        os.environ.get("LINERNOTES_SCRATCH_DIR")
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/staging"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_dir(spark)}/{label}-{uuid.uuid4().hex}"


def _write_and_read(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Stage a DataFrame in the scratch directory. The files are not cleaned up, so the result stays readable."""
    return _write_and_read(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, "staged")
    )


@contextmanager
def temporary_stage(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function like ``stage`` whose files are deleted when the context exits."""
    folder = ScratchFolder(spark, get_scratch_dir(spark), "temporary")
    try:
        yield lambda rows: _write_and_read(
            spark, rows, f"{folder.path}/{uuid.uuid4().hex}"
        )
    finally:
        folder.remove()
