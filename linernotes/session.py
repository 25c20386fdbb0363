"""Spark session setup tuned for these jobs. Results are the same with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Split a skewed join key across tasks even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The 4 MB default leaves cores idle on small inputs and limits a task to 32 single-review files.
    "spark.sql.files.openCostInBytes": "64k",
    # Keep partitions small: 1 MB of compressed pages already takes a sizable fraction of a second to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Sketches by genre and year produce a few hundred groups. Above this limit, Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # The streaming jobs never drop late rows, so their state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With this cache enabled, a session that has read a catalog table misses later loads until REFRESH TABLE.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # A single load generates more classes than the default codegen cache holds, causing repeated compilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("linernotes").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
