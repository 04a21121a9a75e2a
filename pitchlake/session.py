"""Spark session configuration and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Streams checkpoint in every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ingestion generates more classes than the default codegen cache retains across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing a call site for each Column operation dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARROW_BATCH_BYTES = 4 * 2**20

_WIDE_SCAN_SETTINGS = {
    # Assembling a row reads every column of a batch, so the batch should fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "500",
    # Spark packs the largest files into the first tasks, which would otherwise become stragglers.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("pitchlake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, for rows that contain entire files.

    A Python worker holds several copies of its batch. Spark has no per-call option for this and
    reads the setting only at execution time, so it stays set for the session.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _ARROW_BATCH_BYTES)


def configure_wide_table_scans(spark: SparkSession) -> None:
    """Tune Parquet scans for very wide tables, without overriding explicit session settings.

    Spark reads these settings only at execution time, so they stay set for the session.
    """
    for name, value in _WIDE_SCAN_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work that is expensive per row, regardless of data size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="pitchlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
