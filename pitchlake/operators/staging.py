"""Helpers for truncating lineage and controlling parallelism."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame

from pitchlake.session import parallelism, new_scratch_path, setting, get_shared_dir
from pitchlake.sources.storage import remove_folder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, as an alternative to :func:`checkpoint`.

    The write is slightly slower, but it enables column pruning and gives the optimizer accurate
    size statistics, so the result is broadcast exactly when that is safe. Upstream shuffle files
    are cleaned up immediately.
    """
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "stage")
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(remove_folder, spark, staging_dir)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete the staging directories that :func:`materialize` created in this context."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def run_concurrently(*jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently so that small jobs do not underutilize the cluster.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        for future in [pool.submit(copy_context().run, job) for job in jobs]:
            future.result()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition rows evenly before a fan-out step such as an explode.

    Spark sizes partitions by input bytes, so a large fan-out would otherwise run in too few tasks.
    """
    return rows.repartition(parallelism(rows.sparkSession))


def ensure_min_partitions(scan: DataFrame, order_by: Sequence[str] = ()) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    Large tables already have enough partitions and are not shuffled. Order-dependent callers must
    pass ``order_by``, since a retried task may fetch shuffled rows in a different order.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.rdd.getNumPartitions() >= num_cores:
        return scan
    repartitioned = scan.repartition(num_cores)
    return repartitioned.sortWithinPartitions(*order_by) if order_by else repartitioned


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as month or bucket number."""
    return [value for (value,) in rows.select(column).distinct().collect()]
