"""Tests that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from pitchlake.llm import queries
from tests.support import rows

ATTEMPTS = 10


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister one map output from each new shuffle and yield the recomputed shuffle ids."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    statuses = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    existing_ids = set(statuses)
    lost_ids = set()
    recomputed_ids = set()
    stop_event = Event()

    def drop_map_outputs() -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in set(statuses) - existing_ids - recomputed_ids:
                status = statuses.get(shuffle_id)
                if status is None or status.findMissingPartitions().nonEmpty():
                    continue
                if shuffle_id in lost_ids:
                    recomputed_ids.add(shuffle_id)
                elif status.numAvailableMapOutputs():
                    status.removeMapOutput(0, status.mapStatuses()[0].location())
                    lost_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs)
        try:
            yield recomputed_ids
        finally:
            stop_event.set()
            future.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicates,
        queries.repeated_bytes,
        queries.repeated_words,
        queries.archived_pages,
    ],
)
def test_results_are_unchanged_after_shuffle_recomputation(spark, data_dir, query):
    expected = rows(query(spark, data_dir))
    # Retry, since a map output is only recomputed if it is lost before being fetched.
    for _ in range(ATTEMPTS):
        with losing_shuffle_output(spark) as recomputed_ids:
            assert rows(query(spark, data_dir)) == expected
        if recomputed_ids:
            break
    assert recomputed_ids
