"""Tests for joins with hot keys on both sides when neither side can be broadcast."""

import pytest
from pyspark.sql.functions import spark_partition_id

from pitchlake.operators import joins
from pitchlake.plans.search.queries import answer_player_searches
from tests.support import rows, table


@pytest.fixture(autouse=True)
def small_limits(monkeypatch):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "_CHUNK_ROWS", 10)


def test_hot_key_join_matches_inner_join_and_spreads_across_partitions(spark):
    records = [(0, n) for n in range(100)] + [(1, 1), (1, 1), (None, 2)]
    left = table(spark, "key int, own int", [*records, (3, 3)])
    right = table(spark, "key int, other int", [*records, (4, 4)])
    joined_rows = rows(
        joins.join_many_to_many(left, right, "key").select("*", spark_partition_id())
    )

    assert [row[:-1] for row in joined_rows] == rows(left.join(right, "key"))
    partition_ids = [row[-1] for row in joined_rows]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3
