"""Tests for the generic operators against brute-force results, with hot keys and ties."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from pitchlake.operators import joins, ordering, quantiles, windows
from pitchlake.operators.components import connected_components
from pitchlake.operators.linear import solve_systems
from pitchlake.operators.neighbours import nearest_neighbours
from tests.support import assert_same_rows, get_physical_plan, rows, settings, table


@pytest.fixture
def many_tasks(spark):
    """Disable auto-broadcast joins and partition coalescing to simulate large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, conf):
        yield


def test_join_summary_allows_aqe_skew_join(spark, many_tasks):
    facts = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, NULL, id) AS k"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, skew_conf):
        joined_df = joins.join_summary(facts, facts.groupBy("k").count(), ["k"])
        assert Counter(row["count"] for row in joined_df.collect()) == {
            1: 20_000,
            20_000: 20_000,
        }
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("limit", "strategy"), [(10_000, "BroadcastHash"), (10, "SortMerge")]
)
def test_broadcast_depends_on_measured_size(spark, monkeypatch, limit, strategy):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", limit)
    joined_df = spark.range(5).join(joins.broadcast_if_small(spark.range(50)), "id")
    assert f"{strategy}Join" in get_physical_plan(joined_df)


def test_merge_keys_are_null_safe(spark):
    target_df = table(spark, "k int, v string", [(None, "old"), (1, "old")])
    source_df = table(spark, "k int, v string", [(None, None), (2, "new")])
    assert rows(joins.upsert(target_df, source_df, ["k"])) == [
        (None, None),
        (1, "old"),
        (2, "new"),
    ]
    assert rows(joins.insert_if_absent(target_df, source_df, ["k"])) == [
        (None, "old"),
        (1, "old"),
        (2, "new"),
    ]


def test_row_numbers_are_contiguous_and_ties_span_partitions(spark, many_tasks):
    input_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "if(id % 2 = 0, 77, id % 501) AS v"
    )
    numbered_rows = rows(ordering.number_rows(input_df, [desc("v")]), "place", "v")

    assert [row_number for row_number, _ in numbered_rows] == list(range(1, 6001))
    assert [(v,) for _, v in numbered_rows] == rows(input_df)[::-1]
    partition_sizes = (
        ordering.sort_into_partitions(input_df, ["v"]).groupBy("slice").count()
    )
    assert max(size for _, size in rows(partition_sizes)) < 2000


def test_number_rows_handles_empty_input(spark):
    assert rows(ordering.number_rows(table(spark, "v int"), ["v"])) == []


@pytest.mark.parametrize("skip", [0, 5, ordering.TOP_K_DEPTH, 11_998, 20_000])
def test_paginate_handles_small_and_large_offsets(spark, many_tasks, skip):
    page = ordering.paginate(spark.range(12_000), [desc("id")], skip, 3)
    assert (
        rows(page, "place", "id")
        == list(enumerate(range(11_999, -1, -1), 1))[skip : skip + 3]
    )


def test_rank_ranges_are_clipped_to_group_size(spark, many_tasks):
    input_df = table(
        spark, "g int, v int", [(g, v) for g in (None, 1, 2) for v in range(50)]
    )
    range_records = [
        ("a", 1, 49, 60),
        ("b", None, 1, 1),
        ("c", 2, 50, None),
        ("d", 2, 51, 52),
        ("e", 3, 1, 9),
    ]
    ranges = table(
        spark, "name string, g int, first_rank bigint, last_rank bigint", range_records
    )
    result_df = ordering.take_ranges(input_df, ranges, "g", [desc("v")])
    assert rows(result_df, "name", "rank", "v", "total") == [
        ("a", 49, 1, 50),
        ("a", 50, 0, 50),
        ("b", 1, 49, 50),
        ("c", 50, 0, 50),
    ]


def test_ties_share_a_rank(spark):
    scores = table(spark, "g int, score int", [(1, 5), (1, 5), (1, -1), (2, 0)])
    result_df = ordering.add_rank(scores, ["g"], "score")
    assert rows(result_df) == [(1, -1, 3), (1, 5, 1), (1, 5, 1), (2, 0, 1)]


def test_running_sum_and_lag_cross_block_boundaries(spark):
    rng = random.Random(1)
    series = {g: sorted(rng.sample(range(200), 60)) for g in range(3)}
    records = [
        (g, n, n // 16, n % 5 or None) for g, numbers in series.items() for n in numbers
    ]
    window_args = {"keys": ["g"], "block": "block", "order_by": ["n"]}
    result_df = (
        table(spark, "g int, n int, block int, v int", records)
        .transform(windows.running_sum, col("v"), **window_args, into="total")
        .transform(windows.previous_value, "n", **window_args, into="previous")
    )
    assert rows(result_df, "g", "n", "total", "previous") == [
        (g, *values)
        for g, ns in series.items()
        for values in zip(
            ns, accumulate(n % 5 for n in ns), [None, *ns[:-1]], strict=True
        )
    ]


def test_order_statistics_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "single": [3.0],
        "copies": [7.5] * 40 + [1.0, 9.0],
        "crowded": [90 + rng.random() / 1000 for _ in range(200)],
        "wide": [-1e300, -2.0, -1e-9, 0.0, 1e-9, 4.0, 5.0, 1e300],
    }
    input_df = table(
        spark, "g string, v double", [(g, v) for g, vs in groups.items() for v in vs]
    )
    result_df = quantiles.order_statistics(
        input_df,
        ["g"],
        "v",
        lower=quantiles.percentile_rank(50),
        upper=quantiles.upper_median_rank,
        high=quantiles.percentile_rank(90),
    )
    sorted_groups = {g: sorted(values) for g, values in sorted(groups.items())}
    assert rows(result_df) == [
        (g, vs[(len(vs) - 1) // 2], vs[len(vs) // 2], vs[(9 * len(vs) - 1) // 10])
        for g, vs in sorted_groups.items()
    ]


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    chain = random.Random(3).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((299, n) for n in range(200, 299)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    result_df = connected_components(table(spark, "a int, b int", edges))
    expected = (
        [(n, 0) for n in range(1, 100)]
        + [(n, 200) for n in range(201, 300)]
        + [(401, 400)]
    )
    assert rows(result_df) == expected


def test_nearest_neighbours_are_exact(spark):
    rng = random.Random(4)
    groups = {
        "mixed": [
            *((rng.gauss(0, 1), rng.gauss(0, 1)) for _ in range(150)),
            *((40 + rng.random() * 1e-9, 3.0) for _ in range(30)),
            *[(0.5, -0.5)] * 60,
            (1e12, -1e12),
        ],
        "few": [(0.0, 0.0), (3.0, 4.0), (0.0, 0.0)],
        "alone": [(0.0, 0.0)],
        "lattice": [(float(x), float(y)) for x in range(-3, 3) for y in range(-3, 3)],
    }
    points = [
        (g, n, *point)
        for g, members in groups.items()
        for n, point in enumerate(members)
    ]
    input_df = table(spark, "g string, n int, x double, y double", points)

    expected = []
    for g, n, x, y in points:
        offsets = ((m, x - u, y - v) for m, (u, v) in enumerate(groups[g]) if m != n)
        nearest = sorted((math.sqrt(dx * dx + dy * dy), m) for m, dx, dy in offsets)[:5]
        expected += [
            (g, n, rank, m, distance) for rank, (distance, m) in enumerate(nearest, 1)
        ]
    assert_same_rows(
        rows(nearest_neighbours(input_df, "g", "n", ["x", "y"], 5)), expected
    )


def test_direct_and_iterative_solvers_agree_with_numpy(spark):
    rng, terms, expected = random.Random(5), [], []
    for system, size in ((1, 3), (2, 7)):
        coefficients = defaultdict(float, {(n, n): 2.0 for n in range(size)})
        for a, b in (rng.sample(range(size), 2) for _ in range(3 * size)):
            for index, delta in (((a, a), 1), ((b, b), 1), ((a, b), -1), ((b, a), -1)):
                coefficients[index] += delta
        constants = [rng.uniform(-3, 3) for _ in range(size)]
        terms += [
            (system, str(a), str(b), c, constants[a] * (a == b))
            for (a, b), c in coefficients.items()
        ]
        matrix = [[coefficients[a, b] for b in range(size)] for a in range(size)]
        expected += [
            (system, str(n), v)
            for n, v in enumerate(np.linalg.solve(matrix, constants))
        ]

    schema = (
        "system int, unknown string, other string, coefficient double, constant double"
    )
    assert_same_rows(
        rows(solve_systems(table(spark, schema, terms), dense_limit=3)), expected
    )
