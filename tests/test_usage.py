"""Tests for usage metrics, approximate distinct counts, visits and their streaming jobs."""

import random
import re
from collections import defaultdict
from datetime import date, timedelta
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, timestamp_seconds
from pitchlake.plans.usage import queries
from pitchlake.sources.layers import TOP_LAYER_ROWS
from pitchlake.sources.tables import Table
from pitchlake.streaming.usage import DailyUsageStream, VisitStream
from pitchlake.usage import activity, metrics
from tests.support import (
    as_rows,
    assert_same_rows,
    at,
    get_physical_plan,
    rows,
    run_sql,
    table,
)

NOW = at("2025-03-10")
TICK = timedelta(microseconds=1)
WEEK = timedelta(weeks=1)


def launches(spark, records):
    return table(spark, "widget_launches", records)


def test_timeframes_have_inclusive_start_and_no_upper_bound(spark):
    starts = [NOW - duration for duration in metrics.TRAILING_TIMEFRAMES.values()]
    events = [
        (1, n, ts) for n, start in enumerate(starts) for ts in (start, start - TICK)
    ]
    events += [(1, None, NOW + WEEK), (None, 1, None), (None, 1, at("1960-01-01"))]
    result_df = metrics.usage_metrics(launches(spark, events), NOW)

    assert rows(
        result_df, "widget_id", "total_launches", "unique_launches", "timeframe_type"
    ) == [
        (None, 2, 1, "all_time"),
        (1, 2, 1, "weekly"),
        (1, 4, 2, "monthly"),
        (1, 6, 3, "yearly"),
        (1, 7, 3, "all_time"),
    ]
    assert (
        get_physical_plan(metrics.usage_metrics(launches(spark, events), NOW)).count(
            "Scan"
        )
        == 1
    )


def test_runs_append_trailing_rows_and_overwrite_all_time_rows(spark, tmp_path):
    metrics_table = metrics.MetricsTable(spark, str(tmp_path))
    events = [(None, 1, NOW - WEEK), (None, 2, NOW)]
    metrics_table.refresh(launches(spark, events[:1]), NOW - WEEK)
    for _ in range(2):
        metrics_table.refresh(launches(spark, events), NOW)
        metrics_table.backfill(
            launches(spark, events * 5), NOW - WEEK, NOW + WEEK, WEEK
        )

    assert rows(metrics_table.read().groupBy("run_at", "total_launches").count()) == [
        (NOW - WEEK, 1, 3),
        (NOW, 2, 4),
        (NOW + WEEK, 5, 1),
        (NOW + WEEK, 10, 2),
    ]


@pytest.mark.parametrize("days_between_runs", [7, 2, 45])
def test_usage_history_matches_brute_force_counts(spark, days_between_runs):
    rng = random.Random(9)
    interval = timedelta(days=days_between_runs)
    events = [
        (
            rng.choice([1, 2, None]),
            rng.choice([1, 2, 3, 4, None]),
            NOW + timedelta(days=rng.randint(-400, 500)) + rng.randint(-1, 1) * TICK,
        )
        for _ in range(400)
    ]
    run_times = [NOW + n * interval for n in range(400 // days_between_runs)]
    users = defaultdict(list)
    for run_at in run_times:
        for timeframe, duration in metrics.TRAILING_TIMEFRAMES.items():
            for widget, user, ts in events:
                if run_at - duration <= ts <= run_at:
                    users[widget, run_at, timeframe, run_at - duration].append(user)

    result_df = metrics.usage_history(
        launches(spark, [*events, (1, 1, None)]), NOW, run_times[-1] + TICK, interval
    )
    assert_same_rows(
        rows(result_df),
        [(*key, len(u), len(set(u) - {None})) for key, u in users.items()],
    )


def assert_estimates_close(actual_df, expected):
    """Assert that launch counts match exactly and distinct user counts are within tolerance.

    The tolerance is the larger of 5% or 2 users. Up to 1% of rows may exceed it, with an error
    of at most three times the tolerance.
    """
    estimates = {row[:-1]: row[-1] for row in rows(actual_df)}
    exact_counts = {row[:-1]: row[-1] for row in as_rows(expected)}
    assert estimates.keys() == exact_counts.keys()
    errors = [
        abs(estimates[key] - n) / max(0.05 * n, 2) for key, n in exact_counts.items()
    ]
    assert max(errors) <= 3
    assert sum(error > 1 for error in errors) <= len(errors) / 100


def test_rolling_estimates_are_within_tolerance(spark, large_data_dir):
    exact_sql = """
        WITH dated AS (
            SELECT widget_id, user_id, make_timestamp(epoch_us(launched_at))::DATE AS day
            FROM widget_launches
        )
        SELECT widget_id, today, count(*), count(DISTINCT user_id)
        FROM (SELECT DISTINCT widget_id, day AS today FROM dated) JOIN dated USING (widget_id)
        WHERE today - day BETWEEN 0 AND 29
        GROUP BY ALL"""
    result_df = queries.approx_rolling_widget_users(spark, large_data_dir)
    assert_estimates_close(result_df, run_sql(large_data_dir, exact_sql))


def test_retention_counts_calendar_months(spark):
    events = [
        (1, 1, at("2024-12-31T23:59")),
        (1, 1, at("2025-01-01")),
        (1, 2, at("2024-12-01")),
    ]
    assert rows(
        activity.retention(launches(spark, [*events, *events, (1, None, NOW)]))
    ) == [
        (1, date(2024, 12, 1), 0, 2, 2, 1.0),
        (1, date(2024, 12, 1), 1, 1, 2, 0.5),
    ]


def test_gap_of_exactly_thirty_minutes_continues_visit(spark):
    gap = activity.VISIT_GAP
    events = [
        (1, 1, NOW),
        (1, 1, NOW),
        (None, 1, NOW + gap),
        (2, 1, NOW + 2 * gap + TICK),
        (1, None, NOW),
    ]
    assert rows(activity.visits(activity.user_slots(launches(spark, events)))) == [
        (1, NOW, NOW + gap, 3, 1),
        (1, NOW + 2 * gap + TICK, NOW + 2 * gap + TICK, 1, 1),
    ]


def test_empty_input_produces_no_visits(spark):
    assert rows(activity.visits(activity.user_slots(launches(spark, [])))) == []


def test_batch_sessionizes_by_day_and_scans_only_other_batches(
    spark, tmp_path, monkeypatch
):
    batch_df = launches(spark, [(1, 1, NOW)])
    spy = Mock(wraps=type(batch_df).checkpoint)
    monkeypatch.setattr(type(batch_df), "checkpoint", lambda df: spy(df))
    VisitStream(spark, str(tmp_path / "inbox"), str(tmp_path)).apply(batch_df, 7)

    plans = [
        get_physical_plan(call.args[0]).split("Initial Plan")[-1]
        for call in spy.mock_calls
    ]
    [sessionize_plan] = [plan for plan in plans if "FileScan" in plan]
    assert sessionize_plan.count("FileScan") == 1
    assert re.search(r"NOT \(batch#\d+L = 7\)", sessionize_plan)
    assert sessionize_plan.split("Union")[0].count("Exchange") == 1


@pytest.mark.parametrize(
    ("stream", "in_one_pass"),
    [
        (DailyUsageStream, lambda df: activity.daily_usage(activity.user_days(df))),
        (VisitStream, lambda df: activity.visits(activity.user_slots(df))),
    ],
)
def test_streams_match_full_recompute_with_out_of_order_data(
    spark, tmp_path, stream, in_one_pass
):
    rng = random.Random(10)
    input_dir = str(tmp_path / "inbox")

    def make_launch():
        ts = at("2025-02-01") + timedelta(minutes=10 * rng.randint(-40, 40))
        return rng.choice([1, 2, 3, None]), rng.choice([1, 2, None]), ts

    batches = [
        [make_launch() for _ in range(size)] + [(1, 1, None)] for size in (40, 0, 40, 2)
    ]
    processed_events = []
    for batch in batches:
        launches(spark, batch).write.mode("append").parquet(input_dir)
        job = stream(spark, input_dir, str(tmp_path))
        job.catch_up()
        processed_events += batch
        assert rows(job.read()) == rows(in_one_pass(launches(spark, processed_events)))

    job.apply(launches(spark, batches[2]), 2)
    assert rows(job.read()) == rows(in_one_pass(launches(spark, processed_events)))


@pytest.mark.parametrize("month_written", ["2025-01", "2025-02"])
def test_late_launch_merges_visits_on_retry_after_partial_write(
    spark, tmp_path, monkeypatch, month_written
):
    midnight = at("2025-02-01")
    minute = timedelta(minutes=1)
    job = VisitStream(spark, str(tmp_path / "inbox"), str(tmp_path))
    job.apply(
        launches(
            spark, [(1, 1, midnight + n * minute) for n in (-50, -25, 25, 50, 75)]
        ),
        0,
    )
    late_df = launches(spark, [(2, 1, midnight)])
    original_replace = Table.replace

    def replace_one_month(target, df):
        is_visits = target.path.endswith("visits")
        original_replace(
            target, df.filter(col("month") == month_written) if is_visits else df
        )

    with monkeypatch.context() as patch:
        patch.setattr(Table, "replace", replace_one_month)
        job.apply(late_df, 1)
    job.apply(late_df, 1)

    assert rows(job.read()) == [
        (1, midnight - 50 * minute, midnight + 75 * minute, 6, 2)
    ]


@pytest.mark.parametrize("stream", [DailyUsageStream, VisitStream])
def test_small_batch_does_not_rewrite_large_partition(spark, tmp_path, stream):
    row_count = TOP_LAYER_ROWS + 1
    ts = timestamp_seconds(int(NOW.timestamp()) + col("id") % 20 * 86_400)
    history_df = spark.range(row_count).select("id", "id", ts).toDF(*stream.schema)
    job = stream(spark, str(tmp_path / "inbox"), str(tmp_path))
    job.apply(history_df, 0)
    files_before = set(tmp_path.glob("*/month=*/**/part-*"))
    job.apply(launches(spark, [(0, 0, NOW + TICK)]), 1)
    files_after = set(tmp_path.glob("*/month=*/**/part-*"))

    assert files_before < files_after
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_after - files_before) == 2
    )
    assert job.read().count() == row_count
    for path in tmp_path.glob("user_*/**/part-*"):
        days = pq.ParquetFile(path).read()["day"].to_pylist()
        assert days == sorted(days)


@pytest.mark.parametrize(
    "per_day", [(10, 10, 10), (27, 1, 1, 1), (1, 1, 1, 27), (29, 1), (30,)]
)
def test_replay_runs_one_batch_per_time_range_and_is_idempotent(
    spark, tmp_path, per_day
):
    days = [NOW + timedelta(days=n) for n in range(len(per_day))]
    events = [
        (1, user, day)
        for day, n in zip(days, per_day, strict=True)
        for user in range(n)
    ]
    job = DailyUsageStream(spark, str(tmp_path / "inbox"), str(tmp_path))
    for _ in range(2):
        job.replay(launches(spark, events), "launched_at")

    assert len(list(tmp_path.glob("daily_usage_progress/commits/[0-9]"))) == 3
    assert rows(job.read()) == [
        (1, day.date(), n, n) for day, n in zip(days, per_day, strict=True)
    ]


def test_replay_processes_newly_appended_events(spark, tmp_path):
    events = [(1, user % 4, NOW) for user in range(12)]
    job = DailyUsageStream(spark, str(tmp_path / "inbox"), str(tmp_path))
    for event_count in (6, 12):
        job.replay(launches(spark, events[:event_count]), "launched_at", stretches=1)
    assert rows(job.read()) == [(1, NOW.date(), 12, 4)]
