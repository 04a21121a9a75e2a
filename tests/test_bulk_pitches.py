"""Tests for how bulk pitch searches are distributed across tasks."""

import json
import uuid
from datetime import date

import pytest

from pitchlake.operators import joins
from pitchlake.search import bulk_pitches
from tests.support import get_physical_plan, rows, table, task_counts

PLAYER_ID = str(uuid.UUID(int=1, version=4))


def make_search_requests(spark, *searches):
    records = [
        (n, None, "pitches", json.dumps(params)) for n, params in enumerate(searches)
    ]
    return table(spark, "search_requests", records)


def test_task_count_scales_with_pitch_count(spark, monkeypatch):
    monkeypatch.setattr(bulk_pitches, "_OFFERS_PER_TASK", 10)
    base_pitch = {"pitcher_id": PLAYER_ID, "pitch_date": date(2024, 6, 1)}
    pitches = table(
        spark, "pitches", [{**base_pitch, "inning": n} for n in range(1, 201)]
    )
    requests = make_search_requests(spark, {}, {"pitcher_id": PLAYER_ID, "inning": "7"})
    with task_counts(spark) as tasks_per_stage:
        totals = rows(
            bulk_pitches.count_pitch_matches(requests.coalesce(1), pitches.coalesce(1))
        )
    assert totals == [(0, 200, 10), (1, 1, 1)]
    assert max(tasks_per_stage) >= 40


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_pages_are_correct_when_filter_hashes_collide(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(bulk_pitches, "_OFFERS_PER_TASK", 1)
    # Hashing skips nulls, so the same values in different columns collide.
    records = [
        {role: PLAYER_ID, column: 1}
        for role in ("pitcher_id", "batter_id")
        for column in ("outs", "balls")
    ]
    pitches = table(
        spark, "pitches", [{**row, "pitch_number": n} for n, row in enumerate(records)]
    )
    searches = {"pitcher_id": PLAYER_ID, "outs": "1"}, {
        "batter_id": PLAYER_ID,
        "balls": "1",
    }
    pages = bulk_pitches.answer_pitch_searches(
        make_search_requests(spark, *searches), pitches
    )
    assert rows(pages, "request_id", "place", "pitch_number") == [(0, 1, 0), (1, 1, 3)]


def test_daily_counts_are_not_broadcast(spark):
    pitches = table(
        spark, "pitches", [{"pitch_date": date(2024, 6, day)} for day in range(1, 31)]
    )
    week_filter = {"date_range_start": "2024-06-08", "date_range_end": "2024-06-14"}
    totals = bulk_pitches.count_pitch_matches(
        make_search_requests(spark, {}, week_filter), pitches
    )
    assert "BroadcastHashJoin" not in get_physical_plan(totals)
    assert rows(totals) == [(0, 30, 2), (1, 7, 1)]
