"""Tests for how merging duplicate keys affects the pitches table. All rows are synthetic."""

from datetime import date

import pytest

from pitchlake.operators import joins
from pitchlake.quality import repairs
from pitchlake.schemas import ROLE_COLUMNS
from tests.support import rows, table

GAMES = [
    (name, "home", "away", "park", True, date(2024, 6, 1), 1)
    for name in ("g", "g-twin")
]
PLAYERS = [("p", "Ash", "home"), ("p-twin", "Ash", "home")]
CANONICAL_IDS = {"g-twin": "g", "p-twin": "p"}


def run_pitch_repair(spark, output_dir, pitches):
    inputs = {
        "pitches": pitches,
        "games": GAMES,
        "players": PLAYERS,
        "teams": [],
        "ballparks": [],
    }
    repairs.merge_repeated_keys(
        {name: table(spark, name, inputs[name]) for name in inputs}, output_dir
    )
    return spark.read.parquet(f"{output_dir}/pitches.parquet")


@pytest.mark.parametrize("crowded", [False, True])
def test_repair_writes_each_pitch_once_with_remapped_foreign_keys(
    spark, tmp_path, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(joins, "_BROADCAST_BYTES", 0)
        monkeypatch.setattr(repairs, "_GAME_BUCKETS", 2)
    pitches = 2 * [
        *({"game_id": column, column: "p-twin"} for column in ROLE_COLUMNS.values()),
        {"game_id": "g", "pitcher_id": "p", "batter_id": "unknown", "rel_speed": 90.5},
        {"game_id": "g-twin", "pitcher_id": "p", "rel_speed": 80.5},
        {"game_id": None, "catcher_id": "p-twin"},
        {"game_id": None},
    ]
    expected = [
        {name: CANONICAL_IDS.get(value, value) for name, value in row.items()}
        for row in pitches
    ]
    repaired_df = run_pitch_repair(spark, str(tmp_path), pitches)
    assert rows(repaired_df) == rows(table(spark, "pitches", expected))


@pytest.mark.parametrize("pitches", [[], [{"game_id": None, "pitcher_id": "p"}]])
def test_pitches_referencing_no_duplicate_ids_are_unchanged(spark, tmp_path, pitches):
    repaired_df = run_pitch_repair(spark, str(tmp_path), pitches)
    assert rows(repaired_df) == rows(table(spark, "pitches", pitches))
