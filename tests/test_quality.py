"""Tests for data quality audits and repairs, covering cases missing from the sample tables."""

from datetime import date

from pitchlake.quality import audits, duplicates, identities, readings
from pitchlake.sources.tables import load_table
from pitchlake.sources.warehouse import WAREHOUSE_TABLES
from tests.support import rows, table

NAN = float("nan")


def test_empty_warehouse_audits_report_zero_counts_for_every_rule(spark):
    tables = {name: table(spark, name) for name in WAREHOUSE_TABLES}
    assert [row[2:] for row in rows(audits.count_domain_violations(tables))] == [
        (0, 0, 0)
    ] * 15
    assert [row[2:] for row in rows(audits.dangling_ids(tables))] == [(0, 0, 0, 0)] * 17
    assert [row[1:] for row in rows(audits.repeated_keys(tables))] == [(0, 0, 0, 0)] * 5


def test_coverage_finds_gaps_at_the_start_and_across_blocks(spark):
    pitch_numbers = {
        "late": [4, 5, 5, 7],
        "huge": [1, 4095, 4096, 2**31 - 1],
        "none": [0, -1, None],
    }
    pitches = table(
        spark, "pitches", [(game, n) for game, ns in pitch_numbers.items() for n in ns]
    )
    coverage_df = readings.compute_tracking_coverage(
        table(spark, "games", [(game,) for game in pitch_numbers]), pitches
    )
    assert rows(
        coverage_df, "pitch_count", "last_number", "missing_numbers", "longest_gap"
    ) == [
        (0, None, 0, 0),
        (3, 7, 4, 3),
        (4, 2**31 - 1, 2**31 - 5, 2**31 - 4098),
    ]


def test_speed_outliers_require_five_finite_values_and_keep_duplicates(spark):
    speeds = {
        "judged": [40, 40, 90, 91, 92, 103],
        "too few": [40, 90, 90, 90, NAN, None],
    }
    pitches = [
        {"pitcher_id": pitcher, "auto_pitch_type": "Sinker", "rel_speed": speed}
        for pitcher, values in speeds.items()
        for speed in values
    ]
    outliers_df = readings.find_speed_outliers(table(spark, "pitches", pitches))
    assert (
        rows(outliers_df, "pitcher_id", "rel_speed", "median_speed")
        == [("judged", 40, 90)] * 2
    )


def test_deduplication_removes_duplicates_and_quarantines_conflicts_and_null_keys(
    spark, tmp_path
):
    speeds = {1: [NAN], 2: [NAN, None, None], 3: [90.0, 90.0, 91.0], None: [80.0, 80.0]}
    pitches = [
        {"game_id": "g", "pitch_number": n, "rel_speed": s}
        for n in speeds
        for s in speeds[n]
    ]
    result = duplicates.deduplicate_pitches(table(spark, "pitches", pitches))
    result.write(str(tmp_path))
    cleaned_df = load_table(spark, str(tmp_path), "pitches")

    assert [row[1:] for row in rows(result.report)] == [
        (None, 2, 1, "keyless"),
        (1, 1, 1, "kept"),
        (2, 3, 1, "kept"),
        (3, 3, 2, "conflict"),
    ]
    assert rows(cleaned_df, "pitch_number", "rel_speed") == [(1, None), (2, None)]
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside.parquet"))
    assert rows(quarantined_df, "fate") == [("conflict",)] * 3 + [("keyless",)] * 2
    assert rows(duplicates.deduplicate_pitches(cleaned_df).cleaned) == rows(cleaned_df)


def test_misspellings_match_transitively_only_within_a_team(spark):
    groups = [
        [("Ash, Al", "t"), (" ASH,  Ali", "t"), ("ash, eli", "t"), ("😀sh, eli", "t")],
        [("Ash, Al", "other")],
        [("Ash, Al", None)],
        [("Ash, Al", None)],
        [("ab cd", "t")],
        [("ba cd", "t")],
        [("", "t"), ("x", "t")],
    ]
    players = [
        (f"{g}-{n}", *row)
        for g, group in enumerate(groups)
        for n, row in enumerate(group)
    ]
    assert rows(
        identities.group_misspelt_players(table(spark, "players", players))
    ) == [
        (f"{g}-{n}", f"{g}-0", len(group))
        for g, group in enumerate(groups)
        for n in range(len(group))
    ]


def test_pitches_are_remapped_to_canonical_player_ids(spark):
    players = [("a", "Ash, Al", "t"), ("b", "Ash, Ali", "t"), ("c", "Birch, Bo", "t")]
    groups = identities.group_misspelt_players(table(spark, "players", players))
    pitch = {
        "pitcher_id": "b",
        "batter_id": "c",
        "catcher_id": "lost",
        "rf_player_id": "b",
    }
    result_df = identities.remap_player_ids(
        table(spark, "pitches", [pitch, pitch, {}]), groups
    )

    remapped_pitch = pitch | {"pitcher_id": "a", "rf_player_id": "a"}
    assert rows(result_df) == rows(
        table(spark, "pitches", [remapped_pitch, remapped_pitch, {}])
    )


def test_traded_players_require_two_non_null_teams(spark):
    name_variants = [
        ("a", "Ash, Al", "t1"),
        ("b", "ASH,  AL ", "t2"),
        ("c", "ash, al", None),
    ]
    players = table(
        spark, "players", [*name_variants, ("d", "Bo", "t1"), ("e", "Bo", None)]
    )
    pitch_date = date(2024, 6, 1)
    pitches = [
        {"pitcher_id": "a", "batter_id": "c", "pitch_date": pitch_date},
        {"pitcher_id": "b"},
    ]
    result_df = identities.find_traded_players(
        players, table(spark, "pitches", pitches)
    )
    assert rows(result_df) == [("ash, al", 3, 2, 2, 1, pitch_date, pitch_date)]
