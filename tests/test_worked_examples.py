"""Query tests with hand-computed results, covering division by zero, ties, duplicates and nulls."""

import json
import math
from datetime import date

import pytest

from pitchlake.plans.catalogue import discover_queries
from tests.support import at, write_input_tables, rows
from tests.tracking_files import BALLPARKS, TEAMS

DAY = date(2024, 6, 29)
GAME = ("g", "t-oak", "t-elm", "b-grove", False, DAY, 1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes input tables and runs a query. Tables persist across calls."""
    return lambda name, **tables: rows(
        discover_queries()[name](spark, write_input_tables(tmp_path, **tables))
    )


def pitch(number, **overrides):
    """Build a pitch record that defaults to being the only pitch of its plate appearance."""
    game_context = {
        "game_id": "g",
        "inning": 1,
        "top_or_bottom": "Top",
        "pa_of_inning": number,
    }
    player_ids = {"pitcher_id": "p", "batter_id": "b", "catcher_id": "c"}
    return {
        "pitch_number": number,
        "pitch_date": DAY,
        **game_context,
        **player_ids,
        **overrides,
    }


def pitches(columns, *records, **defaults):
    row_dicts = (dict(zip(columns.split(), record, strict=True)) for record in records)
    return [
        pitch(number, **defaults | values) for number, values in enumerate(row_dicts, 1)
    ]


def test_season_lines_and_line_scores(run):
    pitch_rows = [
        *[pitch(1, play_result="Double", runs_scored=1)] * 2,
        pitch(2, k_or_bb="Strikeout"),
        pitch(3, play_result="Sacrifice", outs_on_play=1),
        pitch(4, pitch_call="HitByPitch"),
        pitch(5),
        pitch(6, k_or_bb="Walk", batter_id="w", pitcher_id="q", top_or_bottom="Bottom"),
        pitch(7, inning=2, runs_scored=3, pitch_date=None),
    ]
    assert run("batting_lines", pitches=pitch_rows) == [
        (2024, "b", 4, 2, 1, 0, 0, 1, 0.5, 0.5, 1.0),
        (2024, "w", 1, 0, 0, 0, 1, 0, None, 1.0, None),
    ]
    assert run("pitching_lines") == [
        (2024, "p", 1, 4, 1, 0, 1, 5, 2, 1, 1.5, 13.5),
        (2024, "q", 1, 1, 0, 1, 0, 1, 0, 0, None, None),
    ]
    assert run("game_line_scores") == [
        ("g", 1, "Bottom", 0, 0, 0, 1, 0),
        ("g", 1, "Top", 1, 1, 2, 1, 0),
        ("g", 2, "Top", 3, 0, 0, 4, 0),
    ]


def test_tied_leaders_share_rank_and_next_rank_exceeds_cutoff(run):
    batters = [(f"b{n:02d}",) for n in range(11)] * 2 + [("twelfth",)]
    hits = pitches("batter_id", *batters, play_result="Single")
    result = run(
        "season_leaders", pitches=hits, players=[("b00", "Ash", "t-oak")], teams=TEAMS
    )
    assert result[0] == (2024, "hits", "b00", 1, 2, "Ash", "Oaks")
    assert [row[3:] for row in result[1:]] == [(1, 2, None, None)] * 10


def test_arsenals_and_sequences(run):
    records = [
        ("Slider", 80),
        ("Slider", math.inf),
        ("Sinker", None),
        ("?", 1),
        ("Slider", 84),
    ]
    records = pitches("auto_pitch_type rel_speed", *records, pa_of_inning=1)
    assert run("pitcher_arsenals", pitches=records) == [
        ("p", "Sinker", 1, 0.25, None, None, None, None, None),
        ("p", "Slider", 3, 0.75, 82, 84, None, None, None),
    ]
    assert run("pitch_sequences", pitches=records * 2) == [
        ("p", "Slider", "Sinker", 1, 0.5),
        ("p", "Slider", "Slider", 1, 0.5),
    ]


def test_rolling_workload_windows_span_seven_and_thirty_days(run):
    days = [(date(2024, 7, day),) for day in (1, 7, 8, 30, 31)]
    result = run("pitcher_workload", pitches=pitches("pitch_date", *days, (None,)) * 2)
    assert [row[2:] for row in result] == [
        (1, 1, None, 1, 1),
        (1, 1, 5, 2, 2),
        (1, 1, 0, 2, 3),
        (1, 1, 21, 1, 4),
        (1, 1, 0, 2, 4),
    ]


def test_strike_zone_bounds_are_inclusive(run):
    pitch_rows = pitches(
        "batter_id plate_loc_side plate_loc_height pitch_call",
        ("b", 0.83, 3.5, "StrikeSwinging"),
        ("b", -0.83, 1.5, "StrikeCalled"),
        ("b", 0.84, 2.0, "FoulBall"),
        ("b", math.nan, 2.0, "InPlay"),
        ("w", 0.0, 4.0, "BallCalled"),
    )
    assert run("plate_discipline", pitches=pitch_rows) == [
        ("b", 3, 2, 2, 0.5, 1.0, 0.5),
        ("w", 1, 0, 0, None, 0.0, None),
    ]


def test_batted_ball_profiles_and_catcher_throwing(run):
    batted = pitches(
        "exit_speed angle", (95.0, 10.0), (85.0, 9.0), (99.0, None), pitch_call="InPlay"
    )
    assert run("batted_ball_profiles", pitches=batted) == [
        ("b", 2, 90, 95, 0.5, 0.5, None)
    ]
    throws = [(2.0, None), (3.0, "High"), (1.0, "Low"), (math.nan, "High")]
    throws = pitches("pop_time catcher_throw_release_confidence", *throws)
    assert run("catcher_throwing", pitches=throws) == [("c", 2, 2.0, 2.5, None, None)]


def test_situational_splits_include_all_subtotals(run):
    defaults = {
        "pitcher_team_code": "OAK",
        "auto_pitch_type": "Slider",
        "pitcher_throws": "Left",
    }
    records = [("Left", 3, "StrikeSwinging"), ("Right", 3, None), ("Left", 4, "InPlay")]
    records = pitches("batter_side balls pitch_call", *records, strikes=2, **defaults)
    result = run("situational_splits", pitches=records)
    assert len(result) == 8 + 2 * 8
    assert result[0] == (None, None, None, None, 2, 1, 1, 1.0)
    assert ("OAK", "Slider", "opposite", "3-2", 1, 0, 0, None) in result


def test_catcher_framing_uses_grid_cell_strike_rate_as_baseline(run):
    taken = [
        ("c", 0.0, "StrikeCalled"),
        (None, 0.0, "BallCalled"),
        ("d", 1.0, "BallCalled"),
    ]
    taken = pitches(
        "catcher_id plate_loc_side pitch_call",
        *taken,
        plate_loc_height=2.0,
        batter_side="Left",
    )
    assert run("catcher_framing", pitches=taken, players=[("c", "Cedar")]) == [
        ("c", "Cedar", 1, 1, 0.5, 2.0),
        ("d", None, 1, 0, 0.0, None),
    ]


def test_fielder_positioning_and_shift_outcomes(run):
    pitch_rows = pitches(
        "ss_position_at_release_x ss_position_at_release_z detected_shift play_result",
        (100.0, 0.0, "Left", "Single"),
        (106.0, 8.0, "Left", None),
        (math.inf, 1.0, "Left", "HomeRun"),
        (None, 1.0, "None", "HomeRun"),
        ss_player_id="s",
        batter_side="Left",
        pitcher_team_code="OAK",
        pitch_call="InPlay",
    )
    assert run("fielder_positioning", pitches=pitch_rows) == [
        ("s", "ss", "Left", 2, 103, 4, 5)
    ]
    assert run("shift_outcomes") == [
        ("OAK", "Left", "Left", 3, 0.75, 2, 1, 0.5),
        ("OAK", "Left", "None", 1, 0.25, 0, 0, None),
    ]


def test_count_progression_and_run_values_use_consecutive_pitches(run):
    pitch_rows = pitches(
        "balls strikes pitch_call runs_scored",
        (0, 2, "FoulBall", 1),
        (0, 2, "BallCalled", None),
        (2, 2, "BallCalled", 2),
        (None, 2, "InPlay", 0),
        pa_of_inning=1,
        outs=0,
        auto_pitch_type="Slider",
    )
    mismatches = run("audit_count_progression", pitches=pitch_rows * 2)
    assert mismatches == [("g", 3, "BallCalled", 2, 2, 1, 2)]
    assert run("pitch_run_values") == [(2024, "p", "Slider", 2, 1, 5.0, 4.5, 0.5)]


def test_game_searches_break_ties_by_id_and_skip_unknown_ballparks(run):
    games = [
        ("a", *GAME[1:]),
        ("b", *GAME[1:]),
        ("c", "t-oak", "t-elm", "gone", False, DAY, 2),
    ]
    params = [{"date": "2024-06", "limit": "1", "page": page} for page in ("2", "3")]
    requests = [
        (n, at("2025-01-01"), "games", json.dumps(p)) for n, p in enumerate(params)
    ]
    result = run(
        "answer_game_searches",
        search_requests=requests,
        games=games,
        teams=TEAMS,
        ballparks=BALLPARKS,
    )
    assert result == [(0, 2, "b", "Oaks", "Elms", "Grove", DAY, 2)]


def test_flags_vendor_file_only_if_size_changes_after_landing(run):
    before, landed_at, after = (at(f"2024-07-0{day}") for day in (1, 2, 3))
    listings = [("a", before, 1), ("a", after, 2), ("b", before, 1), ("b", after, None)]
    listings += [("c", before, 1), ("c", landed_at, 2)]
    result = run(
        "changed_vendor_files",
        vendor_files=[("/v3/2024/06/30/CSV", *listing) for listing in listings],
        tracking_files=[(f"2024/06/30/CSV/{name}", landed_at, "") for name in "abc"],
    )
    assert result == [("2024/06/30/CSV/a", 1, 2, after, landed_at)]


def test_team_deduplication_cascades_to_games(spark, tmp_path):
    games = [("g1", *GAME[1:]), ("g2", "t-oak", "t-elm2", "gone", True, DAY, 1)]
    players = [
        ("p", "Ash", "t-elm2"),
        ("o", "Ash", "t-elm"),
        ("b", "Ash"),
        ("c", "Ash"),
    ]
    records = [pitch(1, game_id="g2")] * 2
    data_dir = write_input_tables(
        tmp_path,
        games=games,
        players=players,
        pitches=records,
        teams=TEAMS,
        ballparks=BALLPARKS[:1],
    )
    merge_duplicates = discover_queries()["merge_repeated_keys"]
    assert [
        row[1:] for row in rows(merge_duplicates(spark, data_dir, f"{data_dir}/out"))
    ] == [
        ("b-grove", "b-grove", 1, 1),
        *[("g1", "g1", 2, 2), ("g2", "g1", 2, 0)],
        *[("b", "b", 1, 2), ("c", "c", 1, 2), ("o", "o", 2, 2), ("p", "o", 2, 0)],
        *[
            ("t-elm", "t-elm", 2, 2),
            ("t-elm2", "t-elm", 2, 0),
            ("t-oak", "t-oak", 1, 1),
        ],
    ]
    assert rows(spark.read.parquet(f"{data_dir}/out/games.parquet"), "verified") == [
        (True,)
    ]
    with pytest.raises(ValueError, match="folder of their own"):
        merge_duplicates(spark, data_dir, f"{data_dir}/")
