"""Brute-force reference tests for statistics not expressed in plain SQL, plus edge cases."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest

from pitchlake.domains import PITCH_CALLS, PITCH_TYPES
from pitchlake.plans.stats import queries
from pitchlake.stats import adjustments, appearances, catchers, counts
from tests.support import (
    as_rows,
    assert_same_rows,
    get_physical_plan,
    rows,
    run_sql,
    table,
)


def fit_alternating_effects(observations, priors):
    """Fit effects to ``(first level, second level, value)`` rows in ten alternating iterations."""
    effects = [defaultdict(float), defaultdict(float)]
    for _ in range(10):
        for factor in (0, 1):
            residuals = defaultdict(list)
            for *levels, value in observations:
                residuals[levels[factor]].append(
                    value - effects[1 - factor][levels[1 - factor]]
                )
            effects[factor] = {
                level: sum(v) / (len(v) + priors[factor])
                for level, v in residuals.items()
            }
    return effects


def test_opponent_adjustment_matches_reference_implementation(spark):
    rng = random.Random(11)
    choices = (
        ["a", "b", "c", None],
        ["a", "x", None],
        ["Single", "Walk", "Error", "Out", "Unfinished"],
    )
    input_rows = [tuple(map(rng.choice, choices)) for _ in range(300)]
    valid_rows = [
        (b, p, o in ("Single", "Walk"))
        for b, p, o in input_rows
        if b and p and o != "Unfinished"
    ]
    mean = fmean(y for *_, y in valid_rows)
    effects = fit_alternating_effects(
        [(b, p, y - mean) for b, p, y in valid_rows], (20, 20)
    )

    expected = []
    for factor, role in enumerate(("batter", "pitcher")):
        for player, effect in effects[factor].items():
            outcomes = [row[2] for row in valid_rows if row[factor] == player]
            expected.append(
                (role, player, len(outcomes), fmean(outcomes), mean + effect)
            )
    df = table(spark, "batter_id string, pitcher_id string, outcome string", input_rows)
    assert_same_rows(rows(adjustments.opponent_adjusted_rates(df)), expected)


def test_speed_bias_matches_reference_implementation(spark):
    rng = random.Random(12)
    park_by_game = {"g1": "fast", "g2": "fast", "g3": "slow"}
    choices = {
        "game_id": [*park_by_game, "lost", None],
        "pitcher_id": ["a", "b", "c", None],
        "auto_pitch_type": ["Sinker", "Slider", "Other"],
        "rel_speed": [81.0, 85.5, 90.0, 97.25, float("nan")],
    }
    input_rows = [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(400)
    ]
    valid_rows = [
        ((pitcher, pitch_type), park_by_game[game], speed)
        for game, pitcher, pitch_type, speed in map(dict.values, input_rows)
        if game in park_by_game and pitcher and pitch_type != "Other" and speed > 0
    ]
    expected = []
    for park, bias in fit_alternating_effects(valid_rows, (0, 20))[1].items():
        speeds = [speed for _, row_park, speed in valid_rows if row_park == park]
        expected.append((park, len(speeds), fmean(speeds), fmean(speeds) - bias))

    games_df = table(
        spark,
        "games",
        [{"game_id": g, "ballpark_id": park} for g, park in park_by_game.items()],
    )
    result_df = adjustments.ballpark_speed_bias(
        table(spark, "pitches", input_rows), games_df
    )
    assert_same_rows(rows(result_df), expected)


@pytest.mark.parametrize("dead_ends", [False, True])
def test_outcome_probabilities_match_transition_matrix_limit(spark, dead_ends):
    rng = random.Random(13)
    states = [(balls, strikes) for balls in range(4) for strikes in range(3)]
    calls = {state: rng.choices(PITCH_CALLS, k=30) for state in states}
    if dead_ends:
        calls |= {(3, 1): [], (1, 2): ["FoulBall"]}

    all_states = [*states, "Strikeout", "Walk", "InPlay", "HitByPitch"]
    transitions = np.diag([0.0] * 12 + [1.0] * 4)
    for row, (balls, strikes) in enumerate(states):
        for call in calls[balls, strikes]:
            next_state = {
                "Ball": (balls + 1, strikes) if balls < 3 else "Walk",
                "Stri": (balls, strikes + 1) if strikes < 2 else "Strikeout",
                "Foul": (balls, min(strikes + 1, 2)),
            }.get(call[:4], call)
            transitions[row, all_states.index(next_state)] += 1 / len(
                calls[balls, strikes]
            )
    limit = np.linalg.matrix_power(transitions, 1000)[:, 12:].tolist()

    input_rows = [
        (*state, call) for state in states for call in (*calls[state], "Undefined")
    ]
    df = table(
        spark,
        "balls int, strikes int, pitch_call string",
        [*input_rows, (4, 0, "InPlay")],
    )
    expected = [
        (*s, len(calls[s]), *limit[row]) for row, s in enumerate(states) if calls[s]
    ]
    assert_same_rows(rows(counts.outcome_probabilities(df)), expected)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, large_data_dir
):
    reference_sql = f"""
        SELECT year(pitch_date), auto_pitch_type, measure, list(reading ORDER BY reading)
        FROM pitches UNPIVOT (reading FOR measure IN (rel_speed, spin_rate, exit_speed))
        WHERE isfinite(reading) AND pitch_date IS NOT NULL AND auto_pitch_type IN {PITCH_TYPES}
        GROUP BY ALL"""
    readings = {
        row[:3]: row[3] for row in as_rows(run_sql(large_data_dir, reference_sql))
    }
    actual = {
        row[:3]: row[3:]
        for row in rows(queries.approx_pitch_percentiles(spark, large_data_dir))
    }

    assert actual.keys() == readings.keys()
    for group, (count, *estimates) in actual.items():
        values = readings[group]
        tolerance = 0.005 * count + 1
        assert count == len(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def make_half_inning(spark, *pitches):
    defaults = {"game_id": "g", "inning": 1, "top_or_bottom": "Top", "pa_of_inning": 1}
    return table(spark, "pitches", [defaults | pitch for pitch in pitches])


def test_duplicate_pitch_rows_are_merged_and_last_pitch_determines_outcome(spark):
    pitches_df = make_half_inning(
        spark,
        {
            "pitch_number": 1,
            "batter_id": "first",
            "runs_scored": 1,
            "play_result": "Single",
        },
        {"pitch_number": 2, "k_or_bb": "Strikeout", "runs_scored": 2},
        {"pitch_number": 2, "outs_on_play": 1, "runs_scored": 1},
        {"pitch_number": None, "runs_scored": 9},
    )
    result_df = appearances.plate_appearances(pitches_df)
    assert rows(
        result_df, "batter_id", "outcome", "pitch_count", "runs", "outs_made"
    ) == [(None, "Strikeout", 2, 3, 2)]


def test_run_expectancy_counts_later_runs_despite_invalid_states_and_pitch_number_gaps(
    spark,
):
    state = {"outs": 0, "balls": 0, "strikes": 0}
    pitches_df = make_half_inning(
        spark,
        {"pitch_number": -5, **state},
        {"pitch_number": 9000, "outs": 3, "runs_scored": 3},
        {"pitch_number": 2**31 - 1, **state},
    )
    assert rows(appearances.run_expectancy(pitches_df)) == [(0, 0, 0, 2, 1.5, 0.5)]


def test_strike_zone_grid_clamps_out_of_range_locations_to_edge_cells(spark):
    defaults = {"pitch_call": "BallCalled", "batter_side": "Left"}
    locations = [
        {"plate_loc_side": value, "plate_loc_height": value}
        for value in (-1e308, -0.01, 1e308)
    ]
    result_df = catchers.strike_zone_grid(
        table(spark, "pitches", [defaults | loc for loc in locations])
    )
    assert rows(result_df, "side_cell", "height_cell") == [(-8, 0), (-1, 0), (7, 19)]


def test_scans_prune_unused_columns(spark, data_dir):
    plan = get_physical_plan(queries.count_outcome_chances(spark, data_dir))
    assert "ReadSchema: struct<balls:int,strikes:int,pitch_call:string>" in plan
