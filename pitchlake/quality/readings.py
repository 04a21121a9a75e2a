"""Checks for per-game tracking coverage, speed outliers and inconsistent ball-strike counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    lag,
    when,
)

from pitchlake.domains import BALL_CALLS, FOUL_CALLS, PITCH_TYPES, STRIKE_CALLS
from pitchlake.functions.numbers import is_finite
from pitchlake.operators.joins import join_summary
from pitchlake.operators.quantiles import order_statistics, percentile_rank
from pitchlake.schemas import FIELDER_POSITIONS, PITCH_KEY
from pitchlake.stats.appearances import consecutive_pitches

# Gaps are detected first within blocks of this many pitch numbers, then between blocks.
_BLOCK_SIZE = 4096

_COVERAGE_COUNTS = (
    "pitch_count",
    "missing_numbers",
    "longest_gap",
    "with_speed",
    "with_positions",
)


def compute_tracking_coverage(games: DataFrame, pitches: DataFrame) -> DataFrame:
    """Count each game's tracked and missing pitches, and its speed and position coverage."""
    pitch_number = col("pitch_number")
    block_window = Window.partitionBy("game_id", "block").orderBy("pitch_number")
    block_stats = (
        pitches.filter(isnotnull("game_id") & (pitch_number >= 1))
        .groupBy(*PITCH_KEY)
        .agg(
            bool_or(is_finite("rel_speed")).alias("has_speed"),
            bool_or(is_finite(*FIELDER_POSITIONS)).alias("has_positions"),
        )
        .withColumn("block", floor(pitch_number / _BLOCK_SIZE))
        .withColumn("gap", pitch_number - lag(pitch_number).over(block_window) - 1)
        .groupBy("game_id", "block")
        .agg(
            count("*").alias("pitch_count"),
            F.min(pitch_number).alias("first_number"),
            F.max(pitch_number).alias("last_number"),
            F.max("gap").alias("gap_inside"),
            count_if("has_speed").alias("with_speed"),
            count_if("has_positions").alias("with_positions"),
        )
    )
    game_window = Window.partitionBy("game_id").orderBy("block")
    previous_block_end = lag("last_number", default=0).over(game_window)
    game_stats = (
        block_stats.withColumn(
            "gap_before", col("first_number") - previous_block_end - 1
        )
        .groupBy("game_id")
        .agg(
            F.sum("pitch_count").alias("pitch_count"),
            F.max("last_number").alias("last_number"),
            (F.max("last_number") - F.sum("pitch_count")).alias("missing_numbers"),
            F.max(greatest("gap_inside", "gap_before"))
            .cast("bigint")
            .alias("longest_gap"),
            F.sum("with_speed").alias("with_speed"),
            F.sum("with_positions").alias("with_positions"),
        )
    )
    return (
        games.select("game_id", "game_date", "verified")
        .join(game_stats, "game_id", "left")
        .fillna(0, _COVERAGE_COUNTS)
    )


def find_speed_outliers(
    pitches: DataFrame, tolerance: float = 0.15, min_pitches: int = 5
) -> DataFrame:
    """Return pitches whose speed deviates from the median for their pitcher and pitch type by more
    than ``tolerance`` times that median. Groups with fewer than ``min_pitches`` are skipped.
    """
    group_keys = ["pitcher_id", "auto_pitch_type"]
    measured_pitches = (
        pitches.filter(
            isnotnull("pitcher_id") & col("auto_pitch_type").isin(*PITCH_TYPES)
        )
        .filter(is_finite("rel_speed"))
        .select(*PITCH_KEY, *group_keys, "rel_speed")
    )
    medians = order_statistics(
        measured_pitches,
        group_keys,
        "rel_speed",
        median_speed=lambda size: when(size >= min_pitches, percentile_rank(50)(size)),
    )
    median = col("median_speed")
    is_outlier = F.abs(col("rel_speed") - median) > tolerance * median
    return join_summary(measured_pitches, medians, group_keys).filter(is_outlier)


def find_count_mismatches(pitches: DataFrame) -> DataFrame:
    """Return pitches whose count is inconsistent with the previous ball, strike or foul.

    A mismatch means one of the two pitches was mistagged. Null counts are never mismatches.
    """
    call = col("previous.pitch_call")
    balls, strikes = (
        col("previous")[name].cast("bigint") for name in ("balls", "strikes")
    )
    adds_strike = call.isin(*STRIKE_CALLS) | (call.isin(*FOUL_CALLS) & (strikes < 2))
    return (
        consecutive_pitches(pitches, ["balls", "strikes", "pitch_call"])
        .filter(call.isin(*BALL_CALLS, *STRIKE_CALLS, *FOUL_CALLS))
        .select(
            *PITCH_KEY,
            call.alias("previous_call"),
            "balls",
            "strikes",
            (balls + call.isin(*BALL_CALLS).cast("int")).alias("expected_balls"),
            (strikes + adds_strike.cast("int")).alias("expected_strikes"),
        )
        .filter("balls != expected_balls OR strikes != expected_strikes")
    )
