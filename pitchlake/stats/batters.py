"""Batter plate discipline, contact quality and situational splits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from pitchlake.domains import PITCH_CALLS, SIDES, SWING_CALLS
from pitchlake.functions.numbers import finite, is_finite
from pitchlake.operators.quantiles import order_statistics, percentile_rank
from pitchlake.stats.appearances import is_live_count
from pitchlake.stats.pitchers import has_pitch_type

# Strike zone bounds in feet, measured from the centre of the plate and from the ground.
ZONE_HALF_WIDTH = 0.83
ZONE_BOTTOM, ZONE_TOP = 1.5, 3.5

_HARD_HIT_SPEED = 95
_GROUND_BALL_ANGLE = 10


def _is_swing() -> Column:
    return col("pitch_call").isin(*SWING_CALLS)


def _is_whiff() -> Column:
    return col("pitch_call") == "StrikeSwinging"


def _share(condition: Column, base_filter: Column | None = None) -> Column:
    """Return the fraction of rows matching ``condition``, optionally within ``base_filter``."""
    base_filter = lit(True) if base_filter is None else base_filter
    return try_divide(count_if(base_filter & condition), count_if(base_filter))


def plate_discipline(pitches: DataFrame) -> DataFrame:
    """Compute each batter's zone swing rate, chase rate and whiff rate."""
    in_zone_width = F.abs("plate_loc_side") <= ZONE_HALF_WIDTH
    in_zone = in_zone_width & col("plate_loc_height").between(ZONE_BOTTOM, ZONE_TOP)
    return (
        pitches.filter(isnotnull("batter_id") & col("pitch_call").isin(*PITCH_CALLS))
        .filter(is_finite("plate_loc_side", "plate_loc_height"))
        .groupBy("batter_id")
        .agg(
            count("*").alias("pitch_count"),
            count_if(in_zone).alias("zone_pitches"),
            count_if(_is_swing()).alias("swings"),
            _share(_is_swing(), in_zone).alias("zone_swing_rate"),
            _share(_is_swing(), ~in_zone).alias("chase_rate"),
            _share(_is_whiff(), _is_swing()).alias("whiff_rate"),
        )
    )


def contact_profiles(pitches: DataFrame) -> DataFrame:
    """Compute each batter's exit speeds, hard-hit and ground ball rates, and maximum distance."""
    in_play = isnotnull("batter_id") & (col("pitch_call") == "InPlay")
    batted_balls = pitches.filter(in_play & is_finite("exit_speed", "angle"))
    p90_speeds = order_statistics(
        batted_balls, ["batter_id"], "exit_speed", p90_exit_speed=percentile_rank(90)
    )
    batter_stats = batted_balls.groupBy("batter_id").agg(
        count("*").alias("batted_balls"),
        avg("exit_speed").alias("mean_exit_speed"),
        _share(col("exit_speed") >= _HARD_HIT_SPEED).alias("hard_hit_share"),
        _share(col("angle") < _GROUND_BALL_ANGLE).alias("ground_ball_share"),
        F.max(finite("distance")).alias("max_distance"),
    )
    return batter_stats.join(p90_speeds, "batter_id").select(
        "batter_id",
        "batted_balls",
        "mean_exit_speed",
        "p90_exit_speed",
        "hard_hit_share",
        "ground_ball_share",
        "max_distance",
    )


def situational_splits(pitches: DataFrame) -> DataFrame:
    """Build a cube of swings and whiffs by pitching team, pitch type, matchup and count.

    Rolled-up dimensions are null in subtotal rows. The input is pre-aggregated at the finest grain,
    so each pitch is aggregated once instead of sixteen times.
    """
    dimensions = [
        "pitcher_team_code",
        "auto_pitch_type",
        "matchup",
        "ball_strike_count",
    ]
    throws = col("pitcher_throws")
    bats = col("batter_side")
    return (
        pitches.filter(
            isnotnull("pitcher_team_code") & has_pitch_type() & is_live_count()
        )
        .filter(throws.isin(*SIDES) & bats.isin(*SIDES))
        .withColumn("matchup", when(throws == bats, "same").otherwise("opposite"))
        .groupBy("pitcher_team_code", "auto_pitch_type", "matchup", "balls", "strikes")
        .agg(
            count("*").alias("pitch_count"),
            count_if(_is_swing()).alias("swings"),
            count_if(_is_whiff()).alias("whiffs"),
        )
        .withColumn("ball_strike_count", concat_ws("-", "balls", "strikes"))
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in ("pitch_count", "swings", "whiffs")))
        .withColumn("whiff_rate", try_divide("whiffs", "swings"))
    )
