"""Fielder positioning and defensive shift outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
    var_pop,
)

from pitchlake.domains import HITS, SIDES
from pitchlake.functions.numbers import is_finite
from pitchlake.schemas import FIELDERS, ROLE_COLUMNS


def fielder_positions(pitches: DataFrame) -> DataFrame:
    """Compute each player's mean location per fielding position and batter side, with the root mean
    square distance from that location as ``spread``.
    """
    location_structs = (
        struct(
            col(ROLE_COLUMNS[fielder]).alias("player_id"),
            lit(fielder).alias("fielder"),
            *(
                col(f"{fielder}_position_at_release_{axis}").alias(axis)
                for axis in "xz"
            ),
        )
        for fielder in FIELDERS
    )
    return (
        pitches.filter(col("batter_side").isin(*SIDES))
        .select("batter_side", inline(array(*location_structs)))
        .filter(isnotnull("player_id") & is_finite("x", "z"))
        .groupBy("player_id", "fielder", "batter_side")
        .agg(
            count("*").alias("observations"),
            avg("x").alias("mean_x"),
            avg("z").alias("mean_z"),
            sqrt(var_pop("x") + var_pop("z")).alias("spread"),
        )
    )


def shift_outcomes(pitches: DataFrame) -> DataFrame:
    """Compute usage share and hit rate on balls in play per team, batter side and shift.

    Home runs are excluded from the hit rate because they cannot be fielded.
    """
    group_keys = ["pitcher_team_code", "batter_side"]
    is_fieldable = (col("pitch_call") == "InPlay") & ~col("play_result").eqNullSafe(
        "HomeRun"
    )
    total_pitches = F.sum(count("*")).over(Window.partitionBy(*group_keys))
    return (
        pitches.dropna(subset=["pitcher_team_code", "detected_shift"])
        .filter(col("batter_side").isin(*SIDES))
        .groupBy(*group_keys, "detected_shift")
        .agg(
            count("*").alias("pitch_count"),
            (count("*") / total_pitches).alias("usage_share"),
            count_if(is_fieldable).alias("balls_in_play"),
            count_if(is_fieldable & col("play_result").isin(*HITS)).alias("hits"),
        )
        .withColumn("hit_rate", try_divide("hits", "balls_in_play"))
    )
