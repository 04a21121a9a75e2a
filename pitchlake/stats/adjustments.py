"""Statistics adjusted for opponent quality and ballpark radar bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from pitchlake.functions.numbers import is_finite
from pitchlake.operators.effects import Factor, fit_effects
from pitchlake.operators.staging import materialize
from pitchlake.stats.appearances import UNFINISHED, count_outcomes
from pitchlake.stats.pitchers import has_pitch_type
from pitchlake.stats.seasons import ON_BASE


def opponent_adjusted_rates(
    appearances: DataFrame, iterations: int = 10, prior_weight: int = 20
) -> DataFrame:
    """Compute raw and opponent-adjusted on-base rates for each batter and pitcher.

    The adjusted rate is shrunk towards the league rate by ``prior_weight`` pseudo-observations.
    """
    matchups = materialize(
        appearances.dropna(subset=["batter_id", "pitcher_id"])
        .filter(col("outcome") != UNFINISHED)
        .groupBy("batter_id", "pitcher_id")
        .agg(count("*").alias("observations"), count_outcomes(*ON_BASE).alias("total"))
    )
    league_rate = matchups.agg(F.sum("total") / F.sum("observations")).first()[0] or 0.0
    batter_effects, pitcher_effects = fit_effects(
        matchups,
        Factor(("batter_id",), prior_weight),
        Factor(("pitcher_id",), prior_weight),
        iterations,
        league_rate,
    )

    def select_rates(role: str, effects: DataFrame) -> DataFrame:
        return effects.select(
            lit(role).alias("player_role"),
            col(f"{role}_id").alias("player_id"),
            col("observations").alias("appearances"),
            col("mean").alias("raw_rate"),
            (col("effect") + league_rate).alias("adjusted_rate"),
        )

    return select_rates("batter", batter_effects).union(
        select_rates("pitcher", pitcher_effects)
    )


def ballpark_speed_bias(
    pitches: DataFrame, games: DataFrame, iterations: int = 10, prior_weight: int = 20
) -> DataFrame:
    """Compute each ballpark's mean pitch speed, both raw and corrected for radar bias.

    The bias is the ballpark effect after controlling for each pitcher's speed per pitch type.
    """
    pitch_factor = Factor(("pitcher_id", "auto_pitch_type"))
    speed_totals = materialize(
        pitches.filter(
            isnotnull("pitcher_id") & has_pitch_type() & is_finite("rel_speed")
        )
        .groupBy("game_id", *pitch_factor.keys)
        .agg(count("*").alias("observations"), F.sum("rel_speed").alias("total"))
        .join(games.select("game_id", "ballpark_id"), "game_id")
        .groupBy("ballpark_id", *pitch_factor.keys)
        .agg(F.sum("observations").alias("observations"), F.sum("total").alias("total"))
    )
    _, ballpark_effects = fit_effects(
        speed_totals, pitch_factor, Factor(("ballpark_id",), prior_weight), iterations
    )
    return ballpark_effects.select(
        "ballpark_id",
        col("observations").alias("pitch_count"),
        col("mean").alias("mean_speed"),
        (col("mean") - col("effect")).alias("corrected_speed"),
    )
