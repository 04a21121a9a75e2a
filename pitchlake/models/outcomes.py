"""Pitch outcome models: called strikes, swinging strikes, hits and batted-ball distance.

Each function trains on the pitches before ``test_from``, saves its model and report in
``folder``, and returns every eligible pitch scored by the saved model. Predictions are null if
there are no training rows.
"""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from pitchlake.domains import HITS, PLAY_RESULTS, SWING_CALLS, TAKEN_CALLS
from pitchlake.functions.numbers import finite, is_finite
from pitchlake.models import training
from pitchlake.models.training import pieces
from pitchlake.schemas import PITCH_KEY
from pitchlake.stats.batters import ZONE_BOTTOM, ZONE_HALF_WIDTH, ZONE_TOP

_LOCATION_FEATURES = ["plate_loc_side", "plate_loc_height"]
_STUFF_FEATURES = ["rel_speed", "spin_rate", "induced_vert_break", "horz_break"]
_LAUNCH_FEATURES = ["exit_speed", "angle"]

# Feet beyond the nearest edge of the strike zone; negative inside it.
_ZONE_DISTANCE_EXPR = (
    f"greatest(abs(plate_loc_side) - {ZONE_HALF_WIDTH},"
    f" {ZONE_BOTTOM} - plate_loc_height, plate_loc_height - {ZONE_TOP})"
)


def predict_called_strikes(
    pitches: DataFrame, test_from: date, folder: str
) -> DataFrame:
    """Predict ``strike_chance`` for each taken pitch from its plate location."""
    call = col("pitch_call")
    taken_pitches = _build_examples(
        pitches.filter(call.isin(*TAKEN_CALLS)),
        _LOCATION_FEATURES,
        call == "StrikeCalled",
    )
    features = [
        *pieces(_ZONE_DISTANCE_EXPR, -0.8, -0.4, -0.2, 0, 0.2, 0.4, 1),
        *pieces("plate_loc_side", -1.5, 0, 1.5),
        *pieces("plate_loc_height", 0.5, 2.5, 4.5),
    ]
    return training.fit_predict_probability(
        training.with_split(taken_pitches, test_from), features, "strike_chance", folder
    ).select(*PITCH_KEY, "split", "label", "strike_chance")


def miss_chances(pitches: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Predict ``miss_chance`` for each swing from pitch speed, spin, movement and location."""
    call = col("pitch_call")
    swings = _build_examples(
        pitches.filter(call.isin(*SWING_CALLS)),
        _STUFF_FEATURES + _LOCATION_FEATURES,
        call == "StrikeSwinging",
    )
    features = [
        *pieces(_ZONE_DISTANCE_EXPR, -0.8, -0.2, 0, 0.2, 1),
        *pieces("plate_loc_height", 0.5, 2.5, 4.5),
        *pieces("rel_speed", 65, 80, 85, 90, 105),
        *pieces("spin_rate", 1000, 2200, 3400),
        *pieces("induced_vert_break", -20, 0, 10, 25),
        *pieces("abs(horz_break)", 0, 10, 25),
    ]
    return training.fit_predict_probability(
        training.with_split(swings, test_from), features, "miss_chance", folder
    ).select(*PITCH_KEY, "split", "label", "miss_chance")


def hit_chances(pitches: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Predict ``hit_chance`` for each batted ball from its exit speed and launch angle."""
    result = col("play_result")
    batted_balls = _build_examples(
        pitches.filter(result.isin(*PLAY_RESULTS)), _LAUNCH_FEATURES, result.isin(*HITS)
    )
    angle_terms = pieces("angle", -30, 0, 8, 14, 20, 28, 36, 50)
    # Add interaction terms because exit speed matters much more for fly balls than for line drives.
    centred_speed = "least(greatest(exit_speed, 40), 120) - 90"
    features = [
        *angle_terms,
        *pieces("exit_speed", 50, 80, 90, 100, 115),
        *(f"({term}) * ({centred_speed})" for term in angle_terms),
    ]
    return training.fit_predict_probability(
        training.with_split(batted_balls, test_from), features, "hit_chance", folder
    ).select(*PITCH_KEY, "batter_id", "split", "label", "hit_chance")


def hit_distances(pitches: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Predict ``estimated_distance`` for each batted ball, even if it has no tracked distance."""
    batted_balls = pitches.filter(is_finite(*_LAUNCH_FEATURES)).select(
        *PITCH_KEY, "pitch_date", *_LAUNCH_FEATURES, finite("distance").alias("label")
    )
    batted_balls = training.with_split(batted_balls, test_from)
    # Projectile range is roughly the squared speed times a function of the launch angle.
    (speed,) = pieces("exit_speed / 100", 0, 1.25)
    angle_terms = pieces("angle", -60, -10, 0, 5, 10, 20, 30, 40, 50, 60, 90)
    features = [
        speed,
        *angle_terms,
        *(f"({term}) * pow({speed}, 2)" for term in ("1", *angle_terms)),
    ]
    regression = LinearRegression(regParam=training.REGULARIZATION, solver="normal")

    if model := training.fit_and_save_model(
        batted_balls, features, [regression], folder
    ):
        scored = model.transform(batted_balls)
        estimate = greatest("prediction", lit(0.0))
    else:
        scored = batted_balls
        estimate = lit(None).cast("double")
    scored = scored.withColumn("estimated_distance", estimate)
    training.report_squared_error(scored, "estimated_distance", folder)
    return scored.selectExpr(
        *PITCH_KEY, "split", "label AS distance", "estimated_distance"
    )


def _build_examples(
    pitches: DataFrame, feature_columns: list[str], is_positive: Column
) -> DataFrame:
    return pitches.filter(is_finite(*feature_columns)).select(
        *PITCH_KEY,
        "batter_id",
        "pitch_date",
        *feature_columns,
        is_positive.cast("int").alias("label"),
    )
