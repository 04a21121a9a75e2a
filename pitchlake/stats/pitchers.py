"""Pitcher arsenals, workload and pitch sequencing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    isnotnull,
    lag,
    percentile_approx,
    unix_date,
    year,
)

from pitchlake.domains import PITCH_TYPES
from pitchlake.functions.numbers import finite, is_finite
from pitchlake.operators.neighbours import nearest_neighbours
from pitchlake.schemas import PITCH_KEY
from pitchlake.stats.appearances import consecutive_pitches

# Feature scales: the difference in each arsenal metric that equals one unit of distance.
_PROFILE_SCALES = {
    "mean_speed": 2,
    "mean_spin": 150,
    "mean_vert_break": 3,
    "mean_horz_break": 3,
}

_PERCENTILE_COLUMNS = ["rel_speed", "spin_rate", "exit_speed"]
_PERCENTILES = (10, 50, 90, 99)

# The percentile sketch's rank error is at most the number of values divided by this accuracy.
_PERCENTILE_ACCURACY = 2000


def has_pitch_type() -> Column:
    """Check whether the tracking device classified the pitch as a known type."""
    return col("auto_pitch_type").isin(*PITCH_TYPES)


def arsenals(pitches: DataFrame) -> DataFrame:
    """Compute usage, speed, spin and movement per pitcher and pitch type from finite readings."""
    total_pitches = F.sum(count("*")).over(Window.partitionBy("pitcher_id"))
    return (
        pitches.filter(isnotnull("pitcher_id") & has_pitch_type())
        .groupBy("pitcher_id", "auto_pitch_type")
        .agg(
            count("*").alias("pitch_count"),
            (count("*") / total_pitches).alias("usage_share"),
            avg(finite("rel_speed")).alias("mean_speed"),
            F.max(finite("rel_speed")).alias("max_speed"),
            avg(finite("spin_rate")).alias("mean_spin"),
            avg(finite("induced_vert_break")).alias("mean_vert_break"),
            avg(finite("horz_break")).alias("mean_horz_break"),
        )
    )


def similar_pitchers(profiles: DataFrame, k: int = 5) -> DataFrame:
    """Find the ``k`` nearest pitchers with the same pitch type for each row of :func:`arsenals`."""
    scaled_features = {
        name: col(name) / scale for name, scale in _PROFILE_SCALES.items()
    }
    points = profiles.filter(is_finite(*scaled_features)).withColumns(scaled_features)
    neighbours = nearest_neighbours(
        points, "auto_pitch_type", "pitcher_id", list(scaled_features), k
    )
    return neighbours.selectExpr(
        "pitcher_id",
        "auto_pitch_type",
        "place",
        "neighbour AS similar_pitcher_id",
        "distance",
    )


def workload(pitches: DataFrame) -> DataFrame:
    """Compute pitches, games, rest days and rolling 7- and 30-day totals per pitcher and day."""
    date_window = Window.partitionBy("pitcher_id").orderBy(unix_date("pitch_date"))
    rolling_totals = {
        f"last_{days}_days": F.sum("pitch_count").over(
            date_window.rangeBetween(1 - days, 0)
        )
        for days in (7, 30)
    }
    rest_days = datediff("pitch_date", lag("pitch_date").over(date_window)) - 1
    return (
        pitches.dropna(subset=["pitcher_id", "pitch_date", *PITCH_KEY])
        .groupBy("pitcher_id", "pitch_date", "game_id")
        .agg(count_distinct("pitch_number").alias("pitch_count"))
        .groupBy("pitcher_id", "pitch_date")
        .agg(F.sum("pitch_count").alias("pitch_count"), count("*").alias("game_count"))
        .withColumns({"rest_days": rest_days, **rolling_totals})
    )


def sequences(pitches: DataFrame) -> DataFrame:
    """Compute each pitcher's pitch type transition frequencies within plate appearances."""
    type_columns = {
        "previous_type": "previous.auto_pitch_type",
        "next_type": "auto_pitch_type",
    }
    total_pairs = F.sum("pairs").over(Window.partitionBy("pitcher_id", "previous_type"))
    return (
        consecutive_pitches(pitches, ["auto_pitch_type"], same=["pitcher_id"])
        .withColumns({name: col(source) for name, source in type_columns.items()})
        .filter(
            col("previous_type").isin(*PITCH_TYPES)
            & col("next_type").isin(*PITCH_TYPES)
        )
        .groupBy("pitcher_id", "previous_type", "next_type")
        .agg(count("*").alias("pairs"))
        .withColumn("share", col("pairs") / total_pairs)
    )


def league_percentiles(pitches: DataFrame) -> DataFrame:
    """Compute approximate percentiles of speed, spin and exit speed per season and pitch type."""
    quantiles = [percent / 100 for percent in _PERCENTILES]
    return (
        pitches.filter(isnotnull("pitch_date") & has_pitch_type())
        .withColumn("season", year("pitch_date"))
        .unpivot(["season", "auto_pitch_type"], _PERCENTILE_COLUMNS, "measure", "value")
        .filter(is_finite("value"))
        .groupBy("season", "auto_pitch_type", "measure")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", quantiles, _PERCENTILE_ACCURACY).alias("scale"),
        )
        .withColumns(
            {f"p{p}": col("scale")[index] for index, p in enumerate(_PERCENTILES)}
        )
        .drop("scale")
    )
