"""Called strike zone, catcher framing and throwing metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
)

from pitchlake.domains import SIDES, TAKEN_CALLS
from pitchlake.functions.numbers import finite, is_finite
from pitchlake.operators.quantiles import (
    order_statistics,
    percentile_rank,
    upper_median_rank,
)

_CELL_KEY = ["batter_side", "side_cell", "height_cell"]
_CELLS_PER_FOOT = 4


def strike_zone_grid(pitches: DataFrame) -> DataFrame:
    """Compute the ``strike_rate`` of taken pitches per batter side and three-inch grid cell.

    The grid is 16 cells wide and 20 high. Locations outside it are clamped to the edge cells.
    """
    return _count_calls_per_cell(pitches).withColumn(
        "strike_rate", col("called_strikes") / col("taken")
    )


def framing_metrics(pitches: DataFrame, players: DataFrame) -> DataFrame:
    """Compare each catcher's called strikes with the number expected at per-cell league rates."""
    call_counts = _count_calls_per_cell(pitches, "catcher_id")
    league_rates = call_counts.groupBy(*_CELL_KEY).agg(
        (F.sum("called_strikes") / F.sum("taken")).alias("rate")
    )
    return (
        # Small enough to broadcast: the grid has at most 640 cells.
        call_counts.join(broadcast(league_rates), _CELL_KEY)
        .filter(isnotnull("catcher_id"))
        .groupBy("catcher_id")
        .agg(
            F.sum("taken").alias("taken"),
            F.sum("called_strikes").alias("called_strikes"),
            F.sum(col("taken") * col("rate")).alias("expected_strikes"),
        )
        .join(players, col("catcher_id") == col("player_id"), "left")
        .select(
            "catcher_id", "player_name", "taken", "called_strikes", "expected_strikes"
        )
        .withColumn("strike_ratio", try_divide("called_strikes", "expected_strikes"))
    )


def throwing_metrics(pitches: DataFrame) -> DataFrame:
    """Compute catcher pop times, exchange time and throw speed, excluding low-confidence throws."""
    is_low_confidence = col("catcher_throw_release_confidence").eqNullSafe("Low")
    throws = pitches.filter(
        isnotnull("catcher_id") & is_finite("pop_time") & ~is_low_confidence
    )
    median_bounds = order_statistics(
        throws,
        ["catcher_id"],
        "pop_time",
        lower=percentile_rank(50),
        upper=upper_median_rank,
    )
    catcher_stats = throws.groupBy("catcher_id").agg(
        count("*").alias("throws"),
        F.min("pop_time").alias("best_pop_time"),
        avg(finite("exchange_time")).alias("mean_exchange_time"),
        avg(finite("throw_speed")).alias("mean_throw_speed"),
    )
    return catcher_stats.join(median_bounds, "catcher_id").select(
        "catcher_id",
        "throws",
        "best_pop_time",
        (col("lower") / 2 + col("upper") / 2).alias("median_pop_time"),
        "mean_exchange_time",
        "mean_throw_speed",
    )


def _count_calls_per_cell(pitches: DataFrame, *extra_keys: str) -> DataFrame:
    """Count ``taken`` pitches and ``called_strikes``, grouped by grid cell and ``extra_keys``."""

    def to_cell_index(column: str, min_index: int, max_index: int) -> Column:
        index = floor(col(column) * _CELLS_PER_FOOT)
        return least(greatest(index, lit(min_index)), lit(max_index)).cast("int")

    return (
        pitches.filter(
            col("pitch_call").isin(*TAKEN_CALLS) & col("batter_side").isin(*SIDES)
        )
        .filter(is_finite("plate_loc_side", "plate_loc_height"))
        .withColumn("side_cell", to_cell_index("plate_loc_side", -8, 7))
        .withColumn("height_cell", to_cell_index("plate_loc_height", 0, 19))
        .groupBy(*extra_keys, *_CELL_KEY)
        .agg(
            count("*").alias("taken"),
            count_if(col("pitch_call") == "StrikeCalled").alias("called_strikes"),
        )
    )
