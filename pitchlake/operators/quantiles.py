"""Exact medians and percentiles for groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, floor, log1p, signum, when

from pitchlake.functions.numbers import ceil_div
from pitchlake.operators.joins import join_summary

# Maps a group's size to a 1-based position among its values in ascending order.
Rank = Callable[[Column], Column]

# Log-scale bins per factor of e, giving a relative bin width of about 0.02% in any unit.
_BIN_RESOLUTION = 4096


def percentile_rank(percent: int) -> Rank:
    """Return the rank function for a nearest-rank percentile. 50 selects the lower median."""
    return lambda size: ceil_div(size * percent, 100)


def upper_median_rank(size: Column) -> Column:
    """Return the rank of the median, using the upper middle value when ``size`` is even."""
    return ceil_div(size + 1, 2)


def order_statistics(
    rows: DataFrame, keys: Sequence[str], value_col: str, **ranks: Rank
) -> DataFrame:
    """Return one row per key, with a column for the value at each requested rank.

    Values must be finite. Spark's built-in exact percentile collects a group's values in one task.
    This instead finds each rank's bin with a histogram and sorts only that bin's distinct values.
    """
    bin_index = signum(value_col) * floor(log1p(F.abs(value_col)) * _BIN_RESOLUTION)
    value_counts = (
        rows.groupBy(*keys, value_col).count().withColumn("_bin", bin_index.cast("int"))
    )

    group_window = Window.partitionBy(*keys)
    bin_offset = F.sum("count").over(group_window.orderBy("_bin")) - col("count")
    size = F.sum("count").over(group_window)
    target_bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "_ranks", array(*(rank_fn(size) - bin_offset for rank_fn in ranks.values()))
        )
        .filter(exists("_ranks", lambda rank: rank.between(1, col("count"))))
        .drop("count")
    )

    def value_at(rank: Column) -> Column:
        last_rank = col("_through")
        return F.max(
            when(rank.between(last_rank - col("count") + 1, last_rank), col(value_col))
        )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys, "_bin").orderBy(value_col)
    )
    return (
        join_summary(value_counts, target_bins, [*keys, "_bin"])
        .withColumn("_through", cumulative_count)
        .groupBy(*keys)
        .agg(
            *(
                value_at(col("_ranks")[index]).alias(name)
                for index, name in enumerate(ranks)
            )
        )
    )
