"""Usage metrics with approximate distinct user counts from mergeable HyperLogLog sketches."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from pitchlake.functions.times import month_label, utc_date
from pitchlake.schemas import Schema
from pitchlake.sources.tables import Table
from pitchlake.usage.metrics import (
    METRICS_KEY,
    in_each_timeframe,
    shortest_timeframe_index,
)

# 2**14 registers: at most about 8 KB per sketch, and a standard error of 0.8%.
_HLL_PRECISION = 14

_DAILY_SUMMARIES_SCHEMA: Schema = {
    "widget_id": "bigint",
    "launch_date": "date",
    "launches": "bigint",
    "users": "binary",
    "month": "string",
}


def _summary_aggregates() -> tuple[Column, Column]:
    return count("*").alias("launches"), hll_sketch_agg(
        "user_id", _HLL_PRECISION
    ).alias("users")


def approx_usage_metrics(launches: DataFrame, as_of: datetime) -> DataFrame:
    """Approximate :func:`~pitchlake.usage.metrics.usage_metrics` without shuffling user ids.

    Each launch is added only to the sketch for its shortest timeframe. Longer timeframes are
    computed by merging those sketches.
    """
    return (
        launches.groupBy("widget_id", shortest_timeframe_index(as_of).alias("shortest"))
        .agg(*_summary_aggregates())
        .transform(in_each_timeframe, as_of)
        .groupBy(*METRICS_KEY)
        .agg(
            F.sum("launches").alias("total_launches"),
            hll_sketch_estimate(hll_union_agg("users")).alias("unique_launches"),
        )
    )


def daily_summaries(launches: DataFrame) -> DataFrame:
    """Return the ``launches`` count and a bounded-size ``users`` sketch per widget and day."""
    return (
        launches.dropna(subset=["widget_id", "launched_at"])
        .groupBy("widget_id", utc_date("launched_at").alias("launch_date"))
        .agg(*_summary_aggregates())
    )


def rolling_users(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Return launches and estimated users over the trailing ``days`` for each daily summary."""
    trailing_window = (
        Window.partitionBy("widget_id")
        .orderBy(unix_date("launch_date"))
        .rangeBetween(1 - days, Window.currentRow)
    )
    return summaries.select(
        "widget_id",
        "launch_date",
        F.sum("launches").over(trailing_window).alias("total_launches"),
        hll_sketch_estimate(hll_union_agg("users").over(trailing_window)).alias(
            "unique_launches"
        ),
    )


class SummaryTable:
    """Persisted :func:`daily_summaries` that can be rolled up over any date range."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(
            spark, f"{folder}/daily_summaries", _DAILY_SUMMARIES_SCHEMA, ["month"]
        )

    def read(self) -> DataFrame:
        """Return one summary per widget and day."""
        return self._table.read().drop("month")

    def update(self, launches: DataFrame) -> None:
        """Upsert summaries by widget and day. ``launches`` must cover complete days."""
        summaries = daily_summaries(launches).withColumn(
            "month", month_label("launch_date")
        )
        self._table.upsert(summaries, ["widget_id", "launch_date"])
