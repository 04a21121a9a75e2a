"""Launch and exact distinct user counts per widget over trailing timeframes.

Null ``widget_id`` values are grouped as one widget. Anonymous launches count as launches, not users.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_micros,
    when,
)

from pitchlake.functions.times import EPOCH, as_utc, to_microseconds, periods_since
from pitchlake.operators.joins import insert_if_absent, upsert
from pitchlake.operators.staging import checkpoint
from pitchlake.schemas import Schema
from pitchlake.sources.tables import Table

TRAILING_TIMEFRAMES = {
    "weekly": timedelta(days=7),
    "monthly": timedelta(days=30),
    "yearly": timedelta(days=365),
}
ALL_TIME = "all_time"

METRICS_KEY = ["widget_id", "timeframe_type", "timeframe_start"]
WIDGET_METRICS_SCHEMA: Schema = {
    "widget_id": "bigint",
    "run_at": "timestamp",
    "timeframe_type": "string",
    "timeframe_start": "timestamp",
    "total_launches": "bigint",
    "unique_launches": "bigint",
}


def timeframe_starts(as_of: datetime) -> dict[str, datetime]:
    """Return the start time of each of the four timeframes, from shortest to longest."""
    starts = {
        name: as_utc(as_of) - duration for name, duration in TRAILING_TIMEFRAMES.items()
    }
    return {**starts, ALL_TIME: EPOCH}


def shortest_timeframe_index(as_of: datetime) -> Column:
    """Return the index of the shortest timeframe containing a launch. Longer ones contain it too.

    Timeframes have no upper bound. A launch with a null timestamp only counts toward all-time.
    """
    starts = timeframe_starts(as_of)
    index_exprs = (
        when(col("launched_at") >= starts[name], index)
        for index, name in enumerate(TRAILING_TIMEFRAMES)
    )
    return coalesce(*index_exprs, lit(len(TRAILING_TIMEFRAMES)))


def in_each_timeframe(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Explode each row into one row for its ``shortest`` timeframe and one for each longer one."""
    timeframes = array(
        *(
            struct(
                lit(name).alias("timeframe_type"), lit(start).alias("timeframe_start")
            )
            for name, start in timeframe_starts(as_of).items()
        )
    )
    return rows.select(
        "*", inline(F.filter(timeframes, lambda _, i: i >= col("shortest")))
    )


def usage_metrics(launches: DataFrame, as_of: datetime) -> DataFrame:
    """Compute ``total_launches`` and ``unique_launches`` per widget and non-empty timeframe.

    The log is scanned once and pre-aggregated to one row per widget and user before the shuffle, so
    popular widgets and heavy users do not cause data skew.
    """
    starts = timeframe_starts(as_of)
    shortest_index = shortest_timeframe_index(as_of)
    user_counts = launches.groupBy("widget_id", "user_id").agg(
        *(
            count_if(shortest_index <= index).alias(name)
            for index, name in enumerate(starts)
        )
    )
    timeframes = (
        struct(
            lit(name).alias("timeframe_type"),
            lit(start).alias("timeframe_start"),
            F.sum(name).alias("total_launches"),
            count(when(col(name) > 0, col("user_id"))).alias("unique_launches"),
        )
        for name, start in starts.items()
    )
    return (
        user_counts.groupBy("widget_id")
        .agg(array(*timeframes).alias("timeframes"))
        .select("widget_id", inline("timeframes"))
        .filter(col("total_launches") > 0)
    )


def usage_history(
    launches: DataFrame, first_run: datetime, last_run: datetime, interval: timedelta
) -> DataFrame:
    """Compute point-in-time trailing metrics for runs scheduled at a fixed ``interval``.

    A launch counts toward a range of consecutive runs, and its user counts toward the part of that
    range not covered by the user's previous launch. Instead of joining launches to runs, this emits
    deltas at the start and end of each range and takes their cumulative sums.
    """
    first_run = as_utc(first_run)
    run_window = Window.partitionBy("widget_id", "timeframe_type").orderBy("run")
    running_totals = (
        _compute_run_deltas(
            launches, first_run, (as_utc(last_run) - first_run) // interval, interval
        )
        .groupBy("widget_id", "timeframe_type", "length", "run")
        .agg(F.sum("launches").alias("launches"), F.sum("users").alias("users"))
        .withColumns(
            {
                "total_launches": F.sum("launches").over(run_window),
                "unique_launches": F.sum("users").over(run_window),
                "until": lead("run").over(run_window) - 1,
            }
        )
        .filter(col("total_launches") > 0)
    )
    run_at_micros = col("run") * to_microseconds(interval) + to_microseconds(
        first_run - EPOCH
    )
    return (
        running_totals.withColumn("run", explode(sequence("run", "until")))
        .withColumn("run_at", timestamp_micros(run_at_micros))
        .withColumn("timeframe_start", timestamp_micros(run_at_micros - col("length")))
        .select(*WIDGET_METRICS_SCHEMA)
    )


def _compute_run_deltas(
    launches: DataFrame, first_run: datetime, max_run_index: int, interval: timedelta
) -> DataFrame:
    """Return the ``launches`` and ``users`` deltas at each ``run``, numbered 0 to ``max_run_index``."""
    after_first_run = first_run + timedelta(microseconds=1)
    range_start = greatest(
        periods_since("launched_at", after_first_run, interval) + 1, lit(0)
    )
    range_ends = (
        least(
            periods_since("launched_at", first_run - duration, interval),
            lit(max_run_index),
        ).alias(name)
        for name, duration in TRAILING_TIMEFRAMES.items()
    )
    # Launches with identical ranges are grouped first, so a user has at most a few rows per run.
    user_window = Window.partitionBy("widget_id", "user_id").orderBy(
        "first", *TRAILING_TIMEFRAMES
    )
    timeframes = (
        struct(
            lit(name).alias("timeframe_type"),
            lit(to_microseconds(duration)).alias("length"),
            greatest("first", lag(name).over(user_window) + 1).alias("first_new"),
            col(name).alias("last"),
        )
        for name, duration in TRAILING_TIMEFRAMES.items()
    )
    return (
        launches.filter(isnotnull("launched_at"))
        .groupBy("widget_id", "user_id", range_start.alias("first"), *range_ends)
        .count()
        .withColumn("timeframes", array(*timeframes))
        .select(
            "*", inline("timeframes"), isnotnull("user_id").cast("int").alias("known")
        )
        .filter(col("first") <= col("last"))
        .selectExpr(
            "widget_id",
            "timeframe_type",
            "length",
            """stack(3, first, count, 0, first_new, 0L, known, last + 1, -count, -known)
                AS (run, launches, users)""",
        )
    )


class MetricsTable:
    """The persisted widget metrics. Each update is a single write, so a run is stored atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = Table(spark, f"{folder}/widget_metrics", WIDGET_METRICS_SCHEMA)

    def read(self) -> DataFrame:
        """Return the trailing metrics of every run and the most recently refreshed all-time metrics."""
        return self._table.read()

    def refresh(self, launches: DataFrame, as_of: datetime) -> None:
        """Upsert the metrics for one run. Trailing rows have new start times and are inserted, while
        all-time rows, and all rows of a rerun, overwrite the existing rows.
        """
        run_metrics = usage_metrics(launches, as_of).withColumn(
            "run_at", lit(as_utc(as_of))
        )
        self._table.replace(upsert(self.read(), checkpoint(run_metrics), METRICS_KEY))

    def backfill(
        self,
        launches: DataFrame,
        first_run: datetime,
        last_run: datetime,
        interval: timedelta,
    ) -> None:
        """Insert the :func:`usage_history` rows that are not already in the table."""
        history = usage_history(launches, first_run, last_run, interval)
        self._table.replace(insert_if_absent(self.read(), history, METRICS_KEY))
