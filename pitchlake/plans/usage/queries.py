"""Queries on widget usage."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchlake.functions.times import as_utc
from pitchlake.plans.defaults import AS_OF, FIRST_METRICS_RUN
from pitchlake.session import new_scratch_path
from pitchlake.sources.tables import load_table
from pitchlake.streaming.usage import DailyUsageStream, VisitStream
from pitchlake.usage import activity, metrics, sketches

_WEEK = timedelta(weeks=1)


def widget_usage_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count launches and distinct users per widget over 7, 30 and 365 days and all time."""
    return metrics.usage_metrics(_load_launches(spark, data_dir), as_of)


def refresh_widget_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None, as_of: datetime = AS_OF
) -> DataFrame:
    """Refresh last week's metrics from launches before that run, then this week's from all data."""
    launches = _load_launches(spark, data_dir)
    table = metrics.MetricsTable(spark, out or new_scratch_path(spark, "metrics"))
    last_week = as_utc(as_of) - _WEEK
    table.refresh(launches.filter(col("launched_at") < last_week), last_week)
    table.refresh(launches, as_of)
    return table.read().drop("run_at")


def backfill_widget_metrics(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    first_run: datetime = FIRST_METRICS_RUN,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Backfill trailing metrics for every weekly run up to ``as_of``, and return the table."""
    table = metrics.MetricsTable(spark, out or new_scratch_path(spark, "metrics"))
    table.backfill(_load_launches(spark, data_dir), first_run, as_of, _WEEK)
    return table.read()


def approx_widget_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute usage metrics for the four timeframes with approximate distinct user counts."""
    return sketches.approx_usage_metrics(_load_launches(spark, data_dir), as_of)


def approx_rolling_widget_users(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write daily summaries and use them to estimate rolling 30-day distinct users per widget."""
    table = sketches.SummaryTable(spark, out or new_scratch_path(spark, "summaries"))
    table.update(_load_launches(spark, data_dir))
    return sketches.rolling_users(table.read())


def widget_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each widget's monthly cohorts of new users."""
    return activity.retention(_load_launches(spark, data_dir))


def daily_widget_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches and distinct users per widget and day, in one pass over the log."""
    return activity.daily_usage(activity.user_days(_load_launches(spark, data_dir)))


def widget_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize launches into per-user visits in one pass, with a 30-minute inactivity gap."""
    return activity.visits(activity.user_slots(_load_launches(spark, data_dir)))


def stream_widget_usage(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the launches as a stream, with restarts, and return the daily usage table."""
    output_dir = out or new_scratch_path(spark, "usage")
    job = DailyUsageStream(spark, f"{output_dir}/inbox", output_dir)
    job.replay(_load_launches(spark, data_dir), "launched_at")
    return job.read()


def stream_widget_visits(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the launches as a stream, with restarts, and return the visits table."""
    output_dir = out or new_scratch_path(spark, "visits")
    job = VisitStream(spark, f"{output_dir}/inbox", output_dir)
    job.replay(_load_launches(spark, data_dir), "launched_at")
    return job.read()


def _load_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "widget_launches")
