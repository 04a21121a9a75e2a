"""Streaming jobs that incrementally update daily widget usage and visits from launch events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from pitchlake.functions.times import month_label, utc_date
from pitchlake.operators.joins import join_summary, upsert
from pitchlake.operators.staging import checkpoint
from pitchlake.schemas import WIDGET_LAUNCHES
from pitchlake.sources.layers import LayeredTable, MonthBounds, max_per_key
from pitchlake.streaming.job import StreamJob
from pitchlake.streaming.journal import Journal
from pitchlake.usage import activity

_USER_DAYS_SCHEMA = {"widget_id": "bigint", "user_id": "bigint", "launches": "bigint"}
_USER_SLOTS_SCHEMA = {
    **_USER_DAYS_SCHEMA,
    "slot": "bigint",
    "first_at": "timestamp",
    "last_at": "timestamp",
}

_DAILY_USAGE_SCHEMA = {
    "widget_id": "bigint",
    "launch_date": "date",
    "total_launches": "bigint",
    "unique_launches": "bigint",
    "month": "string",
}

_VISIT_KEY = ["user_id", "started_at"]
_VISITS_SCHEMA = {
    "user_id": "bigint",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "launches": "bigint",
    "widget_count": "bigint",
    "absorbed": "boolean",
    "last_day": "date",
    "month": "string",
}


class DailyUsageStream(StreamJob):
    """Maintains launch and exact distinct user counts per widget and day, recomputing affected days."""

    schema = WIDGET_LAUNCHES

    def __init__(self, spark: SparkSession, input_dir: str, folder: str):
        super().__init__(spark, input_dir, f"{folder}/daily_usage_progress")
        self._journal = Journal(spark, f"{folder}/user_days", _USER_DAYS_SCHEMA)
        deduplicate = max_per_key("widget_id", "launch_date")
        self._daily = LayeredTable(
            spark, f"{folder}/daily_usage", _DAILY_USAGE_SCHEMA, deduplicate, ["month"]
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        facts = self._journal.record(activity.user_days(batch_df), batch_id)
        recomputed_usage = activity.daily_usage(self._journal.read_days_of(facts))
        affected_keys = facts.selectExpr("widget_id AS widget", "day").distinct()
        updates = recomputed_usage.join(
            affected_keys,
            expr("widget_id <=> widget AND launch_date = day"),
            "left_semi",
        )
        self._daily.add(
            checkpoint(updates.withColumn("month", month_label("launch_date")))
        )

    def read(self) -> DataFrame:
        """Return the daily usage table."""
        return self._daily.read().drop("month")


class VisitStream(StreamJob):
    """Sessionizes launches into per-user visits, recomputing the visits near each batch's launches.

    A late-arriving launch can merge a visit into an earlier one. The later visit is then
    soft-deleted with the ``absorbed`` flag, so a batch replayed after a partial write can still find
    its time range. Visits only grow or get merged, so each batch just appends new row versions.
    """

    schema = WIDGET_LAUNCHES

    def __init__(self, spark: SparkSession, input_dir: str, folder: str):
        super().__init__(spark, input_dir, f"{folder}/visits_progress")
        self._journal = Journal(spark, f"{folder}/user_slots", _USER_SLOTS_SCHEMA)
        deduplicate = max_per_key(*_VISIT_KEY)
        self._visits = LayeredTable(
            spark,
            f"{folder}/visits",
            _VISITS_SCHEMA,
            deduplicate,
            ["month"],
            sort_by=["last_day"],
        )
        self._bounds = MonthBounds(spark, f"{folder}/visit_times", "timestamp")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        slots = activity.user_slots(batch_df).withColumn("day", utc_date("first_at"))
        facts = self._journal.record(slots, batch_id)
        intervals = facts.select("user_id", "first_at", "last_at")
        stale_visits = checkpoint(self._visits_near(intervals))
        all_intervals = intervals.union(
            stale_visits.select("user_id", "started_at", "ended_at")
        )
        # This batch's facts all fall within its intervals, so only look up those of other batches.
        other_facts = (
            self._facts_within(all_intervals)
            .filter(col("batch") != batch_id)
            .select(facts.columns)
        )
        recomputed_visits = checkpoint(
            activity.visits(facts.union(other_facts))
        ).withColumns(
            {
                "absorbed": lit(False),
                "last_day": utc_date("ended_at"),
                "month": month_label(utc_date("started_at")),
            }
        )
        tombstones = stale_visits.withColumn("absorbed", lit(True))
        self._bounds.widen(recomputed_visits.select("month", "started_at", "ended_at"))
        self._visits.add(checkpoint(upsert(tombstones, recomputed_visits, _VISIT_KEY)))

    def read(self) -> DataFrame:
        """Return the current visits, including those still open."""
        return (
            self._visits.read()
            .filter(~col("absorbed"))
            .drop("absorbed", "last_day", "month")
        )

    def _visits_near(self, intervals: DataFrame) -> DataFrame:
        """Return stored visits overlapping their user's overall time range, padded by the visit gap."""
        gap = lit(activity.VISIT_GAP)
        time_bounds = intervals.agg(
            unix_micros(F.min("first_at")), unix_micros(F.max("last_at"))
        ).first()
        earliest, latest = (timestamp_micros(lit(micros)) for micros in time_bounds)
        pruned_months = self._bounds.months_outside(earliest - gap, latest + gap)
        months = set(self._visits.partitions()) - set(pruned_months)
        return (
            self._visits.read_partitions(
                months, col("last_day") >= utc_date(earliest - gap)
            )
            .transform(join_summary, _get_user_time_bounds(intervals), ["user_id"])
            .filter(col("ended_at") >= col("since") - gap)
            .filter(col("started_at") <= col("until") + gap)
            .select(*_VISITS_SCHEMA)
        )

    def _facts_within(self, intervals: DataFrame) -> DataFrame:
        """Return each user's facts from the start of their first interval to the end of their last."""
        return (
            self._journal.read_days_of(_days(intervals))
            .transform(join_summary, _get_user_time_bounds(intervals), ["user_id"])
            .filter(col("first_at").between(col("since"), col("until")))
        )


def _days(intervals: DataFrame) -> DataFrame:
    """Explode each interval into one row per UTC ``day`` that it overlaps."""
    epoch_days = sequence(
        *(unix_date(utc_date(column)) for column in ("first_at", "last_at"))
    )
    days = intervals.select(explode(epoch_days).alias("number"))
    return days.select(date_from_unix_date("number").alias("day"))


def _get_user_time_bounds(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("user_id").agg(
        F.min("first_at").alias("since"), F.max("last_at").alias("until")
    )
