"""Daily usage, visits (user sessions) and cohort retention.

Daily usage and visits each take two steps: pre-aggregate launches into facts, then roll them up.
Facts from separate parts of the log can be rolled up together, which the streaming jobs rely on.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnotnull,
    lag,
    lit,
    months_between,
    pmod,
    size,
    trunc,
    when,
)

from pitchlake.functions.times import EPOCH, periods_since, utc_date
from pitchlake.operators.staging import checkpoint

# Inactivity timeout: a longer gap between two launches ends a visit.
VISIT_GAP = timedelta(minutes=30)

_SLOTS_PER_DAY = timedelta(days=1) // VISIT_GAP


def user_days(launches: DataFrame) -> DataFrame:
    """Count ``launches`` per widget, ``day`` and user."""
    return (
        launches.filter(isnotnull("launched_at"))
        .groupBy("widget_id", utc_date("launched_at").alias("day"), "user_id")
        .agg(count("*").alias("launches"))
    )


def daily_usage(facts: DataFrame) -> DataFrame:
    """Roll up :func:`user_days` into launch and exact distinct user counts per widget and day."""
    return facts.groupBy("widget_id", col("day").alias("launch_date")).agg(
        F.sum("launches").alias("total_launches"),
        count_distinct("user_id").alias("unique_launches"),
    )


def user_slots(launches: DataFrame) -> DataFrame:
    """Compute ``launches``, ``first_at`` and ``last_at`` per user, widget and time ``slot``.

    A slot is a time bucket of length ``VISIT_GAP``, so a user's launches in it belong to one visit.
    """
    slot = periods_since("launched_at", EPOCH, VISIT_GAP)
    return (
        launches.dropna(subset=["user_id", "launched_at"])
        .groupBy("user_id", slot.alias("slot"), "widget_id")
        .agg(
            F.min("launched_at").alias("first_at"),
            F.max("launched_at").alias("last_at"),
            count("*").alias("launches"),
        )
    )


def visits(facts: DataFrame) -> DataFrame:
    """Sessionize :func:`user_slots` into per-user visits with ``launches`` and ``widget_count``.

    The facts are shuffled once, by user and day. Only visits near midnight are shuffled again.
    """
    intraday_visits = checkpoint(_sessionize_within_days(facts))
    complete_visits = intraday_visits.filter(~col("near_midnight")).selectExpr(
        "user_id",
        "first_at AS started_at",
        "last_at AS ended_at",
        "launches",
        "widget_count",
    )
    return complete_visits.unionByName(
        _sessionize_across_days(intraday_visits.filter("near_midnight"))
    )


def _sessionize_within_days(facts: DataFrame) -> DataFrame:
    """Sessionize each day independently, labeling each visit with its starting ``slot``.

    A visit that includes a day's first or last slot is flagged ``near_midnight`` and may be part of
    a longer one. It keeps one row per widget so that widgets can be deduplicated across days.
    """
    slot = col("slot")
    day_start = col("day_start")
    user_day_window = Window.partitionBy("user_id", "day_start").orderBy("first_at")
    preceding_window = user_day_window.rowsBetween(Window.unboundedPreceding, -1)
    full_day_window = user_day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_same_visit = col("first_at") <= F.max("last_at").over(preceding_window) + lit(
        VISIT_GAP
    )
    first_slot = F.max("opening").over(user_day_window)
    is_last_visit = first_slot == F.max("opening").over(full_day_window)
    is_last_slot_active = (
        F.max(slot).over(full_day_window) == day_start + _SLOTS_PER_DAY - 1
    )
    near_midnight = (first_slot == day_start) | (is_last_visit & is_last_slot_active)
    widget_group_key = when(col("near_midnight"), col("widget_id")).alias("widget_id")
    return (
        facts.withColumn("day_start", slot - pmod(slot, lit(_SLOTS_PER_DAY)))
        .withColumn("opening", when(is_same_visit, None).otherwise(slot))
        .withColumns({"slot": first_slot, "near_midnight": near_midnight})
        .groupBy("user_id", "day_start", "slot", "near_midnight", widget_group_key)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("launches").alias("launches"),
            # Unlike count_distinct, this avoids building hash tables over all of a task's rows.
            size(collect_set("widget_id")).cast("bigint").alias("widget_count"),
        )
        .drop("day_start")
    )


def _sessionize_across_days(partial_visits: DataFrame) -> DataFrame:
    """Merge visits that span midnight.

    The window has one row per slot, at most two per user and day, even for an always-on kiosk.
    """
    user_window = Window.partitionBy("user_id").orderBy("slot")
    is_same_visit = col("first_at") <= lag("last_at").over(user_window) + lit(VISIT_GAP)
    continuation_slots = (
        partial_visits.groupBy("user_id", "slot")
        .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
        .withColumn("opening", when(is_same_visit, None).otherwise(col("slot")))
        .select(
            "user_id", "slot", F.max("opening").over(user_window).alias("first_slot")
        )
        .filter(col("first_slot") < col("slot"))
    )
    return (
        partial_visits.join(continuation_slots, ["user_id", "slot"], "left")
        .groupBy("user_id", coalesce("first_slot", "slot").alias("visit"))
        .agg(
            F.min("first_at").alias("started_at"),
            F.max("last_at").alias("ended_at"),
            F.sum("launches").alias("launches"),
            count_distinct("widget_id").alias("widget_count"),
        )
        .drop("visit")
    )


def retention(launches: DataFrame) -> DataFrame:
    """Compute monthly retention for the users who first launched a widget in ``cohort_month``.
    Both windows operate on one row per month, never one per launch or user.
    """
    user_window = Window.partitionBy("widget_id", "user_id")
    cohort_window = Window.partitionBy("widget_id", "cohort_month")
    months_later = months_between("month", "cohort_month").cast("int")
    return (
        launches.dropna()
        .select(
            "widget_id",
            "user_id",
            trunc(utc_date("launched_at"), "month").alias("month"),
        )
        .distinct()
        .withColumn("cohort_month", F.min("month").over(user_window))
        .groupBy("widget_id", "cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("active_users"))
        # Every user is active in their first month, so the maximum count is the cohort size.
        .withColumn("cohort_users", F.max("active_users").over(cohort_window))
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )
