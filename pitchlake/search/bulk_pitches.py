"""Batch execution of all logged pitch searches.

Pitch filters are equality predicates. For each filter combination, a pitch is assigned the
``criteria`` of the one search that would match it, which serves as the equi-join key. Pitches are
exploded in two steps to limit fan-out: first by the four ID filters (at most sixteen combinations),
keeping only requested IDs; then by the combinations of other filters requested with those IDs.

The first pass counts matches per criteria and day, which resolves totals and date ranges and
identifies the days each page spans. The second pass sorts only those days.

Unrequested keys are prefiltered by 64-bit hash, since hashes can still be broadcast when the values
are far too large. A collision only lets extra rows through: the final join uses the actual values.
"""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    date_sub,
    explode,
    getbit,
    greatest,
    isnotnull,
    lit,
    shiftleft,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pitchlake.functions.columns import all_present, array_literal
from pitchlake.functions.ids import fingerprint
from pitchlake.functions.numbers import ceil_div
from pitchlake.operators.joins import (
    broadcast_if_small,
    join_summary,
    force_sort_merge_join,
)
from pitchlake.operators.ordering import split_ranges_by_block, take_ranges
from pitchlake.operators.staging import collect_distinct_values, materialize
from pitchlake.search.endpoints import (
    PITCH_SEARCH,
    PITCH_SORT_COLUMNS,
    Filter,
    pitch_ordering,
)
from pitchlake.search.requests import parse_valid_requests
from pitchlake.session import parallelism

_ID_FILTERS = [spec for spec in PITCH_SEARCH.filters if spec.name.endswith("_id")]
_OTHER_FILTERS = [
    spec for spec in PITCH_SEARCH.filters if not spec.name.endswith("_id")
]

_OFFERS_PER_TASK = 250_000


def count_pitch_matches(requests: DataFrame, pitches: DataFrame) -> DataFrame:
    """Return the match count (``total``) and page count (``pages``) of each valid pitch search."""
    requests = _with_criteria(requests)
    daily_counts = materialize(
        _count_matches_per_day(_explode_by_id_filters(pitches, requests), requests)
    )
    page_count = ceil_div(col("total"), col("limit")).alias("pages")
    return _with_totals(requests, daily_counts).select(
        "request_id", "total", page_count
    )


def answer_pitch_searches(requests: DataFrame, pitches: DataFrame) -> DataFrame:
    """Return the page for each valid pitch search, with each pitch's ``place`` and sort columns."""
    requests = _with_criteria(requests)
    candidates = _explode_by_id_filters(pitches, requests)
    daily_counts = materialize(_count_matches_per_day(candidates, requests))
    page_ranges = _with_totals(requests, daily_counts).selectExpr(
        "*",
        "passed_over + first_place AS first_rank",
        "passed_over + least(last_place, total) AS last_rank",
    )
    daily_ranges = materialize(
        split_ranges_by_block(
            page_ranges, daily_counts.filter("count > 0"), "criteria"
        ).withColumn("day_id", fingerprint("criteria", "pitch_date", "descending"))
    )

    page_candidates = _with_filter_combinations(
        candidates, daily_ranges, ["ids", "pitch_date"]
    )
    requested_days = daily_ranges.select(
        "criteria", "pitch_date", "descending", "day_id"
    ).distinct()
    matches = join_summary(
        _explode_by_criteria(page_candidates),
        broadcast_if_small(requested_days),
        ["criteria", "pitch_date"],
    )
    page_rows = take_ranges(
        matches.select("day_id", "descending", *PITCH_SORT_COLUMNS),
        daily_ranges.select(
            "request_id", "day_id", "before", "passed_over", "first_rank", "last_rank"
        ),
        "day_id",
        pitch_ordering(col("descending")),
    )
    place_expr = "before + rank - passed_over AS place"
    return page_rows.selectExpr("request_id", place_expr, *PITCH_SORT_COLUMNS)


def _non_null_bitmask(columns: Sequence[Column]) -> Column:
    """Return a bitmask with one bit set for each non-null column."""
    bits = (
        shiftleft(column.isNotNull().cast("int"), bit)
        for bit, column in enumerate(columns)
    )
    return reduce(operator.add, bits)


def _with_criteria(requests: DataFrame) -> DataFrame:
    """Return the valid requests with their filter values, filter bitmasks and date range."""
    params = col("given")
    id_values = [params[spec.name].alias(spec.name) for spec in _ID_FILTERS]
    other_values = [params[spec.name].alias(spec.name) for spec in _OTHER_FILTERS]
    start = params["date_range_start"]
    end = params["date_range_end"]
    columns = {
        "limit": params["limit"],
        "after_day": when(all_present(start, end), date_sub(start, 1)),
        "last_day": when(all_present(start, end), end),
        "ids": struct(*id_values),
        "criteria": struct(
            struct(*id_values).alias("ids"), struct(*other_values).alias("others")
        ),
        "id_combination": _non_null_bitmask(id_values),
        "combination": _non_null_bitmask(other_values),
    }
    return materialize(
        parse_valid_requests(requests, PITCH_SEARCH).withColumns(columns).drop("given")
    )


def _explode_by_bitmask(
    rows: DataFrame, filters: Sequence[Filter], bitmasks: Column, into: str
) -> DataFrame:
    """Emit each row once per bitmask whose filter columns are non-null, adding them as a struct."""
    bitmask = col("_used")
    masked_values = (
        when(getbit(bitmask, lit(bit)) == 1, spec.subject).alias(spec.name)
        for bit, spec in enumerate(filters)
    )
    return (
        rows.withColumn("_used", explode(bitmasks))
        .filter(
            bitmask.bitwiseAND(_non_null_bitmask([spec.subject for spec in filters]))
            == bitmask
        )
        .withColumn(into, struct(*masked_values))
        .drop("_used")
    )


def _prefilter_by_key_hash(rows: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key hash matches that of at least one request."""
    requested_hashes = broadcast_if_small(
        requests.select(xxhash64(key).alias("_hash")).distinct()
    )
    hashed = rows.withColumn("_hash", xxhash64(key))
    return join_summary(hashed, requested_hashes, ["_hash"], "left_semi").drop("_hash")


def _explode_by_id_filters(pitches: DataFrame, requests: DataFrame) -> DataFrame:
    bitmasks = array_literal(collect_distinct_values(requests, "id_combination"), "int")
    return _prefilter_by_key_hash(
        _explode_by_bitmask(pitches, _ID_FILTERS, bitmasks, "ids"), requests, "ids"
    )


def _with_filter_combinations(
    rows: DataFrame, requests: DataFrame, keys: list[str]
) -> DataFrame:
    """Keep the rows that match requests by key hash, adding those requests' ``combinations``."""
    bitmasks = sort_array(collect_set("combination")).alias("combinations")
    bitmasks_by_hash = broadcast_if_small(
        requests.groupBy(xxhash64(*keys).alias("_hash")).agg(bitmasks)
    )
    return join_summary(
        rows.withColumn("_hash", xxhash64(*keys)), bitmasks_by_hash, ["_hash"]
    ).drop("_hash")


def _explode_by_criteria(rows: DataFrame) -> DataFrame:
    exploded = _explode_by_bitmask(rows, _OTHER_FILTERS, col("combinations"), "others")
    return exploded.withColumn("criteria", struct("ids", "others"))


def _count_matches_per_day(candidates: DataFrame, requests: DataFrame) -> DataFrame:
    """Count matches per requested criteria and day; ``before`` is the total for all earlier days.

    The requests' date range boundaries and the null date get a row even if they have no matches.
    """
    # Few candidates in an input split share a key, so map-side aggregation would buffer nearly all.
    group_keys = ["ids", *(spec.subject for spec in _OTHER_FILTERS)]
    num_partitions = max(
        parallelism(candidates.sparkSession),
        math.ceil(candidates.count() / _OFFERS_PER_TASK),
    )
    boundary_rows = requests.selectExpr(
        "criteria", "explode(array(after_day, last_day))", "0L"
    )
    date_window = Window.partitionBy("criteria").orderBy(asc_nulls_last("pitch_date"))
    return (
        candidates.repartition(num_partitions, *group_keys)
        .groupBy(*group_keys)
        .count()
        .transform(_with_filter_combinations, requests, ["ids"])
        .transform(_explode_by_criteria)
        .transform(_prefilter_by_key_hash, requests, "criteria")
        .select("criteria", "pitch_date", "count")
        .union(boundary_rows)
        .groupBy("criteria", "pitch_date")
        .agg(F.sum("count").alias("count"))
        .withColumn("before", F.sum("count").over(date_window) - col("count"))
    )


def _with_totals(requests: DataFrame, days: DataFrame) -> DataFrame:
    """Add each request's match counts within (``total``) and before (``passed_over``) its dates."""
    # Criteria repeat across days and compress well, so file size understates the hash table size.
    running_totals = force_sort_merge_join(
        days.selectExpr("criteria", "pitch_date", "before + count")
    )
    for date_col, count_col in (("after_day", "passed_over"), ("last_day", "reached")):
        requests = join_summary(
            requests,
            running_totals.toDF("criteria", date_col, count_col),
            ["criteria", date_col],
        )
    range_offset = when(isnotnull("after_day"), col("passed_over")).otherwise(0)
    total = greatest(col("reached") - range_offset, lit(0))
    return requests.withColumns({"passed_over": range_offset, "total": total})
