"""Row numbering and pagination that avoid moving a whole table or group into one partition."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from pitchlake.functions.columns import ColumnOrName, array_literal
from pitchlake.operators.joins import join_summary, force_sort_merge_join
from pitchlake.operators.staging import checkpoint, spread

# Maximum offset + limit for which a per-partition top-k is cheaper than a full sort.
TOP_K_DEPTH = 10_000

_CHUNK_SIZE = 1024

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def sort_into_partitions(
    rows: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort rows, adding ``slice`` (partition ID) and a 0-based ``slice_row``.

    Partitions are roughly equal in size. Tied rows are distributed by input partition ID, which
    is stable across task retries. Range boundaries are sampled, so ``rows`` is read twice and the
    result is checkpointed to give all consumers the same partitioning.
    """
    return checkpoint(
        rows.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
        .withColumn("slice", spark_partition_id())
        .withColumn(
            "slice_row", monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )


def number_rows(
    rows: DataFrame, order_by: Sequence[ColumnOrName], into: str = "place"
) -> DataFrame:
    """Add a global 1-based row number in sort order, collecting only per-partition counts."""
    sorted_df = sort_into_partitions(rows, order_by)
    sizes = dict(sorted_df.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = array_literal(offsets, "bigint")[col("slice")]
    return sorted_df.withColumn(into, offset + col("slice_row")).drop(
        "slice", "slice_row"
    )


def split_into_chunks(
    rows: DataFrame, order_by: Sequence[ColumnOrName], num_chunks: int
) -> list[DataFrame]:
    """Sort and split rows evenly into ``num_chunks`` chunks, or one per row if there are fewer."""
    numbered = number_rows(rows, order_by, "_place")
    row_count = numbered.count()
    boundaries = sorted(
        {row_count * index // num_chunks for index in range(num_chunks + 1)}
    )
    predicates = (
        col("_place").between(start + 1, end) for start, end in pairwise(boundaries)
    )
    return [numbered.filter(predicate).drop("_place") for predicate in predicates]


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key with their ``place``. Spark also limits pre-shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def paginate(
    rows: DataFrame, order_by: Sequence[ColumnOrName], offset: int, limit: int | None
) -> DataFrame:
    """Return ``limit`` rows (all if None) after ``offset``, with the row number in ``place``."""
    if limit is not None and offset + limit <= TOP_K_DEPTH:
        # The unpartitioned window only processes the rows of this page.
        row_number = (
            F.row_number().over(Window.orderBy(*order_by)).cast("bigint") + offset
        )
        return (
            rows.orderBy(*order_by)
            .offset(offset)
            .limit(limit)
            .withColumn("place", row_number)
        )
    page = number_rows(rows, order_by).filter(col("place") > offset)
    return page if limit is None else page.filter(col("place") <= offset + limit)


def take_ranges(
    rows: DataFrame, ranges: DataFrame, group_col: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Fetch multiple rank ranges from multiple sorted groups in one batch.

    Each row of ``ranges`` selects ranks ``first_rank`` to ``last_rank`` (null means unbounded) of
    the group in ``group_col``. The result has one row per range and existing ``rank``, with the
    columns of both inputs and the group size as ``total``. A single global sort makes each group
    contiguous, so every rank maps to a unique row number that serves as the equi-join key.
    """
    numbered = number_rows(checkpoint(rows), [group_col, *order_by], "_position")
    group_offsets = numbered.groupBy(group_col).agg(
        (F.min("_position") - 1).alias("_before"), count("*").alias("total")
    )
    return (
        join_summary(ranges, group_offsets, [group_col])
        .filter(col("first_rank") <= col("total"))
        .transform(spread)
        .withColumn(
            "rank", explode(sequence("first_rank", least("last_rank", "total")))
        )
        .withColumn("_position", col("_before") + col("rank"))
        .join(force_sort_merge_join(numbered.drop(group_col)), "_position")
        .drop("_position", "_before", "first_rank", "last_rank")
    )


def split_ranges_by_block(
    ranges: DataFrame, blocks: DataFrame, group_col: str
) -> DataFrame:
    """Split each rank range into one sub-range per overlapping block of its group.

    ``blocks`` holds the row ``count`` and the number of preceding rows (``before``) per group and
    block. In the result, ``first_rank`` and ``last_rank`` are relative to the block. The join key
    includes a rank bin, which avoids pairing a range with every block in its group.
    """
    first = col("first_rank")
    last = col("last_rank")
    offset = col("before")

    def explode_bins(low: Column, high: Column) -> Column:
        return explode(sequence(floor(low / _CHUNK_SIZE), floor(high / _CHUNK_SIZE)))

    binned_ranges = ranges.filter(first <= last).withColumn(
        "_stretch", explode_bins(first, last)
    )
    binned_blocks = blocks.withColumn(
        "_stretch", explode_bins(offset + 1, offset + col("count"))
    )
    return (
        join_summary(
            binned_ranges, force_sort_merge_join(binned_blocks), [group_col, "_stretch"]
        )
        .filter(floor(greatest(first, offset + 1) / _CHUNK_SIZE) == col("_stretch"))
        .withColumn("first_rank", greatest(first - offset, lit(1)))
        .withColumn("last_rank", least(last - offset, "count"))
        .filter(first <= last)
        .drop("_stretch", "count")
    )


def add_rank(rows: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Add ``place``, the rank by descending score within each key, as in SQL ``RANK``.

    The window runs over distinct scores instead of rows, since counts have low cardinality.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(desc(score_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(window), lit(0)) + 1
    ranks = (
        rows.groupBy(*keys, score_col)
        .count()
        .select(*keys, score_col, rank.alias("place"))
    )
    return join_summary(rows, ranks, [*keys, score_col])
