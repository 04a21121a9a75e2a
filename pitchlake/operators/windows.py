"""Window functions for groups that may be too large for one task.

The caller supplies a ``block`` column that splits each group into contiguous ranges of its sort
order. One window runs within each block, and a second, small window over per-block aggregates
carries state across blocks. Key and block columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lag, lit, max_by, struct

from pitchlake.functions.columns import ColumnOrName


def running_sum(
    rows: DataFrame,
    value: Column,
    *,
    keys: Sequence[str],
    block: str,
    order_by: Sequence[ColumnOrName],
    into: str,
) -> DataFrame:
    """Add the running sum of ``value`` per group, including the current row. Nulls count as 0."""
    value = coalesce(value, lit(0))
    group_window = (
        Window.partitionBy(*keys)
        .orderBy(block)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        rows.groupBy(*keys, block)
        .agg(F.sum(value).alias("_carried"))
        .withColumn("_carried", F.sum("_carried").over(group_window))
        .filter(col("_carried") != 0)
    )
    block_window = (
        Window.partitionBy(*keys, block)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        rows.withColumn(into, F.sum(value).over(block_window))
        .join(block_offsets, [*keys, block], "left")
        .withColumn(into, col(into) + coalesce("_carried", lit(0)))
        .drop("_carried")
    )


def previous_value(
    rows: DataFrame,
    value: ColumnOrName,
    *,
    keys: Sequence[str],
    block: str,
    order_by: Sequence[ColumnOrName],
    into: str,
) -> DataFrame:
    """Add the lag of ``value`` per group (null for the first row). ``value`` must not be null."""
    group_window = Window.partitionBy(*keys).orderBy(block)
    previous_block_values = (
        rows.groupBy(*keys, block)
        .agg(max_by(value, struct(*order_by)).alias("_carried"))
        .withColumn("_carried", lag("_carried").over(group_window))
        .filter(isnotnull("_carried"))
    )
    block_window = Window.partitionBy(*keys, block).orderBy(*order_by)
    return (
        rows.withColumn(into, lag(value).over(block_window))
        .join(previous_block_values, [*keys, block], "left")
        .withColumn(into, coalesce(into, "_carried"))
        .drop("_carried")
    )
