"""LSM-style tables for frequent small updates, and min/max statistics for partition pruning."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from pitchlake.operators.staging import collect_distinct_values
from pitchlake.schemas import Schema
from pitchlake.sources.tables import Table

TOP_LAYER_ROWS = 100_000

_LAYER_GROWTH_FACTOR = 8


class LayeredTable:
    """An LSM-style table whose write cost scales with update size rather than table size.

    Rows are written to a small top layer. On overflow, it is compacted into the first deeper layer
    with capacity, each eight times as large as the one above. ``resolve`` merges rows from any set
    of layers into the valid ones; by default it drops exact duplicates. It must tolerate duplicate
    rows, which makes updates idempotent. Files are sorted by ``sort_by``, so that filters on those
    columns skip most Parquet pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        resolve: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
        partition_by: Sequence[str] = (),
        top_rows: int = TOP_LAYER_ROWS,
        sort_by: Sequence[str] = (),
    ):
        self._table = Table(
            spark, path, {**schema, "layer": "int"}, [*partition_by, "layer"]
        )
        self._resolve = resolve
        self._partition_by = partition_by
        self._top_rows = top_rows
        self._sort_by = sort_by

    def read(self) -> DataFrame:
        """Read all layers and return the resolved rows."""
        return self._resolve(self._table.read().drop("layer"))

    def read_partitions(
        self, values: Iterable[object], predicate: Column | str = "true"
    ) -> DataFrame:
        """Read the given partitions, applying ``predicate`` before resolving their rows."""
        return self._resolve(
            self._table.read_partitions(values).filter(predicate).drop("layer")
        )

    def partitions(self) -> list[str]:
        """List the values of the existing top-level partitions."""
        return self._table.partitions()

    def add(self, df: DataFrame) -> None:
        """Add rows, compacting layers as needed. ``df`` is evaluated more than once."""
        table = self._table
        existing = table.read_partitions_of(df) if self._partition_by else table.read()
        combined = existing.unionByName(
            df.withColumn("layer", lit(0)).select(*existing.columns)
        )
        partition_counts = combined.groupBy(*table.partition_by).count().collect()
        layer_counts = Counter()
        for *_, layer, row_count in partition_counts:
            layer_counts[layer] += row_count
        running_totals = enumerate(accumulate(layer_counts[layer] for layer in count()))
        target_layer = next(
            layer
            for layer, total in running_totals
            if total <= self._top_rows * _LAYER_GROWTH_FACTOR**layer
        )

        merged = self._resolve(
            combined.filter(col("layer") <= target_layer).drop("layer")
        )
        merged = merged.withColumn("layer", lit(target_layer)).hint(
            "rebalance", *self._partition_by
        )
        if self._sort_by:
            merged = merged.sortWithinPartitions(*table.partition_by, *self._sort_by)
        table.replace(merged)
        for *partition, layer, _ in partition_counts:
            if layer < target_layer:
                table.clear((*partition, layer))


def max_per_key(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Build an order-independent resolver that takes the per-key max of non-decreasing columns."""

    def resolve(df: DataFrame) -> DataFrame:
        max_exprs = (F.max(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*max_exprs).select(*df.columns)

    return resolve


class MonthBounds:
    """Min/max bounds for each month partition of another table.

    Widen the bounds before writing the data, so that a failed job leaves them too wide at worst.
    """

    def __init__(self, spark: SparkSession, path: str, data_type: str):
        self._table = Table(
            spark, path, {"month": "string", "low": data_type, "high": data_type}
        )

    def widen(self, new_bounds: DataFrame) -> None:
        """Extend the stored bounds to cover the given ``(month, low, high)`` rows."""
        combined = self._table.read().union(new_bounds)
        bounds = combined.groupBy("month").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
        self._table.replace(bounds)

    def months_outside(self, low: Column, high: Column) -> list[str]:
        """Return the months guaranteed to contain no values in the range ``[low, high]``."""
        is_disjoint = (col("high") < low) | (col("low") > high)
        return collect_distinct_values(self._table.read().filter(is_disjoint), "month")
