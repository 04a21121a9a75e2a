"""Join, deduplication and upsert operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from pitchlake.functions.columns import all_of
from pitchlake.session import parallelism

_BROADCAST_BYTES = 32 * 2**20
_CHUNK_ROWS = 2000


def force_sort_merge_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join. Use it when one side has been exploded.

    The optimizer assumes exploded rows are no larger than their source, and might broadcast them.
    """
    return rows.hint("merge")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured (not estimated) size is within the broadcast threshold."""
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= _BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if ``rows`` is small enough, and a sort-merge join otherwise."""
    return broadcast(rows) if fits_broadcast(rows) else force_sort_merge_join(rows)


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a per-key aggregate using null-safe equality.

    Use it instead of a window partitioned by the key. Adaptive query execution (AQE) splits a
    skewed key across tasks, but only if both sides come directly from a shuffle, which an aggregate
    on the join keys does not. Null-safe equality hashes differently from grouping, which forces
    that shuffle on ``summary``.
    """
    aliases = {key: f"_summary_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return rows.join(summary.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_many_to_many(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Inner join on a key that may be skewed on both sides. Both inputs are read more than once.

    ``others`` is broadcast if it fits. Otherwise both sides are salted, and each pair of salt
    buckets becomes a separate join key. Adaptive query execution would not split such a key,
    because it detects skew from a task's input bytes rather than its output rows.
    """
    if fits_broadcast(others):
        return rows.join(broadcast(others), key)
    salt_columns = ["_row", "_column"]
    num_buckets = ceil(count("*") / _CHUNK_ROWS)
    left_buckets = rows.groupBy(key).agg(num_buckets.alias("_row"))
    right_buckets = others.groupBy(key).agg(num_buckets.alias("_column"))
    bucket_counts = left_buckets.join(force_sort_merge_join(right_buckets), key)

    def salt_and_replicate(
        df: DataFrame, hashed_salt: str, exploded_salt: str
    ) -> DataFrame:
        return (
            join_summary(df, force_sort_merge_join(bucket_counts), [key])
            .withColumn(hashed_salt, pmod(xxhash64(*df.columns), col(hashed_salt)))
            .withColumn(
                exploded_salt, explode(sequence(lit(0), col(exploded_salt) - 1))
            )
            .repartition(parallelism(df.sparkSession), key, *salt_columns)
        )

    salted_right = force_sort_merge_join(
        salt_and_replicate(others, *reversed(salt_columns))
    )
    return (
        salt_and_replicate(rows, *salt_columns)
        .join(salted_right, [key, *salt_columns])
        .drop(*salt_columns)
    )


def get_min_id_per_key(
    table: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Map each non-null natural key to its id, taking the smallest if the key is duplicated."""
    return (
        table.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(id_column).alias(id_column))
    )


def keep_last(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the last row per key. Partial aggregation drops rows before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    last_row = max_by(struct(*value_columns), struct(*order_by))
    return rows.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def null_safe_anti_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key has no match in ``others``, using null-safe equality."""
    return join_summary(rows, others.select(*keys), keys, "left_anti")


def insert_if_absent(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``table`` plus the ``rows`` with new keys. Missing columns are filled with null."""
    return table.unionByName(
        null_safe_anti_join(rows, table, keys), allowMissingColumns=True
    )


def upsert(table: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``table`` with ``rows`` upserted, fully replacing existing rows with the same key."""
    return null_safe_anti_join(table, rows, keys).unionByName(rows)
