"""Range-partition rows into shards, and rebatch sorted groups by size."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    pmod,
    when,
    xxhash64,
)

from pitchlake.llm.arrays import find_run_offsets
from pitchlake.llm.words import slice_by_bytes

_SAMPLES_PER_SHARD = 16


def compute_range_bounds(
    sizes: DataFrame, shard_bytes: int, min_shards: int
) -> list[int]:
    """Return the keys that start a new shard, given rows of an integer key and a size in bytes.

    Spark's range partitioning samples by position, so its bounds change with the input layout.
    This samples by key hash, weighted by size, so the bounds depend only on the data. About sixteen
    keys per shard are collected to the driver.
    """
    key_col, size_col = sizes.columns
    weight = coalesce(col(size_col).cast("bigint"), lit(0)) + 1
    total_weight = sizes.agg(F.sum(weight)).first()[0] or 0
    stride = max(min(shard_bytes, total_weight // min_shards) // _SAMPLES_PER_SHARD, 1)
    hits = floor((pmod(xxhash64(key_col), lit(stride)) + weight) / stride)
    sample = (
        sizes.select(key_col, hits.alias("hits"))
        .dropna()
        .filter("hits > 0")
        .toArrow()
        .sort_by(key_col)
    )
    hit_counts = sample["hits"].to_numpy()
    shard_ids = (np.cumsum(hit_counts) - hit_counts) // _SAMPLES_PER_SHARD
    return np.unique(
        sample[key_col].to_numpy()[find_run_offsets(shard_ids)[1:-1]]
    ).tolist()


def assign_shard(key: Column, bounds: Sequence[int]) -> Column:
    """Return the shard index by binary search: the number of ascending ``bounds`` <= ``key``."""
    bounds_array = from_json(lit(json.dumps(list(bounds))), "array<bigint>")
    steps = [2**power for power in range(len(bounds).bit_length(), -1, -1)]
    return aggregate(
        lit(steps),
        lit(0),
        lambda index, step: when(
            get(bounds_array, index + step - 1) <= key, index + step
        ).otherwise(index),
    )


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key_col: str, payload_col: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch key-sorted input into tables of about ``target_bytes``, never splitting a group."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch[payload_col], max(target_bytes // 4, 1)):
            rows = batch[row_slice]
            last_group_start = find_run_offsets(rows[key_col].to_numpy())[-2]
            can_split = last_group_start > 0 or (
                buffered and buffered[-1][key_col][-1] != rows[key_col][0]
            )
            if (
                can_split
                and sum(chunk.nbytes for chunk in [*buffered, rows]) >= target_bytes
            ):
                yield pa.Table.from_batches([*buffered, rows[:last_group_start]])
                buffered, rows = [], rows[last_group_start:]
            buffered.append(rows)
    if buffered:
        yield pa.Table.from_batches(buffered)
