"""Tests for the shared array utilities, word splitting and sharding."""

import bisect
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pitchlake.llm.arrays import merge_intervals, mix64, rolling_hashes, rolling_min
from pitchlake.llm.shards import compute_range_bounds, assign_shard, rebatch_by_key
from pitchlake.llm.words import Words, split_normalized_words, split_words
from tests.support import rows


def decode_words(words: Words) -> list[list[str]]:
    flat_words = words.vocabulary.take(words.codes).to_pylist()
    return [flat_words[start:end] for start, end in pairwise(words.offsets)]


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x0c\r\x1c\xa0\u2003aB.é")))
def test_splits_words_on_ascii_whitespace_only(texts):
    expected = [re.findall(r"[^\x20\x09-\x0d]+", text or "") for text in texts]
    assert (
        decode_words(split_words(pa.array(["skipped", *texts], pa.string())[1:]))
        == expected
    )


def test_normalization_lowercases_and_strips_punctuation():
    texts = pa.array(["L'Été, 2nd-best!", None, "-- ..", "x"])
    assert decode_words(split_normalized_words(texts)) == [
        ["l", "été", "2nd", "best"],
        [],
        [],
        ["x"],
    ]


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_rolling_hashes_and_rolling_min(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    symbols = np.array(values, np.uint64)
    hashes = rolling_hashes(mix64(symbols), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert rolling_min(symbols, width).tolist() == list(map(min, windows))


def test_intervals_merge_within_a_row_but_not_across_rows():
    starts = np.array([6, 0, 2, 1, 10])
    ends = np.array([10, 2, 5, 2, 12])
    merged = merge_intervals(starts, ends, np.array([0, 10, 20]))
    assert np.column_stack(merged).tolist() == [[0, 5], [6, 10], [10, 12]]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9), max_size=60).map(sorted),
    st.integers(1, 9),
    st.integers(1, 200),
)
def test_rebatching_never_splits_a_key_group(keys, batch_rows, target_size):
    source = pa.table(
        {"key": pa.array(keys, pa.int64()), "load": pa.repeat(b"12345", len(keys))}
    )
    tables = rebatch_by_key(
        iter(source.to_batches(batch_rows)), "key", "load", target_size
    )
    batch_keys = [batch["key"].to_pylist() for batch in tables]
    assert sum(batch_keys, []) == keys
    assert all(previous[-1] != current[0] for previous, current in pairwise(batch_keys))


def test_range_shards_are_balanced_and_independent_of_partitioning(spark):
    sizes = spark.range(3000).selectExpr("id * id AS key", "100 AS size")
    bounds = compute_range_bounds(sizes, 30_000, 1)
    assert bounds == compute_range_bounds(sizes.repartition(5), 30_000, 1)
    assignments = rows(sizes.select("key", assign_shard(col("key"), bounds)))
    assert all(shard == bisect.bisect_right(bounds, key) for key, shard in assignments)
    assert np.bincount([shard for _, shard in assignments]).max() < 600
