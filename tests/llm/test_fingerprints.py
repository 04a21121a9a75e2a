"""Tests for similarity digests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, median

from pitchlake.llm.fingerprints import (
    ENTROPY_CLASSES,
    FILTER_BYTES,
    compute_entropy_classes,
    compute_entropy_ranks,
    select_feature_starts,
    fingerprint,
    digest_similarity,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.support import rows, table


def get_entropy_classes(data: bytes) -> np.ndarray:
    return compute_entropy_classes(
        np.frombuffer(data, np.uint8), np.array([0, len(data)])
    )


def test_sliding_entropy_matches_shannon_formula():
    data = (
        generate_text(random.Random(0), 100).encode() + bytes(100) + bytes(range(100))
    )
    classes = get_entropy_classes(data)
    for start in range(len(data) - 63):
        probabilities = [
            count / 64 for count in Counter(data[start : start + 64]).values()
        ]
        entropy = -sum(p * math.log2(p) for p in probabilities)
        assert classes[start] + 0.5 == pytest.approx(1000 * entropy / 6, abs=0.51)
    assert set(classes[-63:]) == {ENTROPY_CLASSES}


@pytest.mark.parametrize("width", [4, 16])
def test_narrow_windows_use_same_entropy_scale(width):
    data = np.frombuffer(bytes(range(width)) + b"ab" * width + bytes(width), np.uint8)
    classes = compute_entropy_classes(data, np.array([0, len(data)]), width)
    entropies = [math.log2(width), 1, 0]
    assert classes[[0, width, -width]].tolist() == [
        int(1000 * entropy / 6) for entropy in entropies
    ]


def test_selected_features_meet_popularity_threshold():
    ranks = np.random.default_rng(0).permutation(ENTROPY_CLASSES)
    classes = get_entropy_classes(generate_text(random.Random(0), 400).encode())
    window_starts = range(len(classes) - 63)
    popularity = Counter(
        min(
            window_starts[max(first, 0) : first + 64],
            key=lambda start: ranks[classes[start]],
        )
        for first in range(-63, len(window_starts))
    )
    assert select_feature_starts(classes, ranks).tolist() == [
        start for start, n in popularity.items() if n >= 16
    ]


def test_entropy_ranks_count_all_corpus_windows(spark):
    ranks = compute_entropy_ranks(documents(spark, [(1, "a" * 5000), *EDGE_CASE_ROWS]))
    assert ranks[0] == ENTROPY_CLASSES - 1
    assert (
        compute_entropy_ranks(documents(spark, [])).tolist()
        == list(range(ENTROPY_CLASSES))[::-1]
    )


def test_similarity_reflects_content_overlap(spark):
    rng = random.Random(0)
    text = generate_text(rng, 600)
    other = generate_text(rng, 600)
    long_text = generate_text(rng, 60_000)
    pairs = [
        (text, text, 1, 1),
        (None, "", 1, 1),
        ("short", "shorn", 0, 0),
        (text, other, 0, 0.05),
        (text, long_text, 0, 0.1),
        (text, text[: len(text) // 2] + other[len(other) // 2 :], 0.3, 0.65),
        (long_text, text + long_text, 0.5, 1),
    ]
    texts = table(spark, "one string, other string, low double, high double", pairs)
    ranks = compute_entropy_ranks(texts.select(col("one").alias("text")))
    digests = fingerprint("one", ranks), fingerprint("other", ranks)
    scores = texts.select(
        "low",
        "high",
        digest_similarity(*digests).alias("forwards"),
        digest_similarity(*digests[::-1]).alias("backwards"),
        digest_similarity(digests[0], lit(None).cast("binary")),
    )
    for low, high, forward_score, reverse_score, null_score in rows(scores):
        assert low <= forward_score == reverse_score <= high and null_score == 0


def test_short_texts_remain_similar_after_suffix_edit(spark):
    rng = random.Random(0)
    records = []
    for size in [24, 48, 63, 80, 120, 255] * 20:
        text = generate_text(rng, 99)[:size]
        other = generate_text(rng, 99)[:size]
        # The edited text is slightly longer, so at 63 and 255 bytes it uses one fewer window width.
        records.append(
            (size, text, text[: size - size // 4] + other[: size // 4 + 2], other)
        )
    texts = table(spark, "size int, text string, edited string, other string", records)
    ranks = compute_entropy_ranks(texts)
    digest, edited_digest, other_digest = (
        fingerprint(name, ranks) for name in ("text", "edited", "other")
    )
    scores = texts.withColumns(
        {
            "near": digest_similarity(digest, edited_digest),
            "far": digest_similarity(digest, other_digest),
        }
    )
    medians = rows(scores.groupBy("size").agg(median("near"), median("far")))
    assert len(medians) == 6 and all(
        near > 0.4 and far < 0.1 for _, near, far in medians
    )


def test_digest_is_independent_of_adjacent_rows(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, num_words)
        for num_words in [1, 10, 11, 12, 14, 50, 900, 30_000]
    ] * 4
    rng.shuffle(texts)
    docs = documents(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    actual = rows(docs.select("text", fingerprint("text", compute_entropy_ranks(docs))))
    assert len(actual) == len(texts) + len(EDGE_CASE_ROWS)
    assert len(set(actual)) == len({text for text, _ in actual})
    assert all(digest and len(digest) % FILTER_BYTES == 0 for _, digest in actual)
