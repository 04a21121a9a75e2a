"""Tests for suffix arrays and byte substring deduplication against a brute-force reference."""

import os
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.llm.suffix_array import permuted_lcp, build_suffix_array
from pitchlake.llm.suffix_dedup import remove_repeated_strings
from tests.llm.corpora import documents, max_text_per_id, generate_rows_with_duplicates
from tests.support import rows


def brute_force_dedup(records: list[tuple], width: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in max_text_per_id(records).items():
        data = text.encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) in seen:
                removal_mask[start : start + width] = b"\1" * width
            seen.add(window)
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        deduped = bytes(
            byte
            for byte, removed in zip(data, removal_mask, strict=True)
            if not removed
        )
        expected.append((doc_id, len(data), sum(removal_mask), spans, deduped))
    return expected


@settings(deadline=None, max_examples=300)
@given(
    st.binary() | st.lists(st.sampled_from([0, 1, 255]), max_size=70).map(bytes),
    st.integers(1, 4),
)
def test_suffix_array_and_lcp_match_brute_force(pattern, repeats):
    data = pattern * repeats
    text = np.frombuffer(data, np.uint8)
    suffix_array = build_suffix_array(text)
    suffixes = [data[start:] for start in suffix_array]
    assert suffixes == sorted(data[start:] for start in range(len(data)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *suffixes])
    ]
    assert permuted_lcp(text, suffix_array)[suffix_array].tolist() == expected_lcp


@pytest.mark.parametrize(
    ("width", "hot_count"), [(100, 256), (100, 6), (20, 30), (1, 1000)]
)
def test_matches_brute_force(spark, width, hot_count):
    records = generate_rows_with_duplicates(hot_count)
    docs = documents(spark, records)
    result = remove_repeated_strings(
        docs, width, hot_count=hot_count, block_bytes=30_000
    )
    assert rows(result) == brute_force_dedup(records, width)


def test_matches_may_self_overlap_but_not_span_documents(spark):
    records = [(1, "abc"), (2, "def"), (3, "abcdef"), (4, "xyxyxy")]
    result = remove_repeated_strings(documents(spark, records), 4)
    assert rows(result, "doc_id", "kept") == [
        (1, b"abc"),
        (2, b"def"),
        (3, b"abcdef"),
        (4, b"xy"),
    ]


def test_whole_characters_option_respects_utf8_boundaries(spark):
    # At each end of the shared text, the two documents' characters differ by only one byte.
    docs = documents(spark, [(1, "ÄsharedÄ"), (2, "<ĄsharedÖ>")])
    result = remove_repeated_strings(docs, 5, whole_characters=True)
    assert rows(result.filter("doc_id = 2"), "kept") == [(b"<>",)]


def test_empty_table(spark):
    assert rows(remove_repeated_strings(documents(spark, []))) == []
