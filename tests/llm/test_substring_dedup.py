"""Tests for word window deduplication against a brute-force reference."""

import re

import pytest

from pitchlake.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpora import documents, max_text_per_id, generate_rows_with_duplicates
from tests.support import get_physical_plan, rows


def brute_force_dedup(records: list[tuple], width: int) -> list[tuple]:
    first_doc_by_window, expected = {}, []
    for doc_id, text in max_text_per_id(records).items():
        words = re.findall(r"[^\x20\x09-\x0d]+", text)
        removal_mask = bytearray(len(words))
        for start in range(len(words) - width + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        deduped = " ".join(
            word
            for word, removed in zip(words, removal_mask, strict=True)
            if not removed
        )
        expected.append((doc_id, len(words), sum(removal_mask), spans, deduped))
    return expected


@pytest.mark.parametrize(("width", "block_bytes"), [(13, 2**21), (2, 20_000)])
def test_matches_brute_force(spark, width, block_bytes):
    records = generate_rows_with_duplicates(width)
    result = remove_repeated_windows(documents(spark, records), width, block_bytes)
    assert rows(result) == brute_force_dedup(records, width)


def test_text_is_shuffled_once(spark):
    result = remove_repeated_windows(documents(spark, [(1, "a b c"), (2, "b c d")]), 2)
    assert [row.kept for row in sorted(result.collect())] == ["a b c", "d"]
    assert get_physical_plan(result).count("ReusedExchange") == 2


def test_empty_table(spark):
    assert rows(remove_repeated_windows(documents(spark, []))) == []
