"""Tests for per-record processing during ingestion, using synthetic files."""

import re
from itertools import product

import pyarrow as pa
from pitchlake.tracking import csv_batches
from pitchlake.tracking.layouts import PITCH_FILE
from tests.support import table
from tests.tracking_files import files, make_pitch_csv

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


def test_tokenizer_matches_csv_module():
    texts = [
        "".join(chars) for size in range(7) for chars in product('é,"\r\n', repeat=size)
    ]
    texts += map("".join, product('a ,"\n\x00\x1e\x1f\N{BYTE ORDER MARK}', repeat=4))
    for text in texts:
        expected_headers, expected_rows = csv_batches._read_csv(text)
        headers, *data_rows = csv_batches._tokenize_csv(text).to_pylist()
        assert (headers, data_rows) == (
            expected_headers or [""],
            list(expected_rows),
        ), text


def test_typical_files_are_parsed_without_csv_module(monkeypatch):
    text = make_pitch_csv({"RelSpeed": "95"}, {"RelSpeed": "fast"})
    batch = pa.record_batch({"file_kind": ["pitch"], "csv_text": [text]})
    monkeypatch.setattr(csv_batches, "csv", None)
    (parsed,) = csv_batches.parse_files([batch], {"pitch": PITCH_FILE.headers_by_type})
    valid, invalid = parsed.to_pylist()
    assert (valid["parsed"]["string"][0], valid["cells"]) == ("Ash, Al", None)
    assert (
        dict(zip(invalid["headers"], invalid["cells"], strict=True))[
            invalid["bad_headers"]
        ]
        == "fast"
    )
