"""Executor-side parsing of tracking files, operating on Arrow batches of whole files.

Spark's CSV source applies one column order to all files in a read and provides no record numbers,
but each tracking file has its own header order. Splitting files with SQL array functions works, but
they are interpreted cell by cell and take over twice as long as the vectorized operations here.

The dialect matches Python's ``csv`` module, except that a byte-order mark and blank lines are
skipped. This module is shipped to executors with each job, so it imports nothing from the package.
"""

import csv
import io
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The required headers for a file kind, grouped by cell type.
RequiredHeaders = Mapping[str, Sequence[str]]

_STRING_LIST_TYPE = pa.list_(pa.string())
_PREVIEW_SCHEMA = pa.schema(
    {
        "headers": _STRING_LIST_TYPE,
        "first_record": _STRING_LIST_TYPE,
        "first_date": pa.string(),
    }
)
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_NULL_VALUES = ["", "nan"]
_CELL_END, _RECORD_END = "\x1f", "\x1e"
_QUOTE_BESIDE_TEXT_PATTERN = re.compile(r'"(?:[^,\n]|(?<=[^,\n]"))')

# Cells use far more memory as Python objects than as text, so parse about this much text at a time.
_TARGET_BATCH_BYTES = 2**19


def outline_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each ``csv_text`` with its headers, first record and first non-blank date."""
    for batch in batches:
        previews = [_preview_file(text.as_py()) for text in batch["csv_text"]]
        columns = pa.RecordBatch.from_pylist(previews, _PREVIEW_SCHEMA).columns
        yield _append_columns(
            batch.drop_columns("csv_text"),
            dict(zip(_PREVIEW_SCHEMA.names, columns, strict=True)),
        )


def parse_files(
    batches: Iterable[pa.RecordBatch], needed_by_kind: Mapping[str, RequiredHeaders]
) -> Iterator[pa.RecordBatch]:
    """Parse files into typed records, skipping any that lack a header their ``file_kind`` requires."""
    for batch in batches:
        for kind, headers_by_type in needed_by_kind.items():
            for chunk in _split_batch_by_size(
                batch.filter(pc.equal(batch["file_kind"], kind))
            ):
                yield _parse_batch(chunk, headers_by_type)


def _split_batch_by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole files, ending each chunk once it reaches ``_TARGET_BATCH_BYTES``."""
    start = size = 0
    for end, length in enumerate(pc.binary_length(batch["csv_text"]).to_pylist(), 1):
        size += length
        if size >= _TARGET_BATCH_BYTES or end == batch.num_rows:
            yield batch[start:end]
            start, size = end, 0


def _read_csv(text: str) -> tuple[list[str], Iterator[list[str]]]:
    """Return a file's headers and a lazy iterator over its records."""
    csv.field_size_limit(2**31 - 1)
    lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    records = filter(None, csv.reader(lines))
    return next(records, []), records


def _tokenize_csv(text: str) -> pa.ListArray:
    """Split a file into lists of cells: the header row first, then the records.

    If quotes only enclose whole cells, Arrow splits the text without creating a Python object per
    cell. Other files fall back to the ``csv`` module.
    """
    segments = text.removeprefix("\N{BYTE ORDER MARK}").split('"')
    # Replace each quoted segment with one quote character as a placeholder.
    masked_text = '"'.join(segments[::2]).replace("\r", "\n")
    has_unclosed_quote = len(segments) % 2 == 0
    if (
        has_unclosed_quote
        or _CELL_END in text
        or _RECORD_END in text
        or _QUOTE_BESIDE_TEXT_PATTERN.search(masked_text)
    ):
        headers, records = _read_csv(text)
        return pa.array([headers, *records], _STRING_LIST_TYPE)
    lines = filter(None, masked_text.replace(",", _CELL_END).split("\n"))
    segments[::2] = _RECORD_END.join(lines).split('"')
    return pc.split_pattern(
        pa.array("".join(segments).split(_RECORD_END), pa.string()), _CELL_END
    )


def _preview_file(text: str) -> dict[str, object]:
    headers, records = _read_csv(text)
    first_record, first_date = next(records, []), None
    if "Date" in headers:
        date_index = headers.index("Date")
        cells = (
            r[date_index].strip(" ")
            for r in chain([first_record], records)
            if date_index < len(r)
        )
        first_date = next(
            (cell for cell in cells if cell.lower() not in _NULL_VALUES), None
        )
    return {"headers": headers, "first_record": first_record, "first_date": first_date}


class _FlattenedRecords:
    """Records from the files that have all required headers, concatenated into one Arrow array."""

    def __init__(self, texts: Sequence[str], required_headers: Sequence[str]):
        self._wanted = list(required_headers)
        self._columns = np.zeros((len(texts), len(required_headers)), np.int64)
        self.headers = []
        record_arrays = [pa.array([], _STRING_LIST_TYPE)]
        file_indices = []
        record_numbers = []
        for file_index, text in enumerate(texts):
            rows = _tokenize_csv(text)
            headers, records = (
                rows[0].values.to_numpy(zero_copy_only=False).tolist(),
                rows[1:],
            )
            self.headers.append(headers)
            first_index_by_header = {
                header: i for i, header in reversed(list(enumerate(headers)))
            }
            if first_index_by_header.keys() >= set(required_headers):
                self._columns[file_index] = [
                    first_index_by_header[header] for header in required_headers
                ]
                record_arrays.append(records)
                file_indices += [file_index] * len(records)
                record_numbers += range(1, len(records) + 1)
        self.file_rows = np.array(file_indices, np.int64)
        self.numbers = np.array(record_numbers, np.int32)
        self.cells = pa.concat_arrays(record_arrays)

    def under(self, headers: Sequence[str]) -> pa.Array:
        """Return the cells for ``headers`` in row-major order, with null for empty or missing cells."""
        column_indices = self._columns[:, [self._wanted.index(h) for h in headers]][
            self.file_rows
        ]
        offsets = self.cells.offsets.to_numpy()[:, None]
        cell_indices = offsets[:-1] + column_indices
        out_of_bounds = cell_indices >= offsets[1:]
        cells = self.cells.values.take(
            pa.array(cell_indices.ravel(), mask=out_of_bounds.ravel())
        )
        return _null_unless(pc.not_equal(cells, ""), cells)


def _parse_batch(
    batch: pa.RecordBatch, headers_by_type: RequiredHeaders
) -> pa.RecordBatch:
    records = _FlattenedRecords(
        batch["csv_text"].to_pylist(), list(chain(*headers_by_type.values()))
    )
    num_records = len(records.cells)
    parsed = {}
    bad_headers = [[] for _ in range(num_records)]
    for cell_type, headers in headers_by_type.items():
        values, invalid_indices = _cast_cells(records.under(headers), cell_type)
        parsed[cell_type] = pa.ListArray.from_arrays(
            np.arange(num_records + 1) * len(headers), values
        )
        for cell_index in invalid_indices:
            record_index, column_index = divmod(cell_index, len(headers))
            bad_headers[record_index].append(headers[column_index])

    pitch_numbers = pc.list_element(
        parsed["int"], headers_by_type["int"].index("PitchNo")
    )
    file_indices = records.file_rows.tolist()
    reasons = _get_rejection_reasons(
        file_indices, pitch_numbers.to_pylist(), bad_headers
    )

    def build_rejection_column(cells: Callable[[int], list[str]]) -> pa.Array:
        return pa.array(
            [cells(i) if reason else None for i, reason in enumerate(reasons)],
            _STRING_LIST_TYPE,
        )

    return _append_columns(
        batch.drop_columns("csv_text").take(records.file_rows),
        {
            "record_number": pa.array(records.numbers),
            "reason": pa.array(reasons, pa.string()),
            "bad_headers": pa.array(
                [",".join(sorted(names)) or None for names in bad_headers], pa.string()
            ),
            "headers": build_rejection_column(
                lambda i: records.headers[file_indices[i]]
            ),
            "cells": build_rejection_column(lambda i: records.cells[i].as_py()),
            "pitch_number": pitch_numbers,
            "parsed": pa.StructArray.from_arrays(parsed.values(), parsed.keys()),
        },
    )


def _get_rejection_reasons(
    file_indices: Sequence[int],
    pitch_numbers: Sequence[int | None],
    bad_headers: Sequence[list[str]],
) -> list[str | None]:
    """Return each record's rejection reason or None. Scans in reverse to keep the last valid duplicate."""
    reasons, seen = [], set()
    for file_index, pitch_number, invalid_headers in reversed(
        list(zip(file_indices, pitch_numbers, bad_headers, strict=True))
    ):
        if invalid_headers or pitch_number is None:
            reasons.append("bad_value" if invalid_headers else "no_pitch_number")
        else:
            reasons.append("superseded" if (file_index, pitch_number) in seen else None)
            seen.add((file_index, pitch_number))
    return reasons[::-1]


def _cast_cells(cells: pa.Array, cell_type: str) -> tuple[pa.Array, list[int]]:
    """Cast cells to ``cell_type``, returning the values and the indices of invalid cells."""
    if cell_type == "string":
        return cells, []
    if cell_type == "tag":
        return (
            _nullify_blanks(_null_unless(pc.not_equal(cells, "Undefined"), cells)),
            [],
        )
    cleaned = _nullify_blanks(pc.ascii_trim(cells, " "))
    values = {"date": _parse_dates, "int": _parse_integers, "double": _parse_numbers}[
        cell_type
    ](cleaned)
    return (
        values,
        pc.indices_nonzero(pc.and_(values.is_null(), cleaned.is_valid())).to_pylist(),
    )


def _parse_numbers(cells: pa.Array) -> pa.Array:
    numbers = _null_unless(
        pc.match_substring_regex(cells, _DECIMAL_PATTERN), cells
    ).cast(pa.float64())
    return _null_unless(pc.is_finite(numbers), numbers)


def _parse_integers(cells: pa.Array) -> pa.Array:
    numbers = _parse_numbers(cells)
    integers = numbers.cast(pa.int32(), safe=False)
    return _null_unless(pc.equal(integers, numbers), integers)


def _parse_dates(cells: pa.Array) -> pa.Array:
    is_well_formed = pc.and_(
        pc.match_substring_regex(cells, _ISO_DATE_PATTERN), pc.greater(cells, "0001")
    )
    date_strings = _null_unless(is_well_formed, cells)
    dates = pc.strptime(date_strings, "%Y-%m-%d", "s", error_is_null=True).cast(
        pa.date32()
    )
    # strptime rolls 30 February over into March, so reject dates that do not round-trip.
    return _null_unless(pc.equal(dates.cast(pa.string()), cells), dates)


def _nullify_blanks(cells: pa.Array) -> pa.Array:
    return _null_unless(
        pc.invert(pc.is_in(pc.ascii_lower(cells), pa.array(_NULL_VALUES))), cells
    )


def _null_unless(condition: pa.Array, values: pa.Array) -> pa.Array:
    return pc.if_else(condition, values, pa.scalar(None, values.type))


def _append_columns(
    batch: pa.RecordBatch, columns: Mapping[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        [*batch.columns, *columns.values()], [*batch.schema.names, *columns]
    )
