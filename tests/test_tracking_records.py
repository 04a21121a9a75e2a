"""Tests for file name classification, CSV dialect handling and record rejection reasons.

The malformed cells and files are synthetic.
"""

import csv
import math
import re
from datetime import date

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pitchlake.tracking import csv_batches, records
from pitchlake.tracking.layouts import PITCH_FILE, POSITIONING_FILE
from tests.support import get_physical_plan, rows
from tests.tracking_files import (
    PITCH_HEADERS,
    POSITIONING_SUFFIX,
    POSITIONING_HEADERS,
    csv_text,
    files,
    key,
    make_pitch_csv,
    make_positioning_csv,
)


def parse_cell(header, cell):
    """Parse a record with the given cell and return its value and rejection reason."""
    headers_by_type = {
        "string": ["Notes"],
        "date": ["Date"],
        "int": ["Outs", "PitchNo"],
        "double": ["Angle"],
    }
    text = csv_text(["Notes", "Date", "Outs", "PitchNo", "Angle"], [{header: cell}])
    batch = pa.record_batch({"file_kind": ["pitch"], "csv_text": [text]})
    (record,) = next(
        csv_batches.parse_files([batch], {"pitch": headers_by_type})
    ).to_pylist()
    (cell_type,) = (
        name for name, headers in headers_by_type.items() if header in headers
    )
    return record["parsed"][cell_type][0], record["reason"]


def test_large_files_are_parsed_individually_and_small_files_are_batched():
    large_csv = make_pitch_csv({"Notes": "x" * 2**20}, {})
    small_csv = make_pitch_csv({}, {})
    texts = [large_csv, large_csv, small_csv, small_csv, small_csv]
    batch = pa.record_batch({"file_kind": ["pitch"] * 5, "csv_text": texts})
    parsed = csv_batches.parse_files([batch], {"pitch": PITCH_FILE.headers_by_type})
    assert [chunk["record_number"].to_pylist() for chunk in parsed] == [
        [1, 2],
        [1, 2],
        [1, 2] * 3,
    ]


def test_layouts_contain_vendor_headers():
    assert (len(set(PITCH_HEADERS)), len(set(POSITIONING_HEADERS))) == (150, 28)
    assert {"PositionAt110X", "HitTrajectoryXc0", "vz0", "Top/Bottom"} < set(
        PITCH_HEADERS
    )
    assert {"1B_Name", "SS_PositionAtReleaseZ", "PitcherTeam"} < set(
        POSITIONING_HEADERS
    )


def test_file_name_classification_requires_full_match(spark):
    day = date(2024, 2, 29)
    expected = {
        "20240229-Twin-Hills-12.csv": ("pitch", day, "Twin-Hills", 12, True),
        "a/20240229-A_1-2_unverified.csv": ("pitch", day, "A_1", 2, False),
        "a/20240229-A-1_playerpositioning_FHC.csv": ("positioning", day, "A", 1, True),
    }
    bad_names = [
        "20230229-A-1.csv",
        "20240229--1.csv",
        "20240229-A-123.csv",
        "20240229-A-1.CSV",
    ]
    bad_names += [
        "20240229-A-1.csv\n",
        "20240229-A-1_unverified (1).csv",
        "20240229-A-1.csv/",
        "",
    ]
    expected |= dict.fromkeys(bad_names, ("other", None, None, None, None))

    classified_df = files(spark, dict.fromkeys(expected, ""))
    columns = (
        "file_key",
        "file_kind",
        "name_date",
        "ballpark_name",
        "daily_game_number",
        "verified",
    )
    assert {row[0]: row[1:] for row in rows(classified_df, *columns)} == expected


@pytest.mark.parametrize(
    ("header", "valid", "invalid"),
    [
        (
            "Angle",
            {
                "+1.5": 1.5,
                " .5 ": 0.5,
                "5.": 5.0,
                "-2.21E3": -2210.0,
                "1e-999": 0.0,
                "NaN": None,
            },
            [
                "9O.1",
                "2,210",
                "inf",
                "1e999",
                "0x10",
                "1d",
                "1_0",
                "-",
                "1\n",
                "\t1",
                "-nan",
                "١",
            ],
        ),
        (
            "Outs",
            {"1.0": 1, "1e2": 100, "-2147483648": -(2**31), "007": 7, " ": None},
            ["1.5", "2147483648", "1e300", "one"],
        ),
        (
            "Date",
            {
                " 2024-02-29": date(2024, 2, 29),
                "0001-01-01": date(1, 1, 1),
                "nan": None,
            },
            [
                "2023-02-29",
                "2024-6-01",
                "6/29/2024",
                "0000-01-01",
                "2024-13-01",
                "20240629",
            ],
        ),
    ],
)
def test_valid_and_invalid_cells(header, valid, invalid):
    assert {cell: parse_cell(header, cell) for cell in valid} == {
        c: (v, None) for c, v in valid.items()
    }
    assert [
        cell for cell in invalid if parse_cell(header, cell) != (None, "bad_value")
    ] == []


@settings(deadline=None, database=None)
@given(st.text(' ,"\r\n\\a😀', min_size=1))
def test_text_round_trips_through_csv_quoting(cell):
    assert parse_cell("Notes", cell) == (cell, None)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("0159.+-eE", min_size=1, max_size=8))
def test_number_parsing_matches_python_float(cell):
    well_formed = re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cell, re.IGNORECASE
    )
    is_valid = well_formed and math.isfinite(float(cell))
    assert parse_cell("Angle", cell) == (
        (float(cell), None) if is_valid else (None, "bad_value")
    )


def test_layout_and_dialect_do_not_affect_parsed_records(spark):
    input_rows = [
        {"Notes": ' a "b",\r\nc\\ ', "RelSpeed": "91.5", "Outs": "2"},
        {"Notes": "nan"},
    ]
    base_csv = csv_text(PITCH_HEADERS, input_rows, lineterminator="\n")
    variants = [
        base_csv,
        base_csv.rstrip("\n"),
        "\N{BYTE ORDER MARK}\n" + base_csv.replace("\n", "\n\n", 1) + "\n\n",
        base_csv.replace("\n", ",RelSpeed\n", 1).rstrip("\n") + ",55,surplus\n",
        base_csv.rstrip(",\n"),
        csv_text(
            ["Extra", *reversed(PITCH_HEADERS)], input_rows, quoting=csv.QUOTE_ALL
        ),
    ]
    files_df = files(spark, {key(game=n): text for n, text in enumerate(variants)})
    result_df = records.read_records(files_df, PITCH_FILE).drop("file_key")

    assert result_df.count() == 2 * len(variants)
    assert rows(
        result_df.distinct(), "record_number", "pitcher", "notes", "rel_speed", "outs"
    ) == [
        (1, "Ash, Al", ' a "b",\r\nc\\ ', 91.5, 2),
        (2, "Ash, Al", "nan", None, None),
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_rejected_records_report_first_reason_and_retain_raw_cells(spark):
    text = make_pitch_csv(
        {"PitchNo": "1"},
        {"PitchNo": "2"},
        {"PitchNo": "1.0"},
        {"PitchNo": "2", "pfxx": "x", "RelSpeed": "9O", "Date": "soon"},
        {"PitchNo": "nan"},
        {"PitchNo": "", "Outs": "one"},
    )
    parsed_df = records.parse_records(
        files(spark, {key(): text, key(game=2): make_pitch_csv({})})
    )
    rejected_df = records.filter_rejected_records(parsed_df)

    assert rows(
        records.filter_valid_records(parsed_df), "record_number", "pitch_number"
    ) == [(1, 1), (2, 2), (3, 1)]
    assert rows(rejected_df, "record_number", "reason", "bad_headers") == [
        (1, "superseded", None),
        (4, "bad_value", "Date,RelSpeed,pfxx"),
        (5, "no_pitch_number", None),
        (6, "bad_value", "Outs"),
    ]
    ((headers, cells),) = rows(
        rejected_df.filter("record_number = 4"), "headers", "cells"
    )
    assert dict(zip(headers, cells, strict=True))["RelSpeed"] == "9O"


def test_placeholders_parse_as_null_in_one_field_per_file_kind(spark):
    input_rows = [
        {"PitcherSet": value, "PlayResult": value}
        for value in ("Undefined", "NAN", "undefined")
    ]
    files_df = files(
        spark,
        {
            key(): make_pitch_csv(*input_rows),
            key(POSITIONING_SUFFIX): make_positioning_csv(*input_rows),
        },
    )

    assert rows(
        records.read_records(files_df, PITCH_FILE), "pitcher_set", "play_result"
    ) == [
        (None, "NAN"),
        (None, "Undefined"),
        ("undefined", "undefined"),
    ]
    positioning_df = records.read_records(files_df, POSITIONING_FILE)
    assert rows(positioning_df, "play_result") == [(None,), (None,), ("undefined",)]
