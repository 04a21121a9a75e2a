"""Unit tests for identification, file load decisions, rosters and landing manifests."""

from datetime import date

import pytest

from pitchlake.tracking import vendor
from tests.support import at, rows, table
from tests.tracking_files import (
    BALLPARKS,
    TEAMS,
    files,
)


def decide_files_sequentially(file_kinds, is_loaded, is_verified):
    """Return the load decisions for a game's files, in order, and its final verified status.

    File kinds are 'U' (unverified), 'V' (verified) and 'P' (positioning).
    """
    decisions = []
    for kind in file_kinds:
        if kind == "P":
            decisions.append("overlay")
        else:
            is_correction = kind == "V" and not is_verified
            decisions.append(
                "insert" if not is_loaded else "update" if is_correction else "skip"
            )
            is_loaded, is_verified = True, is_verified or kind == "V"
    return [decision if is_loaded else "hold" for decision in decisions], is_verified


@pytest.fixture
def listings(spark):
    listing_rows = [
        ("/v3/2024/12/31/CSV", "a.csv", at("2025-01-01T02"), None),
        ("/v3/2024/12/31/CSV", "a.csv", at("2025-01-01T01"), 7),
        ("/v3/2024/12/31/CSV", "landed.csv", at("2025-01-01"), 1),
        ("/v3/2024/12/01/CSV", "landed.csv", at("2025-01-01"), 1),
        ("/v3/2025/01/01/CSV", "today.csv", at("2025-01-01"), 1),
        ("/v3/2024/02/30/CSV", "no such day.csv", at("2025-01-01"), 1),
    ]
    return table(spark, "vendor_files", listing_rows), files(
        spark, {"2024/12/31/CSV/landed.csv": ""}
    )


def test_daily_run_selects_new_files_from_previous_day(listings):
    result_df = vendor.find_files_to_land(*listings, date(2025, 1, 1))
    assert rows(result_df, "file_key", "first_listed_at", "size_bytes") == [
        ("2024/12/31/CSV/a.csv", at("2025-01-01T01"), 7)
    ]


def test_manifests_are_partitioned_by_day_without_duplicate_keys(
    spark, listings, tmp_path
):
    vendor.write_manifests(
        vendor.find_files_to_land(*listings, date(2025, 1, 1)), str(tmp_path)
    )
    vendor.write_manifests(
        vendor.find_files_to_backfill(*listings, date(2025, 1, 1)), str(tmp_path)
    )
    assert rows(spark.read.parquet(str(tmp_path)), "folder_date", "file_key") == [
        (date(2024, 12, 1), "2024/12/01/CSV/landed.csv"),
        (date(2024, 12, 31), "2024/12/31/CSV/a.csv"),
    ]
