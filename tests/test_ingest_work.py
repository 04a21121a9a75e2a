"""Tests that ingestion avoids unnecessary work, using synthetic files."""

import re
from datetime import date

from pitchlake.plans.tracking.queries import _split_into_arrival_batches
from tests.support import at, rows, table
from tests.tracking_files import files


def test_arrival_batches_are_split_by_time_then_key(spark):
    records = [
        (name, at(f"2024-07-0{day}"), name) for day, name in zip("122223", "fabcde")
    ]
    batches = _split_into_arrival_batches(table(spark, "tracking_files", records), 3)
    assert list(map(rows, batches)) == [sorted(records[n : n + 2]) for n in (0, 2, 4)]
