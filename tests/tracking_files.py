"""Tracking file builders and a small test league. All names and measurements are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pitchlake.tracking.layouts import PITCH_FILE, POSITIONING_FILE, header_of
from pitchlake.tracking.names import classify_files
from tests.support import at, table

PITCH_HEADERS = [header_of(field) for field in PITCH_FILE.fields]
POSITIONING_HEADERS = [header_of(field) for field in POSITIONING_FILE.fields]

UNVERIFIED_SUFFIX = "_unverified"
VERIFIED_SUFFIX = ""
POSITIONING_SUFFIX = "_unverified_playerpositioning_FHC"

TEAMS = [
    ("t-oak", "OAK", "Oaks"),
    ("t-elm", "ELM", "Elms"),
    ("t-elm2", "ELM", "Elms again"),
]
BALLPARKS = [("b-grove", "Grove"), ("b-twin", "Twin-Hills")]

_DEFAULT_CELLS = {
    "Date": "2024-06-29",
    "HomeTeam": "OAK",
    "AwayTeam": "ELM",
    "Pitcher": "Ash, Al",
    "PitcherTeam": "OAK",
    "Batter": "Birch, Bo",
    "BatterTeam": "ELM",
}


def key(
    suffix: str = UNVERIFIED_SUFFIX, game: int = 1, folder: str = "2024/06/30"
) -> str:
    """Return the tracking file key for a game played on 29 June 2024."""
    return f"{folder}/CSV/20240629-Grove-{game}{suffix}.csv"


def csv_text(
    headers: Sequence[str], records: Iterable[Mapping], **dialect: object
) -> str:
    """Serialize records as CSV, filling in default values. Pitch numbers start at 1 by default."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, headers, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(
        {**_DEFAULT_CELLS, "PitchNo": n, **row} for n, row in enumerate(records, 1)
    )
    return buffer.getvalue()


def make_pitch_csv(*records: Mapping) -> str:
    """Return the CSV contents of a pitch file with the given records."""
    return csv_text(PITCH_HEADERS, records)


def make_positioning_csv(*records: Mapping) -> str:
    """Return the CSV contents of a positioning file with the given records."""
    return csv_text(POSITIONING_HEADERS, records)


def files(
    spark: SparkSession, contents: Mapping[str, str], first_minute: int = 0
) -> DataFrame:
    """Build a DataFrame of classified files with arrival times one minute apart, in input order."""
    file_rows = (
        (file_key, at("2024-07-01") + timedelta(minutes=minute), text)
        for minute, (file_key, text) in enumerate(contents.items(), first_minute)
    )
    return classify_files(table(spark, "tracking_files", file_rows))
