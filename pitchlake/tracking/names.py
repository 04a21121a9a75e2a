"""Parsing of tracking file names: ``YYYYMMDD-<ballpark>-<game number>[suffixes].csv``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    greatest,
    isnotnull,
    lit,
    min_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    row_number,
    struct,
    substring_index,
    timestamp_micros,
    translate,
    unix_micros,
    when,
)

from pitchlake.functions.times import parse_date
from pitchlake.tracking.layouts import PITCH_FILE, POSITIONING_FILE

OTHER_KIND = "other"

_UNVERIFIED_SUFFIX = "_unverified"
_FILE_NAME_PATTERN = rf"(?s)\A(([0-9]{{8}})-(.+)-([0-9]{{1,2}}))({_UNVERIFIED_SUFFIX})?(_playerpositioning_FHC)?\.csv\z"
_FILE_NAME_GROUPS = ("stem", "date", "ballpark", "number", "unverified", "positioning")


def _extract_name_part(part: str) -> Column:
    file_name = substring_index("file_key", "/", -1)
    return regexp_extract(
        file_name, _FILE_NAME_PATTERN, _FILE_NAME_GROUPS.index(part) + 1
    )


def arrival_order() -> Column:
    """Return the sort key for applying files: arrival time, with the file key as tiebreaker."""
    return struct("arrived_at", "file_key")


def classify_files(files: DataFrame) -> DataFrame:
    """Add ``file_kind``, ``name_date``, ``ballpark_name``, ``daily_game_number`` and ``verified``.

    A file with a malformed name or an invalid date gets kind 'other' and null in the remaining
    columns. The file's directory and content are ignored.
    """
    name_date = parse_date(
        regexp_replace(_extract_name_part("date"), "(....)(..)(..)", "$1-$2-$3")
    )
    is_valid_name = isnotnull("name_date")
    kind = (
        when(~is_valid_name, OTHER_KIND)
        .when(_extract_name_part("positioning") == "", PITCH_FILE.kind)
        .otherwise(POSITIONING_FILE.kind)
    )
    return files.withColumn("name_date", name_date).withColumns(
        {
            "file_kind": kind,
            "ballpark_name": when(is_valid_name, _extract_name_part("ballpark")),
            "daily_game_number": when(
                is_valid_name, _extract_name_part("number").try_cast("int")
            ),
            "verified": when(is_valid_name, _extract_name_part("unverified") == ""),
        }
    )


def sibling_candidates(files: DataFrame) -> DataFrame:
    """Return the four candidate pitch file keys for each classified positioning file.

    ``candidate`` ranks them from 1. The game day's directory precedes the next day's, where the
    vendor puts late games, and within a directory the verified file name comes first.
    """
    candidate_keys = [
        concat(
            translate(date_add("name_date", day_offset).cast("string"), "-", "/"),
            lit("/CSV/"),
            _extract_name_part("stem"),
            lit(f"{suffix}.csv"),
        )
        for day_offset in (0, 1)
        for suffix in ("", _UNVERIFIED_SUFFIX)
    ]
    return (
        files.filter(col("file_kind") == POSITIONING_FILE.kind)
        .select(
            "file_key",
            posexplode(array(*candidate_keys)).alias("candidate", "sibling_key"),
        )
        .withColumn("candidate", col("candidate") + 1)
    )


def resolve_siblings_as_of_arrival(landed_files: DataFrame) -> DataFrame:
    """Resolve each file's ``sibling_key`` and effective arrival time with point-in-time semantics.

    A positioning file is matched to its top-ranked candidate that landed before it. If there is
    none, it is matched to the next candidate to land and treated as arriving just after it. Files
    landing in the same millisecond are spaced a microsecond apart so ``arrived_at`` alone orders them.
    """
    files = landed_files.select("file_key", arrival_order().alias("own"))
    sibling_arrived_first = col("theirs") < col("own")
    priority = struct(
        ~sibling_arrived_first, when(sibling_arrived_first, col("candidate")), "theirs"
    )
    siblings = (
        sibling_candidates(classify_files(files))
        .join(files, "file_key")
        .join(files.toDF("sibling_key", "theirs"), "sibling_key")
        .groupBy("file_key")
        .agg(min_by("theirs", priority).alias("sibling"))
    )
    is_deferred = col("turn") != col("own")
    tiebreak_window = Window.partitionBy("turn.arrived_at").orderBy(
        "turn.file_key", is_deferred, "own"
    )
    effective_at = timestamp_micros(
        unix_micros("turn.arrived_at") + row_number().over(tiebreak_window) - 1
    )
    return (
        files.join(siblings, "file_key", "left")
        .withColumn("turn", greatest("own", "sibling"))
        .withColumn("sibling_key", col("sibling.file_key"))
        .select("file_key", effective_at.alias("arrived_at"), "sibling_key")
    )
