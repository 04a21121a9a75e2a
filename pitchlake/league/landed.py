"""Load scores, standings and leaders from a landing zone with one JSON file per fetch.

File keys have the form ``<feed>/season=<season>/<YYYY-MM>/<epoch microseconds>_<fetch id>.json``.
For files named differently, the modification time is used as the fetch time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnull,
    regexp_extract,
    substring_index,
    timestamp_micros,
    try_url_decode,
    unix_micros,
    url_encode,
    xxhash64,
)

from pitchlake.functions.times import month_label, utc_date
from pitchlake.league.feeds import ANY_OBJECT, REFUSALS, read_bodies, record_refusals
from pitchlake.league.scoreboard import Scoreboard
from pitchlake.league.snapshots import (
    PUBLISHED_NAMES,
    publish_snapshots,
    get_published_table,
)
from pitchlake.operators.staging import materialize, temporary_stages
from pitchlake.sources.layers import LayeredTable
from pitchlake.sources.objects import (
    list_objects,
    read_objects,
    subfolders,
    write_objects,
)

LANDED_FEEDS = ("scoreboard", *PUBLISHED_NAMES)

_FILE_NAME_PATTERN = r"/(-?[0-9]{1,18})_(-?[0-9]+)\.json\z"


def land_fetches(documents: DataFrame, landing_dir: str) -> int:
    """Write each ``LANDED_FEEDS`` fetch to the landing zone. A null body becomes an empty file."""
    key = format_string(
        "%s/season=%s/%s/%s_%s.json",
        "feed",
        url_encode("season"),
        month_label(utc_date("fetched_at")),
        unix_micros("fetched_at"),
        "fetch_id",
    )
    fetches = documents.filter(col("feed").isin(*LANDED_FEEDS)).fillna(
        "", ["season", "body"]
    )
    return write_objects(fetches.withColumn("key", key), landing_dir, "key", "body")


def load_feeds(spark: SparkSession, landing_dir: str, site_dir: str) -> None:
    """Incrementally update the scores and published documents from unprocessed files.

    Only a newer fetch overwrites data, so files may arrive out of order. Unparseable files are
    quarantined. Files are marked as processed last, and all earlier steps are idempotent.
    """
    processed = LayeredTable(spark, f"{site_dir}/loaded_feed_files", {"key": "string"})
    folders = subfolders(spark, landing_dir, depth=3)
    folders = [folder for folder in folders if folder.partition("/")[0] in LANDED_FEEDS]
    new_files = list_objects(spark, landing_dir, folders).join(
        processed.read(), "key", "left_anti"
    )
    with temporary_stages():
        documents = materialize(
            _files_to_fetches(read_objects(new_files, landing_dir, "key", "body"))
        )
        if documents.isEmpty():
            return
        Scoreboard(spark, site_dir).update(documents)
        for feed in PUBLISHED_NAMES:
            rejections = LayeredTable(spark, f"{site_dir}/{feed}_refusals", REFUSALS)
            record_refusals(_get_unreadable_fetches(documents, feed), rejections)
            publish_snapshots(documents, feed, site_dir)
        processed.add(documents)


def read_site_contents(spark: SparkSession, site_dir: str) -> DataFrame:
    """Return all stored games and published documents by ``item_key``, with their source fetch."""
    fetch_columns = ("fetch_id", "fetched_at")
    state_columns = ("game_status", "home_team_score", "visiting_team_score")
    games = Scoreboard(spark, site_dir).entries()
    contents = games.selectExpr(
        "'scoreboard' AS feed", "game_id AS item_key", *fetch_columns, *state_columns
    )
    for feed in PUBLISHED_NAMES:
        columns = (
            f"'{feed}' AS feed",
            "object_key AS item_key",
            *fetch_columns,
            "member_names",
        )
        documents = (
            get_published_table(spark, feed, site_dir).read().selectExpr(*columns)
        )
        contents = contents.unionByName(documents, allowMissingColumns=True)
    return contents


def _files_to_fetches(files: DataFrame) -> DataFrame:
    micros, fetch_id = (
        regexp_extract("key", _FILE_NAME_PATTERN, n).try_cast("bigint") for n in (1, 2)
    )
    return files.select(
        "key",
        coalesce(fetch_id, xxhash64("key")).alias("fetch_id"),
        substring_index("key", "/", 1).alias("feed"),
        try_url_decode(regexp_extract("key", "/season=([^/]*)/", 1)).alias("season"),
        coalesce(timestamp_micros(micros), "modified_at").alias("fetched_at"),
        "body",
    )


def _get_unreadable_fetches(documents: DataFrame, feed: str) -> DataFrame:
    malformed = read_bodies(documents, feed, ANY_OBJECT).filter(isnull("content"))
    columns = (
        "int(NULL) AS entry_position",
        "'unreadable_body' AS reason",
        "body AS refused_text",
    )
    return malformed.selectExpr("fetch_id", "fetched_at", *columns)
