"""Season snapshots of standings and leaders, served by the site in the league's original format."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_union,
    arrow_udf,
    col,
    format_string,
    isnotnull,
    lit,
    map_keys,
    sort_array,
    struct,
)

from pitchlake.functions.text import full_match
from pitchlake.functions.times import iso_instant
from pitchlake.league import stamping
from pitchlake.league.feeds import ANY_OBJECT, read_bodies
from pitchlake.league.stamping import with_members
from pitchlake.operators.joins import keep_last
from pitchlake.operators.staging import checkpoint
from pitchlake.sources.objects import write_objects
from pitchlake.sources.tables import Table

cloudpickle.register_pickle_by_value(stamping)

# Maps each feed to the name that the site uses in its object keys.
PUBLISHED_NAMES = {"standings": "standings", "leaders": "league-leaders"}

_METADATA_FIELDS = ["year", "updatedAt"]
_SNAPSHOT_SCHEMA = {
    "season": "string",
    "object_key": "string",
    "fetch_id": "bigint",
    "fetched_at": "timestamp",
    "updated_at": "string",
    "member_names": "string",
    "document": "string",
}


def build_season_snapshots(documents: DataFrame, feed: str) -> DataFrame:
    """Build each season's ``document`` and ``object_key`` from the feed's latest parseable fetch.

    The document is the body with the top-level fields ``year`` and ``updatedAt`` set. All other
    fields are copied verbatim, preserving their values and types.
    """

    def add_metadata(bodies: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            map(with_members, bodies.to_pylist(), metadata.to_pylist()), pa.string()
        )

    name = PUBLISHED_NAMES[feed]
    updated_at = iso_instant("fetched_at")
    metadata = struct(
        col("season").alias(_METADATA_FIELDS[0]), updated_at.alias(_METADATA_FIELDS[1])
    )
    field_names = array_join(
        sort_array(array_union(map_keys("content"), lit(_METADATA_FIELDS))), ","
    )
    return (
        read_bodies(documents, feed, ANY_OBJECT)
        .filter(full_match("season", "[0-9]{4}") & isnotnull("content"))
        .select(
            "season",
            "fetched_at",
            "fetch_id",
            "body",
            field_names.alias("member_names"),
        )
        .transform(_get_latest_fetches)
        .withColumn("object_key", format_string(f"{name}/%s-{name}.json", "season"))
        .withColumn("updated_at", updated_at)
        .withColumn("document", arrow_udf(add_metadata, "string")("body", metadata))
        .select(*_SNAPSHOT_SCHEMA)
    )


def get_published_table(spark: SparkSession, feed: str, site_dir: str) -> Table:
    """Return the table that tracks a feed's published snapshots and their source fetches."""
    return Table(spark, f"{site_dir}/published_{feed}", _SNAPSHOT_SCHEMA)


def publish_snapshots(documents: DataFrame, feed: str, site_dir: str) -> DataFrame:
    """Publish :func:`build_season_snapshots` output and return those seasons' current snapshots.

    Seasons already published from a newer fetch, or absent from the input, are left unchanged.
    """
    published_table = get_published_table(documents.sparkSession, feed, site_dir)
    incoming = checkpoint(build_season_snapshots(documents, feed))
    published_table.replace(_get_latest_fetches(published_table.read().union(incoming)))
    current = checkpoint(published_table.read().join(incoming, "season", "left_semi"))
    write_objects(current, site_dir, "object_key", "document")
    return current.drop("fetched_at")


def _get_latest_fetches(fetches: DataFrame) -> DataFrame:
    return keep_last(fetches, ["season"], ["fetched_at", "fetch_id"])
