"""Entity resolution for players, across teams and across name spellings within a team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    left,
    length,
    lit,
    sequence,
    substr,
)

from pitchlake.functions.ids import fingerprint
from pitchlake.functions.text import name_key
from pitchlake.operators.components import connected_components
from pitchlake.operators.joins import join_summary, force_sort_merge_join
from pitchlake.operators.lookups import lookup_each
from pitchlake.schemas import ROLE_COLUMNS


def find_traded_players(players: DataFrame, pitches: DataFrame) -> DataFrame:
    """Return career totals of pitches thrown and seen for each ``name_key`` on multiple teams."""
    activity = (
        pitches.unpivot("pitch_date", ["pitcher_id", "batter_id"], "role", "player_id")
        .groupBy("player_id")
        .agg(
            count_if(col("role") == "pitcher_id").alias("thrown"),
            count_if(col("role") == "batter_id").alias("seen"),
            F.min("pitch_date").alias("first_date"),
            F.max("pitch_date").alias("last_date"),
        )
    )
    return (
        players.join(activity, "player_id", "left")
        .fillna(0, ["thrown", "seen"])
        .groupBy(name_key("player_name").alias("name_key"))
        .agg(
            count("*").alias("player_rows"),
            count_distinct("team_id").alias("team_count"),
            F.sum("thrown").alias("pitches_thrown"),
            F.sum("seen").alias("pitches_seen"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .filter(col("team_count") >= 2)
    )


def group_misspelt_players(players: DataFrame) -> DataFrame:
    """Cluster similar names, and return each player's ``surviving_id`` and ``group_size``.

    Teammates are linked if their name keys are within Levenshtein distance 1. Each connected
    component forms a group, whose smallest id is the surviving id.
    """
    components = connected_components(_find_similar_name_pairs(players)).toDF(
        "player_id", "surviving_id"
    )
    group_sizes = components.groupBy("surviving_id").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        players.join(components, "player_id", "left")
        .select(
            "player_id", coalesce("surviving_id", "player_id").alias("surviving_id")
        )
        .transform(join_summary, group_sizes, ["surviving_id"], "left")
        .fillna({"group_size": 1})
    )


def remap_player_ids(pitches: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each player id with its group's surviving id. Unmatched ids are left unchanged."""
    columns = list(ROLE_COLUMNS.values())
    id_mapping = groups.filter("player_id != surviving_id").select(
        "player_id", "surviving_id"
    )
    remapped_ids = {
        name: coalesce(col("moved")[i], name) for i, name in enumerate(columns)
    }
    joined = lookup_each(pitches, columns, id_mapping, "moved")
    return joined.withColumns(remapped_ids).drop("moved")


def _find_similar_name_pairs(players: DataFrame) -> DataFrame:
    """Return enough id pairs to connect similarly named teammates, without pairwise comparison.

    Deleting zero or one character at a position splits a name into a prefix and a suffix. Two names
    are within edit distance 1 if and only if they share such a split, so it serves as a blocking
    key. All names in a block match, so pairing each with the block's smallest id connects them.
    """
    name = col("name")
    prefix = left(name, col("at"))
    suffix = substr(name, col("at") + col("width") + 1)
    blocking_keys = (
        players.filter(isnotnull("team_id"))
        .withColumn("name", name_key("player_name"))
        .withColumn("at", explode(sequence(lit(0), length(name))))
        .withColumn("width", explode(lit([0, 1])))
        .filter(col("at") + col("width") <= length(name))
        .select("player_id", fingerprint("team_id", prefix, suffix).alias("cut"))
    )
    shared_keys = (
        blocking_keys.groupBy("cut")
        .agg(F.min("player_id").alias("smallest_id"), count("*").alias("names"))
        .filter(col("names") > 1)
    )
    return join_summary(
        force_sort_merge_join(blocking_keys), shared_keys, ["cut"]
    ).select("player_id", "smallest_id")
