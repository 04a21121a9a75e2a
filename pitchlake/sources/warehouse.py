"""Warehouse tables: the pitches fact table, partitioned by game month, and its four dimensions."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    when,
)

from pitchlake import schemas
from pitchlake.functions.times import month_label
from pitchlake.operators.joins import broadcast_if_small
from pitchlake.operators.staging import checkpoint, run_concurrently
from pitchlake.session import configure_wide_table_scans
from pitchlake.sources.layers import MonthBounds
from pitchlake.sources.tables import Table

WAREHOUSE_TABLES = ("pitches", "games", "players", "teams", "ballparks")

UNKNOWN_MONTH = "unknown"

# Months are subpartitioned by part without splitting games. Parts added by an ingest run use its
# run number.
PITCH_PARTITION_SCHEMA: schemas.Schema = {"game_month": "string", "part": "int"}

_GAMES_PER_PARTITION = 1000

# A game can be missing its verified file, its fielder positioning data, both or neither.
_GAME_STATES = 4


class Warehouse:
    """A directory containing one :class:`Table` for each of ``WAREHOUSE_TABLES``."""

    def __init__(self, spark: SparkSession, root: str):
        configure_wide_table_scans(spark)
        self.spark = spark
        self.root = root
        self.pitches = self.table(
            "pitches",
            {**schemas.PITCHES, **PITCH_PARTITION_SCHEMA},
            *PITCH_PARTITION_SCHEMA,
        )
        self.pitch_dates = MonthBounds(spark, f"{root}/pitch_dates", "date")
        self.games = self.table("games", schemas.GAMES)
        self.players = self.table("players", schemas.PLAYERS)
        self.teams = self.table("teams", schemas.TEAMS)
        self.ballparks = self.table("ballparks", schemas.BALLPARKS)

    def table(self, name: str, schema: schemas.Schema, *partition_by: str) -> Table:
        """Return a table under the warehouse root. Jobs use this to declare their own tables."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def store(
        self,
        pitches: DataFrame,
        games: DataFrame,
        players: DataFrame,
        teams: DataFrame,
        ballparks: DataFrame,
    ) -> None:
        """Populate the warehouse from existing tables."""
        run_concurrently(
            partial(self.ballparks.replace, ballparks),
            partial(self.teams.replace, teams),
            partial(self.players.replace, players),
            partial(self.games.replace, games),
        )
        self.store_pitches(pitches, self.games.read())

    def store_pitches(self, pitches: DataFrame, games: DataFrame) -> None:
        """Write pitches partitioned by game month, overwriting only the months in the input.

        Partitioning uses the game date, not the pitch date, so a game never spans partitions. Each
        part holds at most about 1,000 games, which limits how much a later correction rewrites.
        """
        game_partitions = broadcast_if_small(
            checkpoint(_assign_game_partitions(games, pitches))
        )
        default_partition = {"game_month": UNKNOWN_MONTH, "part": 0}
        partitioned = pitches.join(game_partitions, "game_id", "left").fillna(
            default_partition
        )

        stale_partitions = []
        if self.pitches.partitions():
            existing = self.pitches.read_partitions_of(partitioned).select(
                *PITCH_PARTITION_SCHEMA
            )
            stale_partitions = existing.subtract(
                partitioned.select(*PITCH_PARTITION_SCHEMA)
            ).collect()
        self.pitch_dates.widen(
            partitioned.select("game_month", "pitch_date", "pitch_date")
        )
        self.pitches.replace(partitioned.hint("rebalance", *PITCH_PARTITION_SCHEMA))
        for partition in stale_partitions:
            self.pitches.clear(partition)

    def months_dated(self, start: date, end: date) -> Column:
        """Build a partition filter that prunes months with no pitches from ``start`` to ``end``."""
        return ~col("game_month").isin(
            self.pitch_dates.months_outside(lit(start), lit(end))
        )


def _assign_game_partitions(games: DataFrame, pitches: DataFrame) -> DataFrame:
    """Map each ``game_id`` to its ``PITCH_PARTITION_SCHEMA`` values.

    Except in small months, games are grouped by which files they are still missing. Otherwise the
    few games that receive a late file would be spread across all parts, forcing a rewrite of each.
    """
    positioned_games = (
        pitches.filter(isnotnull("detected_shift")).select("game_id").distinct()
    )
    state = when(col("verified"), 0).otherwise(2) + isnull("positioned").cast("int")
    game_states = games.join(
        positioned_games.withColumn("positioned", lit(True)), "game_id", "left"
    ).select(
        "game_id", month_label("game_date").alias("game_month"), state.alias("state")
    )
    month_total = F.sum("count").over(Window.partitionBy("game_month"))
    game_counts = (
        game_states.groupBy("game_month", "state")
        .count()
        .withColumn("in_month", month_total)
    )
    bucket = pmod(F.hash("game_id"), ceil(col("count") / _GAMES_PER_PARTITION)).cast(
        "int"
    )
    is_small_month = col("in_month") * _GAME_STATES <= _GAMES_PER_PARTITION
    part = when(is_small_month, 0).otherwise(-(bucket * _GAME_STATES + col("state")))
    return game_states.join(broadcast(game_counts), ["game_month", "state"]).select(
        "game_id", "game_month", part.alias("part")
    )
