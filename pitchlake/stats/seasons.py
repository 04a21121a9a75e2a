"""Season stat lines and leaderboards built from plate appearances. A season is a calendar year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
    try_divide,
    when,
    year,
)

from pitchlake.domains import HITS
from pitchlake.stats.appearances import UNFINISHED, count_outcomes
from pitchlake.views import players_with_team

ON_BASE = (*HITS, "Walk", "HitByPitch")

# Maps each leaderboard category to its player ID column and qualifying outcomes.
_CATEGORIES = {
    "hits": ("batter_id", HITS),
    "home_runs": ("batter_id", ("HomeRun",)),
    "strikeouts": ("pitcher_id", ("Strikeout",)),
}


def batting_lines(appearances: DataFrame) -> DataFrame:
    """Compute each batter's season totals and rates. A rate is null when its denominator is 0."""
    at_bats = count("*") - count_outcomes("Walk", "HitByPitch", "Sacrifice")
    total_bases = F.sum(array_position(lit(list(HITS)), col("outcome")))
    return (
        _with_season(appearances)
        .filter(isnotnull("batter_id") & (col("outcome") != UNFINISHED))
        .groupBy("season", "batter_id")
        .agg(
            count("*").alias("appearances"),
            at_bats.alias("at_bats"),
            count_outcomes(*HITS).alias("hits"),
            count_outcomes("HomeRun").alias("home_runs"),
            count_outcomes("Walk").alias("walks"),
            count_outcomes("Strikeout").alias("strikeouts"),
            try_divide(count_outcomes(*HITS), at_bats).alias("batting_average"),
            (count_outcomes(*ON_BASE) / count("*")).alias("on_base_rate"),
            try_divide(total_bases, at_bats).alias("slugging"),
        )
    )


def pitching_lines(appearances: DataFrame) -> DataFrame:
    """Compute pitchers' season totals and rates, crediting each appearance to its last pitcher."""
    return (
        _with_season(appearances)
        .filter(isnotnull("pitcher_id"))
        .groupBy("season", "pitcher_id")
        .agg(
            count_distinct("game_id").alias("game_count"),
            (count("*") - count_outcomes(UNFINISHED)).alias("batters_faced"),
            count_outcomes(*HITS).alias("hits"),
            count_outcomes("Walk").alias("walks"),
            count_outcomes("Strikeout").alias("strikeouts"),
            *(F.sum(name).alias(name) for name in ("pitch_count", "outs_made", "runs")),
        )
        .withColumn("whip", try_divide(3 * (col("walks") + col("hits")), "outs_made"))
        .withColumn("runs_per_nine", try_divide(27 * col("runs"), "outs_made"))
    )


def season_leaders(
    appearances: DataFrame, players: DataFrame, teams: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each season's ``top_n`` players by hits, home runs and strikeouts. Ties share a rank.

    Spark applies the rank limit in each task before the shuffle, avoiding a full leaderboard sort.
    """
    credited_player_ids = (
        when(col("outcome").isin(*outcomes), col(player_column)).alias(category)
        for category, (player_column, outcomes) in _CATEGORIES.items()
    )
    rank = F.rank().over(
        Window.partitionBy("season", "category").orderBy(desc("total"))
    )
    player_names = players_with_team(players, teams).select(
        "player_id", "player_name", "team_name"
    )
    return (
        _with_season(appearances)
        .unpivot("season", list(credited_player_ids), "category", "player_id")
        .filter(isnotnull("player_id"))
        .groupBy("season", "category", "player_id")
        .agg(count("*").alias("total"))
        .withColumn("place", rank)
        .filter(col("place") <= top_n)
        .withColumn("place", col("place").cast("bigint"))
        .join(player_names, "player_id", "left")
        .select(
            "season",
            "category",
            "player_id",
            "place",
            "total",
            "player_name",
            "team_name",
        )
    )


def _with_season(appearances: DataFrame) -> DataFrame:
    return appearances.filter(isnotnull("pitch_date")).withColumn(
        "season", year("pitch_date")
    )
