"""Standings, strength ratings and tracking coverage derived from final scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    signum,
    struct,
    try_divide,
    when,
    year,
)

from pitchlake.functions.columns import all_present
from pitchlake.operators.joins import join_summary
from pitchlake.operators.linear import solve_systems
from pitchlake.operators.ordering import add_rank
from pitchlake.operators.staging import checkpoint
from pitchlake.views import games_with_teams

_GAME_JOIN_KEYS = ["game_date", "home_team_name", "visiting_team_name"]


def filter_final_games(scores: DataFrame) -> DataFrame:
    """Keep final games that have a date, both scores and two different teams."""
    return scores.filter(
        (col("game_status") == "FINAL")
        & all_present("game_date", "home_team_score", "visiting_team_score")
        & (col("home_team_name") != col("visiting_team_name"))
    )


def standings(scores: DataFrame) -> DataFrame:
    """Compute each team's record per season.

    ``place`` ranks teams by wins minus losses; tied teams share a rank.
    """
    run_differential = col("runs_for") - col("runs_against")
    records = checkpoint(
        _get_team_results(scores)
        .groupBy("season", "team_name")
        .agg(
            count_if(run_differential > 0).alias("wins"),
            count_if(run_differential < 0).alias("losses"),
            count_if(run_differential == 0).alias("ties"),
            F.sum("runs_for").alias("runs_for"),
            F.sum("runs_against").alias("runs_against"),
        )
        .withColumn("win_share", try_divide("wins", col("wins") + col("losses")))
        .withColumn("surplus", col("wins") - col("losses"))
    )
    return add_rank(records, ["season"], "surplus").drop("surplus")


def compute_strength_ratings(scores: DataFrame) -> DataFrame:
    """Compute each team's Colley ``rating`` per season, which adjusts for strength of schedule.

    The ratings solve, for every team, (2 + games) * rating - sum of the opponent's rating over its
    games = 1 + (wins - losses) / 2. The mean rating is 0.5.
    """
    net_wins = F.sum(signum(col("runs_for") - col("runs_against")))
    matchups = checkpoint(
        _get_team_results(scores)
        .groupBy("season", "team_name", "opponent_name")
        .agg(count("*").alias("game_count"), net_wins.alias("surplus"))
    )
    team_totals = matchups.groupBy("season", "team_name").agg(
        F.sum("game_count").alias("game_count"), F.sum("surplus").alias("surplus")
    )
    diagonal = team_totals.selectExpr(
        "season", "team_name", "team_name", "2 + game_count", "1 + surplus / 2"
    )
    off_diagonal = matchups.selectExpr(
        "season", "team_name", "opponent_name", "-game_count", "0"
    )
    terms = diagonal.toDF(
        "system", "unknown", "other", "coefficient", "constant"
    ).union(off_diagonal)
    ratings = solve_systems(terms).toDF("season", "team_name", "rating")
    return team_totals.drop("surplus").join(ratings, ["season", "team_name"])


def compute_tracking_coverage(
    scores: DataFrame, games: DataFrame, teams: DataFrame, pitches: DataFrame
) -> DataFrame:
    """Return the warehouse ``matched_games`` count and ``coverage`` for each final feed game.

    The feed has its own ids and no game numbers, so games are joined on date and team names.
    Coverage is the best status among the matches ('verified', 'unverified' or 'no_pitches'), or
    'untracked' if there is no match.
    """
    tracked_games = (
        pitches.select("game_id").distinct().withColumn("tracked", lit(True))
    )
    matches = (
        games_with_teams(games, teams)
        .join(tracked_games, "game_id", "left")
        .groupBy(*_GAME_JOIN_KEYS)
        .agg(
            count("*").alias("matched_games"),
            bool_or("tracked").alias("tracked"),
            bool_or(col("tracked") & col("verified")).alias("verified"),
        )
    )
    coverage = (
        when(col("verified"), "verified")
        .when(col("tracked"), "unverified")
        .when(isnotnull("matched_games"), "no_pitches")
        .otherwise("untracked")
    )
    return join_summary(
        filter_final_games(scores), matches, _GAME_JOIN_KEYS, "left"
    ).select(
        col("game_id").alias("feed_game_id"),
        *_GAME_JOIN_KEYS,
        coalesce("matched_games", lit(0)).alias("matched_games"),
        coverage.alias("coverage"),
    )


def _get_team_results(scores: DataFrame) -> DataFrame:
    """Unpivot each final game into two rows, one per team."""
    team_structs = (
        struct(
            col(f"{side}_team_name").alias("team_name"),
            col(f"{opponent_side}_team_name").alias("opponent_name"),
            col(f"{side}_team_score").cast("bigint").alias("runs_for"),
            col(f"{opponent_side}_team_score").cast("bigint").alias("runs_against"),
        )
        for side, opponent_side in (("home", "visiting"), ("visiting", "home"))
    )
    return filter_final_games(scores).select(
        year("game_date").alias("season"), inline(array(*team_structs))
    )
