"""Joined views of the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

BALLPARK_FIELDS = ("ballpark_id", "ballpark_name", "city", "state_code", "dimensions")


def players_with_team(players: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``team_name`` to every player, or null if no team matches."""
    return players.join(teams.select("team_id", "team_name"), "team_id", "left")


def games_with_teams(
    games: DataFrame, teams: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join games to teams to add ``home_team_name`` and ``visiting_team_name``."""
    for side in ("home", "visiting"):
        team_names = teams.select("team_id", "team_name").toDF(
            f"{side}_team_id", f"{side}_team_name"
        )
        games = games.join(team_names, f"{side}_team_id", how)
    return games


def games_with_names(
    games: DataFrame, teams: DataFrame, ballparks: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add team and ballpark names to games. By default, drop games with any unmatched id."""
    ballpark_names = ballparks.select("ballpark_id", "ballpark_name")
    return games_with_teams(games, teams, how).join(ballpark_names, "ballpark_id", how)


def teams_with_ballpark(teams: DataFrame, ballparks: DataFrame) -> DataFrame:
    """Inner join teams to their home ballpark to add its ``BALLPARK_FIELDS``."""
    keyed_teams = teams.withColumnRenamed("home_ballpark_id", "ballpark_id")
    return keyed_teams.join(ballparks.select(*BALLPARK_FIELDS), "ballpark_id")


def with_stored_id(
    current_df: DataFrame, previous_df: DataFrame, id_column: str
) -> DataFrame:
    """Replace the id column with ``stored_<id>``, null for rows added since ``previous_df``."""
    stored_id_column = f"stored_{id_column}"
    existing_ids = previous_df.select(col(id_column).alias(stored_id_column))
    joined_df = current_df.join(
        existing_ids, col(id_column) == col(stored_id_column), "left"
    )
    return joined_df.select(stored_id_column, *current_df.drop(id_column).columns)
