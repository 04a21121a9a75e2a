"""Queries for the five search endpoints and the search request log.

The ``search_*`` functions take their endpoint's parameters as keyword arguments. If none are
given, each uses the default search described in its docstring.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pitchlake.operators.staging import ensure_min_partitions
from pitchlake.search import bulk, bulk_pitches, single
from pitchlake.search.requests import validate_requests
from pitchlake.session import new_scratch_path
from pitchlake.sources.tables import load_table, load_tables
from pitchlake.sources.warehouse import Warehouse


def search_players(
    spark: SparkSession, data_dir: str, **parameters: object
) -> DataFrame:
    """Search players. Defaults to right-handed batters with an 'e' in their last name."""
    defaults = {"player_name": "e%,", "player_batting_handedness": "Right"}
    tables = load_tables(spark, data_dir, "players", "teams")
    return single.search_players(*tables, **parameters or defaults)


def search_games(spark: SparkSession, data_dir: str, **parameters: object) -> DataFrame:
    """Search games. Defaults to Guest Squad's latest away games from January to September."""
    defaults = {
        "visiting_team_name": "Guest Squad",
        "ballpark_name": "a",
        "date": "202_-0",
    }
    tables = load_tables(spark, data_dir, "games", "teams", "ballparks")
    return single.search_games(*tables, **parameters or defaults)


def search_teams(spark: SparkSession, data_dir: str, **parameters: object) -> DataFrame:
    """Search teams. Defaults to north league 'Falls' teams whose home ballpark matches 'Park'."""
    defaults = {"team_name": "Falls", "league": "north", "home_ballpark_name": "%Park"}
    tables = load_tables(spark, data_dir, "teams", "ballparks")
    return single.search_teams(*tables, **parameters or defaults)


def search_ballparks(
    spark: SparkSession, data_dir: str, **parameters: object
) -> DataFrame:
    """Search ballparks. Defaults to the first 25 matching name 'Park', city 'Bay' and state 'Q'."""
    defaults = {"ballpark_name": "Park", "city": "Bay", "state": "Q", "limit": 25}
    return single.search_ballparks(
        load_table(spark, data_dir, "ballparks"), **parameters or defaults
    )


def validate_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged search request and report any invalid parameters."""
    return validate_requests(*load_tables(spark, data_dir, "search_requests", "teams"))


def answer_pitch_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of results for each valid logged pitch search."""
    tables = load_tables(spark, data_dir, "search_requests", "pitches")
    return bulk_pitches.answer_pitch_searches(*tables)


def count_pitch_search_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches and result pages for each valid logged pitch search."""
    tables = load_tables(spark, data_dir, "search_requests", "pitches")
    return bulk_pitches.count_pitch_matches(*tables)


def answer_player_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of results for each valid logged player search."""
    tables = load_tables(spark, data_dir, "search_requests", "players", "teams")
    return bulk.answer_player_searches(*tables)


def answer_game_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of results for each valid logged game search."""
    tables = load_tables(
        spark, data_dir, "search_requests", "games", "teams", "ballparks"
    )
    return bulk.answer_game_searches(*tables)


def answer_directory_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches for each valid logged team or ballpark search."""
    tables = load_tables(spark, data_dir, "search_requests", "teams", "ballparks")
    return bulk.answer_directory_searches(*tables)
