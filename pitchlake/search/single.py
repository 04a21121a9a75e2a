"""Execution of individual searches.

Each function takes its endpoint's parameters as optional keyword arguments. Invalid ones raise
:class:`~pitchlake.search.endpoints.InvalidSearch` before any data is read. Every row includes
``place``, its 1-based position in the full result.
"""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, count, lit, struct

from pitchlake import views
from pitchlake.functions.numbers import ceil_div
from pitchlake.operators.cleaning import scrub_nan
from pitchlake.operators.ordering import paginate
from pitchlake.schemas import PITCHES
from pitchlake.search.endpoints import (
    BALLPARK_SEARCH,
    GAME_SEARCH,
    PITCH_SEARCH,
    PLAYER_SEARCH,
    TEAM_SEARCH,
    Endpoint,
    pitch_ordering,
)


def search_pitches(
    pitches: DataFrame,
    folders_dated: Callable[[date, date], Column] = lambda start, end: lit(True),
    /,
    **parameters: object,
) -> DataFrame:
    """Return a page of pitches with all columns, NaN as null, and the ``total`` match count.

    A date range applies only if both bounds are given. Pitches are sorted by date first, so daily
    counts, which scan only the filter columns, identify the dates the page spans. The remaining
    columns are then read for those dates only. ``folders_dated`` builds a partition pruning
    predicate for a date range, as ``Warehouse.months_dated`` does.
    """
    validated_params = PITCH_SEARCH.check(parameters)
    pitch_date = col("pitch_date")
    matches = pitches.filter(PITCH_SEARCH.condition(validated_params))
    if "date_range_start" in validated_params and "date_range_end" in validated_params:
        date_range = (
            validated_params["date_range_start"],
            validated_params["date_range_end"],
        )
        matches = matches.filter(
            pitch_date.between(*date_range) & folders_dated(*date_range)
        )
    if "date" in validated_params:
        matches = matches.filter(
            folders_dated(validated_params["date"], validated_params["date"])
        )

    daily_counts = dict(matches.groupBy(pitch_date).count().collect())
    offset = (validated_params["page"] - 1) * validated_params["limit"]
    page_dates, preceding_count = _find_page_dates(
        daily_counts, offset, validated_params["limit"]
    )
    date_filter = pitch_date.isin([d for d in page_dates if d]) | (
        pitch_date.isNull() & lit(None in page_dates)
    )
    if page_dates and None not in page_dates:
        date_filter &= folders_dated(min(page_dates), max(page_dates))

    # Break ties on the remaining columns to make pagination deterministic.
    order = [
        *pitch_ordering(lit(validated_params["order"] == "DESC")),
        *map(asc_nulls_last, PITCHES),
    ]
    candidates = scrub_nan(matches.filter(date_filter))
    return paginate(
        candidates, order, offset - preceding_count, validated_params["limit"]
    ).selectExpr(
        f"place + {preceding_count} AS place",
        f"{sum(daily_counts.values())}L AS total",
        *PITCHES,
    )


def search_players(
    players: DataFrame, teams: DataFrame, **parameters: object
) -> DataFrame:
    """Return a page of players sorted by name, with their team, ``total`` matches and ``pages``."""
    validated_params = PLAYER_SEARCH.check(parameters)
    page, total = _execute_search(
        views.players_with_team(players, teams), PLAYER_SEARCH, validated_params
    )
    return page.withColumn("total", total).select(
        "place",
        "player_id",
        "player_name",
        "player_pitching_handedness",
        "player_batting_handedness",
        "team_name",
        "total",
        ceil_div(col("total"), validated_params["limit"]).alias("pages"),
    )


def search_games(
    games: DataFrame, teams: DataFrame, ballparks: DataFrame, **parameters: object
) -> DataFrame:
    """Return a page of games by date, with ``total`` matches. ``date='2024-06'`` finds a month."""
    validated_params = GAME_SEARCH.check(parameters)
    page, total = _execute_search(
        views.games_with_names(games, teams, ballparks), GAME_SEARCH, validated_params
    )
    return page.select(
        "place",
        "game_id",
        "home_team_name",
        "visiting_team_name",
        "ballpark_name",
        "game_date",
        total.alias("total"),
    )


def search_teams(
    teams: DataFrame, ballparks: DataFrame, **parameters: object
) -> DataFrame:
    """Return teams sorted by name with a home ``ballpark`` struct, excluding teams without one."""
    validated_params = TEAM_SEARCH.check(parameters)
    page, _ = _execute_search(
        views.teams_with_ballpark(teams, ballparks), TEAM_SEARCH, validated_params
    )
    ballpark = struct(*views.BALLPARK_FIELDS).alias("ballpark")
    return page.select("place", "team_id", "team_name", "league", ballpark)


def search_ballparks(ballparks: DataFrame, **parameters: object) -> DataFrame:
    """Return matching ballparks sorted by name."""
    page, _ = _execute_search(
        ballparks, BALLPARK_SEARCH, BALLPARK_SEARCH.check(parameters)
    )
    return page.select(
        "place", "ballpark_id", "ballpark_name", "dimensions", "city", "state_code"
    )


def _execute_search(
    df: DataFrame, endpoint: Endpoint, params: Mapping
) -> tuple[DataFrame, Column]:
    """Return the requested page and a scalar subquery that counts all matches."""
    matches = df.filter(endpoint.condition(params))
    offset = (params["page"] - 1) * params["limit"] if endpoint.paged else 0
    order = endpoint.ordering(lit(params["order"] == "DESC"))
    return (
        paginate(matches, order, offset, params["limit"]),
        matches.agg(count("*")).scalar(),
    )


def _find_page_dates(
    daily_counts: Mapping[date | None, int], offset: int, limit: int
) -> tuple[list[date | None], int]:
    """Return the dates the page spans and the number of matches on earlier dates."""
    page_dates = []
    preceding_count = 0
    running_total = 0
    for day in sorted(daily_counts, key=lambda day: (day is None, day)):
        if running_total + daily_counts[day] <= offset:
            preceding_count += daily_counts[day]
        elif running_total < offset + limit:
            page_dates.append(day)
        running_total += daily_counts[day]
    return page_dates, preceding_count
