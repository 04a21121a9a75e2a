"""Bulk execution of all logged player, game, team and ballpark searches."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, get, lit, struct

from pitchlake import views
from pitchlake.functions.ids import fingerprint
from pitchlake.functions.numbers import ceil_div
from pitchlake.operators.joins import join_many_to_many, join_summary
from pitchlake.operators.ordering import number_rows, split_ranges_by_block, take_ranges
from pitchlake.operators.staging import checkpoint
from pitchlake.search.endpoints import (
    BALLPARK_SEARCH,
    GAME_SEARCH,
    PLAYER_SEARCH,
    TEAM_SEARCH,
    Endpoint,
)
from pitchlake.search.requests import parse_valid_requests
from pitchlake.search.term_index import match_searches, passes_filters


def answer_player_searches(
    requests: DataFrame, players: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each valid player search's requested page, with ``total`` and ``pages`` counts."""
    columns = ["player_id", "player_name", "team_name"]
    df = views.players_with_team(players, teams)
    results = _execute_searches(
        parse_valid_requests(requests, PLAYER_SEARCH), df, PLAYER_SEARCH, columns
    )
    page_count = ceil_div(col("total"), col("limit")).alias("pages")
    return results.select("request_id", "place", *columns, "total", page_count)


def answer_game_searches(
    requests: DataFrame, games: DataFrame, teams: DataFrame, ballparks: DataFrame
) -> DataFrame:
    """Return each valid game search's requested page, with its ``total`` match count."""
    columns = [
        "game_id",
        "home_team_name",
        "visiting_team_name",
        "ballpark_name",
        "game_date",
    ]
    df = views.games_with_names(games, teams, ballparks)
    results = _execute_searches(
        parse_valid_requests(requests, GAME_SEARCH, teams), df, GAME_SEARCH, columns
    )
    return results.select("request_id", "place", *columns, "total")


def answer_directory_searches(
    requests: DataFrame, teams: DataFrame, ballparks: DataFrame
) -> DataFrame:
    """Return each valid team or ballpark search's matches, as ``match_id`` and ``match_name``."""

    def search_endpoint(endpoint: Endpoint, df: DataFrame) -> DataFrame:
        columns = [endpoint.id_column, endpoint.sort_column]
        return (
            _execute_searches(
                parse_valid_requests(requests, endpoint), df, endpoint, columns
            )
            .select("request_id", "place", lit(endpoint.name), *columns)
            .toDF("request_id", "place", "endpoint", "match_id", "match_name")
        )

    team_results = search_endpoint(
        TEAM_SEARCH, views.teams_with_ballpark(teams, ballparks)
    )
    return team_results.union(search_endpoint(BALLPARK_SEARCH, ballparks))


def _execute_searches(
    requests: DataFrame, df: DataFrame, endpoint: Endpoint, columns: list[str]
) -> DataFrame:
    """Return each request's page of results, deduplicating searches by filters and sort order.

    The table is ranked once in each direction and split into blocks. A first pass only counts
    matches per search and block. Matches are then recomputed and sorted for just the few blocks
    that overlap a requested page.
    """
    operands = (
        rule.operand(col("given")[rule.name]).alias(rule.name)
        for rule in endpoint.filters
    )
    keyed_requests = checkpoint(
        requests.withColumn("operands", struct(*operands)).withColumn(
            "search_id", fingerprint("operands", "descending")
        )
    )
    searches = keyed_requests.select("search_id", "operands", "descending").distinct()
    df = _assign_blocks(checkpoint(df), endpoint)
    search_window = Window.partitionBy("search_id").orderBy("block")
    block_counts = checkpoint(
        match_searches(df, searches, endpoint.filters)
        .groupBy(
            "search_id", get("blocks", col("descending").cast("int")).alias("block")
        )
        .count()
        .withColumn("before", F.sum("count").over(search_window) - col("count"))
    )
    totals = block_counts.groupBy("search_id").agg(F.sum("count").alias("total"))
    pages = join_summary(keyed_requests, totals, ["search_id"]).selectExpr(
        "request_id",
        *searches.columns,
        "given.limit",
        "total",
        "first_place AS first_rank",
        "least(last_place, total) AS last_rank",
    )
    ranges = split_ranges_by_block(pages, block_counts, "search_id")
    ranges = checkpoint(ranges.withColumn("slot", fingerprint("search_id", "block")))
    requested_blocks = ranges.select(
        "slot", "block", "operands", "descending"
    ).distinct()
    matches = (
        df.withColumn("block", explode("blocks"))
        .transform(join_many_to_many, requested_blocks, "block")
        .filter(passes_filters(endpoint.filters))
    )
    return take_ranges(
        matches.select("slot", "descending", *columns),
        ranges.drop(*searches.columns).withColumnRenamed("total", "matches"),
        "slot",
        endpoint.ordering(col("descending")),
    ).selectExpr(
        "request_id", "before + rank AS place", "matches AS total", "limit", *columns
    )


def _assign_blocks(df: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Add ``blocks``: each row's block ids for ascending (even) and descending (odd) order."""
    block_size = math.isqrt(df.count()) + 1
    ranked = number_rows(df, endpoint.ordering(lit(False)), "rising")
    ranked = number_rows(ranked, endpoint.ordering(lit(True)), "falling")
    block_ids = expr(
        f"array(2 * (rising DIV {block_size}), 2 * (falling DIV {block_size}) + 1)"
    )
    return ranked.withColumn("blocks", block_ids).drop("rising", "falling")
