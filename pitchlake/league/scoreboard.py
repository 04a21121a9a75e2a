"""Build each game's latest state and change history from the scoreboard feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    try_variant_get,
    when,
)

from pitchlake.functions.json_values import is_absent_or_null, json_cast
from pitchlake.functions.text import full_match
from pitchlake.functions.times import parse_date
from pitchlake.league.feeds import (
    ENTRY_ORDER,
    REFUSALS,
    read_bodies,
    read_entries,
    record_refusals,
)
from pitchlake.operators.joins import keep_last
from pitchlake.operators.ordering import sort_into_partitions
from pitchlake.operators.staging import checkpoint, run_concurrently
from pitchlake.operators.windows import previous_value, running_sum
from pitchlake.sources.layers import LayeredTable

_BODY_SCHEMA = "struct<games: variant, schedule: variant>"

# Read all leaf fields as strings so that quoted and unquoted numbers are treated the same.
_ENTRY_SCHEMA = """struct<
    gameid: string, gamedate: string, gametime: string, field: string, timezone: string,
    homescore: string, awayscore: string,
    hometeam: struct<teamname: string>, awayteam: struct<teamname: string>,
    gamestatus: struct<status: string, inningsplayed: string, regulationinnings: string>
>"""

# Maps each game state column to its source field and data type.
_STATE_FIELDS = {
    "game_date": ("gamedate", "date"),
    "home_team_name": ("hometeam.teamname", "string"),
    "visiting_team_name": ("awayteam.teamname", "string"),
    "home_team_score": ("homescore", "int"),
    "visiting_team_score": ("awayscore", "int"),
    "game_status": ("gamestatus.status", "string"),
    "innings_played": ("gamestatus.inningsplayed", "int"),
    "regulation_innings": ("gamestatus.regulationinnings", "int"),
    "gametime": ("gametime", "string"),
    "field": ("field", "string"),
    "timezone": ("timezone", "string"),
}

_STORED_SCORES_SCHEMA = {
    "game_id": "string",
    **{column: data_type for column, (_, data_type) in _STATE_FIELDS.items()},
    **{column: REFUSALS[column] for column in ENTRY_ORDER},
}


def parse_scoreboard_entries(documents: DataFrame) -> DataFrame:
    """Flatten all fetches into typed game entries, setting a rejection ``reason`` on invalid ones.

    Games are read from ``games`` if present, even when empty, and otherwise from ``schedule.game``,
    which is an array or a single object. An invalid entry does not affect the rest of its body.
    """
    games = col("content.games")
    scheduled = try_variant_get(col("content.schedule"), "$.game", "variant")
    game_array = (
        when(~is_absent_or_null(games), json_cast(games, "array<variant>"))
        .when(
            json_cast(scheduled, "map<string, variant>").isNotNull(), array(scheduled)
        )
        .otherwise(json_cast(scheduled, "array<variant>"))
    )
    entries = read_entries(
        read_bodies(documents, "scoreboard", _BODY_SCHEMA),
        game_array,
        _ENTRY_SCHEMA,
        _rejection_reason(),
    )
    state_columns = {
        column: _cast_field(*spec) for column, spec in _STATE_FIELDS.items()
    }
    return entries.withColumns({"game_id": col("entry.gameid"), **state_columns}).drop(
        "entry"
    )


def get_latest_scores(documents: DataFrame) -> DataFrame:
    """Return the latest valid state for each game, with its fetch time as ``last_updated``."""
    return _entries_to_scores(
        _get_latest_entries(_filter_accepted(parse_scoreboard_entries(documents)))
    )


def build_score_history(documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of game states with ``version``, ``valid_from`` and ``valid_to``.

    A new version starts when an entry differs from the game's previous one. A game that stays in
    the feed accumulates entries without bound, so range partitions replace one window per game.
    """
    entries = _filter_accepted(parse_scoreboard_entries(documents)).withColumn(
        "state", struct(*_STATE_FIELDS)
    )
    entries = checkpoint(entries.select("game_id", *ENTRY_ORDER, "state"))
    window_args = {"keys": ["game_id"], "block": "slice", "order_by": ["slice_row"]}
    versions = checkpoint(
        sort_into_partitions(entries, ["game_id", *ENTRY_ORDER])
        .transform(previous_value, "state", **window_args, into="previous_state")
        .filter(~col("state").eqNullSafe(col("previous_state")))
        .transform(running_sum, lit(1), **window_args, into="version")
        .selectExpr(
            "game_id", "int(version) AS version", "fetched_at AS valid_from", "state"
        )
    )
    end_times = versions.selectExpr(
        "game_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["game_id", "version"], "left").select(
        "game_id", "version", "valid_from", "valid_to", "state.*"
    )


class Scoreboard:
    """The stored scores table and its quarantine table of rejected entries.

    Updates write new game states to the table's small top layer, and reads select the latest state
    per game (merge-on-read). Updating games in progress therefore never rewrites finished ones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._scores = LayeredTable(
            spark, f"{folder}/scores", _STORED_SCORES_SCHEMA, _get_latest_entries
        )
        self.refusals = LayeredTable(spark, f"{folder}/scoreboard_refusals", REFUSALS)

    def update(self, documents: DataFrame) -> None:
        """Upsert the latest entry per game. Fetches can be replayed or applied out of order."""
        entries = checkpoint(parse_scoreboard_entries(documents))
        run_concurrently(
            lambda: record_refusals(entries, self.refusals),
            lambda: self._scores.add(_get_latest_entries(_filter_accepted(entries))),
        )

    def entries(self) -> DataFrame:
        """Return each game's stored state and its source fetch."""
        return self._scores.read()

    def read(self) -> DataFrame:
        """Return the stored scores in the same format as :func:`get_latest_scores`."""
        return _entries_to_scores(self.entries())


def _cast_field(field_path: str, data_type: str) -> Column:
    text = col(f"entry.{field_path}")
    if data_type == "int":
        return when(full_match(text, "-?[0-9]+"), text.try_cast("int"))
    return parse_date(text) if data_type == "date" else text


def _rejection_reason() -> Column:
    reason = when(isnull("entry.gameid"), "no_game_id").when(
        isnull("entry.hometeam") | isnull("entry.awayteam"), "no_team"
    )
    for column, (field_path, data_type) in _STATE_FIELDS.items():
        if data_type != "string":
            invalid = (
                isnotnull(f"entry.{field_path}")
                & _cast_field(field_path, data_type).isNull()
            )
            reason = reason.when(invalid, f"bad_{column}")
    return reason


def _filter_accepted(entries: DataFrame) -> DataFrame:
    return entries.filter(isnull("reason")).drop("reason", "refused_text")


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return keep_last(entries, ["game_id"], ENTRY_ORDER)


def _entries_to_scores(entries: DataFrame) -> DataFrame:
    return entries.select(
        "game_id", *_STATE_FIELDS, col("fetched_at").alias("last_updated")
    )
