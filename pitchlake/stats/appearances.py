"""Plate appearances, line scores, run expectancy and run values derived from pitch data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    isnull,
    max_by,
    struct,
    when,
    year,
    zeroifnull,
)

from pitchlake.domains import HALVES, HITS, PITCH_TYPES, PLAY_RESULTS
from pitchlake.operators.staging import checkpoint
from pitchlake.operators.windows import previous_value, running_sum
from pitchlake.schemas import PITCH_KEY

UNFINISHED = "Unfinished"

_HALF_INNING_KEY = ["game_id", "inning", "top_or_bottom"]
_APPEARANCE_KEY = [*_HALF_INNING_KEY, "pa_of_inning"]
_STATE_COLUMNS = ["outs", "balls", "strikes"]

# Far exceeds the pitches in a half inning. Only rows with an incorrect game ID need a second block.
_BLOCK_SIZE = 4096


def distinct_pitches(
    pitches: DataFrame, key_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Drop rows with a null key column and deduplicate by key, taking each column's maximum."""
    max_exprs = (F.max(column).alias(column) for column in columns)
    return (
        pitches.dropna(subset=list(key_columns)).groupBy(*key_columns).agg(*max_exprs)
    )


def consecutive_pitches(
    pitches: DataFrame, columns: Sequence[str], same: Sequence[str] = ()
) -> DataFrame:
    """Pair consecutive pitches in a plate appearance that also match on the ``same`` columns.

    Each row holds the current pitch's ``columns``, with the prior pitch's in a ``previous`` struct.
    A self-join on pitch number avoids sorting each game and never pairs across a missing pitch.
    """
    context_columns = ["inning", "top_or_bottom", "pa_of_inning", *same]
    deduplicated = distinct_pitches(pitches, PITCH_KEY, [*context_columns, *columns])
    next_pitch_number = (col("pitch_number").cast("bigint") + 1).alias("pitch_number")
    previous_pitches = deduplicated.select(
        "game_id",
        next_pitch_number,
        *context_columns,
        struct(*columns).alias("previous")
    )
    return deduplicated.join(previous_pitches, [*PITCH_KEY, *context_columns])


def is_live_count() -> Column:
    """Return whether ``balls`` and ``strikes`` form a valid pre-pitch count."""
    return col("balls").between(0, 3) & col("strikes").between(0, 2)


def count_outcomes(*outcomes: str) -> Column:
    """Count the plate appearances in a group that ended in one of ``outcomes``."""
    return count_if(col("outcome").isin(*outcomes))


def plate_appearances(pitches: DataFrame) -> DataFrame:
    """Compute ``outcome``, ``pitch_count``, ``runs`` and ``outs_made`` per plate appearance.

    Batter, pitcher, date and outcome come from the last pitch. If it does not end the appearance,
    the outcome is 'Unfinished'. ``outs_on_play`` excludes strikeouts, so they are added separately.
    """
    outcome = (
        when(col("k_or_bb").isin("Strikeout", "Walk"), col("k_or_bb"))
        .when(col("pitch_call") == "HitByPitch", col("pitch_call"))
        .when(col("play_result").isin(*PLAY_RESULTS), col("play_result"))
        .otherwise(UNFINISHED)
    )
    attribution_columns = ["batter_id", "pitcher_id", "pitch_date"]
    result_columns = [
        "k_or_bb",
        "pitch_call",
        "play_result",
        "runs_scored",
        "outs_on_play",
    ]
    strikeout = (col("last.outcome") == "Strikeout").cast("int")
    return (
        distinct_pitches(
            _filter_valid_half_innings(pitches),
            [*_APPEARANCE_KEY, "pitch_number"],
            attribution_columns + result_columns,
        )
        .groupBy(*_APPEARANCE_KEY)
        .agg(
            max_by(
                struct(*attribution_columns, outcome.alias("outcome")), "pitch_number"
            ).alias("last"),
            count("*").alias("pitch_count"),
            F.sum(zeroifnull("runs_scored")).alias("runs"),
            F.sum(zeroifnull("outs_on_play")).alias("outs"),
        )
        .withColumn("outs_made", col("outs") + strikeout)
        .select(*_APPEARANCE_KEY, "last.*", "pitch_count", "runs", "outs_made")
    )


def line_scores(appearances: DataFrame) -> DataFrame:
    """Aggregate runs, hits and outs per half inning, with both teams' cumulative scores."""
    game_window = Window.partitionBy("game_id").orderBy(
        "inning", col("top_or_bottom") == "Bottom"
    )

    def compute_running_score(half: str) -> Column:
        runs = when(col("top_or_bottom") == half, col("runs")).otherwise(0)
        return F.sum(runs).over(game_window)

    return (
        appearances.groupBy(*_HALF_INNING_KEY)
        .agg(
            F.sum("runs").alias("runs"),
            count_outcomes(*HITS).alias("hits"),
            F.sum("outs_made").alias("outs_made"),
        )
        .withColumns(
            {
                "visiting_score": compute_running_score("Top"),
                "home_score": compute_running_score("Bottom"),
            }
        )
    )


def run_expectancy(pitches: DataFrame) -> DataFrame:
    """Compute, per (outs, balls, strikes) state, the mean runs scored from that pitch to the end
    of the half inning, and the share of pitches with at least one run in that span.
    """
    return _compute_run_expectancy(_assign_pitch_blocks(pitches))


def run_values(pitches: DataFrame) -> DataFrame:
    """Sum runs scored plus the change in run expectancy per season, pitcher and pitch type.

    The change is measured from a pitch's state to the next pitch's, with an expectancy of 0 after
    the last pitch of a half inning. Pitches are excluded if their current or next state has no
    expectancy. Negative values favour the pitcher.
    """
    dimension_columns = ["pitcher_id", "pitch_date", "auto_pitch_type"]
    pitches_with_blocks = checkpoint(_assign_pitch_blocks(pitches, *dimension_columns))
    # There are only 36 states, so the lookup is small enough to broadcast.
    expectancy_lookup = checkpoint(
        _compute_run_expectancy(pitches_with_blocks).select(
            struct(*_STATE_COLUMNS), "expected_runs"
        )
    )
    reverse_window_kwargs = {
        "keys": _HALF_INNING_KEY,
        "block": "block",
        "order_by": [-col("number")],
    }
    return (
        pitches_with_blocks.withColumn("state", struct(*_STATE_COLUMNS))
        .withColumn("number", col("pitch_number").cast("bigint"))
        .transform(previous_value, "state", **reverse_window_kwargs, into="next_state")
        .join(broadcast(expectancy_lookup.toDF("state", "before")), "state")
        .join(
            broadcast(expectancy_lookup.toDF("next_state", "after")),
            "next_state",
            "left",
        )
        .withColumn("after", when(isnull("next_state"), 0.0).otherwise(col("after")))
        .dropna(subset=[*dimension_columns, "after"])
        .filter(col("auto_pitch_type").isin(*PITCH_TYPES))
        .groupBy(year("pitch_date").alias("season"), "pitcher_id", "auto_pitch_type")
        .agg(
            count("*").alias("pitch_count"),
            F.sum(zeroifnull("runs_scored")).alias("runs"),
            F.sum("before").alias("expected_before"),
            F.sum("after").alias("expected_after"),
        )
        .withColumn(
            "run_value", expr("round(runs + expected_after - expected_before, 9)")
        )
    )


def _assign_pitch_blocks(pitches: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate pitches, keeping their state, and assign blocks in reverse pitch order."""
    key_columns = [*_HALF_INNING_KEY, "pitch_number"]
    value_columns = [*_STATE_COLUMNS, "runs_scored", *columns]
    deduplicated = distinct_pitches(
        _filter_valid_half_innings(pitches), key_columns, value_columns
    )
    return deduplicated.withColumn("block", -floor(col("pitch_number") / _BLOCK_SIZE))


def _compute_run_expectancy(pitches_with_blocks: DataFrame) -> DataFrame:
    return (
        pitches_with_blocks.transform(
            running_sum,
            col("runs_scored"),
            keys=_HALF_INNING_KEY,
            block="block",
            order_by=[desc("pitch_number")],
            into="runs_to_come",
        )
        .filter(col("outs").between(0, 2) & is_live_count())
        .groupBy(*_STATE_COLUMNS)
        .agg(
            count("*").alias("pitch_count"),
            avg("runs_to_come").alias("expected_runs"),
            (count_if(col("runs_to_come") > 0) / count("*")).alias("scoring_share"),
        )
    )


def _filter_valid_half_innings(pitches: DataFrame) -> DataFrame:
    return pitches.filter(col("top_or_bottom").isin(*HALVES))
