"""Markov chain model of the ball-strike count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    inline,
    map_concat,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from pitchlake.domains import BALL_CALLS, FOUL_CALLS, PITCH_CALLS, STRIKE_CALLS
from pitchlake.stats.appearances import is_live_count

_TERMINAL_OUTCOMES = ("strikeout", "walk", "in_play", "hit_by_pitch")


def outcome_probabilities(pitches: DataFrame) -> DataFrame:
    """Compute the probability of each terminal outcome per count from the observed pitch calls.

    Counts never decrease, so backward induction from the full count solves the chain exactly in one
    fold over the twelve counts. A count that is unobserved, or never transitions to another state,
    has zero probability for every outcome.
    """

    def solve_state(acc: Column, state: Column) -> Column:
        def next_state_prob(offset: int, outcome: str) -> Column:
            return zeroifnull(try_element_at(acc, state["code"] + offset)[outcome])

        def outcome_prob(outcome: str) -> Column:
            indirect = state["ball"] * next_state_prob(10, outcome) + state[
                "strike"
            ] * next_state_prob(1, outcome)
            return zeroifnull(
                try_divide(state[outcome] + indirect, state["moves"])
            ).alias(outcome)

        return map_concat(
            acc,
            create_map(state["code"], struct(*map(outcome_prob, _TERMINAL_OUTCOMES))),
        )

    fields_ddl = ", ".join(f"{outcome}: double" for outcome in _TERMINAL_OUTCOMES)
    empty_map = create_map().cast(f"map<int, struct<{fields_ddl}>>")
    return (
        _count_transitions(pitches)
        .agg(sort_array(collect_list(struct("*")), asc=False).alias("counts"))
        .withColumn("solved", aggregate("counts", empty_map, solve_state))
        .select("solved", inline("counts"))
        .select(
            "balls",
            "strikes",
            "pitch_count",
            *(
                col("solved")[col("code")][name].alias(f"{name}_chance")
                for name in _TERMINAL_OUTCOMES
            ),
        )
    )


def _count_transitions(pitches: DataFrame) -> DataFrame:
    """Count the transitions from each ball-strike count: ball, strike or a terminal outcome."""
    call = col("pitch_call")
    balls = col("balls")
    strikes = col("strikes")
    is_ball = call.isin(*BALL_CALLS)
    is_two_strike_foul = call.isin(*FOUL_CALLS) & (strikes == 2)
    is_strike = call.isin(*STRIKE_CALLS, *FOUL_CALLS) & ~is_two_strike_foul
    return (
        pitches.filter(is_live_count() & call.isin(*PITCH_CALLS))
        .groupBy("balls", "strikes")
        .agg(
            count("*").alias("pitch_count"),
            count_if(~is_two_strike_foul).alias("moves"),
            count_if(is_ball & (balls < 3)).alias("ball"),
            count_if(is_strike & (strikes < 2)).alias("strike"),
            count_if(is_strike & (strikes == 2)).alias("strikeout"),
            count_if(is_ball & (balls == 3)).alias("walk"),
            count_if(call == "InPlay").alias("in_play"),
            count_if(call == "HitByPitch").alias("hit_by_pitch"),
        )
        .withColumn("code", 10 * balls + strikes)
    )
