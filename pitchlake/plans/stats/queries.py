"""Baseball statistics queries."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.sources.tables import load_table, load_tables
from pitchlake.sources.warehouse import WAREHOUSE_TABLES
from pitchlake.stats import (
    adjustments,
    appearances,
    batters,
    catchers,
    counts,
    defence,
    pitchers,
    seasons,
)


def plate_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pitches into plate appearances with their outcomes."""
    return appearances.plate_appearances(_load_pitches(spark, data_dir))


def game_line_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's runs, hits and running score by half inning."""
    return appearances.line_scores(plate_appearances(spark, data_dir))


def run_expectancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected runs for the rest of the half inning by outs, balls and strikes."""
    return appearances.run_expectancy(_load_pitches(spark, data_dir))


def pitch_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run value (change in expected runs) by pitcher, pitch type and season."""
    return appearances.run_values(_load_pitches(spark, data_dir))


def batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's season stat line."""
    return seasons.batting_lines(plate_appearances(spark, data_dir))


def pitching_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's season stat line."""
    return seasons.pitching_lines(plate_appearances(spark, data_dir))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players in hits, home runs and strikeouts."""
    players, teams = load_tables(spark, data_dir, "players", "teams")
    return seasons.season_leaders(plate_appearances(spark, data_dir), players, teams)


def opponent_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute opponent-adjusted on-base rates for batters and pitchers."""
    return adjustments.opponent_adjusted_rates(plate_appearances(spark, data_dir))


def ballpark_speed_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ballpark's mean pitch speed, corrected for radar bias."""
    return adjustments.ballpark_speed_bias(
        *load_tables(spark, data_dir, "pitches", "games")
    )


def count_outcome_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute strikeout, walk, ball-in-play and hit-by-pitch probabilities from each count."""
    return counts.outcome_probabilities(_load_pitches(spark, data_dir))


def pitcher_arsenals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage, speed, spin and movement by pitcher and pitch type."""
    return pitchers.arsenals(_load_pitches(spark, data_dir))


def similar_pitchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar pitchers for each pitcher and pitch type."""
    return pitchers.similar_pitchers(pitcher_arsenals(spark, data_dir))


def pitcher_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pitcher's daily pitch count, days of rest and rolling workload."""
    return pitchers.workload(_load_pitches(spark, data_dir))


def pitch_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each pitcher's transitions between consecutive pitch types."""
    return pitchers.sequences(_load_pitches(spark, data_dir))


def approx_pitch_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate league-wide percentiles of speed, spin and exit speed."""
    return pitchers.league_percentiles(_load_pitches(spark, data_dir))


def plate_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batter's in-zone swing, chase and whiff rates."""
    return batters.plate_discipline(_load_pitches(spark, data_dir))


def batted_ball_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batter's contact quality."""
    return batters.contact_profiles(_load_pitches(spark, data_dir))


def situational_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate swings and misses by team, pitch type, matchup and count, with all subtotals."""
    return batters.situational_splits(_load_pitches(spark, data_dir))


def strike_zone_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the called strike zone on a grid of three-inch cells."""
    return catchers.strike_zone_grid(_load_pitches(spark, data_dir))


def catcher_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each catcher's called strikes with the number expected from pitch location."""
    return catchers.framing_metrics(*load_tables(spark, data_dir, "pitches", "players"))


def catcher_throwing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each catcher's pop time, exchange time and arm strength."""
    return catchers.throwing_metrics(_load_pitches(spark, data_dir))


def fielder_positioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each fielder's positioning by batter handedness."""
    return defence.fielder_positions(_load_pitches(spark, data_dir))


def shift_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage and hits allowed on balls in play by team and defensive shift."""
    return defence.shift_outcomes(_load_pitches(spark, data_dir))


def _load_pitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "pitches")
