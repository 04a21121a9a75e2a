"""League feed queries."""

from pyspark.sql import DataFrame, SparkSession

from pitchlake.league import scoreboard, snapshots, standings
from pitchlake.session import new_scratch_path
from pitchlake.sources.tables import load_table, load_tables
from pitchlake.sources.warehouse import Warehouse
from pitchlake.streaming.scoreboard import ScoreboardStream
from pitchlake.views import with_stored_id


def update_scoreboard(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert all fetched scoreboard documents into the scores table and return it."""
    scores_table = scoreboard.Scoreboard(
        spark, out or new_scratch_path(spark, "scoreboard")
    )
    scores_table.update(_load_feed_documents(spark, data_dir))
    return scores_table.read()


def stream_scoreboard(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Replay the feed documents as a stream, with restarts, and return the scores table."""
    output_dir = out or new_scratch_path(spark, "scoreboard")
    job = ScoreboardStream(spark, f"{output_dir}/inbox", output_dir)
    job.replay(_load_feed_documents(spark, data_dir), "fetched_at")
    return job.read()


def scoreboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamped state history of each scoreboard game."""
    return scoreboard.build_score_history(_load_feed_documents(spark, data_dir))


def publish_standings(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each season's latest parseable standings document."""
    site_dir = out or new_scratch_path(spark, "site")
    return snapshots.publish_snapshots(
        _load_feed_documents(spark, data_dir), "standings", site_dir
    )


def publish_league_leaders(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each season's latest parseable league leaders document."""
    site_dir = out or new_scratch_path(spark, "site")
    return snapshots.publish_snapshots(
        _load_feed_documents(spark, data_dir), "leaders", site_dir
    )


def standings_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's standings from the final scores."""
    return standings.standings(_scores(spark, data_dir))


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each season's team ratings, adjusted for strength of schedule."""
    return standings.compute_strength_ratings(_scores(spark, data_dir))


def find_untracked_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each completed game's pitches are in the warehouse and verified."""
    tables = load_tables(spark, data_dir, "games", "teams", "pitches")
    return standings.compute_tracking_coverage(_scores(spark, data_dir), *tables)


def _load_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "feed_documents")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoreboard.get_latest_scores(_load_feed_documents(spark, data_dir))
