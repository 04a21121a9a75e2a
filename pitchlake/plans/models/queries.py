"""Machine learning queries. The model and its evaluation report are written to ``out``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchlake.models import outcomes, pitch_shapes, recommendations
from pitchlake.models.training import write_report
from pitchlake.operators.staging import materialize
from pitchlake.plans.defaults import PITCH_MODELS_TEST_FROM as TEST_FROM
from pitchlake.plans.defaults import SUGGESTIONS_TEST_FROM
from pitchlake.session import new_scratch_path
from pitchlake.sources.storage import claim_output_path
from pitchlake.sources.tables import load_table


def classify_pitch_types(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a pitch type classifier on radar readings and classify every measured pitch."""
    pitches = load_table(spark, data_dir, "pitches")
    return pitch_shapes.predict_pitch_types(
        pitches, test_from, _resolve_model_dir(spark, out)
    )


def called_strike_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a model and predict the called-strike probability of taken pitches."""
    pitches = load_table(spark, data_dir, "pitches")
    return outcomes.predict_called_strikes(
        pitches, test_from, _resolve_model_dir(spark, out)
    )


def swing_miss_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a model and predict the probability that a swing misses."""
    pitches = load_table(spark, data_dir, "pitches")
    return outcomes.miss_chances(pitches, test_from, _resolve_model_dir(spark, out))


def hit_probability_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a model on launch readings and predict the hit probability of batted balls."""
    pitches = load_table(spark, data_dir, "pitches")
    return outcomes.hit_chances(pitches, test_from, _resolve_model_dir(spark, out))


def estimate_hit_distance(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    test_from: date = TEST_FROM,
) -> DataFrame:
    """Train a model on launch readings to impute distance where the landing was not tracked."""
    pitches = load_table(spark, data_dir, "pitches")
    return outcomes.hit_distances(pitches, test_from, _resolve_model_dir(spark, out))


def cluster_pitch_shapes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster pitches by speed, spin and movement, and write the cluster centres."""
    clustered = pitch_shapes.cluster_shapes(load_table(spark, data_dir, "pitches"))
    centres = pitch_shapes.compute_cluster_centres(clustered)
    centres.write.json(
        claim_output_path(spark, f"{_resolve_model_dir(spark, out)}/centres"),
        mode="overwrite",
    )
    return clustered


def recommend_widgets(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    test_from: datetime = SUGGESTIONS_TEST_FROM,
) -> DataFrame:
    """Recommend five widgets each user has not launched, and report the test-period hit rate."""
    launches = load_table(spark, data_dir, "widget_launches")
    history = materialize(recommendations.build_launch_history(launches, test_from))
    suggestions = materialize(recommendations.suggest_widgets(history))
    write_report(
        recommendations.hit_rate(suggestions, history, launches),
        _resolve_model_dir(spark, out),
    )
    return suggestions


def _resolve_model_dir(spark: SparkSession, out: str | None) -> str:
    return out or new_scratch_path(spark, "model")
