"""Pitch type classification, trained on tracking device labels, and pitch shape clustering."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, expr, lit, when

from pitchlake.functions.columns import array_literal
from pitchlake.functions.numbers import is_finite
from pitchlake.models import training
from pitchlake.models.training import pieces
from pitchlake.operators.staging import collect_distinct_values
from pitchlake.schemas import PITCH_KEY
from pitchlake.stats.pitchers import has_pitch_type

_MEASUREMENT_COLUMNS = ["rel_speed", "spin_rate", "induced_vert_break", "horz_break"]
_SHAPE_FEATURES = ["rel_speed", "spin_rate", "induced_vert_break", "arm_side_break"]

# Flip horizontal break for left-handers so that arm-side break has the same sign for all pitchers.
_ARM_SIDE_BREAK_EXPR = "if(pitcher_throws = 'Left', -horz_break, horz_break)"


def predict_pitch_types(pitches: DataFrame, test_from: date, folder: str) -> DataFrame:
    """Classify each pitch with finite measurements, whether or not it is labelled.

    ``predicted_type`` is null if there are no training rows. The model and a report of its test
    accuracy are saved in ``folder``.
    """
    label = when(has_pitch_type(), col("auto_pitch_type")).alias("label")
    examples = pitches.filter(is_finite(*_MEASUREMENT_COLUMNS)).select(
        *PITCH_KEY, "pitch_date", "pitcher_throws", *_MEASUREMENT_COLUMNS, label
    )
    examples = training.with_split(examples, test_from)
    pitch_types = sorted(
        collect_distinct_values(examples.filter(col("split") == "train"), "label")
    )
    type_index = array_position(array_literal(pitch_types, "string"), col("label")) - 1
    features = [
        *pieces("rel_speed", 65, 85, 105),
        *pieces("spin_rate", 600, 2000, 3400),
        *pieces("induced_vert_break", -25, 5, 30),
        *pieces(_ARM_SIDE_BREAK_EXPR, -25, 0, 25),
    ]
    stages = [
        training.build_classifier(family="multinomial", labelCol="type_index"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_type", labels=pitch_types
        ),
    ]
    indexed = examples.withColumn("type_index", type_index)
    if model := training.fit_and_save_model(indexed, features, stages, folder):
        scored = model.transform(examples)
    else:
        scored = examples.withColumn("predicted_type", lit(None).cast("string"))

    is_correct = (col("predicted_type") == col("label")).cast("int")
    accuracy = avg(training.when_split("test", is_correct)).alias("accuracy")
    training.write_report(scored.agg(*training.split_sizes(), accuracy), folder)
    return scored.select(*PITCH_KEY, "split", "label", "predicted_type")


def cluster_shapes(
    pitches: DataFrame, num_clusters: int = 7, seed: int = 1
) -> DataFrame:
    """Assign each measured pitch a ``cluster_id`` using k-means on standardized shape features."""
    shapes = (
        pitches.filter(is_finite(*_MEASUREMENT_COLUMNS))
        .withColumn("arm_side_break", expr(_ARM_SIDE_BREAK_EXPR))
        .select(*PITCH_KEY, *_SHAPE_FEATURES)
    )
    if not any(
        shapes.agg(*(F.min(name) < F.max(name) for name in _SHAPE_FEATURES)).first()
    ):
        return shapes.withColumn("cluster_id", lit(0))
    vectors = VectorAssembler(inputCols=_SHAPE_FEATURES, outputCol="shape").transform(
        shapes
    )
    scaler = StandardScaler(inputCol="shape", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    kmeans = KMeans(k=num_clusters, seed=seed, tol=0.01, predictionCol="cluster_id")
    return kmeans.fit(scaled).transform(scaled).select(*shapes.columns, "cluster_id")


def compute_cluster_centres(clustered: DataFrame) -> DataFrame:
    """Return the pitch count and centroid (in mph, rpm and inches) of each cluster."""
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("pitch_count"),
        *(avg(name).alias(name) for name in _SHAPE_FEATURES),
    )
