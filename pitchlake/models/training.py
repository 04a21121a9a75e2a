"""Shared supervised learning utilities: date-based splits, features, persistence and evaluation.

The models are linear in piecewise-linear features. Fitting one takes a few aggregations over the
data and no shuffle, and each feature is clipped, which limits the effect of outliers on predictions.
A model's folder contains ``model``, a pipeline that scores raw pitch columns, and ``report``.
"""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, isnull, lit, var_pop, when

from pitchlake.operators.staging import checkpoint
from pitchlake.sources.storage import claim_output_path

log = logging.getLogger(__name__)

# Just enough regularization to keep weights finite when the classes are perfectly separable.
REGULARIZATION = 1e-4


def pieces(value_sql: str, *knots: float) -> list[str]:
    """Return SQL expressions for a piecewise-linear spline basis with the given knots."""
    return [
        f"least(greatest({value_sql}, {low}), {high}) - {low}"
        for low, high in pairwise(knots)
    ]


def with_split(examples: DataFrame, test_from: date) -> DataFrame:
    """Add ``split``: 'unlabelled' without a ``label``, 'train' before ``test_from``, else 'test'.

    Splitting by time keeps the pitches of a game together and tests the model as it will be used.
    """
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("pitch_date") < test_from, "train")
        .otherwise("test")
    )
    return examples.withColumn("split", split)


def when_split(split_name: str, value: Column) -> Column:
    """Return ``value`` for rows in the split and null otherwise, so aggregates skip other rows."""
    return when(col("split") == split_name, value)


def build_classifier(**params: str) -> LogisticRegression:
    """Build a logistic regression with the hyperparameters shared by all classifiers."""
    return LogisticRegression(regParam=REGULARIZATION, maxIter=50, tol=1e-4, **params)


def fit_and_save_model(
    examples: DataFrame,
    features: Sequence[str],
    stages: Sequence[Estimator | Transformer],
    folder: str,
) -> PipelineModel | None:
    """Fit on the training split, then save and reload the model. Return None for an empty split."""
    train = examples.filter(col("split") == "train")
    if train.isEmpty():
        return None
    feature_names = [f"feature_{index}" for index in range(len(features))]
    features_sql = ", ".join(
        f"double({sql}) AS {name}"
        for sql, name in zip(features, feature_names, strict=True)
    )
    feature_stages = [
        SQLTransformer(statement=f"SELECT *, {features_sql} FROM __THIS__"),
        VectorAssembler(inputCols=feature_names, outputCol="features"),
    ]
    path = claim_output_path(train.sparkSession, f"{folder}/model")
    Pipeline(stages=[*feature_stages, *stages]).fit(train).write().overwrite().save(
        path
    )
    return PipelineModel.load(path)


def fit_predict_probability(
    examples: DataFrame, features: Sequence[str], into: str, folder: str
) -> DataFrame:
    """Fit a classifier, add the probability of label 1 as column ``into``, and report test error."""
    if model := fit_and_save_model(
        examples, features, [build_classifier(family="binomial")], folder
    ):
        scored = model.transform(examples).withColumn(
            into, vector_to_array("probability")[1]
        )
    else:
        scored = examples.withColumn(into, lit(None).cast("double"))
    report_squared_error(scored, into, folder)
    return scored


def split_sizes() -> list[Column]:
    """Return aggregate expressions for the ``train_rows`` and ``test_rows`` counts."""
    return [
        count_if(col("split") == name).alias(f"{name}_rows")
        for name in ("train", "test")
    ]


def report_squared_error(
    scored: DataFrame, prediction_column: str, folder: str
) -> None:
    """Report the test mean squared error of the model and of a training-mean baseline."""
    label = col("label")
    mean_shift = avg(when_split("test", label)) - avg(when_split("train", label))
    metrics = scored.agg(
        *split_sizes(),
        avg(when_split("test", (col(prediction_column) - label) ** 2)).alias(
            "squared_error"
        ),
        (var_pop(when_split("test", label)) + mean_shift**2).alias(
            "baseline_squared_error"
        ),
    )
    write_report(metrics, folder)


def write_report(metrics: DataFrame, folder: str) -> None:
    """Write one row of metrics as JSON to ``<folder>/report``, and log it."""
    metrics = checkpoint(metrics)
    metrics.write.json(
        claim_output_path(metrics.sparkSession, f"{folder}/report"), mode="overwrite"
    )
    log.info("%s: %s", folder, metrics.first().asDict())
