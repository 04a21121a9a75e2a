"""Shared classifier utilities: bounded sampling of labelled texts and score calibration."""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, pmod, xxhash64

from pitchlake.operators.staging import materialize, temporary_stages

MAX_LABELS = 1000

_KEY_RANGE = 2**62


def sample_texts(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, total_bytes: int
) -> DataFrame:
    """Return a stratified sample of distinct, untruncated texts.

    ``labels`` has a ``doc_id`` column and one label column. Texts are selected in hash order, so
    the sample is deterministic. Each label gets at most ``rows_per_label`` texts and an equal share
    of ``total_bytes``. Null labels, null ids and null or empty texts are skipped; a text with two
    labels counts for both. Hashes are shuffled instead of the texts.

    Returns ``label``, the text's hash ``key``, its smallest ``doc_id``, the ``text``, and the
    sample ``weight``, which is the number of distinct labelled texts that the row represents.
    """
    key = pmod(xxhash64("text"), lit(_KEY_RANGE)).alias("key")
    texts = docs.select(col("doc_id").cast("bigint"), key, "text").filter("text != ''")
    (label_column,) = set(labels.columns) - {"doc_id"}
    with temporary_stages():
        labelled = materialize(
            texts.select("doc_id", "key", octet_length("text").alias("size"))
            .join(
                labels.select("doc_id", col(label_column).alias("label")).dropna(),
                "doc_id",
            )
            .groupBy("label", "key")
            .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
        )
        selected = _select_sample(labelled, rows_per_label, total_bytes)
    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(selected)), ["doc_id", "key"]
    )
    return sample.distinct()


def _select_sample(
    labelled: DataFrame, rows_per_label: int, total_bytes: int
) -> pa.Table:
    counts = labelled.groupBy("label").count().limit(MAX_LABELS + 1).toArrow()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"there are more than {MAX_LABELS} different labels")
    sample_fraction = lit(1.25 * rows_per_label + 32) / col("count")
    candidates = (
        labelled.join(broadcast(labelled.sparkSession.createDataFrame(counts)), "label")
        .filter(col("key") < sample_fraction * _KEY_RANGE)
        .toArrow()
        .sort_by("key")
    )
    row_counts = Counter()
    byte_counts = Counter()
    selected_indices = []
    for index, candidate in enumerate(candidates.select(["label", "size"]).to_pylist()):
        label, size = candidate.values()
        if row_counts[label] < rows_per_label and byte_counts[
            label
        ] + size <= total_bytes / len(counts):
            row_counts[label] += 1
            byte_counts[label] += size
            selected_indices.append(index)
    selected = candidates.take(pa.array(selected_indices, pa.int64()))
    weights = selected["count"].to_numpy() / [
        row_counts[label] for label in selected["label"].to_pylist()
    ]
    return selected.select(["label", "key", "doc_id"]).append_column(
        "weight", pa.array(weights)
    )


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic map from raw features to the probability of label 1 (Platt, 1999)."""

    slopes: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit on rows held out from the base model. Empty input gives a probability of 0.5."""
        if not len(labels):
            return cls(np.zeros(features.shape[1]), 0.0)
        # Label smoothing keeps the coefficients finite when the classes are separable.
        positives = np.sum(labels == 1)
        negatives = np.sum(labels != 1)
        targets = np.where(
            labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        mean = features.mean(axis=0)
        scale = features.std(axis=0)
        scale[scale < 1e-9] = 1
        design = np.column_stack([(features - mean) / scale, np.ones(len(labels))])
        coefficients = _fit_logistic_newton(design, targets, weights / weights.mean())
        slopes = coefficients[:-1] / scale
        return cls(slopes, float(coefficients[-1] - slopes @ mean))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid((features * self.slopes).sum(axis=1) + self.intercept)


def _fit_logistic_newton(
    design: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimize the weighted log loss plus a small L2 penalty, using norm-clipped Newton steps."""
    ridge = 0.01 * np.eye(design.shape[1])
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = _sigmoid(design @ coefficients)
        gradient = (
            design.T @ (weights * (probabilities - targets)) + ridge @ coefficients
        )
        hessian = (
            design.T * (weights * probabilities * (1 - probabilities))
        ) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.linalg.norm(step), 1)
        if np.linalg.norm(step) < 1e-9:
            break
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
