"""Quality classifier that compares compressed sizes under high- and low-quality dictionaries."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from pitchlake.llm.compression import (
    DICTIONARY_BYTES,
    COMPRESSION_LEVEL,
    compressed_sizes,
    pieces,
)
from pitchlake.llm.training import Calibration, sample_texts
from pitchlake.llm.words import text_bytes

# Weight of the smoothing prior, in bytes of average text. Stabilizes scores for very short texts.
_PRIOR_BYTES = 200


@dataclass(frozen=True)
class QualityModel:
    """Zstandard dictionaries for low- and high-quality text, with a score calibration curve."""

    dictionaries: Sequence[bytes]
    mean_saving: float
    calibration: Calibration

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality, based on the full text alone.

        Null and empty texts get the score of an average text. Identical texts get the same score.
        """

        def predict_quality(texts: pa.Array) -> pa.Array:
            savings, lengths = _compute_savings(text_bytes(texts), self.dictionaries)
            return pa.array(
                self.calibration(
                    _smoothed_savings_per_byte(savings, lengths, self.mean_saving)
                )
            )

        return arrow_udf(predict_quality, "double")(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    sample_bytes: int = 32 * 2**20,
) -> QualityModel:
    """Fit a model on the documents whose ``quality`` in ``labels`` is 1 (high) or 0 (low).

    The sample is bounded by ``rows_per_label`` and ``sample_bytes``. Half of it trains the two
    dictionaries, and the other half calibrates the per-byte difference in compressed size.

    Rows with any other label, a null id, or a null or empty text are skipped, and duplicates count
    once. If either class has fewer than two texts, the model predicts a constant: the smoothed
    fraction of high-quality texts, which is 0.5 for empty input. Other columns are ignored.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("int")).filter(
        "quality IN (0, 1)"
    )
    sample = sample_texts(docs, valid_labels, rows_per_label, sample_bytes).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("key", "ascending")])
    texts = text_bytes(sample["text"])
    classes = sample["label"].to_numpy()
    weights = sample["weight"].to_numpy()
    if np.bincount(classes, minlength=2).min() < 2:
        log_odds = np.log(
            (weights[classes == 1].sum() + 1) / (weights[classes == 0].sum() + 1)
        )
        return QualityModel([b"", b""], 0.0, Calibration(np.zeros(1), float(log_odds)))
    dictionaries = [
        _train_dictionary(texts[::2][classes[::2] == label]) for label in (0, 1)
    ]
    savings, lengths = _compute_savings(texts[1::2], dictionaries)
    mean_saving = float(np.average(savings / lengths, weights=weights[1::2]))
    calibration = Calibration.fit(
        _smoothed_savings_per_byte(savings, lengths, mean_saving),
        classes[1::2],
        weights[1::2],
    )
    return QualityModel(dictionaries, mean_saving, calibration)


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    samples = [piece for text in texts for piece in pieces(text)]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=200, d=6, level=COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Training fails with too few samples; they work well enough as a raw-content dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _compute_savings(
    texts: Sequence[bytes], dictionaries: Sequence[bytes]
) -> tuple[np.ndarray, ...]:
    """Return the bytes saved by the high- over the low-quality dictionary, and the text lengths."""
    low_quality_sizes, high_quality_sizes = compressed_sizes(
        texts, list(map(zstandard.ZstdCompressionDict, dictionaries))
    ).T
    return low_quality_sizes - high_quality_sizes, np.fromiter(
        map(len, texts), np.int64
    )


def _smoothed_savings_per_byte(
    savings: np.ndarray, lengths: np.ndarray, mean_saving: float
) -> np.ndarray:
    return ((savings + mean_saving * _PRIOR_BYTES) / (lengths + _PRIOR_BYTES))[:, None]
