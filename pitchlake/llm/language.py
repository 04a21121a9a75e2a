"""Language identification that picks the language whose dictionary compresses a text best."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, compress, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from pitchlake.llm.compression import (
    DICTIONARY_BYTES,
    compressed_sizes,
    pieces,
    build_raw_dictionary,
)
from pitchlake.llm.training import sample_texts
from pitchlake.llm.words import text_bytes

UNDETERMINED = "und"

_EXCERPT_BYTES = 256
# Fast compression misses many matches, so texts below this margin are rescored at a higher level.
_CLOSE_MARGIN = 0.1
_HIGH_COMPRESSION_LEVEL = 9
_LETTERS_ONLY = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
)
_PREDICTION_SCHEMA = "language string, best_guess string, score double, margin double"


@dataclass(frozen=True)
class LanguageModel:
    """Sample text for each language, used as a zstandard raw-content dictionary."""

    samples: Mapping[str, bytes]

    def identify(self, text: Column | str, min_margin: float = 0.02) -> Column:
        """Return a struct column with the language predicted from the full text alone.

        ``best_guess`` is the language with the smallest compressed size, with ties broken by name.
        ``margin`` is its relative size reduction over the runner-up, and ``score`` its confidence
        from 0 to 1. ``language`` is ``best_guess``, or ``und`` if the margin is below
        ``min_margin``. The result is ``und`` with score 0 if the text is null or has no letters, or
        if the model has no languages.
        """

        def predict_language(texts: pa.Array) -> pa.Array:
            return self._verdicts(texts, min_margin)

        return arrow_udf(predict_language, _PREDICTION_SCHEMA)(make_valid_utf8(text))

    def _verdicts(self, texts: pa.Array, min_margin: float) -> pa.Array:
        best_guesses = np.full(len(texts), UNDETERMINED, object)
        scores, margins = np.zeros((2, len(texts)))
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        if languages := sorted(self.samples):
            dictionaries = [
                build_raw_dictionary(self.samples[lang]) for lang in languages
            ]
            normalized = _normalize(texts.filter(has_letter))
            sizes = compressed_sizes(normalized, dictionaries)
            is_ambiguous = _compute_margins(sizes) < _CLOSE_MARGIN
            sizes[is_ambiguous] = compressed_sizes(
                compress(normalized, is_ambiguous),
                dictionaries,
                _HIGH_COMPRESSION_LEVEL,
            )
            row_mask = has_letter.to_numpy(zero_copy_only=False)
            min_sizes = sizes.min(axis=1)[:, None]
            best_guesses[row_mask] = np.array(languages, object)[sizes.argmin(axis=1)]
            margins[row_mask] = _compute_margins(sizes)
            # Noise in compressed-size differences grows with the square root of the size.
            scores[row_mask] = 1 / np.exp(
                4 * (min_sizes - sizes) / np.sqrt(min_sizes)
            ).sum(axis=1)
        predictions = np.where(margins >= min_margin, best_guesses, UNDETERMINED)
        return pa.StructArray.from_arrays(
            [
                pa.array(predictions, pa.string()),
                pa.array(best_guesses, pa.string()),
                scores,
                margins,
            ],
            ["language", "best_guess", "score", "margin"],
        )


def fit_language_model(
    docs: DataFrame, rows_per_language: int = 500, sample_bytes: int = 32 * 2**20
) -> LanguageModel:
    """Fit a model covering every ``lang`` in ``docs``.

    The training sample is bounded by ``rows_per_language`` and ``sample_bytes``. Rows with a null
    ``lang``, a null id, or a null or empty text are skipped, and duplicates count once. Other
    columns are ignored, and empty input returns a model with no languages.
    """
    sample = sample_texts(
        docs, docs.select("doc_id", "lang"), rows_per_language, sample_bytes
    )
    sample = sample.withColumn("text", make_valid_utf8("text")).toArrow().sort_by("key")
    texts_by_lang = defaultdict(list)
    for lang, text in zip(
        sample["label"].to_pylist(), _normalize(sample["text"]), strict=True
    ):
        texts_by_lang[lang].append(text)
    return LanguageModel(
        {lang: _concat_excerpts(texts) for lang, texts in texts_by_lang.items()}
    )


def _compute_margins(sizes: np.ndarray) -> np.ndarray:
    sorted_sizes = np.sort(np.column_stack([sizes, np.full(len(sizes), np.inf)]))
    return 1 - sorted_sizes[:, 0] / sorted_sizes[:, 1]


def _normalize(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Remove case, digits and ASCII punctuation, which reflect the source more than the language."""
    lowercased = text_bytes(pc.utf8_lower(texts))
    return [
        b" %b " % b" ".join(text.translate(_LETTERS_ONLY).split())
        for text in lowercased
    ]


def _concat_excerpts(texts: Sequence[bytes]) -> bytes:
    """Fill a dictionary with distinct excerpts, taken round-robin so no long text dominates."""
    rounds = zip_longest(
        *(pieces(text, _EXCERPT_BYTES) for text in texts), fillvalue=b""
    )
    return b"".join(dict.fromkeys(chain.from_iterable(rounds)))[:DICTIONARY_BYTES]
