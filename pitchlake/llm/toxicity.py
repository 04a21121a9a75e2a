"""Toxicity scoring with k-nearest neighbours (kNN) and TF-IDF cosine similarity.

Abuse is usually a few words in otherwise ordinary text, so with a full vocabulary the nearest
neighbours would only reflect the topic. Features are therefore limited to terms (words and their
stems) associated with the toxic label. The empty stem, which matches every word, is always included
to distinguish one toxic word in a long text from many. Document frequencies are computed over the
whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log, make_valid_utf8

from pitchlake.llm.arrays import to_contiguous, list_column, offsets_to_row_indices
from pitchlake.llm.block_max import BlockMaxIndex, SparseRows
from pitchlake.llm.training import Calibration, sample_texts
from pitchlake.llm.words import split_normalized_words, slice_by_bytes
from pitchlake.operators.staging import materialize, temporary_stages

_ANY_WORD = "*"
_STEM_LENGTHS = (0, 3, 4, 5, 6, 7)
_NUM_FOLDS = 4
_CANDIDATES_PER_TERM = 10
# During feature selection, a toxic example's weight is scaled by this for each selected term in it.
_EXPLAINED_DISCOUNT = 0.6
# Smoothing term added to the total vote weight to limit the influence of a few distant neighbours.
_ABSTENTION = 0.25

_EVIDENCE_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "toxic": pa.int32(), "cosine": pa.float64()})
)
_PREDICTION_SCHEMA = (
    "score double, terms array<string>,"
    " evidence array<struct<doc_id: bigint, toxic: int, cosine: double>>"
)


@dataclass(frozen=True)
class _Examples:
    """Labelled texts as term counts. Each sample weight is the number of texts it represents."""

    doc_ids: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    counts: SparseRows

    def take(self, rows: np.ndarray) -> "_Examples":
        columns = self.doc_ids[rows], self.labels[rows], self.weights[rows]
        return _Examples(*columns, self.counts.take(rows))


class _KnnScorer:
    """Weighted kNN scorer over indexed examples. Out-of-vocabulary terms have an IDF of zero."""

    def __init__(self, examples: _Examples, idf: np.ndarray, neighbours: int):
        self.idf, self.neighbours = idf, neighbours
        vectors = self.vectors(examples.counts)
        # Cluster examples by their highest-weighted term to keep the block-max bounds tight.
        top_terms = {
            row: terms[values.argmax()] for row, terms, values in vectors.filled()
        }
        order = np.array(sorted(top_terms, key=top_terms.get), np.int64)
        self.examples = examples.take(order)
        self.index = BlockMaxIndex(vectors.take(order))

    def vectors(self, counts: SparseRows) -> SparseRows:
        """Return L2-normalized TF-IDF vectors with logarithmic term frequency."""
        in_vocab = np.flatnonzero(self.idf[counts.terms])
        offsets = in_vocab.searchsorted(counts.offsets)
        terms = counts.terms[in_vocab]
        values = (1 + np.log(counts.values[in_vocab])) * self.idf[terms]
        rows = offsets_to_row_indices(offsets)
        return SparseRows(
            offsets, terms, values / np.sqrt(np.bincount(rows, values**2))[rows]
        )

    def vote(self, vectors: SparseRows) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's toxic vote share, weighted by squared cosine, and its neighbours."""
        raw_scores = np.zeros((len(vectors), 1))
        evidence = [[] for _ in range(len(vectors))]
        cache = {}
        for row, terms, values in vectors.filled():
            cache_key = terms.tobytes(), values.tobytes()
            if cache_key not in cache:
                cache[cache_key] = self._poll(terms, values)
            raw_scores[row], evidence[row] = cache[cache_key]
        return raw_scores, evidence

    def _poll(self, terms: np.ndarray, values: np.ndarray) -> tuple[float, list[tuple]]:
        nearest, cosines = self.index.nearest(terms, values, self.neighbours)
        doc_ids = self.examples.doc_ids[nearest]
        labels = self.examples.labels[nearest]
        votes = self.examples.weights[nearest] * cosines**2
        evidence = zip(doc_ids.tolist(), labels.tolist(), cosines.tolist(), strict=True)
        return votes[labels == 1].sum() / (votes.sum() + _ABSTENTION), list(evidence)


@dataclass(frozen=True)
class ToxicityModel:
    """A kNN scorer over ``terms`` and the calibration that maps its raw scores to probabilities."""

    terms: pa.Array
    jury: _KnnScorer
    calibration: Calibration

    def assess(self, text: Column | str) -> Column:
        """Return a struct column with the toxicity probability, computed from the full text alone.

        The struct holds the probability as ``score``, the matched vocabulary ``terms`` (stems end
        in ``*``) and the nearest neighbours as ``evidence``. Ties between neighbours are broken the
        same way for every text. Texts with no words, including null or empty ones, have no
        evidence and a raw score of zero before calibration.
        """

        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._verdicts(texts[row_slice])
                    for row_slice in slice_by_bytes(texts)
                ]
            )

        return arrow_udf(predict, _PREDICTION_SCHEMA)(make_valid_utf8(text))

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        vectors = self.jury.vectors(_count_terms(texts, self.terms)[1])
        raw_scores, evidence = self.jury.vote(vectors)
        informative_indices = np.flatnonzero(vectors.terms)
        term_names = self.terms.take(vectors.terms[informative_indices])
        matched_terms = list_column(
            term_names, informative_indices.searchsorted(vectors.offsets)
        )
        return pa.StructArray.from_arrays(
            [
                self.calibration(raw_scores),
                matched_terms,
                pa.array(evidence, _EVIDENCE_TYPE),
            ],
            ["score", "terms", "evidence"],
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_terms: int = 2000,
    rows_per_label: int = 5000,
    sample_bytes: int = 48 * 2**20,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    The training sample is capped by ``rows_per_label`` and ``sample_bytes``, and the vocabulary by
    ``max_terms``. Scores are calibrated on folds held out of both feature selection and the index.

    Other label values, null ids and null or empty texts are ignored, and duplicates count once. If
    no term is informative, every text gets the same score: the smoothed fraction of toxic examples,
    which is 0.5 for empty inputs. Other columns are ignored.
    """
    docs = docs.select("doc_id", make_valid_utf8("text").alias("text"))
    valid_labels_df = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    with temporary_stages():
        sample_df = materialize(
            sample_texts(docs, valid_labels_df, rows_per_label, sample_bytes)
        )
        terms = _select_candidate_terms(sample_df, _CANDIDATES_PER_TERM * max_terms)
        examples = _collect_examples(sample_df, terms)
    idf = _compute_idf(docs, terms)

    def fit_scorer(train_set: _Examples) -> _KnnScorer:
        return _KnnScorer(
            train_set,
            idf * _select_informative_terms(train_set, len(terms), max_terms),
            neighbours,
        )

    folds = np.arange(len(examples.labels)) % _NUM_FOLDS
    raw_scores = np.zeros((len(folds), 1))
    for fold in range(_NUM_FOLDS):
        scorer = fit_scorer(examples.take(np.flatnonzero(folds != fold)))
        held_out = examples.counts.take(np.flatnonzero(folds == fold))
        raw_scores[folds == fold] = scorer.vote(scorer.vectors(held_out))[0]
    calibration = Calibration.fit(raw_scores, examples.labels, examples.weights)
    return ToxicityModel(terms, fit_scorer(examples), calibration)


def _count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, SparseRows]:
    """Return the vocabulary and per-text term counts. ``terms`` defaults to all observed terms."""
    words = split_normalized_words(texts)
    forms = [words.vocabulary.cast(pa.string())]
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(forms[0], 0, length), "*", ""
        )
        forms.append(pc.if_else(pc.less(pc.utf8_length(forms[0]), length), None, stems))
    if terms is None:
        terms = pa.concat_arrays(forms).unique().drop_null()
    packed_pairs = []
    for form in forms:
        term_ids = pc.index_in(form, terms).fill_null(-1).to_numpy()[words.codes]
        matches = np.flatnonzero(term_ids >= 0)
        packed_pairs.append(
            offsets_to_row_indices(matches.searchsorted(words.offsets)) << 32
            | term_ids[matches]
        )
    unique_pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
    offsets = unique_pairs.searchsorted(np.arange(len(words.offsets)) << 32)
    return terms, SparseRows(offsets, unique_pairs & 0xFFFFFFFF, counts)


def _count_batch_terms(
    batches: Iterator[pa.RecordBatch], terms: pa.Array | None = None
) -> Iterator[tuple[pa.RecordBatch, pa.Array, SparseRows]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            yield batch[row_slice], *_count_terms(batch["text"][row_slice], terms)


def _select_candidate_terms(sample_df: DataFrame, limit: int) -> pa.Array:
    """Return the empty stem followed by the terms most overrepresented in toxic examples."""

    def count_docs_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, terms, counts in _count_batch_terms(batches):
            labels = batch["label"].to_numpy()[offsets_to_row_indices(counts.offsets)]
            doc_freqs = [
                np.bincount(counts.terms[labels == label], minlength=len(terms))
                for label in (0, 1)
            ]
            yield pa.record_batch([terms, *doc_freqs], ["term", "clean", "toxic"])

    label_counts = dict(sample_df.groupBy("label").count().collect())
    clean_rate = (col("clean") + 0.5) / (label_counts.get(0, 0) + 1)
    lift = col("toxic") / (label_counts.get(1, 0) + 1) / clean_rate
    candidates_df = (
        sample_df.select("label", "text")
        .mapInArrow(count_docs_by_label, "term string, clean bigint, toxic bigint")
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .filter((col("toxic") > 1) & (lift > 2))
        .orderBy((col("toxic") * log(lift)).desc(), "term")
        .limit(limit)
    )
    return pa.array([_ANY_WORD, *sorted(candidates_df.toArrow()["term"].to_pylist())])


def _collect_examples(sample_df: DataFrame, terms: pa.Array) -> _Examples:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, counts in _count_batch_terms(batches, terms):
            list_cols = map(
                partial(list_column, offsets=counts.offsets),
                (counts.terms, counts.values),
            )
            yield pa.record_batch(
                [*batch.columns[:-1], *list_cols], [*metadata_cols, "terms", "counts"]
            )

    metadata_cols = ["doc_id", "label", "weight", "key"]
    schema = "doc_id bigint, label int, weight double, key bigint"
    table = (
        sample_df.select(*metadata_cols, "text")
        .mapInArrow(vectorize, f"{schema}, terms array<bigint>, counts array<bigint>")
        .toArrow()
        .sort_by([("label", "ascending"), ("key", "ascending")])
    )
    term_ids = to_contiguous(table["terms"])
    counts = to_contiguous(table["counts"])
    return _Examples(
        *(table[name].to_numpy() for name in metadata_cols[:3]),
        SparseRows(
            term_ids.offsets.to_numpy(),
            term_ids.values.to_numpy(),
            counts.values.to_numpy(),
        ),
    )


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    def count_docs_per_term(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch, _, counts in _count_batch_terms(batches, terms):
            totals += np.append(
                np.bincount(counts.terms, minlength=len(terms)), len(batch)
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_docs_per_term, "term bigint, texts bigint"
    )
    total_counts = (
        partial_counts_df.groupBy("term").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(len(terms) + 1)
    doc_freqs[total_counts["term"].to_numpy()] = total_counts["texts"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _select_informative_terms(
    examples: _Examples, term_count: int, limit: int
) -> np.ndarray:
    """Return a mask of terms selected greedily by information gain while the gain is significant.

    Toxic examples that contain a selected term are down-weighted. Otherwise, a single toxic text
    with many near-duplicates would have all of its rare words selected.
    """
    toxic = examples.counts.take(np.flatnonzero(examples.labels == 1))
    clean = examples.counts.take(np.flatnonzero(examples.labels == 0))
    rows = offsets_to_row_indices(toxic.offsets)
    weights = np.ones(len(toxic))
    clean_freqs = np.bincount(clean.terms, minlength=term_count)
    is_selected = np.arange(term_count) == 0
    for _ in range(min(limit, term_count)):
        toxic_freqs = np.bincount(toxic.terms, weights[rows], minlength=term_count)
        gains = (
            _log_likelihood(toxic_freqs, clean_freqs)
            + _log_likelihood(weights.sum() - toxic_freqs, len(clean) - clean_freqs)
            - _log_likelihood(weights.sum(), len(clean))
        )
        gains[
            is_selected | (toxic_freqs * len(clean) <= clean_freqs * weights.sum())
        ] = 0
        best_term = gains.argmax()
        if gains[best_term] <= np.log(term_count + 1):
            break
        is_selected[best_term] = True
        weights[rows[toxic.terms == best_term]] *= _EXPLAINED_DISCOUNT
    return is_selected


def _log_likelihood(n_pos: np.ndarray, n_neg: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood of the class counts at their empirical rate."""
    n_pos = np.maximum(n_pos, 1e-12)
    n_neg = np.maximum(n_neg, 1e-12)
    return n_pos * np.log(n_pos / (n_pos + n_neg)) + n_neg * np.log(
        n_neg / (n_pos + n_neg)
    )
