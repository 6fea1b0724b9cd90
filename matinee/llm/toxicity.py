"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

Abusive text often names its target, so a naive classifier learns to treat identity terms as toxic and filters out
neutral text about those groups. To counter this, each labelled sentence with an identity term is paired with copies
that name other groups, and the squared log-odds difference of each pair is added to the loss. This is the counterfactual
logit pairing of Garg et al., "Counterfactual fairness in text classification through robustness" (2019).

The model is a sparse logistic regression on words and word prefixes. Weights are constrained to be non-negative, so
polite phrases cannot offset an insult.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, sqrt, try_divide, xxhash64

from matinee.llm.batches import (
    apply_sliced,
    unpack_list_array,
    build_list_array,
    slice_batches,
)
from matinee.llm.documents import sanitize_text
from matinee.llm.words import TokenizedTexts, casefold_char_map, mix64
from matinee.operators.frames import summarize, sum_measures
from matinee.sources.scratch import materialized

# Words that name a group of people. A term is only swapped with other terms on the same line.
IDENTITY_TERMS = (
    "christian muslim jewish hindu buddhist sikh catholic protestant atheist",
    "christians muslims jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian african european hispanic latino arab indian chinese mexican american indigenous",
    "gay lesbian bisexual queer straight homosexual heterosexual transgender nonbinary",
    "woman man girl boy",
    "women men girls boys",
    "female male",
    "immigrants refugees foreigners citizens",
    "blind deaf disabled autistic elderly young",
)
THRESHOLD = 0.3

_PREFIX_LENGTHS = (4, 5, 6)
_FEATURE_BITS = 40
_SWAPS_PER_SENTENCE = 3
# Minimum z-score for feature selection: how far a feature's frequency in toxic texts must exceed its expected value.
_MIN_ASSOCIATION = 3.0
_L1_PENALTY, _L2_PENALTY, _SWEEPS = 0.1, 0.2, 60
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format with one row per text, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression: the selected feature hashes, their weights and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, to every row. Requires no shuffle.

        A null or empty text is scored like one with no known features. Rows are scored independently: identical texts
        get identical scores, duplicates are kept and empty input gives empty output. An existing ``score`` column is
        overwritten. All other columns pass through unchanged, including nulls.
        """
        return documents.withColumn("score", self._probability())

    def drop_toxic(
        self, documents: DataFrame, threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        return documents.where(self._probability() < threshold)

    def _probability(self) -> Column:
        char_map = casefold_char_map()

        def score_texts(texts: pa.Array) -> pa.Array:
            rows, columns, values = _known(
                _extract_features(texts.to_pylist(), char_map), self.features
            )
            return pa.array(
                _sigmoid(
                    self.bias
                    + np.bincount(rows, self.weights[columns] * values, len(texts))
                )
            )

        return apply_sliced(score_texts, sanitize_text(), "double")


def train(
    documents: DataFrame,
    labels: DataFrame,
    counterfactual_weight: float = 10.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_examples: int = 20_000,
    max_features: int = 2_048,
) -> ToxicityModel:
    """Train a toxicity model on labelled documents.

    Labels that are null, have a null id or match no document are ignored. A document with conflicting labels counts as
    toxic, and duplicate ids are resolved to the lexicographically greatest text. If there are no toxic examples, the
    model rejects nothing. Other columns in either DataFrame are ignored.

    Args:
        documents: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``toxic``, which is 0 or 1.
        counterfactual_weight: The weight of one sentence's penalty, relative to one example's loss.
        identity_terms: Groups of interchangeable lower-case words, one space-separated string per group.
        max_examples: The maximum number of labelled documents to use, sampled by id hash.
        max_features: The maximum number of features. With ``max_examples``, bounds the matrix collected to the driver.
    """
    valid_labels = labels.selectExpr("doc_id", "int(toxic) AS toxic").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled = (
        summarize(valid_labels, ["doc_id"], toxic="max(toxic)")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled = documents.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = summarize(labelled, ["doc_id", "toxic"], text="max(text)")
    char_map = casefold_char_map()
    with materialized(
        documents.sparkSession, deduplicated, "toxicity-examples"
    ) as examples:
        n_examples, n_toxic = examples.selectExpr(
            "count(1)", "count_if(toxic = 1)"
        ).first()
        if not n_toxic:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        features = _select_features(
            examples, char_map, n_toxic / (n_examples + 1), max_features
        )
        penalty = _counterfactual_penalty(examples, char_map, features, identity_terms)
        matrix, is_toxic = _collect_matrix(examples, char_map, features)
    weights, bias = _fit_logistic_regression(
        matrix, is_toxic, counterfactual_weight * penalty
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def swap_identities(
    sentence: str, alternatives: Mapping[str, Sequence[str]], variant: int
) -> str:
    """Replace each identity term with an alternative, chosen deterministically from the sentence and ``variant``."""
    index = zlib.crc32(sentence.encode()) + variant

    def replace_term(match: re.Match) -> str:
        candidates = alternatives.get(match[0].lower())
        return candidates[index % len(candidates)] if candidates else match[0]

    return _WORD_PATTERN.sub(replace_term, sentence)


def _extract_features(texts: Sequence[str], char_map: np.ndarray) -> _SparseMatrix:
    """Count hashed words and word prefixes, normalised by length because long texts match many features by chance."""
    words = TokenizedTexts(texts, char_map)
    hashes = [words.hashes]
    text_indices = [words.owners]
    for prefix_length in _PREFIX_LENGTHS:
        is_long_enough = words.lengths >= prefix_length
        hashes.append(mix64(words.beginnings(prefix_length)[is_long_enough]))
        text_indices.append(words.owners[is_long_enough])
    features = (np.concatenate(hashes) >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
    packed_keys, counts = np.unique(
        np.concatenate(text_indices) << _FEATURE_BITS | features, return_counts=True
    )
    rows = packed_keys >> _FEATURE_BITS
    # Beyond a few thousand words only feature density matters, so length alone cannot raise a score.
    n_words = np.diff(words.bounds)
    length_norm = np.maximum(np.sqrt(1 + n_words / 200), n_words / 600)
    return _SparseMatrix(
        rows,
        packed_keys & (2**_FEATURE_BITS - 1),
        np.minimum(counts / length_norm[rows], 3),
    )


def _known(matrix: _SparseMatrix, features: np.ndarray) -> _SparseMatrix:
    """Filter the matrix to ``features``, replacing each feature hash with its index in that array."""
    indices = pd.Index(features).get_indexer(matrix.columns)
    is_known = indices >= 0
    return _SparseMatrix(
        matrix.rows[is_known], indices[is_known], matrix.values[is_known]
    )


def _select_features(
    examples: DataFrame, char_map: np.ndarray, toxic_rate: float, max_features: int
) -> np.ndarray:
    """Select the features most strongly associated with toxicity that occur in at least two toxic examples."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 2**20):
            rows, columns, values = _extract_features(
                batch["text"].to_pylist(), char_map
            )
            codes, features = pd.factorize(columns)
            # Round to multiples of 1/64 so that floating-point sums are exact and order-independent.
            is_toxic = batch["toxic"].to_numpy()[rows]
            mass = np.rint(values * 64) / 64
            measures = {
                "toxic_texts": is_toxic,
                "mass": mass,
                "toxic_mass": mass * is_toxic,
            }
            totals = {
                name: np.bincount(codes, measure).astype(float)
                for name, measure in measures.items()
            }
            yield pa.record_batch({"feature": features, **totals})

    counts = examples.mapInArrow(
        count_features,
        "feature long, toxic_texts double, mass double, toxic_mass double",
    )
    expected = col("mass") * toxic_rate
    z_score = try_divide(
        col("toxic_mass") - expected, sqrt(expected * (1 - toxic_rate))
    )
    scored = summarize(
        counts, ["feature"], **sum_measures(*counts.columns[1:])
    ).withColumn("association", z_score)
    candidates = scored.where(f"toxic_texts > 1 AND association >= {_MIN_ASSOCIATION}")
    return np.array(
        [
            row.feature
            for row in candidates.orderBy(desc("association"), "feature").take(
                max_features
            )
        ],
        np.int64,
    )


def _counterfactual_penalty(
    examples: DataFrame,
    char_map: np.ndarray,
    features: np.ndarray,
    identity_terms: Sequence[str],
) -> np.ndarray:
    """Compute P such that ``w @ P @ w`` is the squared log-odds change under identity swaps, summed over sentences."""
    groups = [line.split() for line in identity_terms]
    alternatives = {
        term: [other for other in group if other != term]
        for group in groups
        for term in group
    }
    term_hashes = TokenizedTexts(list(alternatives), char_map).hashes

    def filter_identity_mentions(texts: list[str]) -> list[str]:
        words = TokenizedTexts(texts, char_map)
        return [
            texts[index]
            for index in np.unique(
                words.owners[pd.Index(words.hashes).isin(term_hashes)]
            )
        ]

    def vectorize(sentences: list[str]) -> np.ndarray:
        rows, columns, values = _known(_extract_features(sentences, char_map), features)
        matrix = np.zeros((len(sentences), len(features)))
        matrix[rows, columns] = values
        return matrix

    def compute_gram_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sentences = filter_identity_mentions(
                _SENTENCE_PATTERN.findall(
                    "\n".join(filter_identity_mentions(batch["text"].to_pylist()))
                )
            )
            for start in range(0, len(sentences), 256):
                originals = sentences[start : start + 256]
                variants = range(_SWAPS_PER_SENTENCE)
                swapped = [
                    swap_identities(sentence, alternatives, variant)
                    for variant in variants
                    for sentence in originals
                ]
                delta = vectorize(originals * _SWAPS_PER_SENTENCE) - vectorize(swapped)
                changed_cols = np.flatnonzero(delta.any(axis=0))
                gram = (
                    delta[:, changed_cols].T
                    @ delta[:, changed_cols]
                    / _SWAPS_PER_SENTENCE
                )
                i, j = gram.nonzero()
                yield pa.record_batch(
                    {"i": changed_cols[i], "j": changed_cols[j], "product": gram[i, j]}
                )

    gram_entries = examples.mapInArrow(
        compute_gram_entries, "i long, j long, product double"
    )
    totals = summarize(gram_entries, ["i", "j"], **sum_measures("product")).toArrow()
    penalty = np.zeros((len(features), len(features)))
    penalty[totals["i"].to_numpy(), totals["j"].to_numpy()] = totals[
        "product"
    ].to_numpy()
    return penalty


def _collect_matrix(
    examples: DataFrame, char_map: np.ndarray, features: np.ndarray
) -> tuple[_SparseMatrix, np.ndarray]:
    """Collect the examples' sparse feature matrix and labels to the driver."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            rows, columns, values = _known(
                _extract_features(batch["text"].to_pylist(), char_map), features
            )
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            flat_arrays = {
                "columns": columns.astype(np.int32),
                "values": values.astype(np.float32),
            }
            list_arrays = {
                name: build_list_array(column, offsets)
                for name, column in flat_arrays.items()
            }
            yield pa.record_batch(
                {"draw": batch["draw"], "toxic": batch["toxic"], **list_arrays}
            )

    hashed = examples.withColumn("draw", xxhash64("doc_id"))
    table = hashed.mapInArrow(
        vectorize_batches,
        "draw long, toxic int, columns array<int>, values array<float>",
    ).toArrow()
    # Floating-point sums are order-dependent, so sort to make the result independent of partitioning.
    table = table.sort_by("draw")
    columns, offsets = unpack_list_array(table["columns"].combine_chunks())
    values, _ = unpack_list_array(table["values"].combine_chunks())
    return (
        _SparseMatrix(
            np.repeat(np.arange(len(table)), np.diff(offsets)), columns, values
        ),
        table["toxic"].to_numpy(),
    )


def _fit_logistic_regression(
    matrix: _SparseMatrix, is_toxic: np.ndarray, penalty: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise the penalised log loss by coordinate descent with clipped Newton steps."""
    column_order = np.argsort(matrix.columns, kind="stable")
    offsets = np.searchsorted(matrix.columns[column_order], np.arange(len(penalty) + 1))
    column_entries = [
        (matrix.rows[column_order[a:b]], matrix.values[column_order[a:b]])
        for a, b in pairwise(offsets)
    ]
    weights = np.zeros(len(penalty))
    bias = np.log((is_toxic.sum() + 0.5) / ((1 - is_toxic).sum() + 0.5))
    weighted_sums = np.zeros(len(is_toxic))
    for sweep in range(_SWEEPS):
        # Most weights stay at zero, so only revisit zero weights on every fifth sweep.
        for feature in np.flatnonzero(weights) if sweep % 5 else range(len(weights)):
            rows, values = column_entries[feature]
            scores = _sigmoid(bias + weighted_sums[rows])
            gradient = values @ (scores - is_toxic[rows]) + penalty[feature] @ weights
            hessian = values**2 @ (scores * (1 - scores)) + penalty[feature, feature]
            newton_step = -(gradient + _L1_PENALTY + _L2_PENALTY * weights[feature]) / (
                hessian + _L2_PENALTY
            )
            step = max(min(newton_step, 1), -1, -weights[feature])
            weights[feature] += step
            weighted_sums[rows] += step * values
        scores = _sigmoid(bias + weighted_sums)
        bias -= np.clip(
            (scores - is_toxic).sum() / (scores @ (1 - scores) + _L2_PENALTY), -1, 1
        )
    return weights, float(bias)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
