"""Detect benchmark items in training data, including edited or partially paraphrased copies.

This uses the seed-and-extend approach from sequence search, with each item's n-grams as seeds. A seed hit in a document
pairs the surrounding passage with the item, and a word-level Smith-Waterman alignment scores the pair. Frequent seeds
are never pruned, so a document's result does not depend on the rest of the corpus.

The corpus is scanned once. A size-bounded Bloom filter drops non-seed n-grams and documents without seed hits before
any shuffle. There is no limit on the size of the benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from matinee.llm.batches import build_list_array, slice_batches
from matinee.llm.documents import (
    pack_documents,
    row_key,
    unpack_documents,
    sanitize_text,
)
from matinee.llm.words import TokenizedTexts, casefold_char_map, ideograph_mask
from matinee.operators.frames import summarize
from matinee.operators.skew import find_hot_keys, hot_keys_from_counts, join_lookup
from matinee.sources.scratch import materialize

# Per-word alignment scoring: match reward, substitution penalty, and insertion/deletion penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_BLOOM_NUM_HASHES = 4
_MAX_FILTER_BITS = 2**28
_ALIGNMENT_CACHE_SIZE = 256
_SEQUENCES_SCHEMA = "words array<int>, starts array<int>, ends array<int>, seeds array<long>, positions array<int>"


class Alignment(NamedTuple):
    """The score of the best local alignment and the word range ``[first, end)`` it covers in the passage."""

    score: int
    first: int
    end: int


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 4,
    min_similarity: float = 0.5,
    min_match_words: int = 8,
    sufficient_match_words: int = 13,
) -> DataFrame:
    """Return one row per document and benchmark item it contains, ignoring case and punctuation.

    Each ideograph is one word, as is each run of other letters. An item shorter than a seed matches wherever all its
    words appear consecutively, even if it is a single common word. Null texts and texts without words never match.

    IDs may be null, and duplicate rows in either input count once. If several passages tie, the earliest is reported.
    The result is empty if either input is empty. Other columns are ignored.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        benchmark: DataFrame with ``item_id`` and ``text``.
        seed_words: Seed length in words. A copy is only detected if this many consecutive words are unchanged.
        min_similarity: Minimum fraction of the item's maximum score that a passage needs to match.
        min_match_words: A match must score at least as much as this many matching words, or equal the entire item.
        sufficient_match_words: A passage scoring as much as this many matching words matches regardless of item length.

    Returns:
        A DataFrame with ``doc_id``, ``item_id``, ``score``, ``similarity``, the passage's ``start`` and ``end`` offsets
        in code points, and the document's ``row_key``.
    """
    item_texts = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    item_texts = item_texts.withColumn("item_key", xxhash64("*"))
    items = materialize(
        _tokenize_with_seeds(item_texts, range(1, seed_words + 1)), "test-items"
    )
    ngram_sizes = {
        size
        for (size,) in items.selectExpr(f"least(size(words), {seed_words})")
        .distinct()
        .collect()
    }
    doc_texts = documents.select(
        row_key().alias("row_key"), sanitize_text().alias("text")
    )
    seeds = materialize(_build_seed_index(items), "seeds")
    candidate_docs = materialize(
        _tokenize_with_seeds(
            doc_texts, sorted(ngram_sizes) or [seed_words], _build_seed_filter(seeds)
        ),
        "suspects",
    )

    required_words = f"least(item_length * {min_similarity}, {sufficient_match_words})"
    min_score = f"ceil({MATCH} * greatest({required_words}, least(item_length, {min_match_words})))"
    passages = _find_candidate_passages(candidate_docs, seeds, items).withColumn(
        "min_score", expr(min_score)
    )
    key_schema = passages.select(
        "row_key", "item_key", "item_id", "item_length"
    ).schema.toDDL()
    matches = passages.mapInArrow(
        _verify_candidates, f"{key_schema}, score int, start int, end int"
    )
    best_matches = summarize(
        matches,
        ["row_key", "item_key", "item_id", "item_length"],
        best="max_by(struct(score, start, end), struct(score, -start, -end))",
    )
    similarity = f"best.score / ({MATCH} * item_length) AS similarity"
    return best_matches.selectExpr(
        "row_key.doc_id",
        "item_id",
        "best.score",
        similarity,
        "best.start",
        "best.end",
        "row_key",
    )


def drop_contaminated(documents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents flagged by ``find_contamination``. All other rows are unchanged, including duplicates."""
    return unpack_documents(
        pack_documents(documents).join(
            matches.select("row_key"), "row_key", "left_anti"
        )
    )


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Compute the Smith-Waterman alignment of two word sequences, using memory linear in the passage length."""
    score, item_end, end = _find_max_score_cell(item, passage)
    _, _, length = _find_max_score_cell(item[:item_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Return an upper bound on the alignment score: the best span's score if the item's word order is ignored."""
    prefix_sums = np.cumsum(
        np.where(np.isin(passage, item), MATCH, -min(MISMATCH, GAP))
    )
    return int(
        (prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0))).max(initial=0)
    )


class SeedBloomFilter(NamedTuple):
    """A Bloom filter of seed hashes, with ``size`` bits stored in a broadcast array of 64-bit words."""

    words: Broadcast
    size: int

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be seeds. There are no false negatives."""
        indices = np.arange(len(hashes))
        for probe in range(_BLOOM_NUM_HASHES):
            bits = _bloom_bit_index(hashes[indices], probe, self.size)
            indices = indices[(self.words.value[bits >> 6] >> (bits & 63)) & 1 == 1]
        return indices


def _build_seed_filter(seeds: DataFrame) -> SeedBloomFilter:
    """Build a Bloom filter on ``seed``. It is capped at 32 MiB; more seeds only raise the false positive rate."""
    num_bits = min(2 ** (256 * seeds.count() + 63).bit_length(), _MAX_FILTER_BITS)

    def compute_bit_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probe in range(_BLOOM_NUM_HASHES):
                yield pa.record_batch(
                    {
                        "bit": _bloom_bit_index(
                            batch["seed"].to_numpy().view(np.uint64), probe, num_bits
                        )
                    }
                )

    bits = (
        seeds.select("seed")
        .mapInArrow(compute_bit_indices, "bit long")
        .withColumn("word", expr("bit DIV 64"))
    )
    nonzero_words = summarize(
        bits, ["word"], bits="bit_or(shiftleft(1L, int(bit % 64)))"
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return SeedBloomFilter(seeds.sparkSession.sparkContext.broadcast(bitmap), num_bits)


def _bloom_bit_index(hashes: np.ndarray, probe: int, num_bits: int) -> np.ndarray:
    return (hashes + np.uint64(probe) * (hashes >> np.uint64(32))).view(np.int64) & (
        num_bits - 1
    )


def _tokenize_with_seeds(
    df: DataFrame,
    ngram_sizes: Sequence[int],
    seed_filter: SeedBloomFilter | None = None,
) -> DataFrame:
    """Replace ``text`` with its word hashes, word offsets and seed n-grams, dropping rows that have no seeds."""
    char_map = casefold_char_map()
    is_ideograph = ideograph_mask()
    passthrough_df = df.drop("text")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = TokenizedTexts(batch["text"].to_pylist(), char_map, is_ideograph)
            (ngrams, positions), starts = (
                _extract_ngrams(words, ngram_sizes, seed_filter),
                words.starts,
            )
            hit_offsets = np.searchsorted(positions, words.bounds)
            columns = {
                **{name: batch[name] for name in batch.schema.names if name != "text"},
                "words": build_list_array(words.hashes.astype(np.int32), words.bounds),
                "starts": build_list_array(starts.astype(np.int32), words.bounds),
                "ends": build_list_array(
                    (starts + words.lengths).astype(np.int32), words.bounds
                ),
                "seeds": build_list_array(ngrams.view(np.int64), hit_offsets),
                "positions": build_list_array(
                    (positions - words.bounds[words.owners[positions]]).astype(
                        np.int32
                    ),
                    hit_offsets,
                ),
            }
            yield pa.record_batch(columns).filter(np.diff(hit_offsets) > 0)

    return df.mapInArrow(
        tokenize_batches, f"{passthrough_df.schema.toDDL()}, {_SEQUENCES_SCHEMA}"
    )


def _extract_ngrams(
    words: TokenizedTexts,
    ngram_sizes: Sequence[int],
    seed_filter: SeedBloomFilter | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and start positions of the n-grams that pass the filter, sorted by position.

    Without a filter, return each text's n-grams of the largest size that fits it.
    """
    results = []
    for size in ngram_sizes:
        ngrams, positions = words.ngrams(size)
        if seed_filter:
            hits = seed_filter.passing(ngrams)
        else:
            hits = (
                np.minimum(np.diff(words.bounds), max(ngram_sizes))[
                    words.owners[positions]
                ]
                == size
            )
        results.append((ngrams[hits], positions[hits]))
    ngrams, positions = map(np.concatenate, zip(*results, strict=True))
    order = np.argsort(positions, kind="stable")
    return ngrams[order], positions[order]


def _build_seed_index(items: DataFrame) -> DataFrame:
    """Return one row per item and distinct seed, with the position of the seed's first occurrence in the item."""
    ngrams = items.selectExpr(
        "item_key",
        "size(words) AS item_length",
        "posexplode(seeds) AS (position, seed)",
    )
    return summarize(
        ngrams, ["item_key", "item_length", "seed"], item_position="min(position)"
    )


def _find_candidate_passages(
    candidate_docs: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Pair each item's words with every passage that contains one of its seeds.

    Each seed hit implies a start position for the item. These positions are bucketed by item length, and each bucket
    yields one passage padded by that length on both sides, so a long document is never aligned in full.
    """
    hits = candidate_docs.selectExpr(
        "row_key", "inline(arrays_zip(seeds, positions)) AS (seed, position)"
    )
    # A phrase shared by many items fans out in the join, so measure skew by the number of output pairs per seed.
    seed_counts = summarize(hits, ["seed"], n_hits="count(1)").join(
        summarize(seeds, ["seed"], n_items="count(1)"), "seed"
    )
    hot_seeds = hot_keys_from_counts(
        seed_counts.selectExpr("seed", "n_hits * n_items AS pairs"), "seed", "pairs"
    )
    seed_matches = join_lookup(
        hits, seeds, "seed", "inner", hot_seeds, "row_key, position"
    )
    first_word = "int(greatest((floor((position - item_position) / item_length) - 1) * item_length, 0)) AS first_word"
    passage_starts = materialize(
        seed_matches.selectExpr(
            "row_key", "item_key", "item_length", first_word
        ).distinct(),
        "passages",
    )

    slice_exprs = [
        f"slice({name}, first_word + 1, 4 * item_length) AS {name}"
        for name in ("words", "starts", "ends")
    ]
    passages = passage_starts.join(candidate_docs, "row_key").selectExpr(
        *passage_starts.columns, *slice_exprs
    )
    item_words = items.selectExpr("item_key", "item_id", "words AS item_words")
    [hot_items] = find_hot_keys(passage_starts, "item_key")
    return join_lookup(
        passages, item_words, "item_key", "inner", hot_items, "row_key, first_word"
    )


def _verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the candidate passages and keep those that reach their ``min_score``.

    The score upper bound prunes hits on common phrases, and duplicate pairs reuse a cached alignment.
    """

    @lru_cache(_ALIGNMENT_CACHE_SIZE)
    def find_match(
        item_bytes: bytes, passage_bytes: bytes, min_score: int
    ) -> Alignment | None:
        item = np.frombuffer(item_bytes, np.int32)
        passage = np.frombuffer(passage_bytes, np.int32)
        if score_upper_bound(item, passage) < min_score:
            return None
        alignment = align(item, passage)
        return alignment if alignment.score >= min_score else None

    for batch in slice_batches(batches):
        results = np.zeros((3, len(batch)), np.int32)
        is_match = np.zeros(len(batch), bool)
        rows = zip(
            *batch.select(["item_words", "words", "starts", "ends", "min_score"]),
            strict=True,
        )
        for i, (item, words, starts, ends, min_score) in enumerate(rows):
            if match := find_match(
                item.values.to_numpy().tobytes(),
                words.values.to_numpy().tobytes(),
                min_score.as_py(),
            ):
                results[:, i], is_match[i] = (
                    match.score,
                    starts[match.first].as_py(),
                    ends[match.end - 1].as_py(),
                ), True
        key_columns = {
            name: batch[name]
            for name in ("row_key", "item_key", "item_id", "item_length")
        }
        yield pa.record_batch(
            {
                **key_columns,
                **dict(zip(("score", "start", "end"), results, strict=True)),
            }
        ).filter(is_match)


def _find_max_score_cell(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return ``(score, item_end, passage_end)`` for the first cell with the maximum score in the alignment matrix."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal_scores = row[:-1] + np.where(passage == word, MATCH, -MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal_scores, row[1:] - GAP), 0)
        # Skipping passage words makes each cell depend on its left neighbour; a running maximum vectorizes the row.
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        if row[passage_end := int(row.argmax())] > best[0]:
            best = int(row[passage_end]), item_end, passage_end
    return best
