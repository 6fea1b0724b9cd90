"""Shingle sets: the distinct word n-grams of a text, each represented as a 64-bit hash."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from matinee.llm.batches import apply_sliced, lengths_to_offsets, build_list_array
from matinee.llm.documents import sanitize_text
from matinee.llm.words import TokenizedTexts, distinct, ascii_char_map, ngram_hashes


class Shingler:
    """Builds sets of ``size``-word shingles. A shorter text yields one shingle, and a text without words yields none."""

    def __init__(self, size: int):
        self._size = size
        self._alphabet = ascii_char_map()

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted shingle set of each text. Runs on the executors."""
        words = TokenizedTexts(texts.to_pylist(), self._alphabet)
        ngrams = ngram_hashes(words.hashes, self._size)
        for start, end in pairwise(words.bounds):
            if end - start >= self._size:
                yield distinct(ngrams[start : end - self._size + 1])
            else:
                yield ngram_hashes(words.hashes[start:end], max(end - start, 1))

    def shingles(self) -> Column:
        """Return the shingle set of ``text`` as an array column."""

        def list_shingles(texts: pa.Array) -> pa.Array:
            sets = list(self.sets(texts))
            return build_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )

        return apply_sliced(list_shingles, sanitize_text(), "array<long>")

    def fingerprint(self) -> Column:
        """Return a struct column with the ``digest`` and size (``n_shingles``) of the shingle set of ``text``."""

        def fingerprint_sets(texts: pa.Array) -> pa.Array:
            return pa.array(
                [
                    {
                        "digest": shingle_set_digest(shingles),
                        "n_shingles": len(shingles),
                    }
                    for shingles in self.sets(texts)
                ]
            )

        return apply_sliced(
            fingerprint_sets, sanitize_text(), "struct<digest string, n_shingles long>"
        )


def shingle_set_digest(shingles: np.ndarray) -> str:
    """Return the 128-bit hex digest of a sorted shingle set."""
    return xxhash.xxh3_128_hexdigest(shingles.tobytes())
