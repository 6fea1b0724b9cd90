"""Vectorized word tokenization and 64-bit hashing of words and n-grams for batches of texts."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence

import numpy as np

from matinee.llm.batches import lengths_to_offsets
from matinee.llm.documents import ASCII_WHITESPACE

# Character maps cover the first two Unicode planes. Higher code points are treated as ideographs and left unchanged.
_ALPHABET_SIZE = 0x20000
_SEPARATOR = ord(" ")
# Odd multipliers of the SplitMix64 generator.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ascii_char_map() -> np.ndarray:
    """Build a character map that splits only on ASCII whitespace and lower-cases only A to Z."""
    char_map = np.arange(_ALPHABET_SIZE, dtype=np.uint32)
    char_map[list(ASCII_WHITESPACE.encode())] = _SEPARATOR
    char_map[list(string.ascii_uppercase.encode())] = list(
        string.ascii_lowercase.encode()
    )
    return char_map


def casefold_char_map() -> np.ndarray:
    """Build a case-insensitive character map in which a word is a run of Unicode letters, marks and digits."""
    characters = map(chr, range(_ALPHABET_SIZE))
    folded = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else _SEPARATOR
        for char in characters
    ]
    return np.array(folded, np.uint32)


def ideograph_mask() -> np.ndarray:
    """Build a mask of ideographs, indexed by code point. An extra last entry covers code points beyond the map."""
    names = (
        unicodedata.name(chr(code), "") if chr(code).isalnum() else ""
        for code in range(_ALPHABET_SIZE)
    )
    return np.array(
        [*(name.startswith(("CJK ", "IDEOGRAPHIC ")) for name in names), True]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values, in place."""
    values *= _MIX_A
    values ^= values >> np.uint64(31)
    values *= _MIX_B
    values ^= values >> np.uint64(29)
    return values


class TokenizedTexts:
    """The words of a batch of texts, in order. Each character flagged in ``standalone_mask`` is a separate word.

    Attributes:
        hashes: Each word's hash, which depends only on its characters after applying ``char_map``.
        lengths: Each word's length in code points.
        bounds: Word offsets. The words of text ``i`` span ``bounds[i]:bounds[i + 1]``.
        owners: The index of the text that each word belongs to.
    """

    def __init__(
        self,
        texts: Sequence[str],
        char_map: np.ndarray,
        standalone_mask: np.ndarray | None = None,
    ):
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        chars = np.where(
            code_points < len(char_map),
            char_map.take(code_points, mode="clip"),
            code_points,
        )
        in_word = chars != _SEPARATOR
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        if (
            standalone_mask is not None
            and (is_standalone := standalone_mask.take(chars, mode="clip")).any()
        ):
            splits = np.flatnonzero(
                in_word[1:] & in_word[:-1] & (is_standalone[1:] | is_standalone[:-1])
            )
            boundaries = np.sort(np.concatenate([boundaries, splits, splits]))
        self._starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

        # A word's hash is the sum of the hashes of its (position, character) pairs.
        self._firsts = lengths_to_offsets(self.lengths)[:-1]
        positions = np.arange(self.lengths.sum()) - np.repeat(
            self._firsts - 1, self.lengths
        )
        self._sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(
            mix64((positions << 21 | chars[in_word]).view(np.uint64)),
            out=self._sums[1:],
        )
        self.hashes = self.beginnings(self.lengths)

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each word within its text, in code points."""
        return self._starts - self._text_starts[self.owners]

    def beginnings(self, prefix_length: int | np.ndarray) -> np.ndarray:
        """Return the hash of each word's first ``prefix_length`` characters."""
        return (
            self._sums[self._firsts + np.minimum(self.lengths, prefix_length)]
            - self._sums[self._firsts]
        )

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each word n-gram. N-grams never span texts."""
        start_indices = np.flatnonzero(
            np.arange(n, len(self.hashes) + n) <= self.bounds[1:][self.owners]
        )
        return ngram_hashes(self.hashes, n)[start_indices], start_indices


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each window of ``n`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        hashes *= _STEP
        hashes += word_hashes[offset : offset + len(hashes)]
    return mix64(hashes)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorting is several times faster than ``np.unique`` here."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
