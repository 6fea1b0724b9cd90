"""Tokenizer file loading, token counting and batch encoding with a per-word cache."""

from __future__ import annotations

import base64
import os
import re
import string
from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import SparkSession

from matinee.llm.batches import (
    PerWorker,
    build_binary_array,
    unpack_binary_array,
    build_list_array,
)
from matinee.sources.files import HadoopFileSystem

# Pre-tokenization pattern for byte-level BPE. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Each distinct word is looked up once per slice, so larger slices cost less per byte.
ENCODING_SLICE_BYTES = 2**21

# Character classes by leading UTF-8 byte. Classes from _LETTER onwards are never whitespace.
_SPACE, _BREAK, _MAYBE_BLANK, _LETTER, _PUNCTUATION, _OTHER = range(6)
_BYTES_BY_CLASS = {
    _SPACE: b" ",
    _BREAK: b"\t\n\v\f\r",
    _MAYBE_BLANK: b"\x1c\x1d\x1e\x1f\xc2\xe1\xe2\xe3",
    _LETTER: string.ascii_letters.encode(),
    _PUNCTUATION: string.punctuation.encode(),
}
_BYTE_CLASS_TABLE = bytes(
    next((k for k, members in _BYTES_BY_CLASS.items() if byte in members), _OTHER)
    for byte in range(256)
)
# Python memory overhead per cache entry, excluding the word's bytes and token ids.
_CACHE_ENTRY_BYTES = 130
# tiktoken's BPE merge is quadratic in pre-token length, so tokens are counted in chunks. Where possible, a chunk
# ends on a pre-token boundary, just before the last whitespace character ahead of a word.
_TEXT_CHUNK_PATTERN = re.compile(r"(?s).{1,4096}(?=[ \t\n]\S|\Z)|.{4096}")


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> str:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory.

    A path without a scheme is local to the submitting machine. Executors never open the file.
    """
    path = path or f"{os.environ['TOKENIZER_DIR']}/{default_name}"
    uri = path if ":/" in path else f"file:{os.path.abspath(path)}"
    return HadoopFileSystem(spark, uri).read_text(uri)


def parse_ranks(content: str) -> dict[bytes, int]:
    """Parse lines of ``<base64 token> <rank>`` into a mapping from token to rank. The rank is also the token id."""
    fields = content.split()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }


def make_token_counter(
    spark: SparkSession, rank_path: str | None
) -> PerWorker[Callable[[str], int]]:
    """Create a token counter that is exact except for words or whitespace runs of about 4,000 characters or more."""

    def build_counter(content: str) -> Callable[[str], int]:
        ranks = parse_ranks(content)
        encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        return lambda text: sum(
            len(encoding.encode_ordinary(chunk))
            for chunk in _TEXT_CHUNK_PATTERN.findall(text)
        )

    return PerWorker(spark, build_counter, read_vocabulary(spark, rank_path, RANK_FILE))


class WordwiseEncoder:
    """Encodes texts word by word, calling the underlying encoder only on cache misses.

    ``SPLIT_PATTERN`` always starts a pre-token at the last whitespace before a non-whitespace character, again after it
    unless it is a space, and at punctuation that follows a letter. Texts are split into words at these boundaries, so
    encoding the words separately gives the same ids as encoding the whole text.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[list[int]]],
        max_bytes: int = 100 * 2**20,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._known: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        words, word_offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        packed_ids = self._look_up(
            dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        data, byte_offsets = unpack_binary_array(
            pa.array(packed_ids, pa.large_binary()).take(dict_encoded.indices)
        )
        return build_list_array(data.view(np.int32), byte_offsets[word_offsets] // 4)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self._known.get, words))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        new_words = [words[index] for index in miss_indices]
        for index, word, ids in zip(
            miss_indices, new_words, self._encode(new_words), strict=True
        ):
            packed_ids[index] = self._known[word] = array("i", ids).tobytes()
        self._bytes += _CACHE_ENTRY_BYTES * len(new_words) + 3 * sum(
            map(len, new_words)
        )
        if self._bytes > self._max_bytes:
            # Evict the newest entries first, since frequent words tend to be cached early.
            while self._bytes > 0.8 * self._max_bytes:
                self._bytes -= _CACHE_ENTRY_BYTES + 3 * len(self._known.popitem()[0])
        return packed_ids


def _split_into_words(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts for ``WordwiseEncoder``, returning a flat array of words and each text's offset into it."""
    data, text_offsets = unpack_binary_array(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    before = byte_classes[:-1]
    after = byte_classes[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (before <= _BREAK) & (after >= _LETTER)
    # Ignore the lookahead at each text's last byte, because the next byte belongs to another text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= (before == _BREAK) & (after >= _LETTER) | (
        before == _LETTER
    ) & (after == _PUNCTUATION)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return build_binary_array(data, boundaries), np.searchsorted(
        boundaries, text_offsets
    )
