"""Byte-level BPE encoding and decoding.

Within a pre-token, the lowest-ranked adjacent pair is merged until no mergeable pair remains. Rescanning for that pair
takes quadratic time, so one long run of letters in crawled text can stall a task. This implementation keeps tokens in
a linked list and candidate pairs in a bucket queue indexed by rank, so each merge takes roughly constant time.
"""

from __future__ import annotations

import hashlib
import weakref
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from matinee.llm.batches import (
    PerWorker,
    apply_sliced,
    build_binary_array,
    unpack_binary_array,
    unpack_list_array,
)
from matinee.llm.documents import sanitize_text
from matinee.llm.vocabulary import (
    ENCODING_SLICE_BYTES,
    RANK_FILE,
    SPLIT_PATTERN,
    WordwiseEncoder,
    parse_ranks,
    read_vocabulary,
)


def encode(documents: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Tokenize the full ``text`` of each row into a ``token_ids`` column, without a shuffle.

    Null or empty text produces an empty array. Strings that look like special tokens are encoded as ordinary text.
    Rows are processed independently, so duplicates are preserved and empty input returns an empty result. An existing
    ``token_ids`` column is overwritten; all other columns pass through unchanged, including nulls.

    Args:
        documents: DataFrame with a ``text`` column.
        rank_path: Path to a tiktoken-format rank file. Defaults to ``RANK_FILE`` in ``TOKENIZER_DIR``.
    """
    codec = _load_codec(documents, rank_path)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return codec.get().encode(texts)

    token_ids = apply_sliced(
        encode_texts, sanitize_text(), "array<int>", ENCODING_SLICE_BYTES
    )
    return documents.withColumn("token_ids", token_ids)


def decode(df: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, overwriting any existing column of that name.

    The output is binary because a truncated sequence may end in the middle of a character. A null or empty array
    decodes to empty bytes, and an out-of-vocabulary ID raises an error.
    """
    codec = _load_codec(df, rank_path)

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return codec.get().decode(id_lists)

    return df.withColumn("decoded", apply_sliced(decode_ids, "token_ids", "binary"))


def encode_verified(documents: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Like ``encode``, but add an ``encoded`` struct with round-trip checksums computed in the same task.

    The struct contains ``token_ids``, ``ids_sha256`` (the digest of the IDs as little-endian 32-bit integers) and
    ``decoded_sha256``, which matches the digest of the input text if the round trip is lossless.
    """
    codec = _load_codec(documents, rank_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = codec.get().encode(texts)
        ids, offsets = unpack_list_array(id_lists)
        digests = [
            _sha256_digests(ids.astype("<u4"), offsets),
            _sha256_digests(*unpack_binary_array(codec.get().decode(id_lists))),
        ]
        return pa.StructArray.from_arrays(
            [id_lists, *digests], ["token_ids", "ids_sha256", "decoded_sha256"]
        )

    schema = "struct<token_ids array<int>, ids_sha256 string, decoded_sha256 string>"
    return documents.withColumn(
        "encoded",
        apply_sliced(encode_and_decode, sanitize_text(), schema, ENCODING_SLICE_BYTES),
    )


class RankQueue:
    """Priority queue of merge candidates, ordered by rank and then by position.

    A two-level bitmap tracks the non-empty buckets: bit ``b`` of word ``w`` represents rank ``256 * w + b``, and bit
    ``w`` of the summary represents word ``w``. Two find-first-set operations locate the next rank.
    """

    def __init__(self, num_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(num_ranks)]
        self._words = [0] * (num_ranks // 256 + 1)
        self._summary = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position with the given rank."""
        heappush(self._buckets[rank], position)
        self._words[rank >> 8] |= 1 << (rank & 255)
        self._summary |= 1 << (rank >> 8)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield all ``(rank, position)`` pairs in priority order, including any pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            index = (summary & -summary).bit_length() - 1
            word = words[index]
            rank = (index << 8) + (word & -word).bit_length() - 1
            position = heappop(buckets[rank])
            if not buckets[rank]:
                words[index] = word = word & (word - 1)
                if not word:
                    self._summary = summary & (summary - 1)
            yield rank, position


class BytePairCodec:
    """Worker-side BPE encoder and decoder for a single vocabulary."""

    def __init__(self, rank_file: str):
        self._ranks = parse_ranks(rank_file)
        tokens = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
        )
        self._byte_ids = [self._ranks[bytes([byte])] for byte in range(256)]
        self._queue = RankQueue(len(self._tokens))
        self._split = regex.compile(SPLIT_PATTERN).findall
        # Avoid a reference cycle so that the word cache is freed as soon as the worker moves on to another job.
        codec = weakref.proxy(self)
        self._words = WordwiseEncoder(lambda words: map(codec._encode_word, words))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        return self._words.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes."""
        ids, offsets = unpack_list_array(id_lists)
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("An id lies in a gap of the vocabulary.")
        data, token_offsets = unpack_binary_array(tokens)
        return build_binary_array(data, token_offsets[offsets])

    def merge(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges to one pre-token and return its token IDs."""
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(pre_token)
        if (token_id := get_rank(pre_token)) is not None:
            return [token_id]

        # Tokens are indexed by start offset. ``pair_ranks`` holds the rank of the pair currently starting there, if any.
        ids: list[int | None] = [self._byte_ids[byte] for byte in pre_token]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        pair_ranks = [
            get_rank(pre_token[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_ranks):
            if rank is not None:
                push(rank, start)

        for rank, start in self._queue.drain():
            if pair_ranks[start] != rank:
                continue  # Stale entry: one of the two tokens was merged after the pair was enqueued.
            right_start = next_pos[start]
            end = next_pos[start] = next_pos[right_start]
            prev_pos[end], ids[start] = start, rank
            ids[right_start] = pair_ranks[right_start] = None
            pair_ranks[start] = next_rank = (
                get_rank(pre_token[start : next_pos[end]]) if end < size else None
            )
            if next_rank is not None:
                push(next_rank, start)
            if start:
                prev_start = prev_pos[start]
                pair_ranks[prev_start] = prev_rank = get_rank(pre_token[prev_start:end])
                if prev_rank is not None:
                    push(prev_rank, prev_start)
        return [token for token in ids if token is not None]

    def _encode_word(self, word: bytes) -> list[int]:
        return [
            token
            for pre_token in self._split(word.decode())
            for token in self.merge(pre_token.encode())
        ]


def _sha256_digests(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(values[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
    )


def _load_codec(df: DataFrame, rank_path: str | None) -> PerWorker[BytePairCodec]:
    spark = df.sparkSession
    return PerWorker(spark, BytePairCodec, read_vocabulary(spark, rank_path, RANK_FILE))
