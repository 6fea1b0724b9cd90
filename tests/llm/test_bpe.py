"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import base64
import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm import bpe
from matinee.llm.queries import bpe_round_trip
from matinee.llm.vocabulary import TOKEN_IDS_TYPE, WordwiseEncoder
from tests.builders import make_df
from tests.comparing import collect_by_key, collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)

EDGE_CASE_CHARS = " \t\n\r\x1c\x85\xa0\u1680\u2003\u3000'stremlda1٣.,é漢😀"


@pytest.fixture(scope="module")
def codec(rank_file) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(rank_file)


def test_rank_queue_orders_by_rank_then_position_with_pushes_during_drain():
    queue, drained = bpe.RankQueue(70_000), []
    for entry in [(69_999, 0), (256, 9), (256, 2), (255, 5)]:
        queue.push(*entry)
    for entry in queue.drain():
        drained.append(entry)
        if entry == (256, 2):
            queue.push(0, 7)
    assert drained == [(255, 5), (256, 2), (0, 7), (256, 9), (69_999, 0)]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30)
        | st.text(st.characters(exclude_categories=["Cs", "Cn"])),
        min_size=1,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(
    codec, library_encoding, texts
):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(library_encoding.encode_ordinary, texts))
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_exhaustive_batch_of_short_texts_matches_tiktoken(codec, library_encoding):
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(" \n\xa0's.1é", repeat=length)
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == list(
        map(library_encoding.encode_ordinary, texts)
    )


@pytest.mark.parametrize("letters", ["a", "ab", "etaoinshr", "=-"])
def test_very_long_pre_tokens(codec, library_encoding, letters):
    text = "".join(random.Random(1).choices(letters, k=30_001))
    assert codec.merge(text.encode()) == library_encoding.encode_ordinary(text)


def test_lower_rank_pair_created_by_merge_is_merged_next():
    tokens = [bytes([byte]) for byte in range(256)] + [b"aba", b"ab"]
    ranks = "\n".join(
        f"{base64.b64encode(token).decode()} {rank}"
        for rank, token in enumerate(tokens)
    )
    assert [tokens[rank] for rank in bpe.BytePairCodec(ranks).merge(b"abab")] == [
        b"aba",
        b"b",
    ]


def test_cache_eviction_does_not_change_token_ids():
    encoder = WordwiseEncoder(lambda words: map(list, words), max_bytes=3_000)
    rng = random.Random(2)
    for _ in range(40):
        text = " ".join(str(rng.randrange(200)) for _ in range(15))
        assert encoder.encode(pa.array([text])).to_pylist() == [list(text.encode())]


def test_edge_case_rows_and_colliding_columns(spark, library_encoding):
    texts = [*EDGE_CASE_TEXTS, "one", "long " * 900_000 + "z" * 20_000]
    df = with_colliding_columns(
        make_documents(spark, texts, [None, 1, 1, 3, 4, 5, 6, 4, 8])
    )
    result = collect_dicts(
        bpe.decode(bpe.encode(df.selectExpr("*", "1 AS token_ids", "2 AS decoded")))
    )
    assert len(result) == len(texts)
    assert_colliding_columns_preserved(result)
    for row in result:
        assert row["token_ids"] == library_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"].decode() == (row["text"] or "")


def test_empty_input_and_null_token_ids(spark):
    assert bpe.decode(bpe.encode(make_documents(spark, []))).collect() == []
    assert (
        bpe.decode(make_df(spark, "token_ids array<int>", [(None,)])).first().decoded
        == b""
    )


def test_decode_raises_on_unknown_token_id(codec):
    with pytest.raises(IndexError):
        codec.decode(pa.array([[60_000]], TOKEN_IDS_TYPE))


def test_sample_corpus_matches_tiktoken_and_round_trips(
    spark, sample_dir, sample_texts, library_encoding
):
    def compute_expected(text: str) -> tuple:
        ids = np.array(library_encoding.encode_ordinary(text), "<u4")
        return (
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = collect_by_key(
        bpe_round_trip(spark, sample_dir),
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    )
    assert actual == {
        doc_id: compute_expected(text) for doc_id, text in sample_texts.items()
    }
