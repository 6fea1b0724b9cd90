"""Tests for chunked token counting of long texts."""

from __future__ import annotations

import random

import pytest

from matinee.llm.vocabulary import make_token_counter
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def count_tokens(spark):
    return make_token_counter(spark, None).get()


def test_token_count_matches_tiktoken_on_long_texts(
    count_tokens, sample_texts, library_encoding
):
    rng = random.Random(6)
    random_texts = [
        "".join(
            rng.choices([*EDGE_CASE_TEXTS[1:], " ", "\n", "\t", "'s", "12"], k=3_000)
        )
        for _ in range(50)
    ]
    for text in (*EDGE_CASE_TEXTS[1:], *random_texts, *sample_texts.values()):
        assert count_tokens(text) == len(library_encoding.encode_ordinary(text))


@pytest.mark.parametrize("unit", ["a", " ", "漢", "x9/"])
def test_token_count_is_within_tolerance_for_very_long_word_or_whitespace_run(
    count_tokens, library_encoding, unit
):
    text = f"before {unit * 10_000} after"
    assert count_tokens(text) == pytest.approx(
        len(library_encoding.encode_ordinary(text)), rel=0.005
    )
