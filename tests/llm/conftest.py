"""Fixtures for sample texts and the reference tokenizer libraries that the operators are tested against."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import pyarrow.parquet
import pytest
import tiktoken


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Sample document texts, keyed by document ID."""
    table = pyarrow.parquet.read_table(f"{sample_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="session")
def rank_file() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_text()


@pytest.fixture(scope="session")
def library_encoding(rank_file) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(str.split, rank_file.splitlines())
    }
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding(
        "expected", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
