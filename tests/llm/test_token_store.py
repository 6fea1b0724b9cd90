"""Tests for the token store, checked against the tokenizers library and direct reads of the stored files."""

from __future__ import annotations

import json
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from matinee.llm.queries import token_files
from matinee.llm.token_store import TokenStore
from tests.comparing import collect_by_key, collect_dicts
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_colliding_columns


def encode_with_reference_tokenizer(
    texts, file_name: str = "byte_bpe_50k.json", end_id: int = 2
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{file_name}")
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def unpack_stored_ids(df) -> list[list[int]]:
    return [
        np.frombuffer(row["packed_ids"], "<u4").tolist()
        for row in collect_dicts(df.orderBy("start"))
    ]


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "token store"


@pytest.fixture
def store(spark, folder) -> TokenStore:
    return TokenStore(spark, str(folder))


@pytest.fixture
def short_texts(sample_texts) -> list[str]:
    return [text[:150] for text in sample_texts.values()]


def test_sample_corpus_round_trips_across_multiple_files(
    spark, sample_dir, sample_texts, folder
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    doc_ids = sorted(sample_texts)
    token_ids = encode_with_reference_tokenizer(
        sample_texts[doc_id] for doc_id in doc_ids
    )
    start_offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for ids, start in zip(token_ids, start_offsets, strict=False)
    ]
    actual = collect_by_key(
        token_files(session, sample_dir, str(folder)),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert actual == dict(zip(doc_ids, expected, strict=True))
    assert len(list(folder.glob("frames/*.zst"))) == 8


def test_edge_case_rows_and_colliding_columns(spark, store):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "long " * 300_000]
    store.write(
        with_colliding_columns(
            make_documents(spark, texts, [None, -5, 1, 2, 3, 4, 5, 6, 6, 2**62])
        ),
        end_id=2,
    )
    assert unpack_stored_ids(store.read()) == encode_with_reference_tokenizer(texts)


def test_empty_input(spark, store):
    store.write(make_documents(spark, []), end_id=2)
    assert store.read().collect() == []


def test_ids_above_uint16_and_tokenizer_requiring_unsplit_text(spark, store):
    store.write(
        make_documents(spark, EDGE_CASE_TEXTS),
        70_000,
        f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json",
    )
    expected = encode_with_reference_tokenizer(
        EDGE_CASE_TEXTS, "word_bpe_49k.json", 70_000
    )
    assert unpack_stored_ids(store.read()) == expected


def test_index_supports_random_access_and_dictionary_improves_short_text_compression(
    spark, store, folder, short_texts
):
    store.write(make_documents(spark, short_texts), end_id=2)
    token_ids = encode_with_reference_tokenizer(short_texts)
    index = collect_dicts(store.index().orderBy("doc_id"))
    assert unpack_stored_ids(store.read("doc_id IN (7, 700)")) == [
        token_ids[7],
        token_ids[700],
    ]

    dictionary = zstandard.ZstdCompressionDict(
        (folder / "dictionary.zdict").read_bytes()
    )
    frame = (folder / "frames" / index[9]["file"]).read_bytes()[
        index[9]["byte_offset"] :
    ][: index[9]["n_bytes"]]
    id_type = json.loads((folder / "store.json").read_text())["id_type"]
    assert (
        np.frombuffer(
            zstandard.ZstdDecompressor(dictionary).decompress(frame), id_type
        ).tolist()
        == token_ids[9]
    )
    compress_without_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress
    assert sum(row["n_bytes"] for row in index) < 0.9 * sum(
        len(compress_without_dictionary(np.array(ids, id_type))) for ids in token_ids
    )


def test_read_ignores_orphaned_files_and_detects_corruption(
    spark, store, folder, short_texts
):
    store.write(make_documents(spark, short_texts), end_id=2)
    [frames_path] = folder.glob("frames/*.zst")
    # Simulate an orphaned file from a failed task attempt, then data corruption.
    (folder / "frames" / "00000000-999999.zst").write_bytes(b"half written")
    assert len(store.read().collect()) == len(short_texts)
    frames_path.write_bytes(frames_path.read_bytes()[:-6] + b"broken")
    with pytest.raises(PythonException, match="ZstdError"):
        store.read().collect()
    (folder / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        store.read()


def test_write_rejects_non_empty_directory(spark, store, folder):
    (folder / "other").mkdir(parents=True)
    with pytest.raises(FileExistsError):
        store.write(make_documents(spark, ["text"]), end_id=2)
