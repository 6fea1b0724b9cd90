"""Tests for line deduplication, using hand-computed examples and a brute-force reference implementation."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from matinee.llm.line_dedup import drop_common_lines
from matinee.llm.queries import line_dedup
from tests.comparing import collect_by_key, collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)

FOOTER = "All rights reserved."


def dedup_lines_brute_force(texts: dict[int, str]) -> dict[int, str]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in texts.items():
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    return {
        doc_id: "\n".join(
            line
            for line in text.split("\n")
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        )
        for doc_id, text in texts.items()
    }


def test_keeps_common_line_only_in_last_document_ignoring_case_and_padding(spark):
    texts = [
        f"a\n{FOOTER}\n\nb\n{FOOTER}",
        f"\t{FOOTER.upper()} \r",
        f"{FOOTER}\n{FOOTER}\n",
    ]
    result = collect_by_key(
        drop_common_lines(make_documents(spark, texts)),
        "doc_id",
        "text",
        "n_lines",
        "n_dropped",
    )
    assert result == {0: ("a\n\nb", 5, 2), 1: ("", 1, 1), 2: (texts[2], 3, 0)}


def test_keeps_short_lines_infrequent_lines_and_non_ascii_case_variants(spark):
    texts = [f"{'😀' * 19}\n{FOOTER}\n{FOOTER}\n{'é' * 20}"] * 2 + [
        f"{'😀' * 19}\n\u00a0{FOOTER}\n{'É' * 20}"
    ]
    assert collect_by_key(
        drop_common_lines(make_documents(spark, texts)), "doc_id", "text"
    ) == dict(enumerate(texts))


def test_skewed_lines_and_very_long_document_match_brute_force(salting_spark):
    rng = random.Random(3)
    lines = (
        [FOOTER] * 100
        + [f"made-up line number {i}" for i in range(300)]
        + ["", "short"]
    )
    texts = {
        doc_id: "\n".join(rng.choices(lines, k=50_000 if doc_id == 7 else 4))
        for doc_id in range(200)
    }
    assert collect_by_key(
        drop_common_lines(make_documents(salting_spark, texts.values())),
        "doc_id",
        "text",
    ) == dedup_lines_brute_force(texts)


def test_edge_case_rows_and_colliding_columns(spark):
    ids = [*range(10, 10 + len(EDGE_CASE_TEXTS)), None, 1, 1, 1, 2, 2]
    texts = [*EDGE_CASE_TEXTS, FOOTER, FOOTER, FOOTER, f"own\n{FOOTER}", FOOTER, FOOTER]
    df = with_colliding_columns(make_documents(spark, texts, ids)).selectExpr(
        "*", "'old' AS n_lines"
    )
    result = collect_dicts(drop_common_lines(df))
    assert_colliding_columns_preserved(result)
    expected_texts = [*EDGE_CASE_TEXTS, "", "", "", "own", FOOTER, FOOTER]
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        zip(ids, expected_texts, strict=True)
    )
    assert [row["n_lines"] for row in result if row["doc_id"] in (10, 11)] == [1, 1]


def test_counts_duplicate_rows_as_one_document_and_handles_empty_input(spark):
    assert (
        drop_common_lines(make_documents(spark, [FOOTER] * 4, [1, 1, 1, 2]))
        .filter("n_dropped = 0")
        .count()
        == 4
    )
    assert drop_common_lines(make_documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, sample_dir, sample_texts):
    expected = {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in dedup_lines_brute_force(sample_texts).items()
    }
    assert (
        collect_by_key(line_dedup(spark, sample_dir), "doc_id", "kept_sha256")
        == expected
    )
