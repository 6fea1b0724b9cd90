"""Tests for the corpus pipeline: per stage on synthetic and edge-case rows, and end to end on the sample corpus."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from matinee.llm.documents import read_table
from matinee.sources.scratch import materialize
from tests.comparing import collect_by_key, collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_words,
    with_colliding_columns,
)


def collect_stage_results(spark, docs_df, data_dir: str) -> dict[str, list[dict]]:
    """Collect each stage's output rows, asserting that every stage except the last preserves the schema."""
    results, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results[name] = collect_dicts(docs_df)
    return results


def test_each_stage_drops_expected_rows_and_preserves_edge_cases_and_colliding_columns(
    spark, sample_dir, library_encoding
):
    rng = random.Random(9)
    story, footer, long_text = (
        " ".join(generate_words(rng, count)) for count in (200, 60, 150_000)
    )
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    input_rows = [
        # Synthetic toxic text for this test.
        (1, "You stupid idiot, you worthless clown."),
        *((doc_id, f"own words {doc_id}\n{footer}") for doc_id in (2, 3, 4)),
        *[(5, story), (5, story), (6, f"{story} with an ending")],
        (7, f"Before. {benchmark_text} After."),
        (None, long_text),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    ids, texts = zip(*input_rows, strict=True)
    docs_df = with_colliding_columns(make_documents(spark, texts, ids)).withColumn(
        "n_chars", length("text").cast("long")
    )
    results = collect_stage_results(
        spark,
        docs_df.selectExpr("*", "'own' AS score", "'own' AS n_dropped"),
        sample_dir,
    )

    id_counts, dropped_by_stage = Counter(ids), {}
    for name, rows in results.items():
        previous_id_counts = id_counts
        id_counts = Counter(row["doc_id"] for row in rows)
        dropped_by_stage[name] = sorted((previous_id_counts - id_counts).elements())
    assert dropped_by_stage == {
        "toxicity": [1],
        "line_dedup": [],
        "jaccard_join": [5, 6],
        "decontamination": [7],
        "bpe": [],
    }

    cleaned = {row["doc_id"]: row for row in results["decontamination"]}
    assert_colliding_columns_preserved(cleaned.values())
    assert {(row["score"], row["n_dropped"]) for row in cleaned.values()} == {
        ("own", "own")
    }
    assert (cleaned[2]["text"], cleaned[2]["n_chars"], cleaned[4]["text"]) == (
        "own words 2",
        11,
        texts[3],
    )
    for row in results["bpe"]:
        assert row["token_ids"] == library_encoding.encode_ordinary(
            cleaned[row["doc_id"]]["text"] or ""
        )


def test_empty_input(spark, sample_dir):
    assert not any(
        collect_stage_results(
            spark, read_table(spark, sample_dir, "documents").limit(0), sample_dir
        ).values()
    )


def test_pipeline_drops_duplicates_and_toxic_documents_and_retains_most_of_sample_corpus(
    spark, sample_dir, sample_texts
):
    digests_by_id = collect_by_key(
        corpus_pipeline.run(spark, sample_dir), "doc_id", "decoded_sha256"
    )
    non_empty_digests = [
        digest
        for digest in digests_by_id.values()
        if digest != hashlib.sha256(b"").hexdigest()
    ]
    assert (
        len(set(non_empty_digests)) == len(non_empty_digests) > 0.7 * len(sample_texts)
    )
    toxic_ids = [
        row.doc_id
        for row in read_table(spark, sample_dir, "labels").filter("toxic = 1").collect()
    ]
    assert sum(doc_id in digests_by_id for doc_id in toxic_ids) < 0.15 * len(toxic_ids)
