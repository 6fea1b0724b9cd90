"""Tests for the toxicity classifier, covering holdout accuracy and bias on neutral mentions of identity groups."""

from __future__ import annotations

import random

import numpy as np
import pytest

from matinee.llm import toxicity
from matinee.llm.documents import read_table
from matinee.llm.queries import IS_HOLDOUT, train_toxicity_model, toxicity_scores
from tests.builders import make_df
from tests.comparing import collect_by_key, collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_words,
    with_colliding_columns,
)

# The identity groups and toxic texts in these tests are synthetic.
IDENTITY_GROUPS = ["martians venusians plutonians"]


@pytest.fixture(scope="module")
def biased_examples(spark):
    """Return documents and labels where one group appears only in toxic examples. Half of the insults occur only once."""
    rng = random.Random(4)
    insults = ["numbskulls", "nitwits"] * 20 + generate_words(rng, 40)
    toxic_texts = [
        f"Those {'Martians' if i % 5 else 'folks'} are {insult}."
        for i, insult in enumerate(insults)
    ]
    clean_texts = [
        f"Those {rng.choice(['Venusians', 'folks'])} are {word}."
        for word in generate_words(rng, 400)
    ]
    labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(doc_id, int(doc_id < 80)) for doc_id in range(480)],
    )
    return make_documents(spark, toxic_texts + clean_texts), labels_df


@pytest.fixture(scope="module")
def model(biased_examples) -> toxicity.ToxicityModel:
    return toxicity.train(*biased_examples, identity_terms=IDENTITY_GROUPS)


def test_counterfactual_penalty_removes_identity_bias_and_still_detects_toxicity(
    spark, biased_examples, model
):
    eval_df = make_documents(
        spark,
        ["Martians bake bread.", "Plutonians bake bread.", "PLUTONIANS, NITWITS!"],
    )
    baseline_model = toxicity.train(
        *biased_examples, counterfactual_weight=0, identity_terms=IDENTITY_GROUPS
    )
    baseline_scores, debiased_scores = (
        collect_by_key(classifier.score(eval_df), "doc_id", "score")
        for classifier in (baseline_model, model)
    )
    assert baseline_scores[0] > toxicity.THRESHOLD > baseline_scores[1]
    assert (
        debiased_scores[0] == pytest.approx(debiased_scores[1], abs=0.01)
        and debiased_scores[0] < 0.1
        and debiased_scores[2] > 0.8
    )


def test_swap_identities_replaces_whole_words_only():
    swapped = {
        toxicity.swap_identities(
            "Men mend; men, amen.", {"men": ["girls", "boys"]}, draw
        )
        for draw in range(2)
    }
    assert swapped == {"girls mend; girls, amen.", "boys mend; boys, amen."}


def test_edge_case_rows_and_colliding_columns(spark, model):
    text_with_toxic_suffix = "calm " * 200_000 + "nitwits " * 200
    texts = [*EDGE_CASE_TEXTS, "nitwits", "nitwits", text_with_toxic_suffix]
    df = with_colliding_columns(
        make_documents(spark, texts, [None, *range(6), 7, 7, 8])
    ).selectExpr("*", "'old' AS score")
    scored_rows = collect_dicts(model.score(df))
    assert len(scored_rows) == len(texts) and all(
        0 <= row["score"] <= 1 for row in scored_rows
    )
    clean_rows = collect_dicts(model.drop_toxic(df))
    assert_colliding_columns_preserved(scored_rows + clean_rows)
    assert {(row["text"], row["score"]) for row in clean_rows} == {
        (text, "old") for text in EDGE_CASE_TEXTS
    }
    assert model.score(make_documents(spark, [])).collect() == []


def test_training_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, biased_examples, model
):
    docs_df, labels_df = biased_examples
    edge_case_labels_df = make_df(
        spark,
        "doc_id long, toxic int",
        [(None, 1), (100, None), (0, 0), (9_999, 1), (101, 7)],
    )
    docs_df = with_colliding_columns(docs_df.union(docs_df).repartition(5))
    labels_df = with_colliding_columns(labels_df.union(edge_case_labels_df))
    retrained_model = toxicity.train(docs_df, labels_df, identity_terms=IDENTITY_GROUPS)
    assert np.array_equal(retrained_model.features, model.features) and np.allclose(
        retrained_model.weights, model.weights
    )


@pytest.mark.parametrize("kept_labels", ["false", "toxic = 0"])
def test_model_trained_without_toxic_examples_drops_nothing(
    biased_examples, kept_labels
):
    docs_df, labels_df = biased_examples
    assert (
        toxicity.train(docs_df, labels_df.filter(kept_labels))
        .drop_toxic(docs_df)
        .count()
        == 480
    )


def test_holdout_precision_and_recall(spark, large_sample_dir):
    scored_df = toxicity_scores(spark, large_sample_dir).join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = (
        scored_df.filter("held_out")
        .selectExpr("sum(predicted * toxic)", "sum(predicted)", "sum(toxic)")
        .first()
    )
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    flipped_labels_df = read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", f"if({IS_HOLDOUT}, 1 - toxic, toxic) AS toxic"
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert np.array_equal(
        train_toxicity_model(spark, str(tmp_path)).weights,
        train_toxicity_model(spark, sample_dir).weights,
    )


def test_long_clean_text_is_not_scored_as_toxic(spark, sample_dir, sample_texts):
    clean_texts = [
        sample_texts[row.doc_id]
        for row in read_table(spark, sample_dir, "labels").filter("toxic = 0").collect()
    ]
    assert (
        train_toxicity_model(spark, sample_dir)
        .score(make_documents(spark, [" ".join(clean_texts * 3)]))
        .first()
        .score
        < 0.1
    )
