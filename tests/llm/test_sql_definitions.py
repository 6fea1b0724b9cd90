"""Tests that the corpus queries return exactly the same rows as their reference SQL definitions."""

from __future__ import annotations

import random

import pyarrow.parquet
import pytest

from matinee.llm.queries import jaccard_groups, line_dedup, quality_verdicts
from tests.comparing import assert_same_rows, run_sql_definition
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, generate_words


@pytest.fixture(scope="module", params=["sample", "patchwork"])
def corpus_dir(request, spark, sample_dir, tmp_path_factory) -> str:
    """Return the directory of the sample corpus, or of a synthetic one built from case and whitespace variants of a few lines."""
    if request.param == "sample":
        return sample_dir
    rng = random.Random(4)
    output_dir = tmp_path_factory.mktemp("patchwork")
    lines = [
        *(" ".join(generate_words(rng, count)) for count in (2, 3, 4, 9, 60, 80)),
        *EDGE_CASE_TEXTS[1:],
        "<a|b> 5$",
    ]
    variants = [
        variant
        for line in lines
        for variant in (line, line.upper(), f"\t{line} \r", f"{line} ")
    ]
    texts = [
        rng.choice("\n\n ").join(rng.choices(variants, k=rng.randrange(1, 5)))
        for _ in range(300)
    ]
    pyarrow.parquet.write_table(
        make_documents(spark, [*EDGE_CASE_TEXTS, *texts]).toArrow(),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


def test_line_dedup(spark, corpus_dir):
    assert_same_rows(
        line_dedup(spark, corpus_dir), run_sql_definition("line_dedup", corpus_dir)
    )


def test_jaccard_groups(spark, corpus_dir):
    assert_same_rows(
        jaccard_groups(spark, corpus_dir),
        run_sql_definition("jaccard_groups", corpus_dir),
    )


def test_quality_measures(spark, corpus_dir):
    metrics_df = quality_verdicts(spark, corpus_dir).drop("kept", "failed_rules")
    assert_same_rows(metrics_df, run_sql_definition("quality_measures", corpus_dir))
