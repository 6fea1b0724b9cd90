"""Tests for decontamination on injected benchmark items, and for alignment against a reference Smith-Waterman."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from matinee.llm.decontamination import (
    align,
    drop_contaminated,
    find_contamination,
    score_upper_bound,
)
from matinee.llm.documents import read_table
from matinee.llm.queries import benchmark_leaks
from tests.comparing import collect_by_key, collect_dicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    generate_words,
    with_colliding_columns,
)

# A synthetic benchmark item.
BENCHMARK_ITEM_WORDS = generate_words(random.Random(0), 40)


def make_benchmark(spark, texts, ids=None):
    return make_documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def pad_with_filler(words: list[str], seed: int, filler: int = 60) -> str:
    rng = random.Random(seed + 1)
    return " ".join(
        [*generate_words(rng, filler), *words, *generate_words(rng, filler)]
    )


def compute_reference_score(a, b) -> int:
    scores = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        diagonal_score = scores[i, j] + (2 if a[i] == b[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 4), max_size=25)
)
def test_align_returns_optimal_score_and_matching_span(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (
        alignment.score
        == compute_reference_score(item, passage)
        == compute_reference_score(item, passage[alignment.first : alignment.end])
    )
    assert alignment.score <= score_upper_bound(np.array(item), np.array(passage))


def test_detects_edited_copies_but_not_short_overlaps(spark):
    variants = [
        BENCHMARK_ITEM_WORDS,
        [f"{word.upper()}!! |" for word in BENCHMARK_ITEM_WORDS],
        [
            "other" if i % 5 == 4 else word
            for i, word in enumerate(BENCHMARK_ITEM_WORDS)
        ],
        [
            *BENCHMARK_ITEM_WORDS[:10],
            "three",
            "more",
            "words",
            *BENCHMARK_ITEM_WORDS[10:25],
            *BENCHMARK_ITEM_WORDS[27:],
        ],
        BENCHMARK_ITEM_WORDS[5:18],
        BENCHMARK_ITEM_WORDS[5:17],
        BENCHMARK_ITEM_WORDS[::-1],
        [],
    ]
    texts = [pad_with_filler(words, seed) for seed, words in enumerate(variants)]
    matches = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, [" ".join(BENCHMARK_ITEM_WORDS)]),
    ).toArrow()
    assert collect_by_key(matches, "doc_id", "score") == {
        0: 80,
        1: 80,
        2: 32 * 2 - 7,
        3: 38 * 2 - 5,
        4: 26,
    }
    start, end, similarity = collect_by_key(
        matches, "doc_id", "start", "end", "similarity"
    )[0]
    assert (texts[0][start:end], similarity) == (" ".join(BENCHMARK_ITEM_WORDS), 1)


def test_detects_item_present_in_every_document(salting_spark):
    texts = [
        pad_with_filler(BENCHMARK_ITEM_WORDS, seed, filler=3) for seed in range(120)
    ]
    matches_df = find_contamination(
        make_documents(salting_spark, texts),
        make_benchmark(salting_spark, [" ".join(BENCHMARK_ITEM_WORDS)]),
    )
    assert matches_df.count() == 120


def test_detects_frequent_edited_or_truncated_copies_alongside_single_exact_copy(
    salting_spark,
):
    edited_words = [
        "other" if i % 5 == 4 else word for i, word in enumerate(BENCHMARK_ITEM_WORDS)
    ]
    second_item_words = generate_words(random.Random(500), 40)
    variants = [
        BENCHMARK_ITEM_WORDS,
        *[edited_words] * 60,
        *[second_item_words[:20]] * 60,
    ]
    docs_df = make_documents(
        salting_spark,
        [pad_with_filler(words, seed, filler=5) for seed, words in enumerate(variants)],
    )
    matches_df = find_contamination(
        docs_df,
        make_benchmark(
            salting_spark, [" ".join(BENCHMARK_ITEM_WORDS), " ".join(second_item_words)]
        ),
    )
    assert collect_by_key(matches_df, "doc_id", "item_id", "score") == dict(
        enumerate([(0, 80), *[(0, 57)] * 60, *[(1, 40)] * 60])
    )


def test_detects_frequent_excerpt_alongside_full_item(spark):
    texts = [
        pad_with_filler(
            BENCHMARK_ITEM_WORDS if seed == 0 else BENCHMARK_ITEM_WORDS[:15], seed
        )
        for seed in range(30)
    ]
    matches_df = find_contamination(
        make_documents(spark, texts),
        make_benchmark(spark, [" ".join(BENCHMARK_ITEM_WORDS)]),
    )
    assert collect_by_key(matches_df, "doc_id", "score") == {
        0: 80,
        **dict.fromkeys(range(1, 30), 30),
    }


def test_detection_is_independent_of_excerpt_document_frequency(spark):
    excerpts = [
        BENCHMARK_ITEM_WORDS[5:18],
        [*BENCHMARK_ITEM_WORDS[5:12], "other", *BENCHMARK_ITEM_WORDS[13:20]],
        BENCHMARK_ITEM_WORDS[5:17],
    ]
    texts = [
        pad_with_filler(excerpts[seed % 3], seed, filler=3) for seed in range(36_000)
    ]
    benchmark_df = make_benchmark(spark, [" ".join(BENCHMARK_ITEM_WORDS)])
    for n_docs in (30, len(texts)):
        matches_df = find_contamination(
            make_documents(spark, texts[:n_docs]), benchmark_df
        )
        counts_df = matches_df.groupBy(
            (matches_df.doc_id % 3).alias("excerpt"), "score"
        ).count()
        assert sorted(map(tuple, counts_df.collect())) == [
            (0, 26, n_docs // 3),
            (1, 27, n_docs // 3),
        ]


def test_boilerplate_shared_by_items_causes_no_false_positives_or_negatives(
    salting_spark,
):
    items = [
        [*BENCHMARK_ITEM_WORDS[:5], *generate_words(random.Random(900 + i), 15)]
        for i in range(40)
    ]
    # The shared boilerplate is the only seed n-gram left intact in this copy.
    edited_words = [
        "other" if i in (5, 9, 13, 17) else word for i, word in enumerate(items[7])
    ]
    texts = [
        pad_with_filler(
            BENCHMARK_ITEM_WORDS[:5] if seed else edited_words, seed, filler=5
        )
        for seed in range(400)
    ]
    matches_df = find_contamination(
        make_documents(salting_spark, texts),
        make_benchmark(salting_spark, map(" ".join, items)),
    )
    assert collect_by_key(matches_df, "doc_id", "item_id", "score") == {
        0: (7, 16 * 2 - 4)
    }


def test_item_shorter_than_seed_ngram_requires_exact_match(spark):
    items = [
        BENCHMARK_ITEM_WORDS[:1],
        BENCHMARK_ITEM_WORDS[1:3],
        BENCHMARK_ITEM_WORDS[3:6],
        BENCHMARK_ITEM_WORDS[6:10],
    ]
    variants = [
        *items,
        BENCHMARK_ITEM_WORDS[3:5],
        BENCHMARK_ITEM_WORDS[2:0:-1],
        [BENCHMARK_ITEM_WORDS[3], "other", *BENCHMARK_ITEM_WORDS[4:6]],
        BENCHMARK_ITEM_WORDS[6:9],
    ]
    texts = [pad_with_filler(words, seed) for seed, words in enumerate(variants)]
    matches = collect_dicts(
        find_contamination(
            make_documents(spark, texts), make_benchmark(spark, map(" ".join, items))
        )
    )
    actual = sorted(
        (row["doc_id"], row["item_id"], texts[row["doc_id"]][row["start"] : row["end"]])
        for row in matches
    )
    assert actual == [(i, i, " ".join(words)) for i, words in enumerate(items)]


def test_detects_cjk_items_in_text_without_spaces(spark):
    # The benchmark items and their surrounding text are synthetic.
    chinese = "小明有三个苹果又买了五个，他现在一共有多少个苹果"
    japanese = "𠮷田さんは毎朝七時に駅まで何分歩"
    variants = [chinese, chinese.replace("五", "六"), japanese]
    texts = [
        *(f"😀今天的题目是{variant}请回答" for variant in variants),
        "他现在一共有两本书",
    ]
    matches = collect_dicts(
        find_contamination(
            make_documents(spark, texts), make_benchmark(spark, [chinese, japanese])
        )
    )
    actual = {
        row["doc_id"]: (row["score"], texts[row["doc_id"]][row["start"] : row["end"]])
        for row in matches
    }
    assert actual == {
        0: (23 * 2, chinese),
        1: (22 * 2 - 1, variants[1]),
        2: (13 * 2, japanese),
    }


def test_edge_case_rows_and_colliding_columns(spark):
    item = " ".join(BENCHMARK_ITEM_WORDS)
    text_with_two_copies = f"😀 {' '.join(BENCHMARK_ITEM_WORDS)} {pad_with_filler(BENCHMARK_ITEM_WORDS, 0, filler=100_000)}"
    ids = [*range(10, 10 + len(EDGE_CASE_TEXTS)), None, 1, 1, 1, 2]
    docs_df = with_colliding_columns(
        make_documents(
            spark,
            [*EDGE_CASE_TEXTS, item, item, item, "clean", text_with_two_copies],
            ids,
        )
    )
    matches_df = find_contamination(
        docs_df,
        with_colliding_columns(
            make_benchmark(spark, [item, item, None, "", "one"], [None, None, 1, 2, 3])
        ),
    )
    expected = {
        None: (None, 0),
        1: (None, 0),
        2: (None, 2),
        10 + EDGE_CASE_TEXTS.index("one"): (3, 0),
    }
    assert collect_by_key(matches_df, "doc_id", "item_id", "start") == expected
    clean_rows = collect_dicts(drop_contaminated(docs_df, matches_df))
    assert_colliding_columns_preserved(clean_rows)
    assert {row["text"] for row in clean_rows} == {*EDGE_CASE_TEXTS, "clean"} - {"one"}


def test_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_documents(spark, []),
            make_benchmark(spark, [" ".join(BENCHMARK_ITEM_WORDS)]),
        ).collect()
        == []
    )
    assert (
        find_contamination(
            make_documents(spark, [" ".join(BENCHMARK_ITEM_WORDS)]),
            make_benchmark(spark, []),
        ).collect()
        == []
    )


def test_sample_corpus_matches_substring_search(spark, sample_dir, sample_texts):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"[^\W_]+", text.lower()))

    items = [
        normalize(row.text)
        for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    expected = {
        doc_id: any(map(normalize(text).__contains__, items))
        for doc_id, text in sample_texts.items()
    }
    assert any(expected.values())
    assert (
        collect_by_key(benchmark_leaks(spark, sample_dir), "doc_id", "contaminated")
        == expected
    )
