"""Helpers for building small synthetic document DataFrames."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tests.builders import make_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Ünïcödé 漢字 😀 ٣ Kelvin\u212a no\u00a0break next\u0085line \x00\x1f ",
    "  two  spaces \n\n it's we've   \u2003 \u3000x <|endoftext|> \t",
)
# Intermediate column names used by the operators, plus some names that require quoting.
INTERNAL_COLUMN_NAMES = (
    *"document row_key line lines position lost digest n_shingles words seeds region repeat".split(),
    *"bucket own offset preceding grade target count others chars piece".split(),
    "a.b",
    "with space",
)


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs count up from 0 unless ``ids`` is given."""
    rows = list(zip(ids, texts, strict=True) if ids else enumerate(texts))
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a column for each internal column name, with the name as its value, plus a null ``lang`` column."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in INTERNAL_COLUMN_NAMES),
        expr("string(NULL) AS lang"),
    )


def assert_colliding_columns_preserved(rows: Iterable[dict]) -> None:
    """Assert that the columns added by ``with_colliding_columns`` are unchanged."""
    assert {
        tuple(row[name] for name in (*INTERNAL_COLUMN_NAMES, "lang")) for row in rows
    } == {(*INTERNAL_COLUMN_NAMES, None)}


def split_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def generate_words(rng: random.Random, count: int) -> list[str]:
    """Generate random pronounceable words. Duplicates are possible but rare."""
    return [
        "".join(rng.choice("bdfgklmnprst") + rng.choice("aeiou") for _ in range(3))
        for _ in range(count)
    ]


def replace_random_words(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` of them replaced by random words."""
    result = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        [result[index]] = generate_words(rng, 1)
    return result
