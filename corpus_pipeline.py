"""Pipeline that turns raw documents into the token ids of a training corpus.

Each stage takes the Spark session, the previous stage's output, and the corpus directory that holds its auxiliary
tables. All stages but the last preserve the input columns. Null ids and texts, duplicate rows and empty input are
handled as documented by the underlying operator. Additional columns may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from matinee.llm.decontamination import drop_contaminated, find_contamination
from matinee.llm.documents import read_table
from matinee.llm.jaccard.join import drop_near_duplicates, find_similarity_groups
from matinee.llm.line_dedup import drop_common_lines
from matinee.llm.queries import encode_and_verify, train_toxicity_model
from matinee.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Duplicate rows are either all kept or all dropped.
    """
    return train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars`` for the affected rows. Rows are kept even if left empty."""
    cleaned = drop_common_lines(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")
    )
    columns = {
        name: col("text") if name == "text" else col("others")[name]
        for name in docs.columns
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_dropped") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest id. Texts without words are not grouped."""
    return drop_near_duplicates(docs, find_similarity_groups(docs, count_links=False))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a digest of the decoded text. Null and empty texts produce no ids."""
    return encode_and_verify(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
