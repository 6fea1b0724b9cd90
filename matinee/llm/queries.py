"""Queries that run each operator on a corpus directory and return a result small enough to store and compare across runs.

The directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Long outputs are reported as digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, concat_ws, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matinee.llm import bpe, toxicity
from matinee.llm.batches import slice_batches
from matinee.llm.chat import format_conversations, text_to_parts
from matinee.llm.chat_template import parse_turns, unescape
from matinee.llm.decontamination import find_contamination
from matinee.llm.documents import read_table, row_key
from matinee.llm.jaccard.join import find_similarity_groups
from matinee.llm.line_dedup import drop_common_lines
from matinee.llm.quality_rules import BASE_RULES, apply_quality_rules
from matinee.llm.sharding import assign_shards, build_group_edges
from matinee.llm.token_store import TokenStore
from matinee.operators.frames import summarize
from matinee.sources.scratch import materialize, create_scratch_folder

# Hold out the labels of a quarter of the documents to evaluate the toxicity model.
IS_HOLDOUT = "crc32(string(doc_id)) % 4 <=> 2"
EOS_TOKEN_ID = 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").where(f"NOT ({IS_HOLDOUT})")
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag whether it is in the holdout set."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        expr(IS_HOLDOUT).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def encode_and_verify(documents: DataFrame) -> DataFrame:
    """Return each document's ``token_ids``, with SHA-256 digests of the ids and of the decoded bytes."""
    return bpe.encode_verified(documents).selectExpr(
        "doc_id", "bigint(size(encoded.token_ids)) n_tokens", "encoded.*"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    return encode_and_verify(read_table(spark, data_dir, "documents")).drop("token_ids")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by three or more documents, and report line counts and a digest of each remaining text."""
    cleaned = drop_common_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(ifnull(text, ''), 256) AS kept_sha256"
    )


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all token ids to a token store, then read them back and report a checksum per document.

    The store is written to ``output_dir``, or to a new scratch directory by default.
    """
    store = TokenStore(spark, output_dir or create_scratch_folder(spark, "tokens"))
    store.write(read_table(spark, data_dir, "documents"), EOS_TOKEN_ID)
    checks = ("length(packed_ids) DIV 4 AS n_tokens", "crc32(packed_ids) AS ids_crc32")
    return store.read().selectExpr("doc_id", "start", *checks)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity over five-word shingles, and count each one's links."""
    groups = find_similarity_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document that is contaminated with benchmark items, and report its best-matching passage."""
    documents = read_table(spark, data_dir, "documents")
    matches = find_contamination(documents, read_table(spark, data_dir, "benchmark"))
    match_summary = summarize(
        matches,
        ["row_key"],
        n_items="count(1)",
        best="max(struct(similarity, item_id, start, end))",
    )
    rows = documents.select(row_key().alias("row_key")).join(
        match_summary, "row_key", "left"
    )
    return rows.selectExpr(
        "row_key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "ifnull(n_items, 0) AS n_items",
        "ifnull(best.similarity, 0) AS similarity",
        "best.item_id",
        "best.start",
        "best.end",
    )


def format_and_verify(messages: DataFrame) -> DataFrame:
    """Format plain-``text`` conversations, and return digests of the turns and loss mask parsed back from the output."""
    return compute_conversation_digests(
        format_conversations(messages.withColumn("parts", text_to_parts()))
    )


def compute_conversation_digests(pieces: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each formatted conversation's turns and of its text under the loss mask, both unescaped.

    SHA-256 digests cannot be merged from partial results, so a conversation's pieces stream through one task in order.
    """
    digest_fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    schema = StructType(
        [
            pieces.schema["conv_id"],
            *StructType.fromDDL(f"{digest_fields}, n_tokens long"),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches)
        )
        results = (
            {"conv_id": key, **_digest_conversation(group)}
            for key, group in groupby(rows, itemgetter("conv_id"))
        )
        while output_rows := list(islice(results, 1_000)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        pieces.repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
        .mapInArrow(digest_partition, schema)
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards balanced by byte size, keeping identical texts in the same shard."""
    doc_stats = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "octet_length(ifnull(text, '')) + 1L AS size",
        "crc32(ifnull(text, '')) AS text_crc32",
        "unhex(sha2(ifnull(text, ''), 256)) AS digest",
    )
    doc_stats = materialize(doc_stats, "sizes")
    assignments = assign_shards(
        doc_stats.drop("digest"), build_group_edges(doc_stats, "digest")
    )
    return assignments.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for every document, and report which rules it fails."""
    base_metrics = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(f"quality.measures.{name}" for name in base_metrics),
        arrays_overlap(
            "quality.failed_rules", lit([rule.name for rule in BASE_RULES])
        ).alias("base_failed"),
        "quality.kept",
        concat_ws(",", "quality.failed_rules").alias("failed_rules"),
    )


def _digest_conversation(pieces: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars", "n_tokens"), 0)
    for piece in pieces:
        for role, text in parse_turns(piece["formatted"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in piece["loss_spans"]:
            text = unescape(piece["formatted"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            totals["loss_chars"] += len(text)
        totals["formatted_chars"] += len(piece["formatted"])
        totals["n_tokens"] += piece["n_tokens"]
    return {
        **totals,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
