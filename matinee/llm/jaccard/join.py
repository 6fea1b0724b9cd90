"""Group near-duplicate documents as connected components of the Jaccard similarity graph.

Identical shingle sets are deduplicated before comparison, so exact duplicates add no comparison cost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from matinee.llm.documents import pack_documents, row_key, unpack_documents
from matinee.llm.jaccard.neighbourhoods import (
    find_isolated_sets,
    assign_candidate_regions,
)
from matinee.llm.jaccard.shingles import Shingler
from matinee.llm.jaccard.voronoi import join_regions
from matinee.operators.components import connected_components
from matinee.operators.frames import summarize, sum_measures
from matinee.operators.skew import hot_keys_from_counts, join_lookup
from matinee.session import default_settings
from matinee.sources.scratch import materialize

# Every step is materialized, so its shuffle files can be deleted immediately instead of at the next garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def find_similarity_groups(
    documents: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    count_links: bool = True,
    task_sets: int = 1_024,
    task_shingles: int = 2**21,
) -> DataFrame:
    """Assign each row to a near-duplicate group. The result is exact, barring 64-bit shingle hash collisions.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Two documents are linked if the Jaccard
    similarity of their shingle sets is at least ``min_percent`` percent (inclusive).

    Null texts and texts without words are never linked. Rows are compared by text, so duplicate rows are linked to each
    other and all retained, and two texts with the same ID may be in different groups. A group's ID is null only if all
    its members have null IDs. Empty input returns an empty result, and other columns are ignored.

    Args:
        documents: DataFrame with ``doc_id`` and ``text``.
        shingle_words: Number of words per shingle.
        min_percent: Similarity threshold for linking two documents, from 1 to 100.
        count_links: Whether to return ``n_links``. Counting requires an all-pairs comparison of the distinct texts in a
            dense group. Without it, such groups take roughly linear time and the grouping is unchanged.
        task_sets: Approximate maximum number of sets a task compares at once. Does not affect the result.
        task_shingles: Approximate maximum number of shingles a task holds in memory, at about 60 bytes each. Does not
            affect the result. Above roughly 1 TB of text, the first step exceeds it; see ``neighbourhoods.chunk_size``.

    Returns:
        A DataFrame with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the group), ``n_links`` (the
        number of linked rows), ``row_key``, and ``leader_key`` (the ``row_key`` of the group's representative).
    """
    shingler = Shingler(shingle_words)
    texts = documents.select(row_key().alias("row_key"), "text")
    with default_settings(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        fingerprints = materialize(
            _compute_fingerprints(texts, shingler), "fingerprints"
        )
        leader_expr = "min(struct(row_key.doc_id IS NULL AS lacks_id, row_key))"
        distinct_sets = materialize(
            summarize(
                fingerprints,
                ["digest", "n_shingles"],
                copies="count(1)",
                leader=leader_expr,
            ),
            "classes",
        )

        total_shingles = distinct_sets.agg(F.sum("n_shingles")).first()[0] or 0
        isolated_sets = find_isolated_sets(
            texts, shingler, min_percent, total_shingles, task_shingles
        )
        candidates = materialize(
            distinct_sets.filter("n_shingles > 0").join(
                isolated_sets, "digest", "left_anti"
            ),
            "candidates",
        )
        shingle_sets = materialize(_with_shingles(candidates, texts, shingler), "sets")

        region_members = assign_candidate_regions(shingle_sets, min_percent)
        links = materialize(
            join_regions(
                region_members,
                shingle_sets,
                min_percent,
                count_links,
                task_sets,
                task_shingles,
            ),
            "links",
        )
        groups = materialize(
            _with_groups(distinct_sets, links).select(
                "digest", "copies", "n_links", "leader"
            ),
            "groups",
        )
    link_count_exprs = (
        ["if(n_shingles > 0, copies - 1 + ifnull(n_links, 0), 0) AS n_links"]
        if count_links
        else []
    )
    return join_lookup(
        fingerprints,
        groups,
        "digest",
        "inner",
        hot_keys_from_counts(distinct_sets, "digest", "copies"),
        "row_key",
    ).selectExpr(
        "row_key.doc_id",
        "n_shingles",
        "leader.row_key.doc_id AS component_id",
        *link_count_exprs,
        "row_key",
        "leader.row_key AS leader_key",
    )


def drop_near_duplicates(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one unchanged row, the one with the smallest ID, for each group from ``find_similarity_groups``."""
    leaders = groups.filter("row_key = leader_key").select("row_key")
    return unpack_documents(
        _deduplicate_by_row_key(
            pack_documents(documents).join(leaders, "row_key", "left_semi")
        )
    )


def _compute_fingerprints(texts: DataFrame, shingler: Shingler) -> DataFrame:
    """Compute ``n_shingles`` and ``digest`` per row. Empty sets must not link, so their digest is the row key."""
    return texts.select("row_key", shingler.fingerprint().alias("set")).selectExpr(
        "row_key",
        "set.n_shingles",
        "if(set.n_shingles > 0, set.digest, string(row_key)) AS digest",
    )


def _with_shingles(
    distinct_sets: DataFrame, texts: DataFrame, shingler: Shingler
) -> DataFrame:
    """Add ``shingles`` to each distinct set, computed from the text of its representative row."""
    leaders = _deduplicate_by_row_key(
        texts.join(
            distinct_sets.withColumn("row_key", col("leader.row_key")), "row_key"
        )
    )
    return leaders.select(
        "digest", "n_shingles", "copies", shingler.shingles().alias("shingles")
    )


def _deduplicate_by_row_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``row_key``. This needs no extra shuffle after a join on that key."""
    numbered = df.withColumn(
        "repeat", expr("row_number() OVER (PARTITION BY row_key ORDER BY row_key)")
    )
    return numbered.filter("repeat = 1").drop("repeat")


def _with_groups(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add each distinct set's ``n_links`` to other sets, and set ``leader`` to its group's representative."""
    components = connected_components(
        links.filter("digest != root").selectExpr("digest AS a", "root AS b")
    )
    link_counts = summarize(links, ["digest"], **sum_measures("n_links"))
    members = (
        components.withColumnRenamed("node", "digest")
        .join(link_counts, "digest")
        .join(distinct_sets, "digest")
    )
    members = materialize(
        members.select("digest", "component", "n_links", "leader"), "linked-classes"
    )
    leaders = summarize(
        members, ["component"], group_leader="min(leader)", members="count(1)"
    )
    hot_keys = hot_keys_from_counts(leaders, "component", "members")
    members_with_leader = join_lookup(
        members.drop("leader"), leaders, "component", "inner", hot_keys, "digest"
    )
    return distinct_sets.join(members_with_leader, "digest", "left").withColumn(
        "leader", coalesce("group_leader", "leader")
    )
