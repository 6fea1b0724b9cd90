"""Test the generic operators against brute-force references on small datasets with hot keys, ties and nulls."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lag,
    last,
    lead,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from matinee.operators import ordered, skew
from matinee.operators.components import connected_components
from matinee.operators.cooccurrence import count_cooccurrences
from matinee.operators.intervals import find_overlapping_pairs
from matinee.operators.rules import Expectations
from matinee.operators.skew import (
    NUM_SALTS,
    HotKeys,
    find_hot_keys,
    join_details,
    join_lookup,
)
from matinee.operators.versions import latest_by_key, diff_snapshots
from tests.builders import make_df
from tests.comparing import assert_same_rows, collect_by_key


@pytest.fixture
def facts(salting_spark):
    """Return 900 skewed rows: a third have the key ``hot`` and a sixth have a null key."""
    rng = random.Random(1)
    keys = ["hot"] * 300 + [None] * 150 + [f"k{rng.randrange(90)}" for _ in range(450)]
    rows = [
        (i, key, rng.randrange(20), rng.choice([*[None] * 40, 1, 2]))
        for i, key in enumerate(keys)
    ]
    return make_df(
        salting_spark, "id int, key string, score int, sparse int", rows
    ).repartition(3)


@pytest.fixture
def lookup(salting_spark):
    keys = ["hot", "unused", None, *(f"k{i}" for i in range(45))]
    return make_df(
        salting_spark,
        "key string, label string",
        [(key, f"about {key}") for key in keys],
    )


def collect_row_counts(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize(("drop", "kept"), [(True, 1), (False, 4)])
def test_expectations_treat_null_as_failure_and_count_dropped_rows_once(
    spark, drop, kept
):
    rules = Expectations(
        {"positive": "n > 0", "named": "name = 'a' OR name = 'b'"}, drop
    )
    df = make_df(
        spark, "n int, name string", [(1, "a"), (0, "b"), (None, None), (2, "c")]
    )
    expected = {"checked_rows": 4, "dropped_rows": 4 - kept, "positive": 2, "named": 2}
    passed_df, counts = rules.enforce_and_count(df)
    assert len(passed_df.collect()) == kept
    assert counts.get == rules.count(df).first().asDict() == expected
    failed_rules = collect_by_key(
        df.withColumn("failed", rules.failed_names()), "n", "failed"
    )
    assert failed_rules == {1: "", 0: "positive", None: "named,positive", 2: "named"}


def test_task_retry_does_not_duplicate_rows_or_metrics(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("made-up failure")

    df = spark.range(0, 100, 1, 4).mapInArrow(fail_on_first_attempt, "id bigint")
    passed_df, counts = Expectations({"large": "id >= 10"}).enforce_and_count(df)
    assert warehouse.replace("t", passed_df).count() == 90
    assert counts.get == {"checked_rows": 100, "dropped_rows": 10, "large": 10}


def test_latest_by_key_keeps_one_whole_row_per_key(spark):
    rows = [
        ("a", 1, "x"),
        ("a", 2, None),
        ("a", None, "z"),
        ("b", 1, "x"),
        ("b", 1, "x"),
        (None, 1, "y"),
    ]
    latest_df = latest_by_key(
        make_df(spark, "key string, version int, text string", rows),
        ["key"],
        ["version", "text"],
    )
    assert collect_row_counts(latest_df) == Counter(
        [("a", 2, None), ("b", 1, "x"), (None, 1, "y")]
    )


def test_diff_snapshots_is_null_safe_for_keys_and_values(spark):
    old_df = make_df(
        spark,
        "key string, n int",
        [("same", None), ("gone", 1), ("filled", None), (None, 1)],
    )
    new_df = make_df(
        spark,
        "key string, n int",
        [("same", None), ("new", None), ("filled", 2), (None, 2)],
    )
    assert collect_row_counts(diff_snapshots(old_df, new_df, ["key"])) == Counter(
        [
            ("gone", 1, "delete"),
            ("new", None, "insert"),
            ("filled", None, "update_preimage"),
            ("filled", 2, "update_postimage"),
            (None, 1, "update_preimage"),
            (None, 2, "update_postimage"),
        ]
    )


def test_salt_count_scales_with_hot_key_size(facts):
    [hot_keys] = find_hot_keys(facts, "key")
    salt_counts = collect_by_key(
        hot_keys.with_pieces(facts.select("key").distinct(), ["key"]), "key", NUM_SALTS
    )
    assert {key: count for key, count in salt_counts.items() if count != 1} == {
        "hot": 12,
        None: 6,
    }


def test_all_ten_thousand_hot_keys_are_salted(salting_spark):
    df = salting_spark.range(600_000).withColumn("key", expr("id % 10000"))
    [hot_keys] = find_hot_keys(df, "key")
    assert collect_by_key(
        hot_keys.with_pieces(df, ["key"]).groupBy(NUM_SALTS).count(), NUM_SALTS, "count"
    ) == {3: 600_000}


def test_salt_bucket_size_grows_to_respect_bucket_limit(facts, monkeypatch):
    monkeypatch.setattr(skew, "MAX_PIECES", 3)
    [hot_keys] = find_hot_keys(facts, "key")
    salt_counts = collect_by_key(
        hot_keys.with_pieces(facts.select("key").distinct(), ["key"]), "key", NUM_SALTS
    )
    assert hot_keys.rows_per_piece == 150 and {
        key: count for key, count in salt_counts.items() if count != 1
    } == {"hot": 2}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join(facts, lookup, how):
    [hot_keys] = find_hot_keys(facts, "key")
    assert_same_rows(
        join_lookup(facts, lookup, "key", how, hot_keys, "id"),
        facts.join(lookup, "key", how),
    )


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize("kept", ["true", "id IN (0, 1)", "key IS DISTINCT FROM 'hot'"])
def test_join_details_flags_one_first_row_per_parent_regardless_of_hot_key_size(
    facts, lookup, kept, salted
):
    hot_keys = find_hot_keys(facts, "key")[0] if salted else HotKeys()
    details_df = facts.filter(kept)
    is_first = (
        row_number().over(Window.partitionBy("key").orderBy(desc("score"), "id")) == 1
    )
    expected = lookup.join(details_df, "key", "left").withColumn("is_first", is_first)
    assert_same_rows(
        join_details(lookup, details_df, "key", hot_keys, ["-score", "id"], "is_first"),
        expected,
    )


def test_salting_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.matinee.hotKeyRows", "100")
    fact_df = session.range(20_000).withColumn("key", expr("id DIV 20000"))
    dim_df = session.range(1).toDF("key")
    [hot_keys] = find_hot_keys(fact_df, "key")
    lookup_join_df = join_lookup(fact_df, dim_df, "key", "inner", hot_keys, "id")
    details_join_df = join_details(dim_df, fact_df, "key", hot_keys, ["id"], "is_first")
    for joined_df in (lookup_join_df, details_join_df):
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_aqe_skew_join_handles_undetected_hot_key(spark, capsys, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    fact_df = session.range(0, 100_000, 1, 8).withColumn(
        "key", expr("if(id % 10 = 0, id, 1)")
    )
    labels_df = session.range(100).selectExpr("id + 1 AS key", "id AS label")
    joined_df = join_lookup(fact_df, labels_df, "key", how, HotKeys(), "id")
    joined_df.toArrow()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_sliced_windows_match_plain_windows(facts):
    [hot_keys] = find_hot_keys(facts, "key")
    groups = ordered.OrderedGroups.of(
        facts, ["key"], ["score", "id"], hot_keys
    ).with_columns(
        so_far=ordered.running_sum("score"),
        total=ordered.group_sum("sparse"),
        before=ordered.lag_row("sparse"),
        after=ordered.lead_row("id"),
        known=ordered.forward_fill("sparse"),
    )
    window = Window.partitionBy("key").orderBy("score", "id")
    expected = {
        "so_far": F.sum("score").over(window),
        "total": F.sum("sparse").over(Window.partitionBy("key")),
        "before": lag(struct("sparse")).over(window),
        "after": lead(struct("id")).over(window),
        "known": last("sparse", ignorenulls=True).over(window),
    }
    assert groups.sliced.count() == 450
    assert collect_row_counts(
        groups.rows.select(*facts.columns, *expected)
    ) == collect_row_counts(facts.withColumns(expected))


def test_ties_share_a_rank_across_slices(facts):
    [hot_keys] = find_hot_keys(facts, "key")
    ranked_df = (
        ordered.OrderedGroups.of(facts, ["key"], ["score"], hot_keys)
        .with_columns(rank=ordered.rank())
        .rows
    )
    expected = facts.withColumn(
        "rank", rank().over(Window.partitionBy("key").orderBy("score"))
    )
    assert collect_by_key(ranked_df, "id", "rank") == collect_by_key(
        expected, "id", "rank"
    )


def test_as_of_join_matches_brute_force_search(salting_spark, facts):
    states = [
        (key, updated_at, label)
        for key in ("hot", "k1")
        for updated_at, label in ((3, "a"), (9, None), (15, "b"))
    ]
    history_df = make_df(
        salting_spark, "key string, updated_at int, label string", states
    )
    joined_df = ordered.join_as_of(
        facts, "score", history_df, "key", find_hot_keys(facts, "key")[0], "id"
    )
    expected = {
        row.id: max(
            (
                state[1:]
                for state in states
                if state[0] == row.key and state[1] <= row.score
            ),
            default=None,
        )
        for row in facts.collect()
    }
    assert {row.id: row.state for row in joined_df.collect()} == expected


@pytest.mark.parametrize("sliced", [False, True])
def test_overlapping_pairs_match_brute_force_comparison(salting_spark, sliced):
    rng = random.Random(2)
    starts = [rng.randrange(150) for _ in range(240)]
    rows = [
        (
            rng.choice(["hot"] * 20 + ["quiet"]),
            f"i{i:03d}",
            start,
            start + rng.choice([1, 1, 2, 5, 90]),
        )
        for i, start in enumerate(starts)
    ]
    expected = Counter(
        (a[0], a[1], b[1], b[2], min(a[3], b[3]))
        for a, b in combinations(sorted(rows, key=lambda row: (row[2], row[1])), 2)
        if a[0] == b[0] and b[2] < a[3]
    )
    intervals_df = make_df(
        salting_spark, "room string, id string, start int, end int", rows
    )
    hot_keys = find_hot_keys(intervals_df, "room")[0] if sliced else HotKeys()
    assert (
        collect_row_counts(find_overlapping_pairs(intervals_df, ["room"], hot_keys))
        == expected
    )


@pytest.fixture
def chunking_spark(spark):
    """Return a session with small Arrow batches, so each task processes the test data in multiple chunks."""
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    return session


def test_connected_components_of_long_chain_star_and_self_loop(chunking_spark):
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(200)]
    star = [(f"s{i:03d}", "s999") for i in range(100)]
    edges = [*chain, *star, *star[:5], ("", "é"), ("é", ""), ("loop", "loop")]
    random.Random(3).shuffle(edges)
    components_df = connected_components(
        make_df(chunking_spark, "a string, b string", edges), batches_per_chunk=1
    )
    assert collect_by_key(components_df, "node", "component", "component_size") == {
        **{node: ("c000", 201) for edge in chain for node in edge},
        **{node: ("s000", 101) for edge in star for node in edge},
        **dict.fromkeys(["", "é"], ("", 2)),
        "loop": ("loop", 1),
    }


def test_cooccurrence_counts_match_set_intersections(chunking_spark):
    rng = random.Random(4)
    items = ["", "é", *(f"m{i}" for i in range(18))]
    visits = [
        (rng.choice([0, rng.randrange(200)]), rng.choice(items)) for _ in range(700)
    ] + [(-1, "alone")]
    members_by_item = {
        item: {member for member, seen_item in visits if seen_item == item}
        for _, item in visits
    }
    overlaps = (
        (a, b, len(members_by_item[a] & members_by_item[b]))
        for a, b in product(members_by_item, repeat=2)
    )
    counts_df = count_cooccurrences(
        make_df(chunking_spark, "member int, seen string", visits), "member", "seen", 1
    )
    assert collect_row_counts(counts_df) == Counter(row for row in overlaps if row[2])
