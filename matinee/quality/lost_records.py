"""Audits of records dropped between ingestion and silver: rule failures, orphan references and superseded versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct, to_json, when, zeroifnull

from matinee.functions.money import from_cents, to_cents
from matinee.operators.frames import summarize, union_all
from matinee.operators.skew import join_lookup
from matinee.operators.versions import latest_by_key
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.records import (
    PARSED_UPDATED_AT,
    get_latest_records,
    truncate_feed_fields,
    parse_versions,
    get_version_order_columns,
)
from matinee.plans.silver import SHOW_COLUMNS
from matinee.plans.tables import SILVER_TABLES, TABLES, Table
from matinee.plans.views import get_unvalidated_bookings, get_valid_bookings
from matinee.session import run_concurrently
from matinee.sources.feeds import (
    BOOKINGS,
    CUSTOMERS,
    MOVIES,
    PAYMENTS,
    SHOWS,
    THEATERS,
    Feed,
)
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

# The (child, parent) feeds of each relation. The foreign key column has the same name as the parent's primary key.
FOREIGN_KEY_RELATIONS = {
    "show_theater": (SHOWS, THEATERS),
    "show_movie": (SHOWS, MOVIES),
    "booking_show": (BOOKINGS, SHOWS),
    "booking_customer": (BOOKINGS, CUSTOMERS),
    "payment_booking": (PAYMENTS, BOOKINGS),
}


def silver_rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest records that fail a silver validation rule, so they can be fixed at the source.

    Also writes them to ``silver_quarantine``, where ``record`` holds their values as JSON, including unparseable ones.
    """
    lakehouse = Lakehouse.open(spark, data_dir)
    rejected_df = union_all(
        _find_rejected_records(lakehouse, table) for table in SILVER_TABLES
    )
    return (
        Warehouse.for_output(spark, output_dir)
        .replace("silver_quarantine", rejected_df)
        .drop("record")
    )


def _find_rejected_records(lakehouse: Lakehouse, table: Table) -> DataFrame:
    feed = table.feed
    # Booking rules do not use any payment fields, so validate one row per booking.
    unvalidated_df = (
        get_unvalidated_bookings(lakehouse)
        if feed is BOOKINGS
        else lakehouse.unchecked(table.name)
    )
    failed_df = unvalidated_df.filter(~table.rules.all_pass()).select(
        feed.key, table.rules.failed_names().alias("failed_rules")
    )
    latest_df = latest_by_key(
        parse_versions(lakehouse[f"bronze_{feed.name}"], feed),
        [feed.key],
        get_version_order_columns(feed),
    )
    record_struct = struct(
        *feed.fields, col(PARSED_UPDATED_AT).alias("updated_at"), "delivery_date"
    )
    return latest_df.join(failed_df, feed.key).select(
        lit(table.name).alias("table_name"),
        col(feed.key).alias("record_key"),
        "failed_rules",
        col(PARSED_UPDATED_AT).alias("updated_at"),
        "delivery_date",
        to_json(record_struct, {"timeZone": "UTC"}).alias("record"),
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest records whose foreign key has no match in silver, which joins silently drop or null-fill.

    The reason is ``null_reference``, ``dropped`` if the parent was delivered but is invalid, or ``unknown``. Each
    feed's foreign keys and the valid shows are computed once and reused across relations.
    """
    lakehouse = Lakehouse.open(spark, data_dir)

    def load_child_records(child: Feed) -> DataFrame:
        foreign_keys = [
            name
            for name in child.fields
            if any(
                c is child and p.key == name for c, p in FOREIGN_KEY_RELATIONS.values()
            )
        ]
        latest_df = get_latest_records(
            lakehouse[f"bronze_{child.name}"],
            truncate_feed_fields(child, foreign_keys[-1]),
        )
        return (
            materialize(latest_df.select(child.key, *foreign_keys), "references")
            if len(foreign_keys) > 1
            else latest_df
        )

    lakehouse.compute_once("silver_shows", SHOW_COLUMNS)
    child_feeds = {child.name: child for child, _ in FOREIGN_KEY_RELATIONS.values()}
    child_dfs = dict(
        zip(
            child_feeds,
            run_concurrently(spark, load_child_records, child_feeds.values()),
            strict=True,
        )
    )
    return union_all(
        _find_orphan_records(lakehouse, relation, child_dfs[child.name])
        for relation, (child, _) in FOREIGN_KEY_RELATIONS.items()
    )


def _find_orphan_records(
    lakehouse: Lakehouse, relation: str, child_df: DataFrame
) -> DataFrame:
    child, parent = FOREIGN_KEY_RELATIONS[relation]
    foreign_key = parent.key
    hot_keys = lakehouse.hot_keys(f"bronze_{child.name}", parent.key)
    valid_parents_df = (
        get_valid_bookings(lakehouse)
        if parent is BOOKINGS
        else lakehouse[f"silver_{parent.name}"]
    )
    parent_key_dfs = [
        lakehouse.delivered(parent).selectExpr(foreign_key, "false AS is_valid"),
        valid_parents_df.selectExpr(foreign_key, "true AS is_valid"),
    ]
    parent_validity_df = summarize(
        union_all(parent_key_dfs), [foreign_key], is_valid="max(is_valid)"
    )
    joined_df = join_lookup(
        child_df, parent_validity_df, foreign_key, "left", hot_keys, child.key
    )
    return joined_df.filter("is_valid IS NOT TRUE").selectExpr(
        f"'{relation}' AS relation",
        f"{child.key} AS child_key",
        f"{foreign_key} AS parent_key",
        f"if({foreign_key} IS NULL, 'null_reference', if(is_valid IS NULL, 'unknown', 'dropped')) AS reason",
    )


def booking_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile booking row counts and amounts by delivery date and outcome: kept in silver, or the step that dropped them.

    To avoid ranking every version, all rows that pass the bronze rules are first counted as superseded.
    Each latest version then adds -1 to superseded and +1 to its actual outcome.
    """
    lakehouse = Lakehouse.open(spark, data_dir)
    delivered_df = lakehouse.delivered(BOOKINGS)
    ingest_rules = TABLES["bronze_bookings"].rules
    initial_outcome = when(ingest_rules.all_pass(), "superseded").otherwise(
        "bronze_rule"
    )
    initial_df = delivered_df.withColumns({"outcome": initial_outcome, "sign": lit(1)})

    latest_df = get_latest_records(
        ingest_rules.enforce(delivered_df), truncate_feed_fields(BOOKINGS, "net_amount")
    )
    shows_df = lakehouse["silver_shows"].selectExpr("show_id", "true AS has_show")
    hot_show_keys = lakehouse.hot_keys("bronze_bookings", "show_id")
    final_outcome = (
        when(isnull("has_show"), "missing_show")
        .when(TABLES["silver_bookings"].rules.all_pass(), "kept")
        .otherwise("silver_rule")
    )
    latest_df = join_lookup(
        latest_df, shows_df, "show_id", "left", hot_show_keys, "booking_id"
    ).withColumn("fate", final_outcome)
    adjustments_df = latest_df.selectExpr(
        "*", "stack(2, 'superseded', -1, fate, 1) AS (outcome, sign)"
    )

    signed_rows_df = union_all(
        df.select("delivery_date", "outcome", "sign", "net_amount")
        for df in (initial_df, adjustments_df)
    )
    net_cents = zeroifnull(F.sum(col("sign") * to_cents("net_amount")))
    totals_df = summarize(
        signed_rows_df,
        ["delivery_date", "outcome"],
        row_count="sum(sign)",
        net_amount=from_cents(net_cents),
    )
    return totals_df.filter("row_count > 0")
