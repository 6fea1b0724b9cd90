"""Customer and booking state history, built from bronze because silver keeps only the latest version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from matinee.functions.money import sum_money
from matinee.functions.sales import IS_LEAD, IS_SOLD, count_if, flag, value_or_zero
from matinee.functions.times import MICROS_PER_SECOND, mean_seconds, micros_between
from matinee.operators.frames import summarize
from matinee.operators.ordered import (
    OrderedGroups,
    join_as_of,
    lead_row,
    lag_row,
    running_sum,
)
from matinee.operators.skew import find_hot_keys
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.records import truncate_feed_fields, get_version_history
from matinee.sources.feeds import BOOKINGS, CUSTOMERS, Feed
from matinee.sources.warehouse import Warehouse


def customer_tier_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's loyalty tier history as an SCD Type 2 table."""
    periods = build_validity_periods(
        Lakehouse.open(spark, data_dir)["bronze_customers"], CUSTOMERS, "loyalty_tier"
    )
    return Warehouse.for_output(spark, output_dir).replace(
        "customer_tier_history", periods
    )


def build_validity_periods(bronze: DataFrame, feed: Feed, field: str) -> DataFrame:
    """Build contiguous SCD Type 2 periods for one field by collapsing consecutive versions with the same value.

    ``valid_to`` is exclusive, and null for the current period. Values are compared with null-safe equality.
    """
    versions = _get_ordered_field_versions(bronze, feed, field)
    versions = versions.with_columns(
        before=lag_row(field), after=lead_row("updated_at")
    )
    versions = versions.with_columns(
        period=running_sum(flag(f"before.{field} IS DISTINCT FROM {field}"))
    )
    periods = summarize(
        versions.rows,
        [feed.key, "period", field],
        valid_from="min(updated_at)",
        valid_to="if(any(after IS NULL), NULL, max(after.updated_at))",
        is_current="any(after IS NULL)",
        version_count="count(1)",
    )
    return periods.select(
        feed.key, "valid_from", "valid_to", field, "is_current", "version_count"
    )


def booking_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booking status transitions and report their mean and maximum duration in seconds."""
    versions = _get_ordered_field_versions(
        Lakehouse.open(spark, data_dir)["bronze_bookings"], BOOKINGS, "booking_status"
    )
    lagged = versions.with_columns(before=lag_row("booking_status", "updated_at")).rows
    transitions = lagged.filter(
        "before IS NOT NULL AND before.booking_status IS DISTINCT FROM booking_status"
    ).select(
        "booking_id",
        col("before.booking_status").alias("from_status"),
        col("booking_status").alias("to_status"),
        micros_between("before.updated_at", "updated_at").alias("micros"),
    )
    return summarize(
        transitions,
        ["from_status", "to_status"],
        transition_count="count(1)",
        bookings_count="count(DISTINCT booking_id)",
        avg_seconds=mean_seconds(F.sum("micros"), count("*")),
        max_seconds=F.max("micros").cast("double") / MICROS_PER_SECOND,
    )


def revenue_by_tier_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the customer's loyalty tier at booking time and current tier."""
    lakehouse = Lakehouse.open(spark, data_dir)
    bookings = lakehouse["silver_bookings"].select(
        "customer_id",
        "booked_at",
        IS_LEAD,
        "realized_revenue",
        col("loyalty_tier").alias("current_tier"),
        value_or_zero(IS_SOLD, "tickets_count").alias("tickets"),
        xxhash64("booking_id", "payment_id").alias("row_hash"),
    )
    tiers = _get_field_versions(
        lakehouse["bronze_customers"], CUSTOMERS, "loyalty_tier"
    )
    hot_keys = lakehouse.hot_keys(
        "bronze_bookings", "customer_id"
    ) | lakehouse.hot_keys("bronze_customers", "customer_id")
    joined = join_as_of(
        bookings, "booked_at", tiers, "customer_id", hot_keys, "row_hash"
    )
    return summarize(
        joined.withColumn("tier_at_booking", col("state.loyalty_tier")),
        ["tier_at_booking", "current_tier"],
        bookings_count=count_if(IS_LEAD),
        tickets_sold="sum(tickets)",
        realized_revenue=sum_money("realized_revenue"),
    )


def _get_field_versions(bronze: DataFrame, feed: Feed, field: str) -> DataFrame:
    return get_version_history(bronze, truncate_feed_fields(feed, field)).select(
        feed.key, "updated_at", field
    )


def _get_ordered_field_versions(
    bronze: DataFrame, feed: Feed, field: str
) -> OrderedGroups:
    [hot_keys] = find_hot_keys(bronze, feed.key)
    return OrderedGroups.of(
        _get_field_versions(bronze, feed, field), [feed.key], ["updated_at"], hot_keys
    )
