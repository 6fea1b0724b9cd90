"""Approximate reports built on bounded-size sketches, for metrics that would need a full shuffle to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from matinee.functions.sales import IS_SOLD
from matinee.functions.times import month_start, week_start
from matinee.operators.frames import summarize
from matinee.operators.frequent import frequent_values
from matinee.plans.lakehouse import Lakehouse
from matinee.sources.warehouse import Warehouse

# A HyperLogLog of 2**14 registers takes at most 16 KB and has a standard error of 0.8%.
REACH_SKETCH_LG_K = 14
# The relative rank error of a latency percentile is at most 1 / accuracy.
LATENCY_PERCENTILE_ACCURACY = 2_000
# Midpoint between the share that must be reported (1%) and the share that must not be (0.5%).
HEAVY_HITTER_MIN_SHARE = 0.0075
TRAFFIC_KEY_COLUMNS = ("customer_id", "show_id", "theater_id", "movie_id")


def approx_active_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct paying customers per city by day, week and month.

    One HLL sketch per day and city is stored in ``customer_reach_daily``. Weeks and months merge those sketches.
    """
    sold_df = Lakehouse.open(spark, data_dir)["silver_bookings"].filter(
        f"{IS_SOLD} AND booking_date IS NOT NULL"
    )
    daily_df = summarize(
        sold_df,
        ["booking_date", "city"],
        tickets_sold="sum(tickets_count)",
        # Hash the ID first: the sketch ignores empty strings, but an empty ID still counts as a customer.
        customers=f"hll_sketch_agg(xxhash64(customer_id), {REACH_SKETCH_LG_K})",
    )
    return estimate_reach_by_period(
        Warehouse.for_output(spark, output_dir).replace(
            "customer_reach_daily", daily_df
        )
    )


def estimate_reach_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the daily sketches into tickets sold and estimated customers per grain, period and city."""
    periods = {
        "day": col("booking_date"),
        "week": week_start("booking_date"),
        "month": month_start("booking_date"),
    }
    by_grain_df = daily_sketches.withColumns(periods).unpivot(
        ["city", "tickets_sold", "customers"], list(periods), "grain", "period_start"
    )
    return summarize(
        by_grain_df,
        ["grain", "period_start", "city"],
        tickets_sold="sum(tickets_sold)",
        active_customers="hll_sketch_estimate(hll_union_agg(customers))",
    )


def approx_gateway_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per gateway and week, which the payment table's averages do not show."""
    attempts_df = (
        Lakehouse.open(spark, data_dir)
        .payment_attempts()
        .filter("gateway_latency_ms >= 0")
    )
    quantiles = percentile_approx(
        "gateway_latency_ms", [0.5, 0.95, 0.99], LATENCY_PERCENTILE_ACCURACY
    )
    return summarize(
        attempts_df.withColumn("week_start", week_start("payment_date")),
        ["gateway_name", "week_start"],
        payment_count="count(1)",
        p50_ms=quantiles[0],
        p95_ms=quantiles[1],
        p99_ms=quantiles[2],
        max_ms="max(gateway_latency_ms)",
    )


def approx_heavy_booking_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, shows, theaters and movies that each account for about 1% or more of booking traffic."""
    return find_heavy_hitters(
        Lakehouse.open(spark, data_dir)["bronze_bookings"],
        TRAFFIC_KEY_COLUMNS,
        HEAVY_HITTER_MIN_SHARE,
    )


def find_heavy_hitters(
    df: DataFrame, columns: tuple[str, ...], min_share: float
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``min_share`` of the rows, in a single pass."""
    # At most 1 / min_share values can reach the threshold; track twice as many to allow for sketch overestimates.
    frequent_df = frequent_values(
        df, {name: name for name in columns}, top=int(2 / min_share)
    )
    counts_df = frequent_df.unpivot(
        ["total_rows"], list(columns), "column_name", "found"
    ).selectExpr("*", "inline(found)")
    return counts_df.filter(
        f"item IS NOT NULL AND count >= total_rows * {min_share}D"
    ).selectExpr(
        "column_name", "item AS key_value", "count AS estimated_rows", "total_rows"
    )
