"""Finance reports: booking and payment reconciliation, gateway settlement and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    explode,
    expr,
    when,
    zeroifnull,
)

from matinee.functions.money import from_cents, sum_cents, sum_money, to_cents
from matinee.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    mean_seconds,
    micros_between,
    parse_time,
)
from matinee.operators.frames import summarize, sum_measures
from matinee.operators.skew import join_lookup
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.views import get_valid_bookings

# A refund reported more than this many days after its payment is overdue.
REFUND_DEADLINE_DAYS = 7

# Maps each type of mismatch between a booking and its payments to the SQL predicate that detects it.
ISSUE_CONDITIONS = {
    "double_charge": "success_count > 1",
    "confirmed_unpaid": "success_count = 0 AND booking_status = 'CONFIRMED'",
    "paid_not_confirmed": "success_count > 0 AND booking_status IS DISTINCT FROM 'CONFIRMED'",
    "amount_mismatch": "wrong_charges > 0",
    "refund_invalid": "wrong_refunds > 0",
}


def booking_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per booking and issue where the payments do not match the booking's status or amount."""
    amount_cols = {
        "due": "net_amount",
        "charged": "transaction_amount",
        "refunded": "refund_amount",
    }
    cents_cols = {
        name: to_cents(amount_col) for name, amount_col in amount_cols.items()
    }
    bookings_df = summarize(
        Lakehouse.open(spark, data_dir)["silver_bookings"].withColumns(cents_cols),
        ["booking_id", "booking_status", "net_amount"],
        payment_count="count(payment_id)",
        success_count="count_if(payment_status = 'SUCCESS')",
        wrong_charges="count_if(payment_status = 'SUCCESS' AND charged != due)",
        wrong_refunds="count_if(payment_status = 'REFUNDED' AND (refunded IS NULL OR refunded > charged))",
        realized_revenue=sum_money("realized_revenue"),
    )
    issues = array(
        *(when(expr(condition), name) for name, condition in ISSUE_CONDITIONS.items())
    )
    return bookings_df.filter(" OR ".join(ISSUE_CONDITIONS.values())).select(
        "booking_id",
        explode(array_compact(issues)).alias("issue"),
        "booking_status",
        "net_amount",
        "payment_count",
        "success_count",
        "realized_revenue",
    )


def gateway_settlement_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gateway's daily net collections, the amount not matched to a valid booking, and the running balance."""
    lakehouse = Lakehouse.open(spark, data_dir)
    count_measures = {
        "payment_count": "count(1)",
        "successful_payments": "sum(is_successful_payment)",
        "refunded_payments": "sum(is_refunded_payment)",
        "unknown_amounts": "count_if(net_collected_amount IS NULL)",
    }
    # Pre-aggregate so each booking contributes at most one row per gateway and day to the join.
    payments_df = summarize(
        lakehouse.payment_attempts(),
        ["booking_id", "gateway_name", "payment_date"],
        **count_measures,
        cents=zeroifnull(sum_cents("net_collected_amount")),
    )
    valid_bookings_df = get_valid_bookings(lakehouse).selectExpr(
        "booking_id", "true AS is_matched"
    )
    daily_df = summarize(
        payments_df.join(valid_bookings_df, "booking_id", "left"),
        ["gateway_name", "payment_date"],
        **sum_measures(*count_measures, "cents"),
        unmatched_cents="sum(if(is_matched, 0, cents))",
    )
    cumulative_window = Window.partitionBy("gateway_name").orderBy("payment_date")
    return daily_df.select(
        "gateway_name",
        "payment_date",
        *count_measures,
        from_cents("cents").alias("net_collected"),
        from_cents("unmatched_cents").alias("unmatched_collected"),
        from_cents(F.sum("cents").over(cumulative_window)).alias("running_balance"),
    )


def cancelled_show_refunds_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings for cancelled shows that are still owed a refund, with the customer's email if known."""
    lakehouse = Lakehouse.open(spark, data_dir)
    booking_cols = ["booking_id", "show_id", "show_date", "theater_name", "customer_id"]
    bookings_df = summarize(
        lakehouse["silver_bookings"].filter("show_status = 'CANCELLED'"),
        [*booking_cols, "booking_status"],
        amount_refunded=zeroifnull(sum_money("effective_refund_amount")),
        amount_due=sum_money("realized_revenue"),
    )
    contacts_df = lakehouse["silver_customers"].select("customer_id", "email")
    hot_customer_keys = lakehouse.hot_keys("bronze_bookings", "customer_id")
    refunds_due_df = join_lookup(
        bookings_df.filter("amount_due > 0"),
        contacts_df,
        "customer_id",
        "left",
        hot_customer_keys,
        "booking_id",
    )
    return refunds_due_df.select(
        *booking_cols, "email", "booking_status", "amount_refunded", "amount_due"
    )


def refund_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute refund turnaround times and the number of overdue refunds per gateway and payment method.

    Silver only has a payment's last update time, so the refund time comes from its first REFUNDED version in bronze.
    Refunds dated before their payment are counted as backdated and excluded from the turnaround times.
    """
    lakehouse = Lakehouse.open(spark, data_dir)
    is_refund = "payment_status = 'REFUNDED'"
    refund_times_df = summarize(
        lakehouse["bronze_payments"].filter(is_refund),
        ["payment_id"],
        refunded_at=F.min(parse_time("updated_at")),
    )
    refunds_df = (
        lakehouse.payment_attempts()
        .filter(is_refund)
        .join(refund_times_df, "payment_id")
    )
    turnaround_micros = when(
        expr("refunded_at >= payment_ts"), micros_between("payment_ts", "refunded_at")
    )
    return summarize(
        refunds_df.withColumn("micros", turnaround_micros),
        ["gateway_name", "payment_method"],
        refund_count="count(1)",
        refunded_amount=zeroifnull(sum_money("refund_amount")),
        undated_refunds="count_if(refunded_at IS NULL)",
        backdated_refunds="count_if(refunded_at < payment_ts)",
        overdue_refunds=f"count_if(micros > {REFUND_DEADLINE_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND})",
        avg_hours=mean_seconds(F.sum("micros"), count("micros")) / SECONDS_PER_HOUR,
        max_hours=F.max("micros").cast("double")
        / (SECONDS_PER_HOUR * MICROS_PER_SECOND),
    )
