"""Risk models that predict payment failures and booking cancellations.

Both models train on data before the cutoff date and score data on or after it. To avoid target leakage, features
use only information available before the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, floor, weekday, zeroifnull

from matinee import settings
from matinee.functions.sales import normalized_coupon, flag
from matinee.functions.times import SECONDS_PER_HOUR, time_bucket, utc_hour
from matinee.models.rates import (
    evaluate_classifier,
    new_model_path,
    log_model_metrics,
    train_and_predict,
)
from matinee.operators.frames import summarize
from matinee.operators.skew import find_hot_keys, join_lookup
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.views import get_valid_bookings
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

PAYMENT_FEATURES = (
    "gateway_name",
    "payment_method",
    "time_of_day",
    "weekday",
    "amount_class",
    "is_retry",
    "strain",
)
BOOKING_FEATURES = (
    "lead_class",
    "tickets_count",
    "booking_channel",
    "has_coupon",
    "loyalty_tier",
    "day_part",
)

_ATTEMPT_COLUMNS = """
    payment_id booking_id payment_ts payment_date gateway_name payment_method transaction_amount
    payment_status is_failed_payment""".split()


def payment_failure_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the failure probability of each recent payment attempt, to inform gateway routing."""
    attempts = build_payment_features(
        Lakehouse.open(spark, data_dir).payment_attempts()
    )
    return _train_and_publish_scores(
        Warehouse.for_output(spark, output_dir),
        "payment_failure",
        attempts,
        col("payment_date") < settings.get_cutoff_date(spark),
        PAYMENT_FEATURES,
        ("payment_id", "is_failed_payment", "failure_probability"),
    )


def build_payment_features(payments: DataFrame) -> DataFrame:
    """Return completed payment attempts with their label and features.

    ``strain`` is an outage indicator: the gateway's binned failure rate in the previous clock hour, counting only
    failures reported by the end of that hour.
    """
    hour = time_bucket("payment_ts", SECONDS_PER_HOUR)
    known_failure = expr("is_failed_payment = 1") & (
        time_bucket("updated_at", SECONDS_PER_HOUR) <= hour
    )
    payments = payments.select(
        *_ATTEMPT_COLUMNS, hour.alias("hour"), known_failure.alias("known_failure")
    )
    payments = materialize(payments, "payments")

    # Smooth with a pseudo-count of four successes so a single failure in a low-traffic hour does not look like an outage.
    gateway_stats = summarize(
        payments,
        ["gateway_name", "hour"],
        strain="floor(8 * count_if(known_failure) / (count(1) + 4))",
    )
    booking_stats = summarize(
        payments,
        ["booking_id"],
        first_attempt_at="min(payment_ts)",
        attempts="count(1)",
    )
    [hot_bookings] = find_hot_keys(payments, "booking_id")
    completed = payments.filter("payment_status IN ('SUCCESS', 'REFUNDED', 'FAILED')")
    completed = join_lookup(
        completed,
        booking_stats.filter("attempts > 1"),
        "booking_id",
        "left",
        hot_bookings,
        "payment_id",
    )
    completed = completed.join(
        gateway_stats.withColumn("hour", col("hour") + 1),
        ["gateway_name", "hour"],
        "left",
    )
    features = {
        "time_of_day": floor(utc_hour("payment_ts") / 3),
        "weekday": weekday("payment_date"),
        "amount_class": expr("floor(2 * log1p(transaction_amount))"),
        "is_retry": expr("(payment_ts > first_attempt_at) IS TRUE"),
        "strain": zeroifnull("strain"),
    }
    return completed.withColumns(features).select(
        "payment_id", "payment_date", "is_failed_payment", *PAYMENT_FEATURES
    )


def booking_cancellation_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cancellation probability of each recent booking, to anticipate refunds and released seats."""
    bookings = build_booking_features(
        get_valid_bookings(Lakehouse.open(spark, data_dir))
    )
    return _train_and_publish_scores(
        Warehouse.for_output(spark, output_dir),
        "booking_cancellation",
        materialize(bookings, "bookings"),
        col("booking_date") < settings.get_cutoff_date(spark),
        BOOKING_FEATURES,
        ("booking_id", "is_cancelled", "cancel_probability"),
    )


def build_booking_features(bookings: DataFrame) -> DataFrame:
    """Return confirmed or cancelled bookings that have a booking date, with their label and features."""
    finalized = bookings.filter(
        "booking_status IN ('CONFIRMED', 'CANCELLED') AND booking_date IS NOT NULL"
    )
    lead_time_hours = f"greatest(unix_seconds(show_start_ts) - unix_seconds(booked_at), 0) / {SECONDS_PER_HOUR}"
    derived_columns = {
        "is_cancelled": flag("booking_status = 'CANCELLED'"),
        "lead_class": expr(f"least(floor(log2(1 + {lead_time_hours})), 7)"),
        "has_coupon": normalized_coupon().isNotNull(),
    }
    return finalized.withColumns(derived_columns).select(
        "booking_id", "booking_date", "is_cancelled", *BOOKING_FEATURES
    )


def _train_and_publish_scores(
    warehouse: Warehouse,
    model_name: str,
    df: DataFrame,
    is_training: Column,
    features: tuple[str, ...],
    output_cols: tuple[str, str, str],
) -> DataFrame:
    """Train a model, publish the holdout scores as ``output_cols`` (id, label, probability), and log the metrics."""
    _, label_col, probability_col = output_cols
    path = new_model_path(warehouse, model_name)
    scored = train_and_predict(
        df, is_training, features, label_col, f"1 - {label_col}", path, probability_col
    )
    scores = warehouse.replace(
        f"{model_name}_scores", scored.filter(~is_training).select(*output_cols)
    )
    log_model_metrics(
        warehouse,
        model_name,
        path,
        evaluate_classifier(scores, label_col, probability_col),
    )
    return scores
