"""Live tables maintained from the payment stream: gateway health and booking-to-payment matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    try_divide,
    unix_micros,
    window,
    zeroifnull,
)

from matinee.functions.money import ratio, sum_integers
from matinee.functions.times import (
    MICROS_PER_SECOND,
    parse_time,
    time_bucket,
    utc_date,
    utc_week,
)
from matinee.operators.frames import summarize, union_all
from matinee.operators.merge import (
    accumulate,
    distinct_dates,
    is_one_of,
    rows_with_keys,
    unseen_rows,
    upsert,
)
from matinee.plans.rulebook import build_ingest_rules
from matinee.sources.extracts import stream_extract
from matinee.sources.feeds import BOOKINGS, PAYMENTS
from matinee.sources.warehouse import Warehouse
from matinee.streaming.bookings import parse_booking_events
from matinee.streaming.runner import deduplicate_stream, run_stream

HEALTH_WINDOW_DURATION = "60 minutes"
HEALTH_SLIDE_DURATION = "15 minutes"
PAYMENT_DEADLINE_SECONDS = 20 * 60


def stream_gateway_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each gateway's failure rate and latency over a 60-minute window that slides every 15 minutes."""
    return track_gateway_health(
        stream_extract(spark, data_dir, PAYMENTS),
        Warehouse.for_output(spark, output_dir),
    )


def track_gateway_health(payments: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Aggregate distinct successful and failed payment outcomes into the sliding windows of ``gateway_health``."""
    table = "gateway_health"
    group_keys = ["window_start", "gateway_name"]

    def aggregate_batch(batch: DataFrame, position: dict) -> None:
        window_totals = summarize(
            batch.withColumn(
                "window_start",
                window(
                    "payment_ts", HEALTH_WINDOW_DURATION, HEALTH_SLIDE_DURATION
                ).start,
            ),
            group_keys,
            outcome_count="count(1)",
            failure_count="count_if(payment_status = 'FAILED')",
            latency_total=zeroifnull(sum_integers("gateway_latency_ms")),
            latency_count="count(gateway_latency_ms)",
            week=utc_week("window_start"),
        )
        derived_metrics = {
            "failure_rate": try_divide("failure_count", "outcome_count"),
            "avg_latency_ms": ratio("latency_total", "latency_count"),
        }
        accumulate(
            warehouse,
            table,
            window_totals,
            group_keys,
            "week",
            derived_metrics,
            **position,
        )

    outcomes = _parse_payment_events(payments, "SUCCESS", "FAILED")
    outcomes = outcomes.select(
        "payment_id",
        "gateway_name",
        "payment_ts",
        "payment_status",
        "gateway_latency_ms",
    )
    gateway_health = run_stream(
        deduplicate_stream(outcomes), warehouse, table, aggregate_batch
    )
    return gateway_health.drop("week", "latency_total", "latency_count")


def stream_booking_payment_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag whether each booking was paid within 20 minutes."""
    streams = (stream_extract(spark, data_dir, feed) for feed in (BOOKINGS, PAYMENTS))
    return track_payment_matches(*streams, Warehouse.for_output(spark, output_dir))


def track_payment_matches(
    bookings: DataFrame, payments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Update ``booking_payment_matches``. A booking is reported as unpaid until its payment arrives, however late.

    Spark's stream-stream outer join requires a watermark and cannot retract rows. Both streams are therefore
    written to an event log partitioned by event date, and each batch rematches only the bookings with new events.
    """
    table = "booking_payment_matches"
    log_table = "booking_payment_events"
    events = union_all(
        [
            parse_booking_events(bookings).selectExpr(
                "booking_id", "booked_at AS instant"
            ),
            _parse_payment_events(payments, "SUCCESS").selectExpr(
                "booking_id", "payment_ts AS instant", "payment_id"
            ),
        ]
    )

    def match_batch(batch: DataFrame, position: dict) -> None:
        unseen_events = unseen_rows(
            warehouse, log_table, batch.withColumn("day", utc_date("instant"))
        )
        # Stage now and publish last, so that a replayed batch treats the same events as new.
        staged = warehouse.stage(log_table, unseen_events, "day")
        log_version = warehouse.current(log_table)
        new_events = warehouse.rows(staged)
        lookback_start_expr = (
            f"timestamp_seconds(unix_seconds(instant) - {PAYMENT_DEADLINE_SECONDS})"
        )
        affected_days = distinct_dates(
            new_events.selectExpr(
                f"explode(array(instant, {lookback_start_expr})) AS edge"
            ),
            utc_date("edge"),
        )
        is_affected_day = is_one_of("day", affected_days)
        is_following_day = is_one_of("date_sub(day, 1)", affected_days)
        related_events = union_all(
            [
                new_events,
                rows_with_keys(warehouse, log_table, new_events, ["booking_id"]),
            ]
        )
        booking_events = related_events.filter("payment_id IS NULL").filter(
            is_affected_day
        )
        payment_events = related_events.filter("payment_id IS NOT NULL").filter(
            is_affected_day | is_following_day
        )
        matches = match_payments(
            booking_events.selectExpr("booking_id", "instant AS booked_at"),
            payment_events.selectExpr(
                "booking_id", "payment_id", "instant AS payment_ts"
            ),
        )
        matches = matches.withColumn("day", utc_date("booked_at"))
        upsert(warehouse, table, matches, ["booking_id", "booked_at", "day"], "day")
        warehouse.publish(
            staged, log_version.folders if log_version else (), **position
        )

    run_stream(events, warehouse, log_table, match_batch)
    return warehouse.read(table).drop("day")


def match_payments(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Left join each booking event to every payment made within the deadline.

    The range join uses deadline-sized time buckets, with each payment replicated to its own bucket and the previous
    one. Including the bucket in the join key spreads a skewed booking ID across tasks.
    """
    payment_bucket = time_bucket("payment_ts", PAYMENT_DEADLINE_SECONDS)
    bucketed_payments = payments.withColumnRenamed("booking_id", "paid_id").withColumn(
        "cell", explode(array(payment_bucket, payment_bucket - 1))
    )
    delay_micros = unix_micros("payment_ts") - unix_micros("booked_at")
    join_condition = (
        (col("booking_id") == col("paid_id"))
        & (time_bucket("booked_at", PAYMENT_DEADLINE_SECONDS) == col("cell"))
        & delay_micros.between(0, PAYMENT_DEADLINE_SECONDS * MICROS_PER_SECOND)
    )
    return bookings.join(bucketed_payments, join_condition, "left").selectExpr(
        "booking_id",
        "booked_at",
        "payment_id",
        "payment_ts",
        "payment_id IS NOT NULL AS is_paid_in_time",
    )


def _parse_payment_events(payments: DataFrame, *statuses: str) -> DataFrame:
    """Apply the ingest rules and parse ``payment_ts``, keeping records with one of ``statuses`` and a valid timestamp."""
    valid_payments = (
        build_ingest_rules(PAYMENTS)
        .enforce(payments)
        .filter(col("payment_status").isin(*statuses))
    )
    return valid_payments.withColumn("payment_ts", parse_time("payment_ts")).filter(
        "payment_ts IS NOT NULL"
    )
