"""Payment operations reports: failure spikes, gateway outages and retry recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    row_number,
    timestamp_seconds,
    unix_date,
    zeroifnull,
)

from matinee.functions.money import from_cents, sum_cents, sum_money
from matinee.functions.sales import value_or_zero
from matinee.functions.times import (
    SECONDS_PER_HOUR,
    mean_seconds,
    micros_between,
    time_bucket,
)
from matinee.operators.frames import summarize, sum_measures
from matinee.plans.lakehouse import Lakehouse

# A day is a spike if it has at least this many failures, its failure rate is at least this multiple of the
# trailing baseline rate, and the baseline period has enough attempts.
SPIKE_MIN_FAILURES = 5
SPIKE_FACTOR = 2
BASELINE_DAYS = 14
BASELINE_MIN_ATTEMPTS = 50

# A clock hour counts as an outage if the gateway's failure count and failure rate both reach these thresholds.
OUTAGE_MIN_FAILURES = 3
OUTAGE_FAILURE_SHARE = 0.5


def payment_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often and how quickly bookings are paid after a failed first attempt, per gateway and method.

    If the first attempt failed, the earliest collected payment must come after it. Both can therefore be found
    with ``min`` aggregates, which avoids sorting a booking's attempts in a single partition.
    """
    attempt_struct = "struct(payment_ts, payment_id, gateway_name, payment_method, transaction_amount, is_failed_payment)"
    bookings_df = summarize(
        Lakehouse.open(spark, data_dir).payment_attempts(),
        ["booking_id"],
        opening=f"min({attempt_struct})",
        recovery=f"min({attempt_struct}) FILTER (WHERE payment_status IN ('SUCCESS', 'REFUNDED'))",
    )
    return summarize(
        bookings_df.select("opening.*", "recovery").filter("is_failed_payment = 1"),
        ["gateway_name", "payment_method"],
        failed_bookings="count(1)",
        recovered_bookings="count(recovery)",
        switched_gateway="count_if(recovery IS NOT NULL AND recovery.gateway_name IS DISTINCT FROM gateway_name)",
        recovered_amount=zeroifnull(sum_money("recovery.transaction_amount")),
        avg_recovery_seconds=mean_seconds(
            F.sum(micros_between("payment_ts", "recovery.payment_ts")),
            count("recovery"),
        ),
    )


def gateway_failure_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gateway's daily failure rate with its trailing two-week baseline and flag spikes."""
    daily_df = summarize(
        Lakehouse.open(spark, data_dir).payment_attempts(),
        ["gateway_name", "payment_date"],
        attempts="count(1)",
        failures="sum(is_failed_payment)",
    )
    baseline_window = (
        Window.partitionBy("gateway_name")
        .orderBy(unix_date("payment_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    daily_df = daily_df.withColumns(
        {
            f"baseline_{name}": zeroifnull(F.sum(name).over(baseline_window))
            for name in ("attempts", "failures")
        }
    )
    # Cross-multiply to compare the rates exactly, and cast to decimal to prevent overflow.
    is_elevated = (
        "CAST(failures AS DECIMAL(19, 0)) * baseline_attempts"
        f" >= CAST(baseline_failures * {SPIKE_FACTOR} AS DECIMAL(19, 0)) * attempts"
    )
    has_min_volume = f"failures >= {SPIKE_MIN_FAILURES} AND baseline_attempts >= {BASELINE_MIN_ATTEMPTS}"
    return daily_df.selectExpr(
        "gateway_name",
        "payment_date",
        "attempts",
        "failures",
        "failures / attempts AS failure_rate",
        "baseline_attempts",
        "try_divide(baseline_failures, baseline_attempts) AS baseline_rate",
        f"{has_min_volume} AND {is_elevated} AS is_spike",
    )


def gateway_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive hours in which a gateway met the outage thresholds, with the failed amount."""
    attempts_df = Lakehouse.open(spark, data_dir).payment_attempts()
    hourly_df = summarize(
        attempts_df.withColumn("hour", time_bucket("payment_ts", SECONDS_PER_HOUR)),
        ["gateway_name", "hour"],
        attempts="count(1)",
        failures="sum(is_failed_payment)",
        failed_cents=sum_cents(
            value_or_zero("is_failed_payment = 1", "transaction_amount")
        ),
    )
    outage_hours_df = hourly_df.filter(
        f"failures >= {OUTAGE_MIN_FAILURES} AND failures >= {OUTAGE_FAILURE_SHARE} * attempts"
    )
    # Gaps and islands: hour minus row number is constant within a run of consecutive outage hours.
    row_num = row_number().over(Window.partitionBy("gateway_name").orderBy("hour"))
    return summarize(
        outage_hours_df.withColumn("run", col("hour") - row_num),
        ["gateway_name", "run"],
        outage_start=timestamp_seconds(F.min("hour") * SECONDS_PER_HOUR),
        outage_end=timestamp_seconds((F.max("hour") + 1) * SECONDS_PER_HOUR),
        **sum_measures("attempts", "failures"),
        failed_amount=from_cents(F.sum("failed_cents")),
    ).drop("run")
