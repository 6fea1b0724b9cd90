"""Flag accounts for manual review based on signals of ticket scalping, coupon abuse and card testing.

No labels are available, so each signal compares an account's rate with the baseline rate across all accounts. Using
rates rather than counts keeps high-volume legitimate accounts, such as the walk-in sales account, from ranking highly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    try_divide,
    when,
)

from matinee.functions.sales import IS_LEAD, count_if, normalized_coupon
from matinee.operators.frames import summarize, sum_measures
from matinee.plans.lakehouse import Lakehouse
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import Warehouse

BULK_TICKETS = 6
# Smooth each account's rates with this many baseline pseudo-observations, so one unusual booking cannot flag it.
PRIOR_SAMPLE_SIZE = 10

# Signal name -> (suspicious count column, total count column).
ABUSE_SIGNALS = {
    "touting": ("bulk_bookings", "bookings_count"),
    "coupon_abuse": ("coupon_reuses", "bookings_count"),
    "card_testing": ("failed_payments", "payment_attempts"),
}


def booking_abuse_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the signal counts, abuse score (0 to 1) and review rank of every booking account."""
    scores = score_accounts(Lakehouse.open(spark, data_dir)["silver_bookings"])
    return Warehouse.for_output(spark, output_dir).replace(
        "booking_abuse_scores", scores
    )


def score_accounts(bookings: DataFrame) -> DataFrame:
    """Score and rank the accounts in the bookings fact table.

    A signal scores 0 at or below the baseline rate and approaches 1 for an account with many events, all suspicious.
    ``abuse_score`` combines the three signals as independent probabilities (noisy-OR). Tied scores share a rank.
    """
    accounts = materialize(_aggregate_signal_counts(bookings), "accounts")
    baseline = summarize(
        accounts,
        [],
        **{
            signal: f"try_divide(sum({num}), sum({denom}))"
            for signal, (num, denom) in ABUSE_SIGNALS.items()
        },
    )
    excess_rates = {}
    for signal, rate in baseline.fillna(0).first().asDict().items():
        suspicious, total = map(col, ABUSE_SIGNALS[signal])
        excess_rates[signal] = greatest(
            try_divide(
                suspicious - rate * total, (total + PRIOR_SAMPLE_SIZE) * (1 - rate)
            ),
            lit(0.0),
        )
    no_abuse_probability = " * ".join(
        f"(1 - {signal}_score)" for signal in ABUSE_SIGNALS
    )
    top_signal = greatest(
        *(
            expr(f"struct({signal}_score AS score, '{signal}' AS sign)")
            for signal in ABUSE_SIGNALS
        )
    )
    scored = (
        accounts.withColumns(
            {
                f"{signal}_score": F.round(value, 4)
                for signal, value in excess_rates.items()
            }
        )
        .withColumn("abuse_score", expr(f"round(1 - {no_abuse_probability}, 4)"))
        .withColumn("main_sign", when(top_signal.score > 0, top_signal.sign))
    )
    # Only the distinct scores (at most 10,001) are sorted in a single partition and broadcast.
    score_counts = summarize(scored, ["abuse_score"], accounts="count(1)")
    rank_window = Window.orderBy(desc("abuse_score"))
    rank = F.sum("accounts").over(rank_window) - col("accounts") + 1
    ranks = broadcast(score_counts.select("abuse_score", rank.alias("review_rank")))
    return scored.join(ranks, "abuse_score").select(*scored.columns, "review_rank")


def _aggregate_signal_counts(bookings: DataFrame) -> DataFrame:
    payment_aggs = {
        "payment_attempts": "count(payment_id)",
        "failed_payments": "count_if(payment_status = 'FAILED')",
    }
    is_bulk = f"{IS_LEAD} AND tickets_count >= {BULK_TICKETS}"
    booking_aggs = {
        "bookings_count": count_if(IS_LEAD),
        "bulk_bookings": count_if(is_bulk),
    }
    per_coupon = summarize(
        bookings.withColumn("coupon", normalized_coupon()),
        ["customer_id", "coupon"],
        **booking_aggs,
        **payment_aggs,
    )
    reuse_count = "sum(if(coupon IS NULL, 0, bookings_count - 1))"
    return summarize(
        per_coupon,
        ["customer_id"],
        **sum_measures(*booking_aggs),
        coupon_reuses=reuse_count,
        **sum_measures(*payment_aggs),
    )
