"""The five gold KPI tables, computed from the booking fact table and the show schedule.

Money is summed in integer cents and ratios are rounded exactly, so results are deterministic across runs and
partition counts. Null grouping keys form their own group. A capacity that overflows 64 bits becomes null and is
counted by its data quality rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from matinee.functions.money import (
    from_cents,
    rounded_percentage,
    rounded_ratio,
    rounded_mean_from_cents,
    sum_cents,
    sum_money,
    sum_integers,
)
from matinee.functions.sales import (
    IS_LEAD,
    IS_PAID,
    IS_SOLD,
    count_if,
    value_or_zero,
    tickets_sold,
)
from matinee.functions.times import utc_date
from matinee.operators.frames import summarize, union_all

REVENUE_KEYS = [
    "booking_date",
    "city",
    "state",
    "city_segment",
    "genre",
    "language",
    "booking_channel",
]

# Booking fact columns read by at least one of the five tables.
FACT_COLUMNS = f"""
    {IS_LEAD} customer_id show_id booking_date booking_status booking_channel tickets_count gross_amount
    discount_amount convenience_fee payment_id payment_ts payment_method gateway_name payment_status
    transaction_amount gateway_latency_ms retry_count city state city_segment genre language
    is_successful_booking effective_refund_amount realized_revenue""".split()


def revenue_by_day(bookings: DataFrame) -> DataFrame:
    """Aggregate sales by booking date, city, genre, language and channel."""
    return summarize(
        bookings,
        REVENUE_KEYS,
        bookings_count=count_if(IS_LEAD),
        tickets_sold=tickets_sold(),
        gross_booking_value=sum_money(
            value_or_zero("booking_status = 'CONFIRMED'", "gross_amount")
        ),
        convenience_fee_revenue=sum_money(value_or_zero(IS_SOLD, "convenience_fee")),
        discount_burn=sum_money("discount_amount"),
        refund_amount=sum_money("effective_refund_amount"),
        realized_revenue=sum_money("realized_revenue"),
        successful_bookings=count_if(IS_SOLD),
        cancelled_bookings=count_if("booking_status = 'CANCELLED'"),
        avg_order_value=rounded_mean_from_cents(
            sum_cents("realized_revenue"), count_if(IS_SOLD)
        ),
    )


def payment_performance_by_day(bookings: DataFrame) -> DataFrame:
    """Aggregate payment outcomes by day, gateway, method, channel and city segment.

    A payment counts as successful only if its booking is confirmed. Each payment has at most one row in the
    booking fact table, so a row count gives the distinct attempts without shuffling payment IDs.
    """
    return summarize(
        bookings.filter("payment_id IS NOT NULL").withColumn(
            "payment_date", utc_date("payment_ts")
        ),
        [
            "payment_date",
            "gateway_name",
            "payment_method",
            "booking_channel",
            "city_segment",
        ],
        payment_attempts=count("*"),
        successful_payments=count_if(IS_SOLD),
        failed_payments=count_if("payment_status = 'FAILED'"),
        pending_payments=count_if("payment_status = 'PENDING'"),
        refunded_payments=count_if("payment_status = 'REFUNDED'"),
        payment_success_rate_pct=rounded_percentage(count_if(IS_SOLD), count("*")),
        avg_gateway_latency_ms=rounded_ratio(
            sum_integers("gateway_latency_ms"), count("gateway_latency_ms")
        ),
        avg_retry_count=rounded_ratio(
            sum_integers("retry_count"), count("retry_count")
        ),
        transaction_amount=sum_money("transaction_amount"),
        refund_amount=sum_money("effective_refund_amount"),
        net_collected_revenue=sum_money("realized_revenue"),
    )


def show_sales(shows: DataFrame, bookings: DataFrame) -> DataFrame:
    """Add ``booked_seats``, ``paid_bookings``, ``revenue_cents`` and ``refund_cents`` to each show, defaulting to 0.

    Bookings are pre-aggregated by show, so each show's capacity is counted once and the join is one-to-one however
    many bookings a show has. The aggregates are also already partitioned for a sort-merge join.
    """
    measures = {
        "booked_seats": tickets_sold(),
        "paid_bookings": count_if(IS_PAID),
        "revenue_cents": sum_cents("realized_revenue"),
        "refund_cents": sum_cents("effective_refund_amount"),
    }
    sales_df = summarize(bookings, ["show_id"], **measures).hint("merge")
    return shows.join(sales_df, "show_id", "left").fillna(0, list(measures))


def occupancy_by_day(shows: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate capacity and seats sold by show date, theater, movie and day part, including unbooked shows."""
    theater_cols = ["theater_id", "theater_name", "city", "state"]
    movie_cols = ["movie_id", "movie_title", "genre", "language"]
    capacity = sum_integers("available_seats")
    booked_seats = F.sum("booked_seats")
    revenue = F.sum("revenue_cents")
    return summarize(
        show_sales(shows, bookings).withColumnRenamed("title", "movie_title"),
        ["show_date", *theater_cols, *movie_cols, "day_part"],
        shows_scheduled=count("*"),
        shows_cancelled=_count_cancelled_shows(),
        total_capacity=capacity.try_cast("bigint"),
        booked_seats=booked_seats,
        paid_bookings=F.sum("paid_bookings"),
        occupancy_pct=rounded_percentage(booked_seats, capacity),
        revenue_per_attendee=rounded_mean_from_cents(revenue, booked_seats),
        realized_revenue=from_cents(revenue),
    )


def operational_health_by_day(shows: DataFrame, bookings: DataFrame) -> DataFrame:
    """Aggregate capacity, cancellations and sales by show date and theater.

    ``occupancy_pct`` is weighted by seat capacity. ``avg_show_occupancy_pct`` is the unweighted mean of the
    already rounded per-show percentages.
    """
    capacity = sum_integers("available_seats")
    booked_seats = F.sum("booked_seats")
    show_occupancy_pct = rounded_percentage("booked_seats", "available_seats")
    return summarize(
        show_sales(shows, bookings),
        ["show_date", "theater_id", "theater_name", "city", "state", "city_segment"],
        total_shows=count("*"),
        cancelled_shows=_count_cancelled_shows(),
        shows_without_bookings=count_if("booked_seats = 0"),
        total_capacity=capacity.try_cast("bigint"),
        booked_seats=booked_seats,
        occupancy_pct=rounded_percentage(booked_seats, capacity),
        show_cancellation_rate_pct=rounded_percentage(
            _count_cancelled_shows(), count("*")
        ),
        avg_show_occupancy_pct=rounded_mean_from_cents(
            sum_cents(show_occupancy_pct), count("*")
        ),
        realized_revenue=from_cents(F.sum("revenue_cents")),
        refund_amount=from_cents(F.sum("refund_cents")),
    )


def executive_snapshot(shows: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute a single-row summary of company-wide KPIs.

    Bookings are pre-aggregated by day and shows by theater, and active customers are deduplicated. Distinct customer
    and theater counts then become plain sums, and the partial aggregates are combined with a union instead of a join.
    """
    booking_measures = {
        "total_bookings": count_if(IS_LEAD),
        "tickets_sold": tickets_sold(),
        "revenue_cents": sum_cents("realized_revenue"),
        "refund_cents": sum_cents("effective_refund_amount"),
        "attempts": count("payment_id"),
        "failures": count_if("payment_status = 'FAILED'"),
        "latency_total": sum_integers("gateway_latency_ms"),
        "latency_count": count("gateway_latency_ms"),
        "retries_total": sum_integers("retry_count"),
        "retries_count": count("retry_count"),
    }
    show_measures = {
        "active_theaters": lit(1),
        "total_shows": count("*"),
        "cancelled_shows": _count_cancelled_shows(),
        "capacity": sum_integers("available_seats"),
    }
    partial_aggs = [
        summarize(bookings, ["booking_date"], **booking_measures),
        summarize(bookings.filter(IS_SOLD), ["customer_id"], active_customers=lit(1)),
        summarize(shows, ["theater_id"], **show_measures),
    ]
    totals = {
        name: F.sum(name)
        for name in (*booking_measures, "active_customers", *show_measures)
    }
    for name in (
        "total_bookings",
        "active_customers",
        "active_theaters",
        "total_shows",
    ):
        totals[name] = zeroifnull(totals[name])
    return summarize(
        union_all(partial_aggs),
        [],
        latest_booking_date=F.max("booking_date"),
        total_bookings=totals["total_bookings"],
        tickets_sold=totals["tickets_sold"],
        realized_revenue=from_cents(totals["revenue_cents"]),
        refund_amount=from_cents(totals["refund_cents"]),
        active_customers=totals["active_customers"],
        active_theaters=totals["active_theaters"],
        total_shows=totals["total_shows"],
        cancelled_shows=totals["cancelled_shows"],
        network_occupancy_pct=rounded_percentage(
            totals["tickets_sold"], totals["capacity"]
        ),
        show_cancellation_rate_pct=rounded_percentage(
            totals["cancelled_shows"], totals["total_shows"]
        ),
        bookings_per_active_customer=rounded_ratio(
            totals["total_bookings"], totals["active_customers"]
        ),
        payment_failure_rate_pct=rounded_percentage(
            totals["failures"], totals["attempts"]
        ),
        avg_gateway_latency_ms=rounded_ratio(
            totals["latency_total"], totals["latency_count"]
        ),
        avg_retry_count=rounded_ratio(totals["retries_total"], totals["retries_count"]),
    )


def _count_cancelled_shows() -> Column:
    return count_if("show_status = 'CANCELLED'")
