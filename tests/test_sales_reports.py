"""Test the revenue and audience reports on small synthetic sales datasets against hand-computed results."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from matinee.models import demand
from matinee.reports import audience, revenue, scheduling
from tests.builders import (
    booking,
    customer,
    movie,
    payment,
    show,
    theater,
    write_extracts,
)
from tests.comparing import collect_by_key, collect_row_set

MONDAY = date(2025, 1, 6)
JANUARY = date(2025, 1, 1)
TWO_GENRE_FEEDS = {
    "movies": [movie(), movie("M2", genre="Action")],
    "shows": [show(), show("S2", movie_id="M2")],
}


def write_sales_extracts(folder: Path, *sales: dict, **feeds: list[dict]) -> str:
    """Write extracts with one booking per sale, each with ``charges`` successful payments of 210 (one by default)."""
    bookings = [booking(f"B{i}", **sale) for i, sale in enumerate(sales)]
    payments = [
        payment(f"{row['booking_id']}-{charge}", booking_id=row["booking_id"])
        for row in bookings
        for charge in range(row.pop("charges", 1))
    ]
    return write_extracts(folder, bookings=bookings, payments=payments, **feeds)


def test_rollup_distinguishes_subtotals_from_nulls_and_counts_distinct_customers(
    spark, tmp_path
):
    feeds = {
        "theaters": [theater(), theater("T2", city=None)],
        "shows": [show(), show("S2", theater_id="T2")],
    }
    data_dir = write_sales_extracts(
        tmp_path,
        {"charges": 2},
        {"show_id": "S2"},
        {"customer_id": "C2", "charges": 0},
        **feeds,
    )
    assert collect_row_set(revenue.revenue_rollup(spark, data_dir)) == {
        ("city", JANUARY, "Maharashtra", "Pune", 2, 4, 1, 420.0),
        ("city", JANUARY, "Maharashtra", None, 1, 2, 1, 210.0),
        ("state", JANUARY, "Maharashtra", None, 3, 6, 1, 630.0),
        ("month", JANUARY, None, None, 3, 6, 1, 630.0),
        ("total", None, None, None, 3, 6, 1, 630.0),
    }


def test_top_movies_returns_top_five_and_breaks_ties_by_id(spark, tmp_path):
    movie_ids = [f"M{i}" for i in range(1, 7)]
    feeds = {
        "movies": list(map(movie, movie_ids)),
        "shows": [show(movie_id, movie_id=movie_id) for movie_id in movie_ids],
    }
    data_dir = write_sales_extracts(
        tmp_path, *[{"show_id": "M6"}] * 3, {"show_id": "M5"}, **feeds
    )
    top_movies = revenue.top_movies_by_city_week(spark, data_dir).filter(
        f"week_start = '{MONDAY}'"
    )
    assert collect_by_key(
        top_movies, "chart_position", "movie_id", "booked_seats", "revenue_share"
    ) == {
        1: ("M6", 6, 0.75),
        2: ("M5", 2, 0.25),
        3: ("M1", 0, 0.0),
        4: ("M2", 0, 0.0),
        5: ("M3", 0, 0.0),
    }


def test_run_weeks_start_on_release_date_and_hold_ratio_is_null_after_gap(
    spark, tmp_path
):
    days = ["2024-12-01", "2025-01-03", "2025-01-09", "2025-01-10", "2025-01-24"]
    data_dir = write_sales_extracts(
        tmp_path,
        *({"show_id": day} for day in days),
        shows=[show(d, show_date=d) for d in days],
    )
    assert collect_row_set(
        revenue.movie_run_curve(spark, data_dir).drop("movie_id", "movie_title")
    ) == {
        (0, 1, 2, 2.0, 210.0, 210.0, None),
        (1, 2, 4, 2.0, 420.0, 630.0, 2.0),
        (2, 1, 2, 2.0, 210.0, 840.0, 0.5),
        (4, 1, 2, 2.0, 210.0, 1050.0, None),
    }


def test_booking_curve_counts_bookings_once_and_clamps_late_bookings_to_show_date(
    spark, tmp_path
):
    late_sales = [
        {"booked_at": "2025-01-11", "tickets_count": 1},
        {"booked_at": "2025-01-13", "tickets_count": 5},
    ]
    curve = scheduling.advance_booking_curve(
        spark,
        write_sales_extracts(
            tmp_path, {"charges": 2}, {"booked_at": None}, *late_sales
        ),
    )
    assert collect_row_set(curve) == {
        ("mass_market", "prime_time", 2, 1, 2, 0.25),
        ("mass_market", "prime_time", 0, 2, 6, 1.0),
    }


def test_coupon_codes_are_normalized_and_first_booking_must_be_paid(spark, tmp_path):
    sales = [
        {"coupon_code": " été ", "charges": 2},
        {"coupon_code": "ÉTÉ", "booked_at": None, "discount_amount": None},
        {"coupon_code": " ", "booked_at": "2025-01-01", "charges": 0},
    ]
    assert collect_row_set(
        revenue.coupon_performance(spark, write_sales_extracts(tmp_path, *sales))
    ) == {
        ("ÉTÉ", 2, 2, 1, 400.0, 20.0, 630.0),
        (None, 1, 0, 0, 0.0, 0.0, 0.0),
    }


def test_genre_index_compares_segment_share_to_overall_share(spark, tmp_path):
    sales = [
        {},
        {"show_id": "S2"},
        {"show_id": "S2", "customer_id": "stranger", "tickets_count": 4},
    ]
    assert collect_row_set(
        audience.audience_segment_revenue(
            spark, write_sales_extracts(tmp_path, *sales, **TWO_GENRE_FEEDS)
        )
    ) == {
        ("Gold", "25_to_34", "Drama", 1, 2, 210.0, 2.0),
        ("Gold", "25_to_34", "Action", 1, 2, 210.0, 0.5 / 0.75),
        (None, None, "Action", 1, 4, 210.0, 1 / 0.75),
    }


def test_customer_value_counts_tickets_per_booking_and_revenue_per_payment(
    spark, tmp_path
):
    sales = [
        {"charges": 2},
        {"show_id": "S2", "booked_at": "2025-01-05"},
        {"booked_at": "2025-01-12", "charges": 0},
    ]
    data_dir = write_sales_extracts(
        tmp_path, *sales, customers=[customer(), customer("idle")], **TWO_GENRE_FEEDS
    )
    assert collect_row_set(audience.customer_value_summary(spark, data_dir)) == {
        ("C1", "Gold", None, 3, 2, 4, 630.0, date(2025, 1, 9), 3, "Action"),
        ("idle", "Gold", None, 0, 0, 0, 0.0, None, None, None),
    }


def test_cohort_week_ends_on_sunday(spark, tmp_path):
    visits = [
        ("C1", "2025-01-06"),
        ("C1", "2025-01-12T23:59:59"),
        ("C2", "2025-01-12"),
        ("C2", "2025-01-13"),
    ]
    sales = [
        {"customer_id": id_, "booked_at": ts}
        for id_, ts in [*visits, ("C1", "2025-01-27"), ("C3", None)]
    ]
    assert collect_row_set(
        audience.customer_cohort_retention(
            spark, write_sales_extracts(tmp_path, *sales)
        )
    ) == {
        (MONDAY, 0, 2, 2, 1.0, 630.0),
        (MONDAY, 1, 2, 1, 0.5, 210.0),
        (MONDAY, 3, 2, 1, 0.5, 210.0),
    }


def test_audience_overlap_requires_at_least_three_shared_customers(spark, tmp_path):
    viewers = {"M1": "aabcd", "M2": "abce", "M3": "ab"}
    sales = [
        {"show_id": movie_id, "customer_id": id_}
        for movie_id, customer_ids in viewers.items()
        for id_ in customer_ids
    ]
    feeds = {
        "movies": list(map(movie, viewers)),
        "shows": [show(movie_id, movie_id=movie_id) for movie_id in viewers],
    }
    overlap = audience.movie_audience_overlap(
        spark, write_sales_extracts(tmp_path, *sales, **feeds)
    )
    assert collect_row_set(overlap) == {
        ("M1", 1, "M2", 3, 0.6),
        ("M2", 1, "M1", 3, 0.6),
    }


def test_demand_factors_separate_theater_and_movie_effects(spark, tmp_path):
    seats = {("T1", "M1"): 1, ("T1", "M2"): 2, ("T2", "M1"): 3, ("T2", "M2"): 6}
    data_dir = write_sales_extracts(
        tmp_path,
        *(
            {"show_id": theater_id + movie_id, "tickets_count": sold}
            for (theater_id, movie_id), sold in seats.items()
        ),
        theaters=list(map(theater, ["T1", "T2", "T3"])),
        movies=list(map(movie, ["M1", "M2", "M3"])),
        shows=[
            show(theater_id + movie_id, theater_id=theater_id, movie_id=movie_id)
            for theater_id, movie_id in [*seats, ("T3", "M3")]
        ],
    )
    factors = collect_by_key(
        demand.theater_movie_demand_factors(spark, data_dir), "entity_id", "factor"
    )
    assert factors == pytest.approx(
        {"M1": 0.02, "M2": 0.04, "M3": 0, "T1": 0.5, "T2": 1.5, "T3": 0}
    )
