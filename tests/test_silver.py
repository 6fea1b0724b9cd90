"""Tests for the silver tables, checked against manually calculated values."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from matinee.plans.silver import SHOW_MOVIE_ID
from tests.builders import (
    booking,
    customer,
    make_lakehouse,
    movie,
    payment,
    show,
    theater,
)
from tests.comparing import collect_by_key, collect_dicts

LATER_DELIVERY_DATE = date(2025, 1, 20)


@pytest.mark.parametrize("order", [1, -1])
def test_deduplication_keeps_latest_version_regardless_of_row_order(spark, order):
    versions = [
        theater(
            "by instant",
            theater_name="lost",
            updated_at="2025-01-10T12:00:00+05:30",
            delivery_date=LATER_DELIVERY_DATE,
        ),
        theater("by instant", theater_name="won", updated_at="2025-01-10 07:00:00"),
        theater(
            "by being dated",
            theater_name="x",
            updated_at="n/a",
            delivery_date=LATER_DELIVERY_DATE,
        ),
        theater("by being dated", theater_name="won"),
        theater("by delivery", theater_name="x"),
        theater("by delivery", theater_name="won", delivery_date=LATER_DELIVERY_DATE),
        theater("by value", theater_name="Zenith"),
        *[theater("by value", theater_name="won")] * 2,
        theater("by being complete", theater_name=None, updated_at="2025-03-01"),
        theater("by being complete", theater_name="won"),
    ]
    names_by_id = collect_by_key(
        make_lakehouse(spark, theaters=versions[::order])["silver_theaters"],
        "theater_id",
        "theater_name",
    )
    assert names_by_id == {version["theater_id"]: "won" for version in versions}


def test_invalid_latest_version_does_not_fall_back_to_older_valid_version(spark):
    versions = [payment(), payment(transaction_amount=-210.0, updated_at="2025-01-11")]
    assert make_lakehouse(spark, payments=versions)["silver_payments"].isEmpty()


def test_theaters(spark):
    theaters = [
        theater("metro", city="Chennai", seat_capacity=201, screens_count=200),
        theater("closed", is_active=False),
        theater("no screens", screens_count=0),
        theater("no seats", seat_capacity=0),
        theater("unknown seats", seat_capacity=None),
        theater("undated", opened_on="01/06/2015"),
        theater(None),
    ]
    silver_df = make_lakehouse(spark, theaters=theaters)["silver_theaters"]
    assert collect_by_key(
        silver_df,
        "theater_id",
        "avg_seats_per_screen",
        "city_segment",
        "theater_is_active",
    ) == {
        "metro": (1.01, "metro", True),
        "closed": (166.67, "growth_market", False),
    }


def test_movies(spark):
    movies = [
        movie("shortest", duration_mins=60, imdb_rating=0.0, release_date="2025-06-01"),
        movie(
            "longest", duration_mins=300, imdb_rating=10.0, release_date="2024-12-10"
        ),
        movie("undated change", updated_at=None),
        movie("too short", duration_mins=59),
        movie("too long", duration_mins=301),
        movie("overrated", imdb_rating=10.1),
        movie("unreleased", release_date=""),
    ]
    silver_df = make_lakehouse(spark, movies=movies)["silver_movies"]
    assert collect_by_key(
        silver_df, "movie_id", "content_segment", "release_window"
    ) == {
        "shortest": ("niche", "new_release"),
        "longest": ("high_acclaim", "recent_release"),
        "undated change": ("mass_market", "catalog_title"),
    }


def test_customers(spark):
    # The contact details are synthetic.
    customers = [
        customer("shouting", email=" ÉVA@Example.COM"),
        customer("ageless", birth_year=None, signup_ts="2025-01-12T01:00:00+05:30"),
        customer("no at sign", email="example.com"),
        customer("short phone", phone="०१२३४५६७८"),
        customer("never signed up", signup_ts="n/a"),
    ]
    silver_df = make_lakehouse(spark, customers=customers)["silver_customers"]
    assert collect_by_key(
        silver_df, "customer_id", "email", "customer_age", "age_band", "tenure_days"
    ) == {
        "shouting": (" éva@example.com", 30, "25_to_34", 366),
        "ageless": ("ageless@example.com", None, "45_plus", -1),
    }


def test_shows(spark):
    shows = [
        show("saturday", show_status="CANCELLED"),
        show(
            "overnight", show_date="2025-01-10", show_start_ts="2025-01-11T00:15:30.9"
        ),
        show("no length", show_end_ts="2025-01-11T18:00:00"),
        show("no seats", available_seats=0),
        show("no date", show_date=None),
        show("unknown theater", theater_id="t1"),
        show("invalid movie", movie_id="M2"),
    ]
    silver_df = make_lakehouse(
        spark, shows=shows, movies=[movie(), movie("M2", duration_mins=5)]
    )["silver_shows"]
    assert collect_by_key(
        silver_df,
        "show_id",
        "is_weekend_show",
        "day_part",
        "scheduled_duration_mins",
        "city",
        "title",
    ) == {
        "saturday": (True, "prime_time", 150, "Pune", "Paper Kites"),
        "overnight": (False, "morning", 1_214, "Pune", "Paper Kites"),
    }


def test_payments(spark):
    payments = [
        payment("free", transaction_amount=0.0, booking_id="unknown"),
        payment(
            "refunded",
            payment_status="REFUNDED",
            refund_amount=10.0,
            payment_ts="2025-01-09T02:00:00+05:30",
        ),
        payment("failed", payment_status="FAILED"),
        payment("no status", payment_status=None),
        payment("undated", payment_ts="1736942400"),
        payment("no amount", transaction_amount=None),
    ]
    flag_columns = ["is_successful_payment", "is_failed_payment", "is_refunded_payment"]
    silver_df = make_lakehouse(spark, payments=payments)["silver_payments"]
    assert collect_by_key(
        silver_df, "payment_id", "payment_date", *flag_columns, "net_collected_amount"
    ) == {
        "free": (date(2025, 1, 9), 1, 0, 0, 0.0),
        "refunded": (date(2025, 1, 8), 0, 0, 1, 200.0),
        "failed": (date(2025, 1, 9), 0, 1, 0, 0.0),
        "no status": (date(2025, 1, 9), 0, 0, 0, 0.0),
    }


def test_bookings_require_valid_show_but_allow_unmatched_customer(spark):
    bookings = [
        booking("one ticket", tickets_count=1, net_amount=0.0),
        booking("stranger", tickets_count=10, customer_id="unknown"),
        booking("no tickets", tickets_count=0),
        booking("too many tickets", tickets_count=11),
        booking("negative", net_amount=-0.01),
        booking("anonymous", customer_id=None),
        booking("unknown show", show_id="S2"),
    ]
    silver_df = make_lakehouse(
        spark, bookings=bookings, shows=[show(available_seats=800)]
    )["silver_bookings"]
    assert collect_by_key(
        silver_df, "booking_id", "loyalty_tier", "occupancy_pct_per_booking"
    ) == {
        "one ticket": ("Gold", 0.13),
        "stranger": (None, 1.25),
    }


def test_booking_has_one_row_per_payment_or_single_row_if_unpaid(spark):
    lakehouse = make_lakehouse(
        spark,
        bookings=[
            booking(),
            booking("cancelled", booking_status="CANCELLED"),
            booking("unpaid"),
        ],
        payments=[
            payment("paid"),
            payment("failed", payment_status="FAILED"),
            payment("refunded", payment_status="REFUNDED", refund_amount=200.0),
            payment("kept", booking_id="cancelled"),
        ],
    )
    outcome_columns = [
        "booking_id",
        "is_successful_booking",
        "effective_refund_amount",
        "realized_revenue",
    ]
    assert collect_by_key(
        lakehouse["silver_bookings"], "payment_id", *outcome_columns
    ) == {
        "paid": ("B1", 1, 0.0, 210.0),
        "failed": ("B1", 0, 0.0, 0.0),
        "refunded": ("B1", 0, 200.0, 10.0),
        "kept": ("cancelled", 0, 0.0, 210.0),
        None: ("unpaid", 0, 0.0, 0.0),
    }


def test_booking_keeps_own_ids_and_is_enriched_with_show_attributes(spark):
    mismatched_booking = booking(
        theater_id="T9", movie_id="M9", updated_at="2025-01-15"
    )
    [row] = collect_dicts(
        make_lakehouse(spark, bookings=[mismatched_booking])["silver_bookings"]
    )
    assert (row["theater_id"], row["movie_id"], row["updated_at"]) == (
        "T9",
        "M9",
        datetime(2025, 1, 15),
    )
    assert (row["theater_name"], row["movie_title"], row["show_capacity"]) == (
        "Lantern",
        "Paper Kites",
        100,
    )
    assert row[SHOW_MOVIE_ID] == "M1"
