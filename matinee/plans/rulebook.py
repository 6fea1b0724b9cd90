"""The 42 data quality rules of the core tables. Monitoring and alerts depend on these rule names."""

from __future__ import annotations

from matinee.operators.rules import Expectations
from matinee.sources.feeds import Feed


def build_ingest_rules(feed: Feed) -> Expectations:
    """Build a bronze table's two not-null rules, for the feed's key and its required field."""
    required_fields = (feed.key, feed.required)
    return Expectations(
        {
            f"{name.removesuffix('_ts')}_present": f"{name} IS NOT NULL"
            for name in required_fields
        }
    )


# Rule names and conditions per silver table. A row that fails any of them is dropped.
SILVER_RULES = {
    "silver_theaters": {
        "valid_theater_key": "theater_id IS NOT NULL",
        "valid_screens_count": "screens_count > 0",
        "valid_seat_capacity": "seat_capacity > 0",
        "valid_opened_on": "opened_on IS NOT NULL",
    },
    "silver_movies": {
        "valid_movie_key": "movie_id IS NOT NULL",
        "valid_duration": "duration_mins BETWEEN 60 AND 300",
        "valid_rating": "imdb_rating BETWEEN 0 AND 10",
        "valid_release_date": "release_date IS NOT NULL",
    },
    "silver_customers": {
        "valid_customer_key": "customer_id IS NOT NULL",
        "valid_email_shape": "email LIKE '%@%'",
        "valid_phone_shape": "length(phone) >= 10",
        "valid_signup_ts": "signup_ts IS NOT NULL",
    },
    "silver_shows": {
        "valid_show_key": "show_id IS NOT NULL",
        "valid_show_date": "show_date IS NOT NULL",
        "valid_show_window": "show_end_ts > show_start_ts",
        "valid_available_seats": "available_seats > 0",
    },
    "silver_payments": {
        "valid_payment_key": "payment_id IS NOT NULL",
        "valid_booking_reference": "booking_id IS NOT NULL",
        "valid_payment_ts": "payment_ts IS NOT NULL",
        "valid_transaction_amount": "transaction_amount >= 0",
    },
    "silver_bookings": {
        "valid_booking_key": "booking_id IS NOT NULL",
        "valid_customer_reference": "customer_id IS NOT NULL",
        "valid_show_reference": "show_id IS NOT NULL",
        "valid_tickets_count": "tickets_count BETWEEN 1 AND 10",
        "valid_net_amount": "net_amount >= 0",
    },
}

# Rule names and conditions per gold table. Failing rows are counted but still published.
GOLD_RULES = {
    "gold_executive_kpis": {"positive_ticket_volume": "tickets_sold >= 0"},
    "gold_revenue_daily": {"non_negative_realized_revenue": "realized_revenue >= 0"},
    "gold_payment_performance_daily": {
        "valid_attempt_count": "payment_attempts >= successful_payments"
    },
    "gold_occupancy_daily": {"valid_capacity": "total_capacity >= booked_seats"},
    "gold_operational_health_daily": {
        "valid_show_volume": "total_shows >= cancelled_shows"
    },
}
