"""Views of the booking fact table shared by quality checks, reports and models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matinee.functions.sales import IS_LEAD, IS_PAID
from matinee.operators.skew import HotKeys
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.silver import SHOW_MOVIE_ID, conform_bookings
from matinee.plans.tables import TABLES


def get_unvalidated_bookings(lakehouse: Lakehouse) -> DataFrame:
    """Return one fact row per booking of a valid show, without payment data and before the table's rules apply."""
    empty_payments = lakehouse.payment_attempts().filter("false")
    shows = lakehouse["silver_shows"]
    customers = lakehouse["silver_customers"]
    hot_keys = [
        lakehouse.hot_keys("bronze_bookings", key) for key in ("show_id", "customer_id")
    ]
    return conform_bookings(
        lakehouse["bronze_bookings"],
        empty_payments,
        shows,
        customers,
        HotKeys(),
        *hot_keys,
    )


def get_valid_bookings(lakehouse: Lakehouse) -> DataFrame:
    """Return one fact row per valid booking without scanning payments, for jobs that use no payment columns."""
    if lakehouse.is_stored("silver_bookings"):
        return lakehouse["silver_bookings"].filter(IS_LEAD)
    return TABLES["silver_bookings"].rules.enforce(get_unvalidated_bookings(lakehouse))


def get_paid_bookings(lakehouse: Lakehouse) -> DataFrame:
    """Return one row per paid booking, with ``movie_id`` taken from the show rather than the booking."""
    return (
        lakehouse["silver_bookings"]
        .filter(IS_PAID)
        .drop("movie_id")
        .withColumnRenamed(SHOW_MOVIE_ID, "movie_id")
    )
