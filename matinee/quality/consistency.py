"""Cross-field and cross-table consistency checks for bookings that pass all data quality rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matinee.functions.money import to_cents
from matinee.operators.rules import Expectations
from matinee.operators.skew import join_lookup
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.views import get_valid_bookings

# Invariants for bookings written by the ticketing system. Amounts are in cents; comparisons with null pass.
CONSISTENCY_RULES = Expectations(
    {
        "amounts_add_up": "(net = gross - discount + fee) IS NOT FALSE",
        "gross_is_list_price": "(gross = price * tickets_count) IS NOT FALSE",
        "booked_before_start": "(booked_at <= show_start_ts) IS NOT FALSE",
        "theater_is_that_of_show": "(theater_id = show_theater) IS NOT FALSE",
        "movie_is_that_of_show": "(movie_id = show_movie) IS NOT FALSE",
    }
)

_AMOUNT_COLUMNS = {
    "net": "net_amount",
    "gross": "gross_amount",
    "discount": "discount_amount",
    "fee": "convenience_fee",
    "price": "base_price",
}


def booking_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List valid bookings whose amounts do not reconcile, or whose time, theater or movie conflicts with the show."""
    lakehouse = Lakehouse.open(spark, data_dir)
    shows = lakehouse["silver_shows"].selectExpr(
        "show_id", "theater_id AS show_theater", "movie_id AS show_movie"
    )
    hot_shows = lakehouse.hot_keys("bronze_bookings", "show_id")
    bookings = join_lookup(
        get_valid_bookings(lakehouse),
        shows,
        "show_id",
        "inner",
        hot_shows,
        "booking_id",
    )
    bookings = bookings.withColumns(
        {alias: to_cents(column) for alias, column in _AMOUNT_COLUMNS.items()}
    )
    return bookings.filter(~CONSISTENCY_RULES.all_pass()).select(
        "booking_id",
        "show_id",
        "booked_at",
        "net_amount",
        CONSISTENCY_RULES.failed_names().alias("failed_rules"),
    )
