"""Live tables, updated directly from the landing zone between refreshes."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from matinee.plans.lakehouse import Lakehouse
from matinee.session import run_concurrently
from matinee.sources.feeds import BOOKINGS, PAYMENTS, Feed
from matinee.sources.landing import LandingZone
from matinee.sources.warehouse import Warehouse
from matinee.streaming import bookings, payments


def _track_demand_for_published_shows(
    records: DataFrame, warehouse: Warehouse
) -> DataFrame:
    return bookings.track_hourly_demand(
        records, warehouse, Lakehouse.published(warehouse)
    )


# Maps each live table to its update function and the feeds that the function takes as input streams.
LIVE_TABLES: dict[str, tuple[Callable[..., DataFrame], list[Feed]]] = {
    "distinct_booking_records": (bookings.track_distinct_records, [BOOKINGS]),
    "show_seat_counts": (bookings.track_seat_counts, [BOOKINGS]),
    "hourly_city_demand": (_track_demand_for_published_shows, [BOOKINGS]),
    "customer_sessions": (bookings.track_sessions, [BOOKINGS]),
    "gateway_health": (payments.track_gateway_health, [PAYMENTS]),
    "booking_payment_matches": (payments.track_payment_matches, [BOOKINGS, PAYMENTS]),
}


def update_live_tables(
    landing: LandingZone,
    warehouse: Warehouse,
    table_names: Iterable[str] = LIVE_TABLES,
    files_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Apply unprocessed landing files to each live table and return the tables by name.

    ``hourly_city_demand`` looks up shows in the published schedule, so it requires a prior refresh. Bookings for a
    new show are counted in the first run after the refresh that publishes the show.
    """

    def update_table(table_name: str) -> tuple[str, DataFrame]:
        track_fn, feeds = LIVE_TABLES[table_name]
        return table_name, track_fn(
            *(landing.stream_records(feed, files_per_batch) for feed in feeds),
            warehouse,
        )

    return dict(run_concurrently(warehouse.spark, update_table, table_names))
