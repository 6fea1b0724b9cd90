"""Test data builders. Default records are valid and reference each other, so tests specify only their overrides.

All names, addresses and phone numbers are fictitious.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.operators.frames import create_small_df
from matinee.plans.lakehouse import Lakehouse
from matinee.sources.extracts import LINE_SCHEMA
from matinee.sources.feeds import FEEDS, Feed
from matinee.sources.landing import LandingZone

DEFAULT_DELIVERY_DATE = date(2025, 1, 10)

_DEFAULT_VERSION_FIELDS = {
    "updated_at": "2025-01-10T08:00:00",
    "delivery_date": DEFAULT_DELIVERY_DATE,
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
_LINE_COLUMN_TYPES = dict(column.split() for column in LINE_SCHEMA.split(","))


def theater(theater_id: str | None = "T1", **changes) -> dict:
    return {
        "theater_id": theater_id,
        "theater_name": "Lantern",
        "city": "Pune",
        "state": "Maharashtra",
        "screens_count": 3,
        "seat_capacity": 500,
        "opened_on": "2015-06-01",
        "is_active": True,
        **_DEFAULT_VERSION_FIELDS,
        **changes,
    }


def movie(movie_id: str | None = "M1", **changes) -> dict:
    return {
        "movie_id": movie_id,
        "title": "Paper Kites",
        "genre": "Drama",
        "language": "Hindi",
        "duration_mins": 120,
        "release_date": "2025-01-03",
        "imdb_rating": 7.0,
        **_DEFAULT_VERSION_FIELDS,
        **changes,
    }


def customer(customer_id: str | None = "C1", **changes) -> dict:
    return {
        "customer_id": customer_id,
        "full_name": "Test Customer",
        "email": f"{customer_id}@example.com",
        "phone": "0000000000",
        "loyalty_tier": "Gold",
        "signup_ts": "2024-01-10T08:00:00",
        "birth_year": 1995,
        **_DEFAULT_VERSION_FIELDS,
        **changes,
    }


def show(show_id: str | None = "S1", **changes) -> dict:
    return {
        "show_id": show_id,
        "theater_id": "T1",
        "screen_id": "A",
        "movie_id": "M1",
        "show_date": "2025-01-11",
        "show_start_ts": "2025-01-11T18:00:00",
        "show_end_ts": "2025-01-11T20:30:00",
        "show_format": "2D",
        "base_price": 100.0,
        "available_seats": 100,
        "show_status": "SCHEDULED",
        **_DEFAULT_VERSION_FIELDS,
        **changes,
    }


def booking(booking_id: str | None = "B1", **changes) -> dict:
    return {
        "booking_id": booking_id,
        "customer_id": "C1",
        "show_id": "S1",
        "theater_id": "T1",
        "movie_id": "M1",
        "booked_at": "2025-01-09T10:00:00",
        "tickets_count": 2,
        "gross_amount": 200.0,
        "discount_amount": 20.0,
        "convenience_fee": 30.0,
        "net_amount": 210.0,
        "booking_status": "CONFIRMED",
        "booking_channel": "app",
        **_DEFAULT_VERSION_FIELDS,
        **changes,
    }


def payment(payment_id: str | None = "P1", **changes) -> dict:
    return {
        "payment_id": payment_id,
        "booking_id": "B1",
        "payment_ts": "2025-01-09T10:05:00",
        "payment_method": "card",
        "gateway_name": "North",
        "payment_status": "SUCCESS",
        "transaction_amount": 210.0,
        "refund_amount": 0.0,
        "gateway_latency_ms": 400,
        "retry_count": 0,
        **_DEFAULT_VERSION_FIELDS,
        **changes,
    }


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema string."""
    return create_small_df(spark, list(rows), StructType.fromDDL(schema))


def make_feed_df(spark: SparkSession, feed: Feed, records: list[dict]) -> DataFrame:
    """Create a DataFrame from records, using the feed's declared schema."""
    return spark.createDataFrame(_make_arrow_table(feed.column_types, records))


def make_lakehouse(spark: SparkSession, **records_by_feed: list[dict]) -> Lakehouse:
    """Create a lakehouse from records keyed by feed name. Omitted feeds contain a single default record."""
    records_by_feed = _with_defaults(records_by_feed)
    return Lakehouse(
        spark, lambda feed: make_feed_df(spark, feed, records_by_feed[feed.name])
    )


def write_extracts(
    folder: Path, lines: Iterable[tuple[str, str]] = (), **records_by_feed: list[dict]
) -> str:
    """Write records as extracts, with the defaults of ``make_lakehouse``, and (feed, text) pairs as landing lines."""
    records_by_feed = _with_defaults(records_by_feed)
    for feed in FEEDS:
        pq.write_table(
            _make_arrow_table(feed.column_types, records_by_feed[feed.name]),
            folder / f"raw_{feed.name}.parquet",
        )
    line_records = [
        dict(
            zip(
                _LINE_COLUMN_TYPES,
                (
                    f"{feed_name}.jsonl",
                    line_number,
                    feed_name,
                    DEFAULT_DELIVERY_DATE,
                    text,
                ),
                strict=True,
            )
        )
        for line_number, (feed_name, text) in enumerate(lines, start=1)
    ]
    pq.write_table(
        _make_arrow_table(_LINE_COLUMN_TYPES, line_records),
        folder / "landing_lines.parquet",
    )
    return str(folder)


def write_landing_file(
    landing: LandingZone, feed: Feed, *lines: dict | str, name: str | None = None
) -> Path:
    """Write one landing file. Dicts are serialized as JSON lines and strings are written verbatim."""
    path = Path(
        landing.folder(feed).removeprefix("file:"), name or f"{uuid.uuid4().hex}.jsonl"
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    serialized_lines = (
        line if isinstance(line, str) else json.dumps(line, default=str)
        for line in lines
    )
    path.write_text("".join(f"{text}\n" for text in serialized_lines), encoding="utf-8")
    return path


def write_landing_feeds(landing: LandingZone, **records_by_feed: list[dict]) -> None:
    """Write one landing file per feed, with the defaults of ``make_lakehouse``."""
    records_by_feed = _with_defaults(records_by_feed)
    for feed in FEEDS:
        write_landing_file(landing, feed, *records_by_feed[feed.name])


def make_empty_feeds() -> dict[str, list[dict]]:
    """Return an empty record list for every feed."""
    return {feed.name: [] for feed in FEEDS}


def _with_defaults(records_by_feed: dict[str, list[dict]]) -> dict[str, list[dict]]:
    builders = (theater, movie, customer, show, booking, payment)
    return {
        **{
            feed.name: [builder()]
            for feed, builder in zip(FEEDS, builders, strict=True)
        },
        **records_by_feed,
    }


def _make_arrow_table(column_types: dict[str, str], records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )
