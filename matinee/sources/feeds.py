"""The six feeds that the ticketing system delivers, and their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A source feed. Each record is one version of an entity, keyed by the first field.

    Attributes:
        name: Feed name, also used for its landing folder.
        fields: Business field names mapped to SQL types. Field order is the tie-break order between versions.
        required: The non-key field that a record must have to be valid.
        times: Fields that contain timestamp strings.
        dates: Fields that contain date strings.
    """

    name: str
    fields: dict[str, str]
    required: str
    times: tuple[str, ...] = ()
    dates: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the entity's business key field."""
        return next(iter(self.fields))

    @property
    def record_types(self) -> dict[str, str]:
        """The SQL types of the source record: the business fields plus ``updated_at``."""
        return {**self.fields, "updated_at": "string"}

    @property
    def column_types(self) -> dict[str, str]:
        """The SQL types of all columns: the source record plus ``delivery_date``."""
        return {**self.record_types, "delivery_date": "date"}

    @property
    def schema(self) -> str:
        """``column_types`` as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.column_types.items()
        )


THEATERS = Feed(
    "theaters",
    {
        "theater_id": "string",
        "theater_name": "string",
        "city": "string",
        "state": "string",
        "screens_count": "bigint",
        "seat_capacity": "bigint",
        "opened_on": "string",
        "is_active": "boolean",
    },
    required="theater_name",
    dates=("opened_on",),
)

MOVIES = Feed(
    "movies",
    {
        "movie_id": "string",
        "title": "string",
        "genre": "string",
        "language": "string",
        "duration_mins": "bigint",
        "certification": "string",
        "release_date": "string",
        "imdb_rating": "double",
        "movie_format": "string",
        "distributor": "string",
    },
    required="title",
    dates=("release_date",),
)

CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": "string",
        "full_name": "string",
        "email": "string",
        "phone": "string",
        "city": "string",
        "state": "string",
        "loyalty_tier": "string",
        "marketing_opt_in": "boolean",
        "signup_ts": "string",
        "birth_year": "bigint",
    },
    required="email",
    times=("signup_ts",),
)

SHOWS = Feed(
    "shows",
    {
        "show_id": "string",
        "theater_id": "string",
        "screen_id": "string",
        "movie_id": "string",
        "show_date": "string",
        "show_start_ts": "string",
        "show_end_ts": "string",
        "show_format": "string",
        "show_language": "string",
        "base_price": "double",
        "available_seats": "bigint",
        "show_status": "string",
    },
    required="show_start_ts",
    times=("show_start_ts", "show_end_ts"),
    dates=("show_date",),
)

BOOKINGS = Feed(
    "bookings",
    {
        "booking_id": "string",
        "customer_id": "string",
        "show_id": "string",
        "theater_id": "string",
        "movie_id": "string",
        "booked_at": "string",
        "tickets_count": "bigint",
        "gross_amount": "double",
        "discount_amount": "double",
        "convenience_fee": "double",
        "net_amount": "double",
        "booking_status": "string",
        "booking_channel": "string",
        "coupon_code": "string",
        "customer_city": "string",
        "movie_genre": "string",
    },
    required="show_id",
    times=("booked_at",),
)

PAYMENTS = Feed(
    "payments",
    {
        "payment_id": "string",
        "booking_id": "string",
        "payment_ts": "string",
        "payment_method": "string",
        "gateway_name": "string",
        "payment_status": "string",
        "transaction_amount": "double",
        "refund_amount": "double",
        "gateway_latency_ms": "bigint",
        "retry_count": "bigint",
        "payment_reference": "string",
    },
    required="booking_id",
    times=("payment_ts",),
)

FEEDS = (THEATERS, MOVIES, CUSTOMERS, SHOWS, BOOKINGS, PAYMENTS)
