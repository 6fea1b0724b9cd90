"""Build the six conformed silver tables by deduplicating, parsing, enriching and joining bronze records.

Each function returns its table's rows before data quality rules are applied, with the latest version's
``delivery_date`` as an extra last column. Rules run after deduplication, so a key whose latest version
fails them is dropped; there is no fallback to an older, valid version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lower, try_subtract, when, year

from matinee.functions import sales, segments
from matinee.functions.money import rounded_percentage, rounded_ratio
from matinee.functions.times import utc_date, utc_hour
from matinee.operators.skew import HotKeys, join_details, join_lookup, join_lookup_by_id
from matinee.plans.records import get_latest_records, truncate_feed_fields
from matinee.sources.feeds import BOOKINGS, CUSTOMERS, MOVIES, PAYMENTS, SHOWS, THEATERS

# The published columns of each table, in order.
THEATER_COLUMNS = """
    theater_id theater_name city state screens_count seat_capacity avg_seats_per_screen opened_on
    theater_is_active city_segment updated_at""".split()
MOVIE_COLUMNS = """
    movie_id title genre language duration_mins certification release_date imdb_rating movie_format distributor
    content_segment release_window updated_at""".split()
CUSTOMER_COLUMNS = """
    customer_id full_name email phone city state loyalty_tier marketing_opt_in signup_ts birth_year customer_age
    age_band tenure_days updated_at""".split()
SHOW_COLUMNS = """
    show_id show_date show_start_ts show_end_ts show_status show_format show_language base_price available_seats
    theater_id theater_name city state city_segment screens_count screen_id seat_capacity avg_seats_per_screen
    movie_id title genre language duration_mins certification content_segment
    is_weekend_show day_part scheduled_duration_mins updated_at""".split()
PAYMENT_COLUMNS = """
    payment_id booking_id payment_ts payment_date payment_method gateway_name payment_status payment_reference
    transaction_amount refund_amount gateway_latency_ms retry_count
    is_successful_payment is_failed_payment is_refunded_payment net_collected_amount updated_at""".split()

# Columns of the booking fact table, grouped by source table.
_BOOKING_SOURCE_COLUMNS = """
    booking_id customer_id show_id theater_id movie_id booked_at booking_date booking_status booking_channel
    coupon_code tickets_count gross_amount discount_amount convenience_fee net_amount""".split()
_PAYMENT_SOURCE_COLUMNS = """
    payment_id payment_ts payment_method gateway_name payment_status transaction_amount refund_amount
    gateway_latency_ms retry_count net_collected_amount""".split()
_SHOW_SOURCE_COLUMNS = """
    show_date show_start_ts show_end_ts show_status show_format day_part base_price show_capacity
    theater_name city state city_segment movie_title genre language content_segment""".split()
_CUSTOMER_SOURCE_COLUMNS = ["loyalty_tier", "age_band"]
_OUTCOME_COLUMNS = [
    "is_successful_booking",
    "effective_refund_amount",
    "realized_revenue",
    "occupancy_pct_per_booking",
]
BOOKING_COLUMNS = [
    *_BOOKING_SOURCE_COLUMNS,
    *_PAYMENT_SOURCE_COLUMNS,
    *_SHOW_SOURCE_COLUMNS,
    *_CUSTOMER_SOURCE_COLUMNS,
    *_OUTCOME_COLUMNS,
    "updated_at",
]

# Denormalized into the fact table to avoid a shuffle in downstream jobs. The booking's own movie_id is unreliable.
SHOW_MOVIE_ID = "_show_movie_id"
INTERNAL_BOOKING_COLUMNS = (sales.IS_LEAD, SHOW_MOVIE_ID)


def conform_theaters(bronze_theaters: DataFrame) -> DataFrame:
    """Return the latest theater records with average seats per screen and city segment."""
    derived_columns = {
        "avg_seats_per_screen": when(
            expr("screens_count > 0"), rounded_ratio("seat_capacity", "screens_count")
        ),
        "theater_is_active": col("is_active"),
        "city_segment": segments.city_segment("city"),
    }
    return _select_output_columns(
        get_latest_records(bronze_theaters, THEATERS).withColumns(derived_columns),
        THEATER_COLUMNS,
    )


def conform_movies(bronze_movies: DataFrame) -> DataFrame:
    """Return the latest movie records, segmented by rating and by days since release as of ``updated_at``."""
    movies = get_latest_records(bronze_movies, MOVIES)
    movies = movies.withColumn(
        "days_released", datediff(utc_date("updated_at"), "release_date")
    )
    derived_columns = {
        "content_segment": segments.CONTENT_SEGMENTS.label("imdb_rating"),
        "release_window": segments.RELEASE_WINDOWS.label("days_released"),
    }
    return _select_output_columns(movies.withColumns(derived_columns), MOVIE_COLUMNS)


def conform_customers(bronze_customers: DataFrame) -> DataFrame:
    """Return the latest customer records with age and tenure as of ``updated_at``, so reruns are deterministic."""
    updated_date = utc_date("updated_at")
    customers = get_latest_records(bronze_customers, CUSTOMERS).withColumns(
        {
            "email": lower("email"),
            "customer_age": try_subtract(year(updated_date), "birth_year"),
            "tenure_days": datediff(updated_date, utc_date("signup_ts")),
        }
    )
    return _select_output_columns(
        customers.withColumn("age_band", segments.AGE_BUCKETS.label("customer_age")),
        CUSTOMER_COLUMNS,
    )


def conform_shows(
    bronze_shows: DataFrame,
    theaters: DataFrame,
    movies: DataFrame,
    hot_theaters: HotKeys,
) -> DataFrame:
    """Enrich the latest shows with theater, movie and time slot, dropping any without a valid theater or movie."""
    shows = get_latest_records(bronze_shows, SHOWS).withColumn(
        "start_hour", utc_hour("show_start_ts")
    )
    shows = join_lookup(
        shows,
        theaters.drop("updated_at"),
        "theater_id",
        "inner",
        hot_theaters,
        "show_id",
    )
    shows = shows.join(movies.drop("updated_at"), "movie_id")
    derived_columns = {
        "is_weekend_show": segments.is_weekend("show_date"),
        "day_part": segments.DAY_PARTS.label("start_hour"),
        "scheduled_duration_mins": expr(
            "try_cast((unix_seconds(show_end_ts) - unix_seconds(show_start_ts)) DIV 60 AS INT)"
        ),
    }
    return _select_output_columns(shows.withColumns(derived_columns), SHOW_COLUMNS)


def conform_payments(bronze_payments: DataFrame) -> DataFrame:
    """Return the latest record and outcome of each payment attempt, including those with no matching booking."""
    return _select_output_columns(
        with_payment_outcome(get_latest_records(bronze_payments, PAYMENTS)),
        PAYMENT_COLUMNS,
    )


def with_payment_outcome(payments: DataFrame) -> DataFrame:
    """Add the payment date, a flag per final status and the net collected amount to typed payment records."""
    return payments.withColumns(
        {
            "payment_date": utc_date("payment_ts"),
            "is_successful_payment": sales.flag("payment_status = 'SUCCESS'"),
            "is_failed_payment": sales.flag("payment_status = 'FAILED'"),
            "is_refunded_payment": sales.flag("payment_status = 'REFUNDED'"),
            "net_collected_amount": sales.net_collected_amount(),
        }
    )


def conform_bookings(
    bronze_bookings: DataFrame,
    payments: DataFrame,
    shows: DataFrame,
    customers: DataFrame,
    hot_bookings: HotKeys,
    hot_shows: HotKeys,
    hot_customers: HotKeys,
    whole: bool = False,
) -> DataFrame:
    """Build the booking fact table: one row per booking and payment attempt, or one row if there are no attempts.

    A booking requires a valid show, but not a matching customer. Sums over this table count a booking once per
    payment; ``payment_fanout_audit`` measures this fan-out. The internal column ``IS_LEAD`` flags one row per booking.

    Payments are joined before shows to reuse the partitioning from booking deduplication. The wide show
    columns are joined last to keep them out of the other joins' shuffles.

    Set ``whole`` if all columns will be used. The result is the same, but the customer lookup shuffles only IDs.
    When few columns are selected, the direct join is just as narrow, and Spark eliminates it if no customer column is used.
    """
    payment_details = payments.select("booking_id", *_PAYMENT_SOURCE_COLUMNS)
    customer_lookup = customers.select("customer_id", *_CUSTOMER_SOURCE_COLUMNS)
    column_renames = {
        "available_seats": "show_capacity",
        "title": "movie_title",
        "movie_id": SHOW_MOVIE_ID,
    }
    show_lookup = shows.withColumnsRenamed(column_renames).select(
        "show_id", *_SHOW_SOURCE_COLUMNS, SHOW_MOVIE_ID
    )

    fact_df = get_latest_records(
        bronze_bookings, truncate_feed_fields(BOOKINGS, "coupon_code")
    )
    success_first_order = ["payment_status IS DISTINCT FROM 'SUCCESS'", "payment_id"]
    if whole:
        fact_df = join_lookup_by_id(
            fact_df, customer_lookup, "customer_id", hot_customers, "booking_id"
        )
    fact_df = join_details(
        fact_df,
        payment_details,
        "booking_id",
        hot_bookings,
        success_first_order,
        sales.IS_LEAD,
    )
    if not whole:
        fact_df = join_lookup(
            fact_df,
            customer_lookup,
            "customer_id",
            "left",
            hot_customers,
            "booking_id, payment_id",
        )
    fact_df = join_lookup(
        fact_df, show_lookup, "show_id", "inner", hot_shows, "booking_id, payment_id"
    )
    derived_columns = {
        "booking_date": utc_date("booked_at"),
        "is_successful_booking": sales.flag(
            "booking_status = 'CONFIRMED' AND payment_status = 'SUCCESS'"
        ),
        "effective_refund_amount": sales.value_or_zero(
            "payment_status = 'REFUNDED'", "refund_amount"
        ),
        "realized_revenue": sales.realized_revenue(),
        "occupancy_pct_per_booking": rounded_percentage(
            "tickets_count", "show_capacity"
        ),
    }
    return _select_output_columns(
        fact_df.withColumns(derived_columns),
        [*BOOKING_COLUMNS, *INTERNAL_BOOKING_COLUMNS],
    )


def _select_output_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.selectExpr(*columns, "delivery_date")
