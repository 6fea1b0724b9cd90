"""Definitions of the seventeen core tables: their inputs, rules, keys and descriptions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from matinee import settings
from matinee.functions.times import month_start
from matinee.operators.rules import Expectations
from matinee.plans import gold, silver
from matinee.plans.rulebook import GOLD_RULES, SILVER_RULES, build_ingest_rules
from matinee.sources.feeds import (
    BOOKINGS,
    CUSTOMERS,
    FEEDS,
    MOVIES,
    PAYMENTS,
    SHOWS,
    THEATERS,
    Feed,
)

MONTH_COLUMN = "_month"

# High-volume transactional feeds. Their tables are partitioned by date.
_LARGE_FEEDS = (BOOKINGS, PAYMENTS)


@dataclass(frozen=True)
class Table:
    """The definition of a core table.

    Attributes:
        name: The table name, prefixed with its layer: bronze, silver or gold.
        comment: The description that is stored with the table.
        rules: Data quality rules applied to the output of ``build``, or to a bronze table's raw records.
        feed: The source feed of a bronze or silver table.
        build: Computes the rows from the tables named in ``inputs``. Bronze tables are ingested instead.
        inputs: The upstream tables passed to ``build``, in argument order.
        key: The primary key columns of a silver table.
        internal: Columns that are stored for this library's jobs, but excluded from the catalog and the change feed.
        skewed: (bronze table, join key) pairs whose hot keys are passed to ``build`` after the inputs.
        dated_by: The date column of a large table. Bronze is partitioned by it, and silver by its month.
        build_whole: Computes the same rows as ``build``, with less shuffling when all columns are needed.
    """

    name: str
    comment: str
    rules: Expectations
    feed: Feed | None = None
    build: Callable[..., DataFrame] | None = None
    inputs: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    internal: tuple[str, ...] = ()
    skewed: tuple[tuple[str, str], ...] = ()
    dated_by: str | None = None
    build_whole: Callable[..., DataFrame] | None = None

    @property
    def layer(self) -> str:
        """The medallion layer: ``bronze``, ``silver`` or ``gold``."""
        return self.name.split("_")[0]

    @property
    def partition_by(self) -> str | None:
        """The partition column of the stored table, if any."""
        return (
            MONTH_COLUMN if self.dated_by and self.layer == "silver" else self.dated_by
        )

    def metadata(self, spark: SparkSession) -> dict:
        """Return the comment and table properties that are stored with every version of the table."""
        properties = {
            "quality": self.layer,
            "domain": settings.get_domain(spark),
            "table_kind": (
                "streaming_table" if self.layer == "bronze" else "materialized_view"
            ),
            "change_feed": "false" if self.layer == "gold" else "true",
            "rules": ",".join(self.rules.conditions),
        }
        return {"comment": self.comment, "properties": properties}

    def stored_columns(self, df: DataFrame) -> DataFrame:
        """Add the month partition column if needed, and drop the delivery date kept on silver rows for quality checks."""
        if self.partition_by == MONTH_COLUMN:
            df = df.withColumn(MONTH_COLUMN, month_start(self.dated_by))
        return df.drop("delivery_date") if self.layer == "silver" else df


def bronze_table(feed: Feed) -> Table:
    """Define the append-only bronze table for a feed."""
    comment = f"Every delivered version of the {feed.name} feed, unchanged, with the file that it came from."
    date_column = "delivery_date" if feed in _LARGE_FEEDS else None
    return Table(
        f"bronze_{feed.name}",
        comment,
        build_ingest_rules(feed),
        feed,
        dated_by=date_column,
    )


def _define_silver_table(
    feed: Feed, build: Callable, comment: str, *lookup_tables: str, **table_options
) -> Table:
    name = f"silver_{feed.name}"
    inputs = (f"bronze_{feed.name}", *lookup_tables)
    return Table(
        name,
        comment,
        Expectations(SILVER_RULES[name]),
        feed,
        build,
        inputs,
        (feed.key,),
        **table_options,
    )


def _define_gold_table(name: str, build: Callable, comment: str, *inputs: str) -> Table:
    return Table(
        name,
        comment,
        Expectations(GOLD_RULES[name], drop=False),
        build=build,
        inputs=inputs,
    )


BRONZE_TABLES = tuple(map(bronze_table, FEEDS))

_REFERENCE_TABLES = (
    _define_silver_table(
        THEATERS,
        silver.conform_theaters,
        "Valid theaters, with seats per screen and kind of market.",
    ),
    _define_silver_table(
        MOVIES,
        silver.conform_movies,
        "Valid movies, segmented by rating and by time since release.",
    ),
)
_BOOKING_INPUT_TABLES = (
    _define_silver_table(
        CUSTOMERS,
        silver.conform_customers,
        "Valid customer accounts, with age, age band and tenure.",
    ),
    _define_silver_table(
        SHOWS,
        silver.conform_shows,
        "Valid shows, each with its theater, its movie and its slot in the day and the week.",
        "silver_theaters",
        "silver_movies",
        skewed=(("bronze_shows", "theater_id"),),
    ),
    _define_silver_table(
        PAYMENTS,
        silver.conform_payments,
        "Valid payment attempts, with outcome and amount collected.",
        internal=(MONTH_COLUMN,),
        dated_by="payment_date",
    ),
)
_BOOKING_FACT = Table(
    "silver_bookings",
    "One row per valid booking and payment attempt, with show and customer; the base of all KPIs.",
    Expectations(SILVER_RULES["silver_bookings"]),
    BOOKINGS,
    silver.conform_bookings,
    inputs=("bronze_bookings", "silver_payments", "silver_shows", "silver_customers"),
    key=("booking_id", "payment_id"),
    internal=(*silver.INTERNAL_BOOKING_COLUMNS, MONTH_COLUMN),
    skewed=(
        ("bronze_payments", "booking_id"),
        ("bronze_bookings", "show_id"),
        ("bronze_bookings", "customer_id"),
    ),
    dated_by="booking_date",
    build_whole=partial(silver.conform_bookings, whole=True),
)
SILVER_TABLES = (*_REFERENCE_TABLES, *_BOOKING_INPUT_TABLES, _BOOKING_FACT)

GOLD_TABLES = (
    _define_gold_table(
        "gold_executive_kpis",
        gold.executive_snapshot,
        "The whole business in one row: sales, reach, seats filled and payment reliability.",
        "silver_shows",
        "silver_bookings",
    ),
    _define_gold_table(
        "gold_revenue_daily",
        gold.revenue_by_day,
        "Bookings, tickets and money per booking date, city, genre, language and channel.",
        "silver_bookings",
    ),
    _define_gold_table(
        "gold_payment_performance_daily",
        gold.payment_performance_by_day,
        "Outcomes, speed and amounts of payment attempts per day, gateway and method.",
        "silver_bookings",
    ),
    _define_gold_table(
        "gold_occupancy_daily",
        gold.occupancy_by_day,
        "Seats offered and sold per show date, theater, movie and part of the day.",
        "silver_shows",
        "silver_bookings",
    ),
    _define_gold_table(
        "gold_operational_health_daily",
        gold.operational_health_by_day,
        "Scheduled, cancelled and empty shows, occupancy and takings per show date and theater.",
        "silver_shows",
        "silver_bookings",
    ),
)

TABLES = {table.name: table for table in (*BRONZE_TABLES, *SILVER_TABLES, *GOLD_TABLES)}

# Tables in a stage depend only on earlier stages. They are built concurrently and published together.
BUILD_STAGES = (_REFERENCE_TABLES, _BOOKING_INPUT_TABLES, (_BOOKING_FACT,), GOLD_TABLES)
