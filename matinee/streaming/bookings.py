"""Live tables maintained from the booking stream.

Each ``track_`` function takes a stream of booking records, such as ``LandingZone.stream_records(BOOKINGS)``,
updates its table and returns it. The ``stream_`` jobs run these functions on the extracts in a directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

from matinee.functions.sales import flag
from matinee.functions.times import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    parse_time,
    time_bucket,
    utc_week,
    week_start,
)
from matinee.operators.frames import summarize, sum_measures, union_all
from matinee.operators.merge import (
    DELETED,
    accumulate,
    append_unseen,
    new_winners,
    rows_with_keys,
    upsert,
)
from matinee.operators.skew import join_lookup
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.records import (
    truncate_feed_fields,
    parse_versions,
    get_version_order_columns,
)
from matinee.plans.rulebook import SILVER_RULES, build_ingest_rules
from matinee.sources.extracts import stream_extract
from matinee.sources.feeds import BOOKINGS
from matinee.sources.files import generate_unique_name
from matinee.sources.scratch import materialized
from matinee.sources.warehouse import Warehouse
from matinee.streaming.runner import deduplicate_stream, run_stream

SESSION_GAP_SECONDS = 30 * 60
PENDING_BOOKINGS_TABLE = "bookings_awaiting_show"


def stream_drop_replayed_bookings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate booking records, regardless of how often or how late they are redelivered."""
    return track_distinct_records(
        stream_extract(spark, data_dir, BOOKINGS),
        Warehouse.for_output(spark, output_dir),
    )


def track_distinct_records(bookings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append previously unseen records to ``distinct_booking_records``.

    Deduplicates against the table itself, since a state store would hold a second copy of every record. Duplicates
    share the same ``updated_at``, so a batch is compared only with the week partitions that it touches.
    """
    table = "distinct_booking_records"
    records = (
        build_ingest_rules(BOOKINGS)
        .enforce(bookings)
        .withColumn("changed_at", parse_time("updated_at"))
    )
    records = records.select(
        *BOOKINGS.record_types, utc_week("changed_at").alias("week")
    )

    def append_batch(batch: DataFrame, position: dict) -> None:
        append_unseen(warehouse, table, batch, "week", **position)

    return run_stream(records, warehouse, table, append_batch).drop("week")


def stream_show_seat_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain confirmed and held seat counts per show as bookings are updated, moved or cancelled."""
    return track_seat_counts(
        stream_extract(spark, data_dir, BOOKINGS),
        Warehouse.for_output(spark, output_dir),
    )


def track_seat_counts(bookings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update ``show_seat_counts`` by adding each latest version's seats and retracting the superseded version's.

    The latest version of each booking is stored in ``show_seat_holders``, partitioned by delivery date. Only the
    bookings in the batch are ranked, and only partitions that contain a superseded version are rewritten.
    """
    table = "show_seat_counts"
    state_table = "show_seat_holders"
    feed = truncate_feed_fields(BOOKINGS, "booking_status")

    def upsert_batch(batch: DataFrame, position: dict) -> None:
        latest_plan = new_winners(
            warehouse, state_table, batch, feed.key, get_version_order_columns(feed)
        )
        with materialized(warehouse.spark, latest_plan, "winners") as latest_versions:
            # A previous run may have failed after publishing the counts but before publishing the state table.
            if warehouse.notes(table) != position:
                stored_counts = (
                    warehouse.read(table) if warehouse.current(table) else None
                )
                superseded_versions = rows_with_keys(
                    warehouse, state_table, latest_versions, [feed.key]
                )
                changes = compute_seat_count_changes(
                    superseded_versions, latest_versions, stored_counts
                )
                upsert(warehouse, table, changes, ["show_id"], "week", **position)
            upsert(
                warehouse,
                state_table,
                latest_versions,
                [feed.key],
                "delivery_date",
                **position,
            )

    versions = parse_versions(build_ingest_rules(feed).enforce(bookings), feed).select(
        feed.key, *get_version_order_columns(feed)
    )
    run_stream(versions, warehouse, state_table, upsert_batch)
    return warehouse.read(table).drop("week")


def compute_seat_count_changes(
    old_versions: DataFrame, new_versions: DataFrame, stored_counts: DataFrame | None
) -> DataFrame:
    """Return updated counts for shows whose counts changed, marking those with no open bookings as deleted.

    A show moves to the week partition of its latest delivery, so partitions of finished shows are never rewritten.
    """
    aggregations = {
        **sum_measures("open_bookings", "confirmed_seats", "held_seats"),
        "week": "max(week)",
    }
    changes = summarize(
        union_all(
            [
                _compute_seat_deltas(new_versions, 1),
                _compute_seat_deltas(old_versions, -1),
            ]
        ),
        ["show_id"],
        **aggregations,
    )
    changes = changes.filter(
        "open_bookings != 0 OR confirmed_seats != 0 OR held_seats != 0"
    )
    if stored_counts is not None:
        changes = summarize(
            union_all([changes, stored_counts.join(changes, "show_id", "left_semi")]),
            ["show_id"],
            **aggregations,
        )
    return changes.withColumn(DELETED, expr("open_bookings = 0"))


def _compute_seat_deltas(versions: DataFrame, sign: int) -> DataFrame:
    has_valid_tickets = SILVER_RULES["silver_bookings"]["valid_tickets_count"]
    open_bookings = versions.filter(
        f"booking_status IN ('CONFIRMED', 'PENDING') AND {has_valid_tickets}"
    )
    return open_bookings.withColumn("week", week_start("delivery_date")).selectExpr(
        "show_id",
        "week",
        f"{sign}L AS open_bookings",
        f"{sign} * if(booking_status = 'CONFIRMED', tickets_count, 0) AS confirmed_seats",
        f"{sign} * if(booking_status = 'PENDING', tickets_count, 0) AS held_seats",
    )


def stream_hourly_city_demand(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count incoming bookings by UTC hour and by the show's city and genre."""
    bookings = stream_extract(spark, data_dir, BOOKINGS)
    return track_hourly_demand(
        bookings,
        Warehouse.for_output(spark, output_dir),
        Lakehouse.open(spark, data_dir),
    )


def track_hourly_demand(
    bookings: DataFrame, warehouse: Warehouse, lakehouse: Lakehouse
) -> DataFrame:
    """Update ``hourly_city_demand``, counting a booking once in each group that any of its versions falls into.

    A booking that arrives before its show is buffered in ``PENDING_BOOKINGS_TABLE``. The first run whose schedule
    contains the show requeues it into the stream.
    """
    table = "hourly_city_demand"
    group_keys = ["hour_start", "city", "genre"]
    spark = warehouse.spark
    shows = lakehouse["silver_shows"]
    hot_show_ids = lakehouse.hot_keys("bronze_bookings", "show_id")
    retry_dir = f"{warehouse.folder(PENDING_BOOKINGS_TABLE)}/retries"

    def aggregate_batch(batch: DataFrame, position: dict) -> None:
        batch = batch.withColumn("week", utc_week("hour_start"))
        pending_bookings = batch.filter("unknown_show IS NOT NULL").withColumnRenamed(
            "unknown_show", "show_id"
        )
        if not pending_bookings.isEmpty():
            append_unseen(
                warehouse,
                PENDING_BOOKINGS_TABLE,
                pending_bookings.select(*events.columns, "week"),
                "week",
            )
        increments = batch.filter("unknown_show IS NULL").select(
            *group_keys, lit(1).alias("bookings_count"), "week"
        )
        accumulate(warehouse, table, increments, group_keys, "week", **position)

    def join_schedule(df: DataFrame) -> DataFrame:
        return join_lookup(df, schedule, "show_id", "left", hot_show_ids, "booking_id")

    hour_start = timestamp_seconds(
        time_bucket("booked_at", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    events = parse_booking_events(bookings).select(
        "booking_id", "show_id", hour_start.alias("hour_start")
    )
    with materialized(
        spark,
        shows.selectExpr("show_id", "city", "genre", "true AS is_known"),
        "schedule",
    ) as schedule:
        if warehouse.current(PENDING_BOOKINGS_TABLE):
            resolved_bookings = (
                join_schedule(warehouse.read(PENDING_BOOKINGS_TABLE))
                .filter("is_known")
                .select(*events.columns, "week")
            )
            _requeue_pending_bookings(warehouse, resolved_bookings, retry_dir)
        stream = join_schedule(
            events.union(
                spark.readStream.schema(events.schema).parquet(f"{retry_dir}/*")
            )
        )
        stream = stream.selectExpr(
            *group_keys, "booking_id", "if(is_known, NULL, show_id) AS unknown_show"
        )
        return run_stream(
            deduplicate_stream(stream), warehouse, table, aggregate_batch
        ).drop("week")


def _requeue_pending_bookings(
    warehouse: Warehouse, resolved_bookings: DataFrame, retry_dir: str
) -> None:
    """Move pending bookings to the stream's retry source. Safe to rerun, because the stream deduplicates them."""
    if not resolved_bookings.isEmpty():
        resolved_bookings.write.parquet(f"{retry_dir}/{generate_unique_name()}")
        upsert(
            warehouse,
            PENDING_BOOKINGS_TABLE,
            resolved_bookings.withColumn(DELETED, lit(True)),
            resolved_bookings.columns,
            "week",
        )


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each customer's bookings into sessions that end after more than 30 minutes of inactivity."""
    return track_sessions(
        stream_extract(spark, data_dir, BOOKINGS),
        Warehouse.for_output(spark, output_dir),
    )


def track_sessions(bookings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Update ``customer_sessions``. A late booking may extend an existing session or merge two sessions."""
    table = "customer_sessions"

    def upsert_batch(batch: DataFrame, position: dict) -> None:
        stored_sessions = (
            _filter_open_sessions(warehouse.read(table), batch)
            if warehouse.current(table)
            else None
        )
        changes = compute_session_changes(batch, stored_sessions).withColumn(
            "week", utc_week("session_start")
        )
        upsert(
            warehouse,
            table,
            changes,
            ["customer_id", "session_start", "week"],
            "week",
            **position,
        )

    events = (
        parse_booking_events(bookings)
        .select("customer_id", "booking_id", "booked_at")
        .dropna()
    )
    return run_stream(deduplicate_stream(events), warehouse, table, upsert_batch).drop(
        "week"
    )


def _filter_open_sessions(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Return sessions that had not timed out by the earliest event. Parquet statistics let the scan skip the rest."""
    [cutoff_seconds] = events.agg(
        unix_seconds(F.min("booked_at")) - SESSION_GAP_SECONDS
    ).first()
    return sessions.filter(col("session_end") >= timestamp_seconds(lit(cutoff_seconds)))


def compute_session_changes(
    events: DataFrame, stored_sessions: DataFrame | None
) -> DataFrame:
    """Return the sessions that new events create or update, plus tombstones for the stored sessions they replace.

    Events in the same gap-sized time bucket always share a session, so they are pre-aggregated per bucket. This
    limits the sort to 48 spans per customer per day, even for a hot key with a third of all bookings.
    """
    spans = summarize(
        events.withColumn("cell", time_bucket("booked_at", SESSION_GAP_SECONDS)),
        ["customer_id", "cell"],
        session_start="min(booked_at)",
        session_end="max(booked_at)",
        event_count="count(1)",
    )
    if stored_sessions is not None:
        spans = union_all(
            [
                spans,
                stored_sessions.join(
                    events.select("customer_id").distinct(), "customer_id", "left_semi"
                ),
            ]
        )
    customer_window = Window.partitionBy("customer_id").orderBy("session_start", "cell")
    max_previous_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        spans.withColumn(
            "silence", unix_micros("session_start") - unix_micros(max_previous_end)
        )
        .withColumn(
            "session_no",
            F.sum(flag(f"silence > {SESSION_GAP_SECONDS * MICROS_PER_SECOND}")).over(
                customer_window
            ),
        )
        .withColumn(
            "new_spans",
            count("cell").over(Window.partitionBy("customer_id", "session_no")),
        )
        .filter("new_spans > 0")
    )
    sessions = summarize(
        spans,
        ["customer_id", "session_no"],
        session_start="min(session_start)",
        session_end="max(session_end)",
        event_count="sum(event_count)",
        **{DELETED: "false"},
    ).drop("session_no")
    tombstones = spans.filter("cell IS NULL").selectExpr(
        "customer_id", "session_start", f"true AS {DELETED}"
    )
    return sessions if stored_sessions is None else union_all([sessions, tombstones])


def parse_booking_events(bookings: DataFrame) -> DataFrame:
    """Apply the ingest rules and parse ``booked_at``, dropping records without a valid booking timestamp."""
    valid_bookings = build_ingest_rules(BOOKINGS).enforce(bookings)
    events = valid_bookings.select(
        "booking_id",
        "customer_id",
        "show_id",
        parse_time("booked_at").alias("booked_at"),
    )
    return events.filter("booked_at IS NOT NULL")
