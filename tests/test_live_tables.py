"""Tests that live tables converge to the same result regardless of record order, batching and failures."""

from __future__ import annotations

import shutil

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from matinee.plans.lakehouse import Lakehouse
from matinee.sources.feeds import BOOKINGS, PAYMENTS
from matinee.sources.warehouse import Warehouse
from matinee.streaming.bookings import stream_customer_sessions
from matinee.streaming.ingest import ingest
from matinee.streaming.live import update_live_tables
from tests.builders import booking, make_feed_df, write_landing_file, payment, show
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    run_sql_definition,
    collect_dicts,
)
from tests.failing import FailingWarehouse
from tests.messy import generate_messy_feeds

SQL_DEFINITION_BY_TABLE = {
    "distinct_booking_records": "stream_drop_replayed_bookings",
    "show_seat_counts": "stream_show_seat_counts",
    "hourly_city_demand": "stream_hourly_city_demand",
    "customer_sessions": "stream_customer_sessions",
    "gateway_health": "stream_gateway_health",
    "booking_payment_matches": "stream_booking_payment_match",
}


def update(landing, warehouse, table: str, **options):
    return update_live_tables(landing, warehouse, [table], **options)[table]


@pytest.mark.parametrize("table", SQL_DEFINITION_BY_TABLE)
def test_matches_sql_definition_after_out_of_order_batches_and_failures(
    spark, landing, warehouse, messy_dir, table
):
    ingest(landing, warehouse, [BOOKINGS])
    Lakehouse.open(spark, messy_dir).publish(warehouse, ["silver_shows"])
    records_by_feed = generate_messy_feeds()
    for file_index in range(3):
        for feed in (BOOKINGS, PAYMENTS):
            write_landing_file(
                landing, feed, *records_by_feed[feed.name][file_index::3]
            )

    for version, after_publishing in ((2, True), (3, False)):
        with pytest.raises(StreamingQueryException, match=FailingWarehouse.MESSAGE):
            update(
                landing,
                FailingWarehouse(warehouse, table, version, after_publishing),
                table,
                files_per_batch=1,
            )
    assert_same_rows(
        update(landing, warehouse, table),
        run_sql_definition(SQL_DEFINITION_BY_TABLE[table], messy_dir),
    )


def test_late_booking_merges_two_sessions(landing, warehouse):
    def ingest_and_get_session_sizes(*booking_times: str) -> list[int]:
        write_landing_file(
            landing,
            BOOKINGS,
            *(booking(time, booked_at=f"2025-01-09T{time}") for time in booking_times),
        )
        sessions_df = update(landing, warehouse, "customer_sessions").orderBy(
            "session_start"
        )
        return [session["event_count"] for session in collect_dicts(sessions_df)]

    assert ingest_and_get_session_sizes("10:00:00", "10:30:00", "11:00:00.000001") == [
        2,
        1,
    ]
    assert ingest_and_get_session_sizes("10:45:00", "10:00:00") == [4]
    assert ingest_and_get_session_sizes("10:45:00") == [4]


def test_late_arriving_payment_retracts_unpaid_row_across_week_boundary(
    landing, warehouse
):
    def update_and_get_matches() -> dict:
        return collect_by_key(
            update(landing, warehouse, "booking_payment_matches"),
            "payment_id",
            "is_paid_in_time",
        )

    write_landing_file(landing, BOOKINGS, booking(booked_at="2025-01-12T23:50:00"))
    write_landing_file(
        landing, PAYMENTS, payment("too slow", payment_ts="2025-01-13T00:10:00.000001")
    )
    assert update_and_get_matches() == {None: False}
    write_landing_file(
        landing, PAYMENTS, payment("just in time", payment_ts="2025-01-13T00:10:00")
    )
    assert update_and_get_matches() == {"just in time": True}


def test_seat_counts_move_when_booking_changes_show(landing, warehouse):
    def ingest_and_get_seat_counts(*versions: dict) -> dict:
        write_landing_file(landing, BOOKINGS, *versions)
        return collect_by_key(
            update(landing, warehouse, "show_seat_counts"),
            "show_id",
            "confirmed_seats",
            "held_seats",
        )

    assert ingest_and_get_seat_counts(booking(booking_status="PENDING")) == {
        "S1": (0, 2)
    }
    assert ingest_and_get_seat_counts(
        booking(show_id="S2", tickets_count=3, updated_at="2025-01-12")
    ) == {"S2": (3, 0)}
    assert ingest_and_get_seat_counts(
        booking(booking_status="CANCELLED", updated_at="2025-01-11")
    ) == {"S2": (3, 0)}


@pytest.mark.parametrize("table", ["show_seat_counts", "booking_payment_matches"])
def test_duplicate_writes_no_data_and_new_booking_only_appends(
    landing, warehouse, table
):
    def ingest_and_get_folders(booking_id: str) -> set[str]:
        write_landing_file(landing, BOOKINGS, booking(booking_id, show_id=booking_id))
        write_landing_file(
            landing, PAYMENTS, payment(booking_id, booking_id=booking_id)
        )
        update(landing, warehouse, table)
        return {
            folder
            for name in warehouse.names()
            for folder in warehouse.current(name).folders
        }

    assert (
        ingest_and_get_folders("B1")
        == ingest_and_get_folders("B1")
        < ingest_and_get_folders("B2")
    )


def test_missing_checkpoint_raises(spark, landing, warehouse, tmp_path):
    write_landing_file(landing, BOOKINGS, booking())
    update(landing, warehouse, "customer_sessions")
    ignore_checkpoint = shutil.ignore_patterns("_progress")
    backup_dir = shutil.copytree(
        warehouse.root.removeprefix("file:"), tmp_path / "old", ignore=ignore_checkpoint
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        update(landing, Warehouse(spark, str(backup_dir)), "customer_sessions")


def test_reads_files_appended_to_extract_directory_between_runs(
    spark, warehouse, tmp_path
):
    for count in (1, 2):
        make_feed_df(spark, BOOKINGS, [booking(f"B{count}")]).write.parquet(
            f"{tmp_path}/raw_bookings.parquet", "append"
        )
        sessions_df = stream_customer_sessions(spark, str(tmp_path), warehouse.root)
        assert collect_by_key(sessions_df, "customer_id", "event_count") == {
            "C1": count
        }


def test_missing_extract_raises_instead_of_returning_empty_stream(spark, tmp_path):
    with pytest.raises(AnalysisException, match="raw_bookings"):
        stream_customer_sessions(spark, str(tmp_path))
