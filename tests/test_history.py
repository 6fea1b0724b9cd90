"""Tests for upserts, restatements and SCD Type 2 history."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from matinee.history import restatement, timelines, upsert
from matinee.sources.feeds import PAYMENTS
from tests.builders import booking, customer, make_feed_df, payment, write_extracts
from tests.comparing import collect_by_key, collect_dicts, collect_row_set
from tests.failing import FailingWarehouse


def merge(warehouse, batch_no: int, *records: dict) -> dict:
    upsert.merge_payments(
        warehouse, make_feed_df(warehouse.spark, PAYMENTS, list(records)), batch_no
    )
    return collect_by_key(
        warehouse.read(upsert.MERGED_PAYMENTS),
        "payment_id",
        "transaction_amount",
        "batch_no",
    )


def test_merge_applies_only_newer_versions(warehouse):
    merge(warehouse, 1, payment("corrected"), payment("reversed"), payment("resent"))
    second_batch = [
        payment("corrected", transaction_amount=99.0, updated_at="2025-01-12"),
        payment("reversed", transaction_amount=-210.0, updated_at="2025-01-12"),
        payment("resent"),
    ]
    expected = {"corrected": (99.0, 2), "resent": (210.0, 1)}
    assert merge(warehouse, 2, *second_batch) == expected
    assert merge(warehouse, 2, *second_batch) == expected
    late_fields = {"updated_at": "2025-01-11", "delivery_date": date(2025, 3, 1)}
    assert (
        merge(
            warehouse,
            3,
            payment("corrected", **late_fields),
            payment("reversed", **late_fields),
        )
        == expected
    )


def test_merge_rewrites_only_partitions_with_superseded_rows_and_is_idempotent(
    warehouse,
):
    def get_folders() -> list[set[str]]:
        return [
            set(warehouse.current(table).folders)
            for table in (upsert.MERGED_PAYMENTS, upsert.INVALID_VERSIONS)
        ]

    merge(
        warehouse,
        1,
        payment("resent"),
        payment("corrected", delivery_date=date(2025, 1, 11)),
    )
    before = get_folders()[0]
    newer_fields = {"updated_at": "2025-01-12", "delivery_date": date(2025, 1, 12)}
    batch = [
        payment("resent"),
        payment("corrected", **newer_fields),
        payment("invalid", payment_ts=None, **newer_fields),
    ]
    merge(warehouse, 2, *batch)
    after = get_folders()
    assert [folder.split("/")[1] for folder in before - after[0]] == [
        "delivery_date=2025-01-11"
    ]
    merge(warehouse, 2, *batch)
    assert (
        get_folders() == after and warehouse.read(upsert.INVALID_VERSIONS).count() == 1
    )


@pytest.mark.parametrize("after_publishing", [False, True])
def test_failed_merge_can_be_retried(warehouse, after_publishing):
    merge(warehouse, 1, payment())
    correction = payment(transaction_amount=99.0, updated_at="2025-01-12")
    with pytest.raises(RuntimeError, match=FailingWarehouse.MESSAGE):
        merge(
            FailingWarehouse(warehouse, upsert.MERGED_PAYMENTS, 2, after_publishing),
            2,
            correction,
        )
    assert merge(warehouse, 2, correction) == {"P1": (99.0, 2)}
    assert merge(warehouse, 3, payment(updated_at="2025-01-11")) == {"P1": (99.0, 2)}


def test_restatement_rewrites_only_changed_partitions(spark, warehouse, tmp_path):
    late_fields = {"updated_at": "2025-02-10", "delivery_date": date(2025, 2, 10)}
    data_dir = write_extracts(
        tmp_path,
        bookings=[
            booking(),
            booking("unchanged", booked_at="2025-01-05"),
            booking("withdrawn", booked_at=None),
            booking("withdrawn", tickets_count=0, **late_fields),
        ],
        payments=[
            payment(),
            payment(payment_status="REFUNDED", refund_amount=200.0, **late_fields),
        ],
    )
    restated_df = restatement.gold_revenue_restatement(spark, data_dir, warehouse.root)
    assert collect_by_key(
        restated_df,
        "booking_date",
        "added_rows",
        "removed_rows",
        "changed_rows",
        "revenue_change",
    ) == {
        date(2025, 1, 9): (0, 0, 1, -200.0),
        None: (0, 1, 0, 0.0),
    }
    revenue_by_date = collect_by_key(
        warehouse.read(restatement.REPORTED_REVENUE), "booking_date", "realized_revenue"
    )
    assert revenue_by_date == {date(2025, 1, 5): 0.0, date(2025, 1, 9): 10.0}
    old_folders, new_folders = (
        set(warehouse.version(restatement.REPORTED_REVENUE, version).folders)
        for version in (1, 2)
    )
    assert [folder.split("/")[1] for folder in old_folders & new_folders] == [
        "booking_date=2025-01-05"
    ]
    assert restatement.gold_revenue_restatement(
        spark, data_dir, warehouse.root
    ).isEmpty()


def test_tier_history_and_point_in_time_lookup(spark, tmp_path):
    tiers = {
        "2025-01-01": "Gold",
        "2025-01-02": "Gold",
        "2025-01-03": None,
        "2025-01-04": "Gold",
    }
    booking_times = [
        None,
        "2024-12-31T23:59:59",
        "2025-01-01",
        "2025-01-03",
        "2025-01-04",
    ]
    data_dir = write_extracts(
        tmp_path,
        customers=[
            customer(updated_at=day, loyalty_tier=tier) for day, tier in tiers.items()
        ]
        * 2,
        bookings=[
            booking(f"B{i}", booked_at=booked_at)
            for i, booked_at in enumerate(booking_times)
        ],
    )
    periods = collect_dicts(
        timelines.customer_tier_history(spark, data_dir)
        .orderBy("valid_from")
        .drop("customer_id")
    )
    assert [tuple(period.values()) for period in periods] == [
        (datetime(2025, 1, 1), datetime(2025, 1, 3), "Gold", False, 2),
        (datetime(2025, 1, 3), datetime(2025, 1, 4), None, False, 1),
        (datetime(2025, 1, 4), None, "Gold", True, 1),
    ]
    revenue_df = timelines.revenue_by_tier_at_booking(spark, data_dir)
    assert collect_by_key(revenue_df, "tier_at_booking", "bookings_count") == {
        None: 3,
        "Gold": 2,
    }


def test_transition_duration_is_measured_from_previous_version(spark, tmp_path):
    statuses = {
        "00": "PENDING",
        "10": "PENDING",
        "12.5": "CONFIRMED",
        "20": None,
        "21": "PENDING",
        "28.5": "CONFIRMED",
    }
    versions = [
        booking(booking_status=status, updated_at=f"2025-01-09T10:00:{seconds}")
        for seconds, status in statuses.items()
    ]
    data_dir = write_extracts(
        tmp_path,
        bookings=[*versions * 2, booking(booking_status="CANCELLED", updated_at="n/a")],
    )
    assert collect_row_set(timelines.booking_status_transitions(spark, data_dir)) == {
        ("PENDING", "CONFIRMED", 2, 1, 5.0, 7.5),
        ("CONFIRMED", None, 1, 1, 7.5, 7.5),
        (None, "PENDING", 1, 1, 1.0, 1.0),
    }
