"""Test thresholds and tie-breaking in the reports and data quality checks against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from matinee.jobs import JOBS
from tests.builders import booking, customer, payment, show, theater, write_extracts
from tests.comparing import collect_by_key, collect_dicts


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on the given records, using the default record for every other feed."""
    return lambda job, **feeds: JOBS[job](spark, write_extracts(tmp_path, **feeds))


def make_payment_attempts(
    gateway: str | None, payment_ts: str, num_failed: int, num_succeeded: int
) -> list[dict]:
    return [
        payment(
            f"{gateway}/{payment_ts}/{i}",
            gateway_name=gateway,
            payment_ts=payment_ts,
            payment_status=status,
        )
        for i, status in enumerate(
            ["FAILED"] * num_failed + ["SUCCESS"] * num_succeeded
        )
    ]


def make_double_charged_feeds(*bookings: dict) -> dict[str, list[dict]]:
    """Build booking and payment feeds in which each booking is charged twice."""
    charges = [
        payment(f"P{i}", booking_id=row["booking_id"])
        for i, row in enumerate(bookings * 2)
    ]
    return {"bookings": list(bookings), "payments": charges}


def test_spike_requires_twice_the_baseline_rate_and_minimum_sample_size(run):
    daily_counts = {
        "doubled": [("2025-01-01", 5, 45), ("2025-01-15", 5, 20)],
        "nearly doubled": [("2025-01-01", 5, 45), ("2025-01-15", 5, 21)],
        "few failures": [("2025-01-01", 5, 45), ("2025-01-15", 4, 0)],
        "thin baseline": [
            ("2024-12-31", 0, 1),
            ("2025-01-01", 0, 49),
            ("2025-01-15", 9, 0),
        ],
    }
    payments = [
        row
        for gateway in daily_counts
        for day in daily_counts[gateway]
        for row in make_payment_attempts(gateway, *day)
    ]
    spikes = run("gateway_failure_spikes", payments=payments).filter("is_spike")
    assert collect_by_key(spikes, "gateway_name", "payment_date", "baseline_rate") == {
        "doubled": (date(2025, 1, 15), 0.1)
    }


def test_outage_spans_consecutive_high_failure_hours(run):
    hourly_counts = {
        "09T23": (3, 3),
        "10T00": (4, 0),
        "10T01": (3, 4),
        "10T02": (3, 0),
        "10T03": (2, 0),
        "10T04": (3, 1),
    }
    payments = [
        row
        for hour, counts in hourly_counts.items()
        for row in make_payment_attempts(None, f"2025-01-{hour}:59:59", *counts)
    ]
    assert collect_by_key(
        run("gateway_outages", payments=payments),
        "outage_start",
        "outage_end",
        "failed_amount",
    ) == {
        datetime(2025, 1, 9, 23): (datetime(2025, 1, 10, 1), 1_470.0),
        datetime(2025, 1, 10, 2): (datetime(2025, 1, 10, 3), 630.0),
        datetime(2025, 1, 10, 4): (datetime(2025, 1, 10, 5), 630.0),
    }


def test_refund_turnaround_uses_earliest_refunded_version(run):
    refund = {
        "payment_ts": "2025-01-01",
        "payment_status": "REFUNDED",
        "refund_amount": 10.0,
    }
    versions = [
        ("on time", "2025-01-08"),
        ("on time", "2025-02-01"),
        ("overdue", "2025-01-09"),
        ("undated", "n/a"),
    ]
    [row] = collect_dicts(
        run(
            "refund_turnaround",
            payments=[payment(id_, updated_at=ts, **refund) for id_, ts in versions],
        )
    )
    assert list(row.values()) == ["North", "card", 3, 30.0, 1, 0, 1, 180.0, 192.0]


def test_consistency_audit_lists_every_failed_rule(run):
    feeds = make_double_charged_feeds(
        booking(
            "at the door",
            booked_at="2025-01-11T18:00:00",
            discount_amount=None,
            theater_id=None,
        ),
        booking("late", booked_at="2025-01-11T18:00:01", net_amount=210.01),
        booking("astray", theater_id="T2", movie_id="M2", tickets_count=3),
    )
    assert collect_by_key(
        run("booking_consistency_audit", **feeds), "booking_id", "failed_rules"
    ) == {
        "late": "amounts_add_up,booked_before_start",
        "astray": "gross_is_list_price,movie_is_that_of_show,theater_is_that_of_show",
    }


def test_full_show_is_not_oversold_and_null_booking_times_sort_last(run):
    feeds = make_double_charged_feeds(
        booking("fills", show_id="full", tickets_count=3),
        booking("a undated", booked_at=None),
        booking("b fits"),
        booking("c crosses"),
    )
    oversold = run(
        "oversold_shows",
        shows=[show(show_id, available_seats=3) for show_id in ("S1", "full")],
        **feeds,
    )
    columns = ["seats_sold", "first_excess_booking_id", "excess_bookings"]
    assert collect_by_key(oversold, "show_id", *columns) == {"S1": (6, "c crosses", 2)}


def test_schedule_conflicts_span_midnight_and_exclude_back_to_back_shows(run):
    def make_show(show_id: str, start: str, end: str, **overrides) -> dict:
        return show(
            show_id,
            show_start_ts=f"2025-01-{start}:00:00",
            show_end_ts=f"2025-01-{end}:00:00",
            **overrides,
        )

    shows = [
        make_show("marathon", "11T20", "12T06"),
        make_show("before", "11T18", "11T20"),
        make_show("dawn", "12T05", "12T07", show_date="2025-01-12", show_status=None),
        make_show("cancelled", "11T21", "11T23", show_status="CANCELLED"),
        make_show("next door", "11T21", "11T23", screen_id="B"),
    ]
    [conflict] = collect_dicts(run("screen_schedule_conflicts", shows=shows))
    assert [*conflict.values()] == [
        "dawn",
        "marathon",
        "T1",
        "A",
        datetime(2025, 1, 12, 5),
        datetime(2025, 1, 12, 6),
    ]


def test_median_occupancy_interpolates_for_even_show_count(run):
    feeds = make_double_charged_feeds(
        *(
            booking(f"B{seats}", show_id=f"S{seats}", tickets_count=seats)
            for seats in (1, 2, 10)
        )
    )
    shows = [show(f"S{seats}", available_seats=10) for seats in (0, 1, 2, 10)]
    [slot] = collect_dicts(run("occupancy_by_slot", shows=shows, **feeds))
    assert (slot["median_occupancy_pct"], slot["empty_shows"], slot["full_shows"]) == (
        30.0,
        1,
        1,
    )


def test_theaters_with_equal_revenue_share_a_rank(run):
    scorecard = run(
        "theater_scorecard",
        theaters=[theater(theater_id, city=None) for theater_id in "abc"],
        shows=[show(theater_id, theater_id=theater_id) for theater_id in "abc"],
        **make_double_charged_feeds(
            booking("a", show_id="a"), booking("b", show_id="b")
        ),
    )
    assert collect_by_key(scorecard, "theater_id", "city_rank") == {
        "a": 1,
        "b": 1,
        "c": 3,
    }


def test_identity_clusters_link_transitively_and_ignore_placeholder_phones(run):
    # The contact details are synthetic.
    customers = [
        customer("a", email="Same@example.com "),
        customer("b", email="same@example.com", phone="5550000001"),
        customer("c", phone="5550000001"),
        customer("d"),
    ]
    clusters = run("customer_identity_clusters", customers=customers)
    expected = {**dict.fromkeys("abc", ("a", 3)), "d": ("d", 1)}
    assert (
        collect_by_key(clusters, "customer_id", "cluster_id", "cluster_size")
        == expected
    )


def test_every_raw_booking_row_has_exactly_one_outcome(run):
    bookings = [
        *[booking()] * 3,
        booking(None),
        booking("B2", show_id="S2"),
        booking("B3", net_amount=None),
    ]
    assert collect_by_key(
        run("booking_row_accounting", bookings=bookings),
        "outcome",
        "row_count",
        "net_amount",
    ) == {
        "kept": (1, 210.0),
        "superseded": (2, 420.0),
        "bronze_rule": (1, 210.0),
        "missing_show": (1, 210.0),
        "silver_rule": (1, 0.0),
    }
