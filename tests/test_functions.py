"""Boundary-value tests for column expressions."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from pyspark.sql import Column

from matinee.functions import money, sales, segments, times
from tests.builders import make_df
from tests.comparing import collect_by_key, collect_dicts


def evaluate(spark, data_type: str, values, expression: Column) -> dict:
    """Evaluate ``expression`` with ``values`` as column ``x`` and return the results keyed by input value."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return collect_by_key(df.withColumn("result", expression), "x", "result")


def test_parse_timestamp_returns_utc_or_null(spark):
    timestamp = datetime(2025, 1, 31, 18, 30)
    valid_cases = {
        "2025-01-31T18:30:00": timestamp,
        "2025-01-31 18:30:00": timestamp,
        "2025-01-31T18:30:00Z": timestamp,
        "2025-02-01T00:00:00+05:30": timestamp,
        "2025-01-31T10:30:00-08:00": timestamp,
        "2025-01-31T18:30:00.5": timestamp.replace(microsecond=500_000),
        "2025-01-31T18:30:00.000001Z": timestamp.replace(microsecond=1),
        "2025-01-31": datetime(2025, 1, 31),
        # This time falls in the daylight saving gap of the session time zone.
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    invalid_inputs = [
        None,
        "",
        "n/a",
        "31/01/2025",
        "1736942",
        "2025",
        "18:30:00",
        "2025-02-30",
        "2025-01-31T24:00:00",
    ]
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    assert evaluate(spark, "string", expected, times.parse_time("x")) == expected


def test_parse_date_ignores_time_component(spark):
    expected = {
        "2024-02-29": date(2024, 2, 29),
        "2025-01-31T23:30:00-08:00": date(2025, 1, 31),
        **dict.fromkeys([None, "", "2025-02-29", "2025-01", "20250131", "2025-01-311"]),
    }
    assert evaluate(spark, "string", expected, times.parse_date("x")) == expected


def test_date_hour_and_week_use_utc(spark):
    input_df = make_df(
        spark,
        "text string",
        [("2025-01-05T23:59:59.9",), ("2025-01-06",), ("1969-12-31T23:59:59.5",)],
    )
    result_df = input_df.withColumn("instant", times.parse_time("text")).withColumns(
        {
            "day": times.utc_date("instant"),
            "hour": times.utc_hour("instant"),
            "week": times.utc_week("instant"),
        }
    )
    assert collect_by_key(result_df, "text", "day", "hour", "week") == {
        "2025-01-05T23:59:59.9": (date(2025, 1, 5), 23, date(2024, 12, 30)),
        "2025-01-06": (date(2025, 1, 6), 0, date(2025, 1, 6)),
        "1969-12-31T23:59:59.5": (date(1969, 12, 31), 23, date(1969, 12, 29)),
    }


@pytest.mark.parametrize(
    ("bands", "values_by_label"),
    [
        (
            segments.AGE_BUCKETS,
            {
                "18_to_24": [-1, 24],
                "25_to_34": [25, 34],
                "35_to_44": [35, 44],
                "45_plus": [45, None],
            },
        ),
        (
            segments.CONTENT_SEGMENTS,
            {"high_acclaim": [8, 10], "mass_market": [6.5, 7.9], "niche": [6.4, None]},
        ),
        (
            segments.RELEASE_WINDOWS,
            {
                "new_release": [-9, 30],
                "recent_release": [31, 120],
                "catalog_title": [121],
            },
        ),
        (
            segments.DAY_PARTS,
            {
                "morning": [0, 11],
                "afternoon": [12, 16],
                "prime_time": [17, 20],
                "late_night": [21],
            },
        ),
    ],
)
def test_bucket_labels_at_boundaries(spark, bands, values_by_label):
    expected = {
        value: label for label, values in values_by_label.items() for value in values
    }
    assert evaluate(spark, "double", expected, bands.label("x")) == expected


def test_metro_segment_requires_exact_city_match(spark):
    expected = {
        "Delhi": "metro",
        **dict.fromkeys(["delhi", "Delhi ", "Pune", None], "growth_market"),
    }
    assert evaluate(spark, "string", expected, segments.city_segment("x")) == expected


def test_is_weekend_matches_saturday_and_sunday(spark):
    expected = {date(2025, 1, day): day in (11, 12) for day in range(10, 14)} | {
        None: False
    }
    assert evaluate(spark, "date", expected, segments.is_weekend("x")) == expected


def test_collected_amount_and_revenue_differ_on_inconsistent_refunds(spark):
    expected = {
        ("SUCCESS", 0.0): (100.0, 100.0),
        ("SUCCESS", 30.0): (100.0, 70.0),
        ("REFUNDED", 30.0): (70.0, 70.0),
        ("REFUNDED", 130.0): (-30.0, 0.0),
        ("REFUNDED", None): (None, 100.0),
        ("FAILED", 0.0): (0.0, 0.0),
        ("success", 0.0): (0.0, 0.0),
        (None, None): (0.0, 0.0),
    }
    payments_df = make_df(
        spark, "payment_status string, refund_amount double", expected
    )
    payments_df = payments_df.selectExpr("*", "100D AS transaction_amount")
    result_df = payments_df.select(
        "payment_status",
        "refund_amount",
        sales.net_collected_amount(),
        sales.realized_revenue(),
    )
    assert {row[:2]: row[2:] for row in result_df.collect()} == expected


def test_sum_money_avoids_floating_point_error(spark):
    amounts_df = make_df(
        spark, "amount double", [(1e12,), *[(0.07,)] * 1_000, (-1e12,), (None,)]
    )
    assert amounts_df.selectExpr("sum(amount)").first()[0] != 70
    assert amounts_df.agg(money.sum_money("amount")).first()[0] == 70


def test_ratios_match_decimal_arithmetic(spark):
    def decimal_ratio(numerator: Decimal, denominator: int | None) -> float:
        with localcontext(prec=60):
            return float(
                (numerator / max(denominator or 1, 1)).quantize(
                    Decimal("0.01"), ROUND_HALF_UP
                )
            )

    numerators = (0, 1, 201, -201, 1_005, 2_675, 10**15 // 200 - 1, 123_456_789_012)
    denominators = (None, 0, 1, 3, 8, 200, 1_000, 20_000, 10**15)
    ratios_df = make_df(
        spark, "a bigint, b bigint", product(numerators, denominators)
    ).withColumns(
        {
            "ratio": money.rounded_ratio("a", "b"),
            "percentage": money.rounded_percentage("a", "b"),
            "share": money.rounded_mean_from_cents("a", "b"),
        }
    )
    for row in collect_dicts(ratios_df):
        a, b = Decimal(row["a"]), row["b"]
        assert (row["ratio"], row["percentage"], row["share"]) == (
            decimal_ratio(a, b),
            decimal_ratio(a * 100, b),
            decimal_ratio(a / 100, b),
        )
