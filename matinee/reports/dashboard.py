"""Small extracts for the executive dashboard, derived from the five gold tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matinee.functions.money import (
    rounded_percentage,
    rounded_mean_from_cents,
    sum_cents,
    sum_money,
)
from matinee.operators.frames import summarize, sum_measures, union_all
from matinee.plans.publish import publish_gold
from matinee.session import run_concurrently
from matinee.sources.warehouse import Warehouse


def _build_sales_measures() -> dict[str, Column | str]:
    return {
        **sum_measures("bookings_count", "tickets_sold"),
        **{
            name: sum_money(name)
            for name in ("realized_revenue", "refund_amount", "discount_burn")
        },
        "avg_order_value": rounded_mean_from_cents(
            sum_cents("realized_revenue"), F.sum("successful_bookings")
        ),
    }


def _build_payment_measures() -> dict[str, Column | str]:
    return {
        **sum_measures("payment_attempts", "failed_payments"),
        "net_collected_revenue": sum_money("net_collected_revenue"),
        "payment_success_rate_pct": rounded_percentage(
            F.sum("successful_payments"), F.sum("payment_attempts")
        ),
    }


def _build_occupancy_measures() -> dict[str, Column | str]:
    return {
        **sum_measures("total_capacity", "booked_seats"),
        "realized_revenue": sum_money("realized_revenue"),
        "occupancy_pct": rounded_percentage(
            F.sum("booked_seats"), F.sum("total_capacity")
        ),
    }


def _build_reliability_measures() -> dict[str, Column | str]:
    return {
        **sum_measures("total_shows", "cancelled_shows", "shows_without_bookings"),
        "show_cancellation_rate_pct": rounded_percentage(
            F.sum("cancelled_shows"), F.sum("total_shows")
        ),
    }


class Panel(NamedTuple):
    """Dashboard panel definition: a source gold table, its measures and the dimensions to group by, one at a time."""

    source: str
    dimensions: tuple[str, ...]
    measures: Callable[[], dict[str, Column | str]]


PANELS = {
    "sales": Panel(
        "gold_revenue_daily",
        ("booking_date", "city", "genre", "language", "booking_channel"),
        _build_sales_measures,
    ),
    "payments": Panel(
        "gold_payment_performance_daily",
        ("payment_date", "gateway_name", "payment_method"),
        _build_payment_measures,
    ),
    "occupancy": Panel(
        "gold_occupancy_daily",
        ("show_date", "city", "genre", "day_part"),
        _build_occupancy_measures,
    ),
    "operations": Panel(
        "gold_operational_health_daily",
        ("show_date", "city", "city_segment"),
        _build_reliability_measures,
    ),
}


def executive_dashboard_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``dashboard_headline`` and a ``dashboard_<panel>`` table for each panel.

    Returns the metrics of all those tables in long format: dataset, dimension, member, metric and value.
    """
    warehouse = Warehouse.for_output(spark, output_dir)
    lakehouse = publish_gold(spark, data_dir, warehouse)
    extracts = {
        name: build_panel_extract(lakehouse[panel.source], panel)
        for name, panel in PANELS.items()
    }
    extracts["headline"] = lakehouse["gold_executive_kpis"].selectExpr(
        "'latest_booking_date' AS dimension",
        "string(latest_booking_date) AS member",
        "* EXCEPT (latest_booking_date)",
    )

    def publish_extract(name: str) -> DataFrame:
        published_df = warehouse.replace(f"dashboard_{name}", extracts[name])
        metrics_df = published_df.selectExpr(
            f"'{name}' AS dataset",
            "dimension",
            "member",
            *(f"double({metric}) AS {metric}" for metric in published_df.columns[2:]),
        )
        return metrics_df.unpivot(
            ["dataset", "dimension", "member"], None, "metric", "value"
        )

    return union_all(run_concurrently(spark, publish_extract, extracts))


def build_panel_extract(gold_df: DataFrame, panel: Panel) -> DataFrame:
    """Aggregate a panel's measures by ``dimension`` and ``member``. Rates are recomputed from sums, never averaged."""
    stack_args = ", ".join(f"'{name}', string({name})" for name in panel.dimensions)
    stacked_df = gold_df.selectExpr(
        "*", f"stack({len(panel.dimensions)}, {stack_args}) AS (dimension, member)"
    )
    return summarize(stacked_df, ["dimension", "member"], **panel.measures())
