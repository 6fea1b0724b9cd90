"""Reconciliation of the KPI tables against the booking fact table, and an audit of its payment fan-out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, zeroifnull

from matinee.functions.money import from_cents, sum_cents, sum_money
from matinee.functions.sales import IS_LEAD, IS_SOLD, count_if, value_or_zero
from matinee.operators.frames import summarize, union_all
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.publish import publish_gold
from matinee.sources.warehouse import Warehouse

# Maps each measure to its column name, per gold table.
GOLD_MEASURES = {
    "gold_executive_kpis": {
        "revenue": "realized_revenue",
        "refunds": "refund_amount",
        "tickets": "tickets_sold",
    },
    "gold_revenue_daily": {
        "revenue": "realized_revenue",
        "refunds": "refund_amount",
        "tickets": "tickets_sold",
    },
    "gold_payment_performance_daily": {
        "revenue": "net_collected_revenue",
        "refunds": "refund_amount",
    },
    "gold_occupancy_daily": {"revenue": "realized_revenue", "tickets": "booked_seats"},
    "gold_operational_health_daily": {
        "revenue": "realized_revenue",
        "refunds": "refund_amount",
        "tickets": "booked_seats",
    },
}


def gold_revenue_tie_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each published gold table's revenue, refunds and tickets with the booking fact table, to the cent."""
    lakehouse = publish_gold(spark, data_dir, Warehouse.for_output(spark, output_dir))
    fact_measures = {
        "revenue": "realized_revenue",
        "refunds": "effective_refund_amount",
        "tickets": value_or_zero(IS_SOLD, "tickets_count"),
    }
    gold_totals_df = union_all(
        _compute_totals(lakehouse[table_name], measures, "gold_cents").withColumn(
            "table_name", lit(table_name)
        )
        for table_name, measures in GOLD_MEASURES.items()
    )
    return gold_totals_df.join(
        _compute_totals(lakehouse["silver_bookings"], fact_measures, "silver_cents"),
        "measure",
    ).select(
        "table_name",
        "measure",
        from_cents("gold_cents").alias("gold_total"),
        from_cents("silver_cents").alias("silver_total"),
        expr("gold_cents = silver_cents AS is_tied"),
    )


def _compute_totals(
    df: DataFrame, measures: dict[str, Column | str], value_col: str
) -> DataFrame:
    totals_df = summarize(
        df,
        [],
        **{
            measure: zeroifnull(sum_cents(value)) for measure, value in measures.items()
        },
    )
    return totals_df.unpivot([], list(measures), "measure", value_col)


def payment_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much multi-payment bookings inflate tickets, gross value and discounts, per booking date.

    The booking fact table repeats a booking for each payment, and the daily revenue table sums all those rows.
    """
    is_extra_row = f"NOT {IS_LEAD}"
    is_confirmed = "booking_status = 'CONFIRMED'"
    return summarize(
        Lakehouse.open(spark, data_dir)["silver_bookings"],
        ["booking_date"],
        bookings_count=count_if(IS_LEAD),
        multi_payment_bookings=f"count(DISTINCT if({is_extra_row}, booking_id, NULL))",
        extra_rows=count_if(is_extra_row),
        excess_tickets=F.sum(
            value_or_zero(f"{is_extra_row} AND {IS_SOLD}", "tickets_count")
        ),
        excess_gross_value=zeroifnull(
            sum_money(
                value_or_zero(f"{is_extra_row} AND {is_confirmed}", "gross_amount")
            )
        ),
        excess_discount=zeroifnull(
            sum_money(value_or_zero(is_extra_row, "discount_amount"))
        ),
    )
