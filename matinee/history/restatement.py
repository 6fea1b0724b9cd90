"""Revenue restatement: republish only the date partitions affected by late-arriving or corrected records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, current_timestamp, zeroifnull

from matinee import settings
from matinee.functions.money import from_cents, sum_cents
from matinee.operators.frames import summarize
from matinee.operators.merge import distinct_dates, is_one_of
from matinee.operators.versions import join_snapshots
from matinee.plans.gold import REVENUE_KEYS
from matinee.plans.lakehouse import Lakehouse
from matinee.sources.scratch import materialized
from matinee.sources.warehouse import Warehouse

REPORTED_REVENUE = "reported_revenue_daily"
RESTATEMENTS = "revenue_restatements"


def gold_revenue_restatement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the reported daily revenue and return the restated dates.

    If the reported table does not exist yet, it is initialized with a snapshot as of the cutoff date.
    """
    warehouse = Warehouse.for_output(spark, output_dir)
    lakehouse = Lakehouse.open(spark, data_dir)
    if warehouse.current(REPORTED_REVENUE) is None:
        cutoff_snapshot = lakehouse.before(settings.get_cutoff_date(spark))
        warehouse.replace(
            REPORTED_REVENUE,
            cutoff_snapshot["gold_revenue_daily"],
            partition_by="booking_date",
        )
    return restate_revenue(warehouse, lakehouse["gold_revenue_daily"])


def restate_revenue(warehouse: Warehouse, revenue: DataFrame) -> DataFrame:
    """Overwrite the reported table's partitions that differ from ``revenue``, and log and return the differences."""
    with materialized(warehouse.spark, revenue, "revenue") as revenue:
        differences = diff_daily_revenue(warehouse.read(REPORTED_REVENUE), revenue)
        restatements = warehouse.append(
            RESTATEMENTS, differences.withColumn("restated_at", current_timestamp())
        )
        dates = distinct_dates(restatements, "booking_date")
        warehouse.replace_partitions(
            REPORTED_REVENUE,
            revenue.filter(is_one_of("booking_date", dates)),
            "booking_date",
            dates,
        )
    return restatements.drop("restated_at")


def diff_daily_revenue(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the affected row counts and the old and new revenue for each booking date where the tables differ."""
    joined = join_snapshots(old, new, REVENUE_KEYS)
    old_cents, new_cents = (
        zeroifnull(sum_cents(f"{side}.realized_revenue")) for side in ("old", "new")
    )
    daily_diff = summarize(
        joined.withColumn(
            "booking_date", coalesce("new.booking_date", "old.booking_date")
        ),
        ["booking_date"],
        added_rows="count_if(old IS NULL)",
        removed_rows="count_if(new IS NULL)",
        changed_rows="count_if(old IS NOT NULL AND new IS NOT NULL AND old IS DISTINCT FROM new)",
        old_revenue=from_cents(old_cents),
        new_revenue=from_cents(new_cents),
        revenue_change=from_cents(new_cents - old_cents),
    )
    return daily_diff.filter("added_rows + removed_rows + changed_rows > 0")
