"""Tests for the intermediate data that jobs write to disk, such as shuffle output."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from matinee.plans.tables import TABLES
from matinee.sources.feeds import PAYMENTS
from matinee.sources.warehouse import Warehouse
from tests.builders import booking, customer, make_lakehouse, payment

ONLY_PAYMENTS = [TABLES["silver_payments"]]


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


class PlanRecordingWarehouse(Warehouse):
    """Warehouse that records the physical plan of each table's latest write."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.plans: dict[str, str] = {}

    def write(self, table, df, *partitioning):
        self.plans[table] = df._jdf.queryExecution().executedPlan().toString()
        return super().write(table, df, *partitioning)


def get_shuffled_columns(df) -> list[set[str]]:
    """Return the column names of each shuffle in the physical plan, including nested struct fields."""
    plan = df._jdf.queryExecution().executedPlan()
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    shuffled_columns = []
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffled_columns.append(
                set(re.findall(r"(\w+):", node.schema().catalogString()))
            )
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffled_columns


class ShuffleRecordingWarehouse(Warehouse):
    """Warehouse that records the columns shuffled by each table's latest write."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.spark, warehouse.root)
        self.shuffled: dict[str, set[str]] = {}

    def write(self, table, df, *partitioning):
        self.shuffled[table] = set().union(*get_shuffled_columns(df))
        return super().write(table, df, *partitioning)


def test_executive_kpis_do_not_shuffle_per_customer_aggregates(spark, warehouse):
    bookings = [
        booking(),
        booking("B2", booked_at="2025-01-05"),
        booking("unpaid", customer_id="C2"),
    ]
    lakehouse = make_lakehouse(
        spark, bookings=bookings, payments=[payment(), payment("P2", booking_id="B2")]
    )
    lakehouse.publish(warehouse, ["silver_shows", "silver_bookings"])
    kpis_df = lakehouse["gold_executive_kpis"]
    assert [
        columns for columns in get_shuffled_columns(kpis_df) if "customer_id" in columns
    ] == [{"customer_id"}]
    assert kpis_df.select("total_bookings", "active_customers").collect() == [(3, 1)]


def test_deduplication_does_not_shuffle_parsed_copies_of_fields(spark):
    [columns] = get_shuffled_columns(
        make_lakehouse(spark, payments=[payment(), payment("P2")])["silver_payments"]
    )
    assert columns == {*PAYMENTS.fields, "delivery_date", "parsed_updated_at"}


class RowRecordingWarehouse(Warehouse):
    """Warehouse that records the DataFrame passed to each table's latest write."""

    def __init__(self, spark, root: str):
        super().__init__(spark, root)
        self.given = {}

    def write(self, table, df, *partitioning):
        self.given[table] = df
        return super().write(table, df, *partitioning)
