"""Tests for the daily and rebuild jobs, including their change feeds and catalog."""

from __future__ import annotations

from datetime import date

import pytest
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.tables import GOLD_TABLES
from matinee.quality.lost_records import booking_row_accounting
from matinee.sources.feeds import PAYMENTS
from matinee.sources.warehouse import Warehouse
from matinee.streaming.ingest import ingest
from tests.builders import booking, customer, write_landing_file, payment, show
from tests.comparing import collect_dicts

GOLD_NAMES = [table.name for table in GOLD_TABLES]


class WriteFailingWarehouse(Warehouse):
    def __init__(self, warehouse: Warehouse, table: str):
        super().__init__(warehouse.spark, warehouse.root, warehouse.database)
        self._fatal = table

    def write(self, table, df, *partition_cols):
        if table == self._fatal:
            df = df.selectExpr("*", "string(raise_error('made-up failure')) AS fault")
        return super().write(table, df, *partition_cols)


def read_revenue(warehouse: Warehouse) -> float:
    return warehouse.read("gold_executive_kpis").first().realized_revenue


def test_batch_ingested_during_build_leaves_table_stale(landing, warehouse):
    def ingest_payment(payment_id: str) -> None:
        write_landing_file(landing, PAYMENTS, payment(payment_id))
        ingest(landing, warehouse, [PAYMENTS])

    ingest_payment("read")
    lakehouse = Lakehouse.published(warehouse)
    lakehouse.unchecked("silver_payments")
    ingest_payment("missed")
    lakehouse.publish(warehouse, ["silver_payments"])
    assert warehouse.read("silver_payments").count() == 1
    assert not Lakehouse.published(warehouse).is_up_to_date("silver_payments")
