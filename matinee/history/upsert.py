"""Incremental upserts into the payment fact table, without rescanning the feed's history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matinee import settings
from matinee.operators.frames import union_all
from matinee.operators.merge import DELETED, new_winners, rows_with_keys, upsert
from matinee.plans.lakehouse import Lakehouse
from matinee.plans.records import (
    PARSED_UPDATED_AT,
    parse_versions,
    to_typed_records,
    get_version_order_columns,
)
from matinee.plans.rulebook import build_ingest_rules
from matinee.plans.silver import PAYMENT_COLUMNS, with_payment_outcome
from matinee.plans.tables import TABLES
from matinee.sources.feeds import PAYMENTS
from matinee.sources.scratch import materialized
from matinee.sources.warehouse import Warehouse

MERGED_PAYMENTS = "silver_payments_merged"
INVALID_VERSIONS = "invalid_payment_versions"

# Stored rows keep the raw payment timestamp string so they can be ranked against incoming versions.
_STORED_COLUMN_NAMES = {
    PARSED_UPDATED_AT: "updated_at",
    "payment_ts": "payment_ts_text",
}
_VERSION_ORDER = [
    _STORED_COLUMN_NAMES.get(name, name) for name in get_version_order_columns(PAYMENTS)
]


def merge_payments(warehouse: Warehouse, batch: DataFrame, batch_no: int) -> None:
    """Merge a batch of delivered records into the payments table, applying inserts, updates and deletes.

    The merge is idempotent, and the result equals ``silver_payments`` computed over all batches so far. Only payments
    in the batch are ranked, and only delivery date partitions that lose a row are rewritten. Each payment's latest
    invalid version is kept in a separate table, where it acts as a tombstone that suppresses older valid versions.
    """
    is_valid = TABLES["silver_payments"].rules.all_pass()
    key = PAYMENTS.key
    with materialized(
        warehouse.spark, _to_stored_schema(batch, batch_no), "batch"
    ) as incoming:
        latest_invalid = new_winners(
            warehouse, INVALID_VERSIONS, incoming.filter(~is_valid), key, _VERSION_ORDER
        )
        upsert(warehouse, INVALID_VERSIONS, latest_invalid, [key], "delivery_date")
        candidates = union_all(
            [incoming, rows_with_keys(warehouse, INVALID_VERSIONS, incoming, [key])]
        )
        updates = new_winners(
            warehouse, MERGED_PAYMENTS, candidates, key, _VERSION_ORDER
        )
        upsert(
            warehouse,
            MERGED_PAYMENTS,
            updates.withColumn(DELETED, ~is_valid),
            [key],
            "delivery_date",
        )


def silver_payments_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_starts: Sequence[date] | None = None,
) -> DataFrame:
    """Load the payment fact table by upserting the delivered payments batch by batch.

    A new batch begins at each date in ``batch_starts``. The defaults are the last month start before the cutoff date,
    and the cutoff date itself.
    """
    if batch_starts is None:
        cutoff = settings.get_cutoff_date(spark)
        batch_starts = [(cutoff - timedelta(days=1)).replace(day=1), cutoff]
    warehouse = Warehouse.for_output(spark, output_dir)
    remaining = Lakehouse.open(spark, data_dir)["bronze_payments"]
    for batch_no, next_start in enumerate(batch_starts, start=1):
        merge_payments(
            warehouse, remaining.filter(col("delivery_date") < next_start), batch_no
        )
        remaining = remaining.filter(col("delivery_date") >= next_start)
    merge_payments(warehouse, remaining, len(batch_starts) + 1)
    return warehouse.read(MERGED_PAYMENTS).select(*PAYMENT_COLUMNS, "batch_no")


def _to_stored_schema(batch: DataFrame, batch_no: int) -> DataFrame:
    versions = parse_versions(build_ingest_rules(PAYMENTS).enforce(batch), PAYMENTS)
    lineage_columns = {"batch_no": lit(batch_no), "payment_ts_text": col("payment_ts")}
    payments = with_payment_outcome(
        to_typed_records(versions.withColumns(lineage_columns), PAYMENTS)
    )
    return payments.select(*PAYMENT_COLUMNS, "delivery_date", *lineage_columns)
