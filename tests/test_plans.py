"""Tests for the physical plan properties that the core tables need in order to scale."""

from __future__ import annotations

import re

import pytest

from matinee.plans.lakehouse import Lakehouse
from matinee.plans.tables import GOLD_TABLES


@pytest.fixture(scope="module", params=["plain", "salted"])
def lakehouse(request, spark, sample_dir) -> Lakehouse:
    """Open the sample tables in a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    if request.param == "salted":
        session.conf.set("spark.matinee.hotKeyRows", "500")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return Lakehouse.open(session, sample_dir)


@pytest.fixture
def plan_of(lakehouse, capsys):
    def get_physical_plan(table: str) -> str:
        lakehouse[table].explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("table", [table.name for table in GOLD_TABLES])
def test_gold_avoids_python_udfs_and_cross_joins_and_broadcasts_only_salt_counts(
    plan_of, table
):
    plan = plan_of(table)
    assert re.findall("Python|Pandas|NestedLoop|Cartesian|Expand", plan) == []
    assert all(
        "[_key_hash#" in join for join in re.findall("BroadcastHashJoin.*", plan)
    )


def test_versions_are_partially_deduplicated_before_shuffle(plan_of):
    steps = re.findall(
        r"Exchange|(?<=row_number\(\), 1, )\w+", plan_of("silver_payments")
    )
    assert steps == ["Final", "Exchange", "Partial"]


def test_revenue_scans_prune_columns_and_push_down_filters(plan_of):
    scans = "\n".join(
        line
        for line in plan_of("gold_revenue_daily").splitlines()
        if "FileScan" in line
    )
    assert re.findall("raw_customers|payment_reference|customer_city", scans) == []
    assert "IsNotNull(booking_id), IsNotNull(show_id)" in scans


@pytest.mark.parametrize("table", [table.name for table in GOLD_TABLES])
def test_gold_counts_bookings_without_grouping_by_booking_id(plan_of, table):
    assert re.findall(r"Aggregate\(keys?=\[[^\]]*booking_id", plan_of(table)) == []


def test_booking_payment_join_adds_no_extra_shuffle(plan_of):
    assert plan_of("silver_bookings").count("Exchange hashpartitioning(booking_id") == 2
