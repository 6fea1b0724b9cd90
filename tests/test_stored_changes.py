"""Tests for diffing two stored table snapshots using row hashes and row positions."""

from __future__ import annotations

from collections import Counter

import pytest

from matinee.operators import versions
from matinee.operators.versions import CHANGE_TYPE, diff_snapshots


@pytest.mark.parametrize("broadcast_rows", [versions.BROADCAST_MARKED_ROWS, 0])
def test_detects_changes_across_all_files_and_blocks(
    spark, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(versions, "BROADCAST_MARKED_ROWS", broadcast_rows)
    key_exprs = ["id DIV 2 AS key", "nullif(id % 2, 0) AS part"]
    old_df = (
        spark.range(0, 5000, 1, 2)
        .filter("id % 11 > 0")
        .selectExpr(*key_exprs, "id AS value")
    )
    new_df = (
        spark.range(0, 7000, 1, 3)
        .filter("id % 13 > 0")
        .selectExpr(*key_exprs, "if(id % 7 = 0, NULL, id) AS value")
    )
    changes_df = diff_snapshots(
        warehouse.replace("t", old_df),
        warehouse.replace("t", new_df),
        ["key", "part"],
        stored=True,
    )
    assert Counter(changes_df.collect()) == Counter(
        diff_snapshots(old_df, new_df, ["key", "part"]).collect()
    )


def test_row_hashes_differ_exactly_when_values_differ(spark, warehouse):
    noon = "TIMESTAMP '2025-01-10 12:00:00Z'"
    # Synthetic data, including the invalid UTF-8. In St. John's, 01:00 occurs twice on 2024-11-03 as DST ends.
    cases = {
        "zero": (f"'a', 'b', 0D, {noon}", f"'a', 'b', double('-0.0'), {noon}"),
        "nulls": ("NULL, NULL, NULL, NULL", "NULL, NULL, NULL, NULL"),
        "empty": (f"NULL, 'b', 1D, {noon}", f"'', 'b', 1D, {noon}"),
        "moved": (f"'a', NULL, 1D, {noon}", f"NULL, 'a', 1D, {noon}"),
        "comma": (f"'a,', 'b', 1D, {noon}", f"'a', ',b', 1D, {noon}"),
        "bytes": (f"string(X'FE'), 'b', 1D, {noon}", f"string(X'FF'), 'b', 1D, {noon}"),
        "last bit": (
            f"'a', 'b', 0.3D, {noon}",
            f"'a', 'b', 0.30000000000000004D, {noon}",
        ),
        "microsecond": (
            f"'a', 'b', 1D, {noon}",
            "'a', 'b', 1D, TIMESTAMP '2025-01-10 12:00:00.000001Z'",
        ),
        "clock": tuple(
            f"'a', 'b', 1D, TIMESTAMP '2024-11-03 0{hour}:30:00Z'" for hour in (3, 4)
        ),
    }
    snapshot_values = [
        ", ".join(f"('{key}', {pair[side]})" for key, pair in cases.items())
        for side in (0, 1)
    ]
    old_df, new_df = (
        warehouse.replace(
            "t", spark.sql(f"VALUES {rows} AS t(key, a, b, amount, seen)")
        )
        for rows in snapshot_values
    )
    changes = (
        diff_snapshots(old_df, new_df, ["key"], stored=True)
        .select("key", CHANGE_TYPE)
        .collect()
    )
    updated_keys = cases.keys() - {"zero", "nulls"}
    assert sorted(changes) == sorted(
        (key, f"update_{image}image")
        for key in updated_keys
        for image in ("pre", "post")
    )
