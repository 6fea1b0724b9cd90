"""Landing files and their way into bronze. The damaged lines in this module are made up for the tests."""

from __future__ import annotations

import gzip
import os
import shutil
from datetime import date, datetime, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from matinee.plans import bronze as storing
from matinee.plans.lakehouse import Lakehouse
from matinee.sources.feeds import BOOKINGS, THEATERS
from matinee.sources.landing import LINES_PER_FILE, LandingZone, summarize_export
from matinee.sources.warehouse import Warehouse
from matinee.streaming import ingest as ingesting
from tests.builders import booking, make_feed_df, write_landing_file, theater
from tests.comparing import assert_same_rows, collect_by_key, collect_dicts
from tests.failing import FailingWarehouse

REQUIRED_FIELDS_JSON = '"booking_id": "B", "show_id": "S"'
MALFORMED_LINES = [
    f"{{{REQUIRED_FIELDS_JSON}",
    f'{{{REQUIRED_FIELDS_JSON}, "coupon_code": "cut off}}',
    f"{{{REQUIRED_FIELDS_JSON}}} and more",
    f"{{{REQUIRED_FIELDS_JSON}}}{{{REQUIRED_FIELDS_JSON}}}",
    f"{{{REQUIRED_FIELDS_JSON}}}, {{{REQUIRED_FIELDS_JSON}}}",
    f"{{{REQUIRED_FIELDS_JSON}}}}}",
    f"{{{REQUIRED_FIELDS_JSON},}}",
    f"{{{REQUIRED_FIELDS_JSON} oops}}",
    f'{{{REQUIRED_FIELDS_JSON} "tickets_count": 2}}',
    f'{{{REQUIRED_FIELDS_JSON}, "net_amount": NaN}}',
    f"[{{{REQUIRED_FIELDS_JSON}}}]",
    "{'booking_id': 'B', 'show_id': 'S'}",
    "null",
    "42",
    "upstream timed out",
]


def ingest_bookings(landing, warehouse, **options):
    ingesting.ingest(landing, warehouse, [BOOKINGS], **options)
    return warehouse.read("bronze_bookings")


def ids(df) -> list[str]:
    return sorted(row["booking_id"] for row in collect_dicts(df))


def test_exported_records_round_trip_to_bronze(spark, landing, warehouse):
    edge_case = booking(
        "",
        coupon_code='line\nbreak\r "quoted" \\ }, \u2028 😀',
        booked_at="n/a",
        tickets_count=2**63 - 1,
    )
    valid_records = [
        edge_case,
        edge_case,
        booking(
            "007",
            show_id=" ",
            net_amount=-1e-7,
            coupon_code="x" * 40_000,
            updated_at=None,
        ),
    ]
    landing.export(
        {
            "bookings": make_feed_df(
                spark,
                BOOKINGS,
                [*valid_records, booking(None), booking(None, show_id=None)],
            )
        }
    )
    bronze_df = ingest_bookings(landing, warehouse)
    assert_same_rows(
        bronze_df.drop("_source_file", "_ingested_at"),
        make_feed_df(spark, BOOKINGS, valid_records),
    )
    rule_counts = warehouse.notes("bronze_bookings")["rule_counts"]
    assert rule_counts == {
        "checked_rows": 5,
        "dropped_rows": 2,
        "booking_id_present": 2,
        "show_id_present": 1,
    }


def test_second_export_replaces_first(spark, landing):
    LandingZone(spark, landing.root).export(
        {"theaters": make_feed_df(spark, THEATERS, [theater("old")])}
    )
    latest_df = make_feed_df(
        spark, THEATERS, [theater("001", city="😀\n"), theater(None, city="")]
    )
    landing.export({"theaters": latest_df})
    assert_same_rows(landing.read_export(THEATERS), latest_df)
    totals = collect_by_key(
        summarize_export(landing, [THEATERS]),
        "column_name",
        "line_count",
        "value_count",
        "text_length",
    )
    assert (totals["theater_id"], totals["city"], totals["is_active"]) == (
        (2, 1, 3),
        (2, 2, 2),
        (2, 2, None),
    )


def test_export_supersedes_previous_export_without_deleting_files(
    spark, landing, warehouse
):
    upstream_file = write_landing_file(landing, BOOKINGS, booking("delivered"))
    for booking_id in ("first", "second"):
        LandingZone(spark, landing.root).export(
            {"bookings": make_feed_df(spark, BOOKINGS, [booking(booking_id)])}
        )
        ingested_ids = ids(ingest_bookings(landing, warehouse))
    assert ingested_ids == ["delivered", "first", "second"]
    assert ids(ingest_bookings(landing, warehouse, from_scratch=True)) == [
        "delivered",
        "second",
    ]
    [replaced_path] = landing.replaced_exports(BOOKINGS)
    assert upstream_file.exists() and ids(spark.read.json(replaced_path)) == ["first"]


def test_export_failure_in_one_feed_leaves_all_feeds_unchanged(spark, landing):
    landing.export({"bookings": make_feed_df(spark, BOOKINGS, [booking()])})
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('made-up failure')) AS theater_id"
    )
    with pytest.raises(Exception, match="made-up failure"):
        landing.export(
            {"bookings": make_feed_df(spark, BOOKINGS, []), "theaters": failing_df}
        )
    assert (
        ids(landing.read_export(BOOKINGS))
        == ids(landing.read_records(BOOKINGS))
        == ["B1"]
    )


def test_large_export_is_split_into_compressed_files(spark, landing):
    df = spark.range(LINES_PER_FILE + 1, numPartitions=1).selectExpr(
        "string(id) AS booking_id", "'S' AS show_id"
    )
    landing.export({"bookings": df})
    compressed = [
        path.read_bytes()
        for path in Path(landing.root.removeprefix("file:")).rglob("part-*")
    ]
    decompressed = list(map(gzip.decompress, compressed))
    assert sorted(content.count(b"\n") for content in decompressed) == [
        1,
        LINES_PER_FILE,
    ]
    assert 5 * sum(map(len, compressed)) < sum(map(len, decompressed))
    assert landing.read_export(BOOKINGS).distinct().count() == LINES_PER_FILE + 1


@pytest.mark.parametrize(
    ("count", "expected"), [(0, [""]), (2, ["0", "1"]), (7, ["01", "23", "45", "6"])]
)
def test_delivery_is_split_into_files_preserving_row_order(
    spark, landing, count, expected
):
    df = spark.range(count, numPartitions=1).selectExpr("string(id) AS booking_id")
    landing.deliver(BOOKINGS, df, min_files=3)
    decompressed = [
        gzip.decompress(path.read_bytes())
        for path in Path(landing.root.removeprefix("file:")).rglob("part-*")
    ]
    assert (
        sorted(
            "".join(filter(str.isdigit, content.decode())) for content in decompressed
        )
        == expected
    )


def test_ingests_uncompressed_and_compressed_files_together(spark, landing, warehouse):
    uncompressed_session = spark.newSession()
    uncompressed_session.conf.set("spark.matinee.landingCompression", "none")
    for session, booking_id in ((uncompressed_session, "plain"), (spark, "packed")):
        landing.deliver(
            BOOKINGS, make_feed_df(session, BOOKINGS, [booking(booking_id)])
        )
    source_files = collect_by_key(
        ingest_bookings(landing, warehouse), "booking_id", "_source_file"
    )
    assert {
        booking_id: Path(path).suffix for booking_id, path in source_files.items()
    } == {"plain": ".json", "packed": ".gz"}


def test_landing_root_is_configurable(spark, tmp_path):
    session = spark.newSession()
    assert LandingZone(session).folder(BOOKINGS).endswith("/matinee/landing/bookings")
    session.conf.set("spark.matinee.landingRoot", f"{tmp_path}/")
    assert LandingZone(session).folder(BOOKINGS) == f"file:{tmp_path}/bookings"


def test_ingests_each_file_exactly_once_regardless_of_age(landing, warehouse):
    assert ids(ingest_bookings(landing, warehouse)) == []
    write_landing_file(landing, BOOKINGS, booking("B1"))
    assert ids(ingest_bookings(landing, warehouse)) == ["B1"]
    os.utime(
        write_landing_file(landing, BOOKINGS, booking("B1"), booking("B2")),
        (86_400, 86_400),
    )
    assert ids(ingest_bookings(landing, warehouse)) == ["B1", "B1", "B2"]
    version = warehouse.current("bronze_bookings")
    ingest_bookings(landing, warehouse)
    assert warehouse.current("bronze_bookings") == version


@pytest.mark.parametrize("after_publishing", [False, True])
def test_failed_ingest_resumes_without_data_loss_or_duplicates(
    landing, warehouse, after_publishing
):
    for i in range(3):
        write_landing_file(landing, BOOKINGS, booking(f"B{i}"))
    with pytest.raises(StreamingQueryException, match=FailingWarehouse.MESSAGE):
        ingest_bookings(
            landing,
            FailingWarehouse(warehouse, "bronze_bookings", 3, after_publishing),
            files_per_batch=1,
        )
    assert warehouse.read("bronze_bookings").count() == 1 + after_publishing
    write_landing_file(landing, BOOKINGS, booking("B3"))
    assert ids(ingest_bookings(landing, warehouse)) == ["B0", "B1", "B2", "B3"]


def test_backlog_is_ingested_in_batches_of_configured_size(spark, landing, warehouse):
    session = spark.newSession()
    files = [write_landing_file(landing, BOOKINGS, booking(f"B{i}")) for i in range(3)]
    session.conf.set("spark.matinee.batchBytes", str(2 * files[0].stat().st_size))
    assert ids(ingest_bookings(LandingZone(session, landing.root), warehouse)) == [
        "B0",
        "B1",
        "B2",
    ]
    assert warehouse.notes("bronze_bookings")["batch_id"] == 1


def test_restart_tolerates_file_deleted_after_failure(landing, warehouse):
    deleted_file = write_landing_file(
        landing, BOOKINGS, booking("B1"), name="100% gone.jsonl"
    )
    write_landing_file(landing, BOOKINGS, "")
    with pytest.raises(StreamingQueryException, match=FailingWarehouse.MESSAGE):
        ingest_bookings(landing, FailingWarehouse(warehouse, "bronze_bookings", 2))
    deleted_file.unlink()
    write_landing_file(landing, BOOKINGS, booking("B2"))
    assert ids(ingest_bookings(landing, warehouse)) == ["B2"]
    assert warehouse.version("bronze_bookings", 2).notes["vanished_files"] == [
        f"file://{deleted_file}"
    ]


@pytest.mark.parametrize("lost", ["_progress", "000000003.json"])
def test_checkpoint_and_table_mismatch_raises(
    spark, landing, warehouse, tmp_path, lost
):
    for booking_id in ("B1", "B2"):
        write_landing_file(landing, BOOKINGS, booking(booking_id))
        ingest_bookings(landing, warehouse)
    ignore_lost_files = shutil.ignore_patterns(lost)
    backup_dir = shutil.copytree(
        warehouse.root.removeprefix("file:"), tmp_path / "old", ignore=ignore_lost_files
    )
    write_landing_file(landing, BOOKINGS, booking("B3"))
    with pytest.raises(RuntimeError, match="checkpoint"):
        ingest_bookings(landing, Warehouse(spark, str(backup_dir)))
    assert ids(
        ingest_bookings(landing, Warehouse(spark, str(backup_dir)), from_scratch=True)
    ) == ["B1", "B2", "B3"]


def test_changing_landing_zone_requires_full_refresh(
    spark, landing, warehouse, tmp_path
):
    write_landing_file(landing, BOOKINGS, booking("B1"))
    ingest_bookings(landing, warehouse)
    other_landing = LandingZone(spark, str(tmp_path / "other"))
    write_landing_file(other_landing, BOOKINGS, booking("B2"))
    with pytest.raises(ValueError, match="full refresh"):
        ingest_bookings(other_landing, warehouse)
    assert ids(ingest_bookings(other_landing, warehouse, from_scratch=True)) == ["B2"]


def test_malformed_lines_are_dropped_and_type_mismatches_become_null(
    landing, warehouse
):
    mistyped_records = [
        booking("word", tickets_count="two"),
        booking("quoted", tickets_count=2.5, net_amount="210"),
    ]
    write_landing_file(
        landing,
        BOOKINGS,
        "",
        " \t",
        *MALFORMED_LINES,
        *mistyped_records,
        '  {"show_id" : 7, "booking_id":"\\u0041"} ',
    )
    assert collect_by_key(
        ingest_bookings(landing, warehouse),
        "booking_id",
        "show_id",
        "tickets_count",
        "net_amount",
    ) == {
        "word": ("S1", None, 210.0),
        "quoted": ("S1", None, None),
        "A": ("7", None, None),
    }
    assert warehouse.notes("bronze_bookings")["line_counts"]["malformed_lines"] == len(
        MALFORMED_LINES
    )


def test_quarantined_lines_persist_after_source_file_is_deleted(landing, warehouse):
    source_file = write_landing_file(
        landing, BOOKINGS, booking(), booking("B2", show_id=None), "cut {"
    )
    ingest_bookings(landing, warehouse)
    _, rejected_line, malformed_line = source_file.read_text().splitlines()
    source_file.unlink()
    quarantined_df = storing.read_quarantined_lines(
        warehouse, warehouse.current("bronze_bookings")
    )
    assert collect_by_key(quarantined_df, "line_text", "reason") == {
        rejected_line: "show_id_present",
        malformed_line: "malformed",
    }
    delivered_df = Lakehouse.published(warehouse).delivered(BOOKINGS)
    assert collect_by_key(delivered_df, "booking_id", "delivery_date") == dict.fromkeys(
        ["B1", "B2"], date(2025, 1, 10)
    )
    write_landing_file(landing, BOOKINGS, "nothing but junk")
    ingest_bookings(landing, warehouse)
    assert warehouse.unused_folders("bronze_bookings") == []


def test_schema_evolution_adds_columns_with_nulls_for_existing_rows(landing, warehouse):
    write_landing_file(landing, BOOKINGS, booking("old", never_filled=None))
    declared_types = dict(ingest_bookings(landing, warehouse).dtypes)
    write_landing_file(
        landing,
        BOOKINGS,
        booking(
            "first",
            points=3,
            rate=1,
            terminal=7,
            is_gift=True,
            never_filled=None,
            **{"seat.row": {"a": 1}},
        ),
        booking(
            "second", rate=1.5, terminal="kiosk", Show_Id="twin", _source_file="theirs"
        ),
    )
    bronze_df = ingest_bookings(landing, warehouse)
    added_types = {"points": "bigint", "rate": "double", "is_gift": "boolean"}
    added_types |= dict.fromkeys(
        ["terminal", "seat.row", "Show_Id_", "_source_file_"], "string"
    )
    assert dict(bronze_df.dtypes) == declared_types | added_types
    assert collect_by_key(
        bronze_df,
        "booking_id",
        "points",
        "rate",
        "terminal",
        "seat.row",
        "show_id",
        "Show_Id_",
    ) == {
        "old": (None, None, None, None, "S1", None),
        "first": (3, 1.0, "7", '{"a":1}', "S1", None),
        "second": (None, 1.5, "kiosk", None, "S1", "twin"),
    }


@pytest.mark.parametrize("batching", ["one batch", "a batch each", "a run each"])
def test_type_widening_preserves_values_regardless_of_batching(
    landing, warehouse, batching
):
    records = [
        booking("B1", fx_rate=1, terminal=7, code=2**62 + 1, gift=True),
        booking("B2", fx_rate=83.25, terminal="T-9", code=2.5),
        booking("B3", code="x", gift=1),
        booking(None, fx_rate="only in a rejected line", unheard_of=1),
    ]
    for record in records:
        write_landing_file(landing, BOOKINGS, record)
        if batching == "a run each":
            ingest_bookings(landing, warehouse)
    bronze_df = ingest_bookings(
        landing, warehouse, files_per_batch=1 if batching == "a batch each" else None
    )
    assert (
        dict(bronze_df.dtypes)["fx_rate"] == "double"
        and "unheard_of" not in bronze_df.columns
    )
    assert collect_by_key(
        bronze_df, "booking_id", "fx_rate", "terminal", "code", "gift"
    ) == {
        "B1": (1.0, "7", str(2**62 + 1), "true"),
        "B2": (83.25, "T-9", "2.5", None),
        "B3": (None, None, "x", "1"),
    }


def test_undeclared_fields_beyond_column_limit_are_ingested_without_data_loss(
    landing, warehouse
):
    field_names = [
        "",
        "`",
        "${env:HOME}",
        "'\\",
        "_added",
        "_load",
        *(f"field {i}" for i in range(995)),
    ]
    write_landing_file(
        landing,
        BOOKINGS,
        booking("wide", **dict.fromkeys(field_names, 1)),
        booking("plain"),
    )
    assert ids(ingest_bookings(landing, warehouse)) == ["plain", "wide"]
    write_landing_file(landing, BOOKINGS, booking("later", one_more="kept"))
    assert (
        len(ingest_bookings(landing, warehouse).columns)
        == len(BOOKINGS.column_types) + 2 + storing.MAX_ADDED_COLUMNS
    )
    undeclared_df = storing.read_undeclared_values(
        warehouse, warehouse.current("bronze_bookings"), BOOKINGS
    )
    expected = dict.fromkeys(field_names, (1.0, None)) | {"one_more": (None, "kept")}
    assert (
        collect_by_key(undeclared_df, "field_name", "number_value", "text_value")
        == expected
    )


def test_delivery_date_resolves_from_partition_path_then_record_then_file_mtime(
    landing, warehouse
):
    write_landing_file(
        landing, BOOKINGS, booking("folder"), name="delivery_date=2025-03-01/part.jsonl"
    )
    unpartitioned_file = write_landing_file(
        landing, BOOKINGS, booking("record"), booking("file", delivery_date=None)
    )
    os.utime(
        unpartitioned_file,
        (0, datetime(2025, 4, 1, 1, tzinfo=timezone.utc).timestamp()),
    )
    expected = {
        "folder": date(2025, 3, 1),
        "record": date(2025, 1, 10),
        "file": date(2025, 4, 1),
    }
    assert (
        collect_by_key(
            ingest_bookings(landing, warehouse), "booking_id", "delivery_date"
        )
        == expected
    )
    assert (
        collect_by_key(landing.read_records(BOOKINGS), "booking_id", "delivery_date")
        == expected
    )
