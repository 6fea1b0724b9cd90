"""Access core tables by name, reading them from storage or deriving them from their inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from matinee import settings
from matinee.functions.times import month_start
from matinee.operators.skew import HotKeys, count_hot_keys, find_hot_keys
from matinee.plans.bronze import read_rejected_records
from matinee.plans.tables import (
    BUILD_STAGES,
    MONTH_COLUMN,
    SILVER_TABLES,
    TABLES,
    Table,
)
from matinee.session import parquet_timestamp_micros, run_concurrently
from matinee.sources.extracts import read_extract
from matinee.sources.feeds import Feed
from matinee.sources.scratch import materialize
from matinee.sources.warehouse import TableVersion, Warehouse

_SKEWED_JOIN_KEYS = [key for table in SILVER_TABLES for key in table.skewed]


class Lakehouse:
    """Provides the seventeen core tables for one set of raw feed records.

    ``lakehouse["silver_shows"]`` reads the table from ``stored`` if it is published there. Otherwise it returns
    a lazy plan over the table's inputs, so Spark reads only the data that the caller uses.

    Args:
        spark: The Spark session.
        read_feed: Returns all raw records of a feed, with the declared schema.
        stored: The warehouse to check for published tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_feed: Callable[[Feed], DataFrame],
        stored: Warehouse | None = None,
    ):
        self.spark = spark
        self.delivered = read_feed
        self._stored = stored
        self._versions: dict[str, TableVersion | None] = {}
        self._read: dict[str, DataFrame] = {}
        self._unchecked: dict[str, DataFrame] = {}
        self._hot: dict[tuple[str, ...], HotKeys] = {}

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> Lakehouse:
        """Open a directory that contains either tables published by a refresh or feed extracts."""
        warehouse = Warehouse(spark, data_dir)
        if TABLES.keys() & warehouse.names():
            return cls.published(warehouse)
        return cls(spark, partial(read_extract, spark, data_dir))

    @classmethod
    def published(cls, warehouse: Warehouse) -> Lakehouse:
        """Open a warehouse's tables. Raw records are the union of bronze rows and rows rejected at ingestion."""

        def read_feed(feed: Feed) -> DataFrame:
            if (version := lakehouse._version(f"bronze_{feed.name}")) is None:
                raise LookupError(
                    f"The {feed.name} feed has not been ingested under {warehouse.root}."
                )
            accepted_df = lakehouse[version.table].select(*feed.column_types)
            return accepted_df.unionByName(
                read_rejected_records(warehouse, version, feed)
            )

        lakehouse = cls(warehouse.spark, read_feed, warehouse)
        return lakehouse

    def before(self, cutoff_date: date) -> Lakehouse:
        """Return a point-in-time view derived from the bronze records delivered before ``cutoff_date``."""
        return Lakehouse(
            self.spark,
            lambda feed: self[f"bronze_{feed.name}"].filter(
                col("delivery_date") < cutoff_date
            ),
        )

    def between(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Filter a partitioned table to an inclusive date range, pruning the partitions outside it."""
        table = TABLES[name]
        df = self[name].filter(col(table.dated_by).between(start_date, end_date))
        return (
            df.filter(col(MONTH_COLUMN).between(month_start(lit(start_date)), end_date))
            if MONTH_COLUMN in table.internal
            else df
        )

    def __getitem__(self, name: str) -> DataFrame:
        if not self.is_stored(name):
            table = TABLES[name]
            return table.stored_columns(table.rules.enforce(self.unchecked(name)))
        if name not in self._read:
            self._read[name] = self._stored.rows(self._version(name))
        return self._read[name]

    def is_stored(self, name: str) -> bool:
        """Return whether a table is read from storage rather than derived."""
        return name in self._read or self._version(name) is not None

    def compute_once(self, name: str, columns: Sequence[str]) -> None:
        """Materialize ``columns`` of a table that is not stored, so that consumers do not recompute it."""
        if not self.is_stored(name):
            self._read[name] = materialize(self[name].select(*columns), name)

    def unchecked(self, name: str) -> DataFrame:
        """Return a table's rows before its own data quality rules are applied."""
        if name not in self._unchecked:
            table = TABLES[name]
            self._unchecked[name] = (
                table.build(*self._arguments(table))
                if table.build
                else self.delivered(table.feed)
            )
        return self._unchecked[name]

    def payment_attempts(self) -> DataFrame:
        """Return ``silver_payments`` without ``payment_reference``, its widest column, which no other table uses.

        That column is the final deduplication tiebreaker, so Spark would not prune it from a derived table.
        It cannot affect the other columns, and replacing it with a literal keeps it out of the scan and the shuffle.
        """
        source = self
        if not self.is_stored("silver_payments"):
            pruned_df = self["bronze_payments"].withColumn("payment_reference", lit(""))
            source = Lakehouse(self.spark, lambda _: pruned_df)
        return source["silver_payments"].drop("payment_reference")

    def hot_keys(self, name: str, *columns: str) -> HotKeys:
        """Return the values of ``columns`` that are frequent enough to cause skew. Bronze is the cheapest to scan."""
        if (name, *columns) in _SKEWED_JOIN_KEYS:
            self._count_join_keys(name)
        elif (name, *columns) not in self._hot:
            [self._hot[(name, *columns)]] = find_hot_keys(self[name], columns)
        return self._hot[(name, *columns)]

    def store_key_counts(self) -> None:
        """Persist the hot join keys of each new bronze version to ``<table>_hot_keys`` for downstream jobs."""

        def persist_counts(name: str) -> None:
            if self._stored_key_counts(name) is None:
                counts_df, totals = count_hot_keys(
                    {key: self[name].select(key) for key in _get_skewed_join_keys(name)}
                )
                staged = self._stored.stage(f"{name}_hot_keys", counts_df)
                self._stored.publish(
                    staged, counted=self._counting_basis(name), totals=totals.get
                )

        run_concurrently(
            self.spark, persist_counts, {name for name, _ in _SKEWED_JOIN_KEYS}
        )

    def is_up_to_date(self, name: str) -> bool:
        """Return whether a table is stored and was built from the current versions of its inputs."""
        version = self._version(name)
        return version is not None and version.notes.get(
            "built_from"
        ) == self._input_versions(name)

    def publish(self, warehouse: Warehouse, table_names: Iterable[str]) -> None:
        """Build silver and gold tables in dependency order and store them with their rule counts.

        The tables of a stage are published only after all of them are written, so a failed job leaves the
        five gold tables unchanged. Subsequent reads through this instance use the stored tables.
        """
        table_names = set(table_names)
        for stage in BUILD_STAGES:
            tables = [table for table in stage if table.name in table_names]
            with parquet_timestamp_micros(self.spark):
                write_results = run_concurrently(
                    self.spark, partial(self._write, warehouse), tables
                )
            for table, (staged, rule_counts) in zip(tables, write_results, strict=True):
                build_metadata = {
                    "rule_counts": rule_counts,
                    "built_from": self._input_versions(table.name),
                }
                version = warehouse.publish(
                    staged, **build_metadata, **table.metadata(self.spark)
                )
                self._versions[table.name], self._read[table.name] = (
                    version,
                    warehouse.rows(version),
                )

    def _count_join_keys(self, name: str) -> None:
        join_keys = _get_skewed_join_keys(name)
        if (name, join_keys[0]) in self._hot:
            return
        if version := self._stored_key_counts(name):
            hot_key_sets = [
                HotKeys.labelled(
                    key, self._stored.rows(version), version.notes["totals"]
                )
                for key in join_keys
            ]
        else:
            hot_key_sets = find_hot_keys(self[name], *join_keys)
        self._hot.update(
            {
                (name, key): hot_keys
                for key, hot_keys in zip(join_keys, hot_key_sets, strict=True)
            }
        )

    def _stored_key_counts(self, name: str) -> TableVersion | None:
        counts_version = self._version(name) and self._stored.current(
            f"{name}_hot_keys"
        )
        return (
            counts_version
            if counts_version
            and counts_version.notes["counted"] == self._counting_basis(name)
            else None
        )

    def _counting_basis(self, name: str) -> dict:
        threshold = settings.get_hot_key_threshold(self.spark)
        return {
            "version": self._version(name).number,
            "keys": _get_skewed_join_keys(name),
            "hot_key_rows": threshold,
        }

    def _arguments(self, table: Table) -> list[DataFrame | HotKeys]:
        run_concurrently(self.spark, self._count_join_keys, _get_skewed_sources(table))
        return [
            *map(self._as_input, table.inputs),
            *(self._hot[key] for key in table.skewed),
        ]

    def _as_input(self, name: str) -> DataFrame:
        return self.payment_attempts() if name == "silver_payments" else self[name]

    def _version(self, name: str) -> TableVersion | None:
        """Return a table's stored version, pinned on first access even if other jobs publish a newer one."""
        if name not in self._versions:
            self._versions.setdefault(
                name, self._stored.current(name) if self._stored else None
            )
        return self._versions[name]

    def _input_versions(self, name: str) -> dict[str, int]:
        return {
            version.table: version.number
            for version in map(self._version, TABLES[name].inputs)
            if version
        }

    def _write(
        self, warehouse: Warehouse, table: Table
    ) -> tuple[TableVersion, dict[str, int]]:
        """Build and write a table without repartitioning, since output rows are wide and month partitions are few."""
        unvalidated_df = (
            table.build_whole(*self._arguments(table))
            if table.build_whole
            else self.unchecked(table.name)
        )
        output_df, rule_counts = table.rules.enforce_and_count(
            table.stored_columns(unvalidated_df)
        )
        return (
            warehouse.write(table.name, output_df, table.partition_by),
            rule_counts.get,
        )


def _get_skewed_join_keys(name: str) -> list[str]:
    return [key for table, key in _SKEWED_JOIN_KEYS if table == name]


def _get_skewed_sources(table: Table) -> set[str]:
    return {name for name, _ in table.skewed}
