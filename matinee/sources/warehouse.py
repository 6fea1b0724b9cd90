"""Versioned Parquet tables with staged writes and atomic publishing.

Spark's overwrite mode deletes a table's data before writing, so a failed job leaves the table empty. Here
every write goes to a new ``_load=...`` folder, and a small JSON manifest under ``_versions`` then lists the
folders that make up the table. Until that manifest exists, readers see the previous version. Nothing is ever
deleted, which also keeps older versions readable for change feeds. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee import settings
from matinee.sources.files import HadoopFileSystem, generate_unique_name
from matinee.sources.scratch import create_scratch_folder

LOAD_COLUMN = "_load"
# Flags quarantined rows, which are written and published with a table but excluded from its contents.
QUARANTINE_COLUMN = "_set_aside"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# ISO date string, or None for the null partition. Feeds contain placeholder dates outside the range of datetime.date.
PartitionDate = str | None


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one table version.

    Attributes:
        table: Table name.
        number: Version number, starting at 1.
        schema: Stored schema, as ``StructType.jsonValue()``. Columns added later read as null in older folders.
        folders: Data folders, relative to the table's folder.
        partition_by: Date column that the table is partitioned by, if any.
        notes: Metadata committed with the data, such as rule counts or ingest progress.
        shown: SQL expressions projected on read, if readers see something other than the stored columns.
        set_aside: Folders that contain the quarantined rows.
    """

    table: str
    number: int
    schema: dict
    folders: list[str]
    partition_by: str | None = None
    notes: dict = field(default_factory=dict)
    shown: list[str] | None = None
    set_aside: list[str] = field(default_factory=list)

    @property
    def columns(self) -> StructType:
        """The stored schema as a ``StructType``."""
        return StructType.fromJson(self.schema)

    @property
    def folder_dates(self) -> dict[str, PartitionDate]:
        """The partition date of each folder. Empty if the table is not partitioned."""
        partition_values = {
            folder: folder.rpartition("=")[2]
            for folder in self.folders
            if self.partition_by
        }
        return {
            folder: None if value == _NULL_PARTITION else value
            for folder, value in partition_values.items()
        }


def repartition_for_write(df: DataFrame, partition_by: str | None) -> DataFrame:
    """Rebalance by the partition column, if any, to avoid small files and split skewed partitions across tasks."""
    return df.hint("rebalance", partition_by) if partition_by else df


class Warehouse:
    """Versioned tables under a ``root`` folder, with their catalog ``database``. Both default to the library settings."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        root = root or settings.get_table_root(spark)
        self.spark = spark
        self.database = database or settings.database(spark)
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._last_seen: dict[str, int] = {}

    @classmethod
    def for_output(
        cls, spark: SparkSession, output_dir: str | None = None
    ) -> Warehouse:
        """Return a warehouse rooted at ``output_dir``, or at a new scratch folder if none is given."""
        return cls(spark, output_dir or create_scratch_folder(spark, "tables"))

    def names(self) -> list[str]:
        """List the names of all entries in the root folder."""
        return self._files.names(self.root)

    def folder(self, table: str) -> str:
        """Return the folder that contains a table's data and metadata."""
        return f"{self.root}/{table}"

    def current(self, table: str) -> TableVersion | None:
        """Return the latest published version of a table, or None if there is none."""
        version_number = self.current_number(table)
        return self.version(table, version_number) if version_number else None

    def current_number(self, table: str) -> int:
        """Return a table's latest published version number, or 0 if there is none."""

        def is_missing(version_number: int) -> bool:
            return not self._files.exists(self._version_file(table, version_number))

        # Version numbers are contiguous, so an exponential search finds the latest in O(log n) existence checks.
        lower_bound = self._last_seen.get(table, 0)
        step = 1
        while not is_missing(lower_bound + step):
            lower_bound, step = lower_bound + step, step * 2
        self._last_seen[table] = lower_bound + bisect_left(
            range(lower_bound + 1, lower_bound + step), True, key=is_missing
        )
        return self._last_seen[table]

    def version(self, table: str, version_number: int) -> TableVersion:
        """Load the manifest of a published table version."""
        return TableVersion(
            **json.loads(
                self._files.read_text(self._version_file(table, version_number))
            )
        )

    def notes(self, table: str) -> dict:
        """Return the metadata of a table's current version, or an empty dict if the table does not exist."""
        version = self.current(table)
        return version.notes if version else {}

    def read(self, table: str) -> DataFrame:
        """Read a snapshot of a table's current version. Later writes do not affect the result."""
        version = self.current(table)
        if version is None:
            raise LookupError(f"No table {table} has been published under {self.root}.")
        return self.rows(version)

    def rows(self, version: TableVersion) -> DataFrame:
        """Read a table version, applying its ``shown`` projection if it has one."""
        stored_df = self.stored_rows(version)
        return stored_df.selectExpr(*version.shown) if version.shown else stored_df

    def stored_rows(self, version: TableVersion) -> DataFrame:
        """Read a table version as stored, without its ``shown`` projection."""
        base_path = self.folder(version.table)
        paths = [f"{base_path}/{folder}" for folder in version.folders]
        reader = self.spark.read.schema(version.columns)
        if version.partition_by and paths:
            return (
                reader.option("basePath", base_path)
                .parquet(*paths)
                .select(*version.columns.names)
            )
        return reader.parquet(*paths)

    def stage(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> TableVersion:
        """Write the data for a table's next version without publishing it."""
        return self.write(table, repartition_for_write(df, partition_by), partition_by)

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> TableVersion:
        """Like ``stage``, but without a shuffle: each task writes one file per partition date in its input."""
        version_number = self.current_number(table) + 1
        base_path = self.folder(table)
        load_folder = f"{LOAD_COLUMN}=v{version_number:06d}-{generate_unique_name()}"
        partition_columns = [
            column
            for column in (QUARANTINE_COLUMN, partition_by)
            if column in df.columns
        ]
        df.write.partitionBy(partition_columns).parquet(
            f"{base_path}/{load_folder}",
            compression=settings.get_table_compression(self.spark),
        )
        folders = [load_folder]
        for _ in partition_columns:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._files.names(f"{base_path}/{parent}")
                if "=" in name
            ]
        quarantine_folders = [
            folder for folder in folders if f"{QUARANTINE_COLUMN}=true" in folder
        ]
        data_folders = [
            folder for folder in folders if folder not in quarantine_folders
        ]
        schema = df.drop(QUARANTINE_COLUMN).schema.jsonValue()
        return TableVersion(
            table,
            version_number,
            schema,
            data_folders,
            partition_by,
            set_aside=quarantine_folders,
        )

    def publish(
        self, staged: TableVersion, retained_folders: Iterable[str] = (), **notes
    ) -> TableVersion:
        """Commit staged data as the table's current version, carrying over ``retained_folders`` from earlier versions."""
        version = replace(
            staged, folders=[*retained_folders, *staged.folders], notes=notes
        )
        self._files.create_text(
            self._version_file(version.table, version.number),
            json.dumps(asdict(version)),
        )
        return version

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None, **notes
    ) -> DataFrame:
        """Overwrite a table and return its new contents."""
        return self.rows(self.publish(self.stage(table, df, partition_by), **notes))

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None, **notes
    ) -> DataFrame:
        """Append to a table and return only the appended rows."""
        previous = self.current(table)
        staged = self.stage(table, df, partition_by)
        self.publish(
            staged,
            previous.folders if previous else (),
            **{**self.notes(table), **notes},
        )
        return self.rows(staged)

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_by: str,
        dates: Iterable[PartitionDate],
        **notes,
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``df``. Other partitions are not rewritten."""
        previous = self.current(table)
        replaced_dates = set(dates)
        retained_folders = (
            [
                folder
                for folder, day in previous.folder_dates.items()
                if day not in replaced_dates
            ]
            if previous
            else []
        )
        self.publish(self.stage(table, df, partition_by), retained_folders, **notes)

    def unused_folders(self, table: str, keep_versions: int = 2) -> list[str]:
        """List folders unreferenced by the last ``keep_versions`` versions, for the storage owner to delete between runs."""
        retained_versions = [
            self.version(table, number)
            for number in range(1, self.current_number(table) + 1)[-keep_versions:]
        ]
        referenced = {
            folder.split("/")[0]
            for version in retained_versions
            for folder in (*version.folders, *version.set_aside)
        }
        load_folders = [
            name
            for name in self._files.names(self.folder(table))
            if name.startswith(LOAD_COLUMN)
        ]
        return [
            f"{self.folder(table)}/{name}"
            for name in load_folders
            if name not in referenced
        ]

    def _version_file(self, table: str, version_number: int) -> str:
        return f"{self.folder(table)}/_versions/{version_number:09d}.json"
