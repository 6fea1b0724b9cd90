"""The landing zone: one folder of JSON-lines files per feed.

Files may lie at any depth of a feed's folder. A sub-folder named ``delivery_date=2025-01-31`` dates the
records below it. Elsewhere a record's own ``delivery_date`` field counts, or failing that the file's time.

Each export is a new folder under the feed's ``_exports``, and a numbered pointer file there says which one is
current. Readers see that one, and whatever else was delivered. So replacing an export removes no file.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, struct

from matinee import settings
from matinee.functions.times import parse_date, utc_date
from matinee.operators.frames import union_all
from matinee.session import run_concurrently
from matinee.sources.extracts import read_extracts
from matinee.sources.feeds import FEEDS, Feed
from matinee.sources.files import HadoopFileSystem, generate_unique_name
from matinee.sources.json_lines import build_json_fields, with_parsed_record

# SQL for the name of the file behind a row. The recorded path is a URI, with special characters escaped.
FILE_NAME_EXPR = (
    "url_decode(replace(substring_index(_source_file, '/', -1), '+', '%2B'))"
)

# A gzip file is read by one task, so a large delivery is cut into files of about 100 MB of text.
LINES_PER_FILE = 250_000

_LINE_COLUMNS = (
    "value AS line_text",
    "_metadata.file_path AS _source_file",
    "_metadata.file_modification_time AS _landed_at",
)


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Landing lines with the columns of ``with_record``, where the record has its true ``delivery_date``."""
    parsed = with_parsed_record(lines, build_json_fields(feed.column_types))
    day = delivery_date(parse_date("record.delivery_date")).alias("delivery_date")
    return parsed.withColumn(
        "record", struct(*(f"record.{name}" for name in feed.record_types), day)
    )


def parse_valid_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """The well-formed ones of landing lines as rows of the feed's declared schema."""
    return (
        parse_lines(lines, feed).filter("other_fields IS NOT NULL").select("record.*")
    )


def delivery_date(*stated: Column) -> Column:
    """The day on which a landing line was delivered: by its folder, else as ``stated``, else by its file's time."""
    folder_date = expr(
        "if(contains(_source_file, '/delivery_date='),"
        " try_cast(left(substring_index(_source_file, '/delivery_date=', -1), 10) AS DATE), NULL)"
    )
    return coalesce(folder_date, *stated, utc_date("_landed_at"))


class LandingZone:
    """The feed folders under one root. Without ``root``, the configured landing root is used."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or settings.get_landing_root(spark)
        self.spark = spark
        self._files = HadoopFileSystem(spark, root)
        self.root = self._files.qualified(root)

    def folder(self, feed: Feed) -> str:
        """Where a feed's files land."""
        return f"{self.root}/{feed.name}"

    def has_folder(self, feed: Feed) -> bool:
        """Whether anything was ever delivered for a feed."""
        return self._files.exists(self.folder(feed))

    def deliver(self, feed: Feed, records: DataFrame, min_files: int = 1) -> None:
        """Add records to a feed's folder as new files, which no export replaces.

        There are at least ``min_files`` files if there are that many records. Asking for several costs a count of
        the records but no shuffle: each task cuts its own lines into shorter files.
        """
        share = (
            max(records.count() // min_files, 1) if min_files > 1 else LINES_PER_FILE
        )
        _write_lines(records, self.folder(feed), "append", min(share, LINES_PER_FILE))

    def export(self, records: Mapping[str, DataFrame]) -> None:
        """Replace the export of each named feed, whichever job made it. Nothing changes until all are written."""
        drafts = {name: generate_unique_name() for name in records}

        def write(name: str) -> None:
            _write_lines(
                records[name], f"{self._exports(name)}/{drafts[name]}", "errorifexists"
            )

        run_concurrently(self.spark, write, records)
        for name, draft in drafts.items():
            self._files.create_text(
                f"{self._exports(name)}/{len(self._pointers(name)) + 1:09d}.current",
                draft,
            )

    def read_export(self, feed: Feed) -> DataFrame:
        """A feed's current export, read back with its declared schema. Any line that does not fit is an error."""
        return (
            self.spark.read.schema(feed.schema)
            .option("mode", "FAILFAST")
            .json(self._current_export(feed))
        )

    def replaced_exports(self, feed: Feed) -> list[str]:
        """The folders of earlier and unfinished exports, for the storage owner to remove between runs."""
        folders = [
            f"{self._exports(feed.name)}/{name}"
            for name in self._files.names(self._exports(feed.name))
        ]
        return [
            each
            for each in folders
            if not each.endswith(".current") and each not in self._current_export(feed)
        ]

    def read_lines(self, feed: Feed) -> DataFrame:
        """Every line now in a feed's folder, as ``line_text``, ``_source_file`` and ``_landed_at``."""
        paths = [self._current_files(feed)] if self.has_folder(feed) else []
        return self.spark.read.text(paths, recursiveFileLookup=True).selectExpr(
            *_LINE_COLUMNS
        )

    def stream_lines(self, feed: Feed, files_per_batch: int | None = None) -> DataFrame:
        """The lines of ``read_lines`` as a stream that takes each file once."""
        reader = self.spark.readStream.options(
            recursiveFileLookup=True,
            # The source may replace its files between the planning of a batch and a retry of it.
            ignoreMissingFiles=True,
            # By default Spark silently skips files that are a week older than the newest one.
            maxFileAge="36500d",
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option(
                "maxBytesPerTrigger", settings.get_batch_bytes(self.spark)
            )
        return reader.text(self._current_files(feed)).selectExpr(*_LINE_COLUMNS)

    def read_records(self, feed: Feed) -> DataFrame:
        """The records now in a feed's folder, with the declared schema and before any rule."""
        return parse_valid_records(self.read_lines(feed), feed)

    def stream_records(
        self, feed: Feed, files_per_batch: int | None = None
    ) -> DataFrame:
        """The records of ``read_records`` as a stream that takes each file once."""
        return parse_valid_records(self.stream_lines(feed, files_per_batch), feed)

    def _exports(self, name: str) -> str:
        """Spark does not look into a folder whose name begins with an underscore."""
        return f"{self.root}/{name}/_exports"

    def _pointers(self, name: str) -> list[str]:
        return [
            each
            for each in self._files.names(self._exports(name))
            if each.endswith(".current")
        ]

    def _current_export(self, feed: Feed) -> list[str]:
        """The folder of the current export, if there is one."""
        exports = self._exports(feed.name)
        return [
            f"{exports}/{self._files.read_text(f'{exports}/{last}')}"
            for last in self._pointers(feed.name)[-1:]
        ]

    def _current_files(self, feed: Feed) -> str:
        """A pattern for the feed's folder and its current export."""
        folders = [
            folder.removeprefix(f"{self.root}/")
            for folder in (self.folder(feed), *self._current_export(feed))
        ]
        return f"{self.root}/{{{','.join(folders)}}}"


def export_extracts(landing: LandingZone, data_dir: str, append: bool = False) -> None:
    """Make the extracts in ``data_dir`` the export of the six feeds, or ``append`` them as further files."""
    records = read_extracts(landing.spark, data_dir)
    if append:
        run_concurrently(
            landing.spark, lambda feed: landing.deliver(feed, records[feed.name]), FEEDS
        )
    else:
        landing.export(records)


def summarize_export(landing: LandingZone, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Control totals of the exported files, per feed and column, for the receiver to check its copy against."""

    def totals(feed: Feed) -> DataFrame:
        columns = []
        for name, kind in feed.column_types.items():
            length = (
                f"ifnull(sum(length({name})), 0)"
                if kind == "string"
                else "bigint(NULL)"
            )
            columns.append(
                f"struct('{name}' AS column_name, count(1) AS line_count, count({name}) AS value_count,"
                f" {length} AS text_length)"
            )
        counted = landing.read_export(feed).selectExpr(
            f"array({', '.join(columns)}) AS columns"
        )
        return counted.selectExpr(f"'{feed.name}' AS feed", "inline(columns)")

    return union_all(map(totals, feeds))


def _write_lines(
    records: DataFrame, folder: str, mode: str, lines_per_file: int = LINES_PER_FILE
) -> None:
    """Write landing files: UTF-8, one object per row, null fields left out.

    Every line repeats the field names, so uncompressed files take about ten times the space of their records.
    """
    codec = settings.get_landing_compression(records.sparkSession)
    writer = records.write.option("maxRecordsPerFile", lines_per_file)
    writer.json(
        folder, mode=mode, compression=codec, ignoreNullFields=True, encoding="UTF-8"
    )
