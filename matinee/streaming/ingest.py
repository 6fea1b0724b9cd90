"""Incremental ingestion of landing files into the append-only bronze tables.

Spark's file source tracks which files are new. Each batch is staged and then published atomically together with
its batch ID, its rule counts and the table's columns. A batch that is replayed after a restart is therefore
either detected and skipped or rewritten from scratch, so every file is ingested exactly once.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from matinee.plans import bronze
from matinee.plans.tables import bronze_table
from matinee.session import run_concurrently
from matinee.sources.feeds import FEEDS, Feed
from matinee.sources.files import generate_unique_name
from matinee.sources.landing import LandingZone
from matinee.sources.warehouse import TableVersion, Warehouse
from matinee.streaming.progress import StreamCheckpoint

# Initial values of the metadata that covers only the batches since the previous table version.
_EMPTY_RUN_STATS = {"line_counts": {}, "rule_counts": {}, "vanished_files": []}

_log = logging.getLogger(__name__)


def ingest(
    landing: LandingZone,
    warehouse: Warehouse,
    feeds: Sequence[Feed] = FEEDS,
    from_scratch: bool = False,
    files_per_batch: int | None = None,
) -> None:
    """Append all unprocessed landing files to their feeds' bronze tables, then stop.

    Args:
        landing: Landing zone containing the source files, which are never modified.
        warehouse: Warehouse that stores the bronze tables and the ingest checkpoints.
        feeds: Feeds to ingest concurrently.
        from_scratch: Reprocess all files, replacing the existing tables only after every feed has completed.
        files_per_batch: Maximum files per micro-batch, so that a large backlog does not run as a single job.
    """

    def ingest_feed(feed: Feed) -> _FeedIngestRun:
        run = _FeedIngestRun(landing, warehouse, feed, from_scratch)
        run.take_new_files(files_per_batch)
        return run

    completed_runs = run_concurrently(warehouse.spark, ingest_feed, feeds)
    if from_scratch:
        for run in completed_runs:
            run.publish()


class _FeedIngestRun:
    """An ingest run for a single feed, which builds the next table version batch by batch."""

    def __init__(
        self, landing: LandingZone, warehouse: Warehouse, feed: Feed, from_scratch: bool
    ):
        self._landing = landing
        self._warehouse = warehouse
        self._table = bronze_table(feed)
        self._is_hidden = from_scratch
        current_version = None if from_scratch else warehouse.current(self._table.name)
        self._next = (
            replace(current_version, notes=current_version.notes | _EMPTY_RUN_STATS)
            if current_version
            else self._empty_table()
        )
        if not (current_version or from_scratch):
            self.publish()
        self._progress = StreamCheckpoint(
            landing.spark,
            f"{warehouse.folder(self._table.name)}/{self._next.notes['progress']}",
        )

    def take_new_files(self, files_per_batch: int | None) -> None:
        """Run the file stream until all available files are processed."""
        feed = self._table.feed
        metadata = self._next.notes
        if metadata["landing_root"] != self._landing.root:
            raise ValueError(
                f"{self._table.name} is fed from {metadata['landing_root']}; moving needs a full refresh."
            )
        self._progress.verify(metadata)
        if self._landing.has_folder(feed):
            writer = self._landing.stream_lines(
                feed, files_per_batch
            ).writeStream.trigger(availableNow=True)
            writer.foreachBatch(self._append_batch).start(
                checkpointLocation=self._progress.folder
            ).awaitTermination()

    def publish(self) -> None:
        """Publish all batches ingested so far as a new table version."""
        new_version = replace(self._next, number=self._next.number + 1)
        self._warehouse.publish(new_version, **new_version.notes)
        self._next = replace(new_version, notes=new_version.notes | _EMPTY_RUN_STATS)

    def _empty_table(self) -> TableVersion:
        """Return an empty table version with the declared schema and a new checkpoint location."""
        table = self._table
        metadata = {
            "progress": f"_progress/{generate_unique_name()}",
            "landing_root": self._landing.root,
            "batch_id": -1,
        }
        metadata |= {
            "added_columns": [],
            **_EMPTY_RUN_STATS,
            **table.metadata(self._warehouse.spark),
        }
        schema = bronze.stored_schema(table.feed).jsonValue()
        reader_exprs = bronze.reader_column_exprs(table.feed, [])
        version_number = self._warehouse.current_number(table.name)
        return TableVersion(
            table.name,
            version_number,
            schema,
            [],
            table.partition_by,
            metadata,
            reader_exprs,
        )

    def _append_batch(self, lines: DataFrame, batch_id: int) -> None:
        previous, table = self._next, self._table
        if batch_id <= previous.notes["batch_id"]:
            return
        staged, line_counts, rule_counts = bronze.write_lines(
            self._warehouse, table, lines
        )
        added_columns = bronze.get_added_columns(previous)
        if line_counts["lines_with_added_fields"]:
            added_columns = bronze.evolve_added_columns(
                added_columns, self._warehouse.stored_rows(staged)
            )
        if missing_files := self._progress.vanished_files(
            batch_id, line_counts.pop("files")
        ):
            _log.warning(
                "These files were gone before %s could store them: %s",
                table.name,
                missing_files,
            )
        metadata = {
            **self._progress.position(batch_id),
            "added_columns": added_columns,
            "line_counts": _merge_counts(previous.notes["line_counts"], line_counts),
            "rule_counts": _merge_counts(previous.notes["rule_counts"], rule_counts),
            "vanished_files": previous.notes["vanished_files"] + missing_files,
        }
        self._next = replace(
            previous,
            folders=previous.folders + staged.folders,
            set_aside=previous.set_aside + staged.set_aside,
            shown=bronze.reader_column_exprs(table.feed, added_columns),
            notes=previous.notes | metadata,
        )
        if not self._is_hidden:
            self.publish()
        _log.info(
            "Stored batch %d of %s: %s, %s",
            batch_id,
            table.name,
            line_counts,
            rule_counts,
        )


def _merge_counts(
    previous_counts: dict[str, int], batch_counts: dict[str, int]
) -> dict[str, int]:
    return {
        name: previous_counts.get(name, 0) + count
        for name, count in batch_counts.items()
    }
