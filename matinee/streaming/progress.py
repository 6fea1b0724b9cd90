"""Inspect a streaming checkpoint and validate it against the stream's target table.

A table records its last committed batch and skips that batch if it is replayed. With a missing or mismatched
checkpoint, Spark would reuse old batch IDs for new files, and the table would silently skip them.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from matinee.sources.files import HadoopFileSystem


class StreamCheckpoint:
    """The Structured Streaming checkpoint in ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self._files = HadoopFileSystem(spark, folder)
        self._spark = spark

    def position(self, batch_id: int) -> dict:
        """Return the stream ID and batch ID that a table must commit with the batch."""
        return {"stream_id": self._stream_id(), "batch_id": batch_id}

    def verify(self, position: Mapping) -> None:
        """Raise unless the stream would resume exactly from the table's stored ``position``."""
        stored_batch_id = position.get("batch_id", -1)
        is_same_stream = (
            stored_batch_id < 0 or position.get("stream_id") == self._stream_id()
        )
        if not (
            is_same_stream
            and self._last_batch("commits")
            <= stored_batch_id
            <= self._last_batch("offsets")
        ):
            raise RuntimeError(
                f"The checkpoint {self.folder} is missing or does not match its table, which holds batch {stored_batch_id}."
                " Restore the two together, or build the table again from the start."
            )

    def vanished_files(self, batch_id: int, read_uris: Iterable[str]) -> list[str]:
        """Return the files planned for a batch that are absent from ``read_uris`` and no longer exist."""
        log_path = f"{self.folder}/sources/0/{batch_id}"
        _, *entries = self._files.read_text(
            log_path if self._files.exists(log_path) else f"{log_path}.compact"
        ).splitlines()
        planned_uris = [
            entry["path"]
            for entry in map(json.loads, entries)
            if entry["batchId"] == batch_id
        ]
        read_paths = {urlsplit(uri).path for uri in read_uris}
        unread_paths = [
            unquote(uri) for uri in planned_uris if urlsplit(uri).path not in read_paths
        ]
        return sorted(
            path
            for path in unread_paths
            if not HadoopFileSystem(self._spark, path).exists(path)
        )

    def _stream_id(self) -> str | None:
        metadata_path = f"{self.folder}/metadata"
        return (
            json.loads(self._files.read_text(metadata_path))["id"]
            if self._files.exists(metadata_path)
            else None
        )

    def _last_batch(self, log_name: str) -> int:
        return max(
            (
                int(name)
                for name in self._files.names(f"{self.folder}/{log_name}")
                if name.isdigit()
            ),
            default=-1,
        )
