"""A small JSON metadata document, updated atomically by writing the next version file."""

from __future__ import annotations

import json
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

from recordflow import filesystem
from recordflow.errors import PublishError


class _PendingCommit(threading.local):
    """Thread-local uncommitted metadata. Other threads still read the last committed version."""

    notes: dict[str, Any] | None = None


class CommitLog:
    """Key-value metadata under ``folder``, supporting concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._open = _PendingCommit()
        self._last_seen = 0

    @contextmanager
    def commit(self) -> Iterator[None]:
        """Commit the block's changes on success. Reads within it see its uncommitted changes."""
        version = self._latest()
        metadata = self._open.notes = self._read(version)
        try:
            yield
        finally:
            self._open.notes = None
        try:
            filesystem.create_file(
                self.spark, self._file(version + 1), json.dumps(metadata)
            )
        except FileExistsError as error:
            raise PublishError(
                f"another job has written to {self.folder} meanwhile"
            ) from error

    def note(self, name: str, default: Any = None) -> Any:
        """Return a metadata value, such as a feed offset, or ``default`` if it is unset."""
        metadata = (
            self._read(self._latest()) if self._open.notes is None else self._open.notes
        )
        return metadata.get(name, default)

    def set_note(self, name: str, value: Any) -> None:
        if self._open.notes is None:
            raise ValueError("changes can only be made inside commit()")
        self._open.notes[name] = value

    def _latest(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without a full listing.
        latest, step = self._last_seen, 1
        while step:
            if filesystem.exists(self.spark, self._file(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        self._last_seen = latest
        return latest

    def _read(self, version: int) -> dict[str, Any]:
        return (
            json.loads(filesystem.read_text(self.spark, self._file(version)))
            if version
            else {}
        )

    def _file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010d}.json"
