"""Append-only journal for small, infrequently updated state on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from quotemill.sources.files import resolve_hadoop_path


class Journal:
    """Numbered JSON files. The latest holds the current value and is found by binary search to avoid listing."""

    def __init__(self, spark: SparkSession, folder: str):
        self._system, self._folder = resolve_hadoop_path(spark, folder)

    def last(self, default: Any = None) -> Any:
        """Return the most recently appended value, or ``default`` if the journal is empty."""
        if not (entry_number := len(self)):
            return default
        stream = self._system.open(self._entry(entry_number))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def append(self, value: Any) -> None:
        """Atomically append ``value`` as the latest entry."""
        staging_path = self._entry(f"_{uuid.uuid4().hex}")
        entry_path = self._entry(len(self) + 1)
        stream = self._system.create(staging_path)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()
        if not self._system.rename(staging_path, entry_path):
            raise OSError(f"cannot write {entry_path}")

    def _entry(self, name: int | str):
        return self._folder.suffix(f"/{name}.json")

    def __len__(self) -> int:
        def is_missing(entry_number: int) -> bool:
            return not self._system.exists(self._entry(entry_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
