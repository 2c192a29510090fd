"""Merge-on-read tables with a primary key, stored as plain Parquet.

Each write goes to a new, sequentially numbered directory, and reads deduplicate by key, keeping the highest
write number. The cost of an upsert therefore scales with its input rather than the partitions it touches.
A journal lists the segments in each daily partition; a write becomes visible only once it is recorded there,
so commits are atomic. When a partition has four segments at the same compaction level, they are merged into
one, so the segment count grows logarithmically with the number of writes. Data files are immutable.
Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, StructType

from quotemill.functions.clock import as_utc, utc_day
from quotemill.functions.columns import column
from quotemill.operators.joins import skew_safe_join
from quotemill.operators.versions import first_per_key, last_per_key
from quotemill.schemas import BIGINT, build_schema
from quotemill.sources import files
from quotemill.sources.journal import Journal

log = logging.getLogger(__name__)

WRITE = "write_number"
REVISION = "revision"
PARTITION = "utc_day"

_MERGE_FAN_IN = 4

# Readers buffer thousands of rows at once unless the row group ends first, so large rows need small row groups.
# Dictionary encoding restarts in each row group, so a small dictionary page makes it fall back early on unique values.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.dictionary.page.size": 128 << 10,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 8,
}


@dataclass(frozen=True)
class Layout:
    """A table's schema, primary key, and the timestamp key column used to partition it by UTC day.

    Set ``bulky`` when rows are thousands of times larger than their keys, such as fitted models. Their
    keys are then broadcast to avoid shuffling the full rows.
    """

    schema: StructType
    key: Sequence[str]
    time: str | None = None
    bulky: bool = False

    @property
    def values(self) -> list[str]:
        return [name for name in self.schema.names if name not in self.key]

    @property
    def partitions(self) -> list[str]:
        return [PARTITION] if self.time else []

    @property
    def file_schema(self) -> StructType:
        metadata_fields = {
            REVISION: ArrayType(BIGINT),
            WRITE: BIGINT,
            **dict.fromkeys(self.partitions, DateType()),
        }
        return build_schema(self.schema, **metadata_fields)


@dataclass(frozen=True)
class Commit:
    """The write number and row count of a completed write."""

    number: int
    rows: int


class Segment(NamedTuple):
    """One write's files in a partition: write number, compaction level, and whether they may supersede older rows."""

    number: int
    age: int
    replaces: bool


# Segments in each daily partition, oldest first. A table without a time column has the single partition "".
SegmentsByPartition = dict[str, list[Segment]]


@dataclass(frozen=True)
class KeyedTable:
    """A table with one current row per key."""

    spark: SparkSession
    location: str
    layout: Layout

    @property
    def columns(self) -> list[str]:
        return self.layout.schema.names

    def create(self) -> KeyedTable:
        """Create the table if it does not exist. Reading a table that was never created is an error."""
        files.ensure_directory(self.spark, self.location)
        return self

    def parts(self) -> SegmentsByPartition:
        """Return the active segments by partition. Other segments can be deleted once no running query reads them."""
        manifest = self._journal.last()
        if manifest is None and files.exists(
            self.spark, f"{self.location}/{{{PARTITION}=*,*.parquet}}"
        ):
            raise ValueError(
                f"{self.location} holds files, but no journal of a keyed table"
            )
        return {
            day: [Segment(*entry) for entry in entries]
            for day, entries in (manifest or {}).items()
        }

    def read(
        self, since: datetime | None = None, days: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the latest row for each key, filtering and pruning partitions by ``since`` and ``days``.

        Partitions that cannot contain superseded rows are scanned without a shuffle. Filters on key columns
        are pushed down to the files as usual.
        """
        if not files.exists(self.spark, self.location):
            raise FileNotFoundError(f"there is no table at {self.location}")
        manifest = self._parts(days, since)
        updated = {
            day: segments
            for day, segments in manifest.items()
            if any(seg.replaces for seg in segments[1:])
        }
        insert_only_df = self._versions(
            {day: segments for day, segments in manifest.items() if day not in updated}
        )
        return self._since(
            self._current(self._versions(updated)).union(
                insert_only_df.select(*self.columns)
            ),
            since,
        )

    def read_matching(
        self, keys_df: DataFrame, days: Sequence[str] | None, **derived_cols: Column
    ) -> DataFrame:
        """Read the current rows that match ``keys_df`` on all of its columns, scanning only ``days``.

        The join columns must be key columns, or be computed from key columns through ``derived_cols``.
        """
        versions = self._versions(self._parts(days)).withColumns(derived_cols)
        matched = skew_safe_join(versions, keys_df.distinct(), keys_df.columns, "semi")
        return (
            self._picked(versions, matched).select(*self.columns)
            if self.layout.bulky
            else self._current(matched)
        )

    def read_written(self, commit: Commit) -> DataFrame:
        """Read the rows written by ``commit``, which must be the table's latest commit."""
        return (
            self._versions(self.parts())
            .filter(F.col(WRITE) == commit.number)
            .select(*self.columns)
        )

    def read_outcome(self, commit: Commit) -> DataFrame:
        """Read the table with each row's ``outcome`` in the latest ``commit``: kept, inserted or replaced."""
        outcome = (
            F.when(F.max(WRITE) < commit.number, "kept")
            .when(F.min(WRITE) == commit.number, "inserted")
            .otherwise("replaced")
        )
        return self._current(self._versions(self.parts()), outcome=outcome)

    def upsert(self, df: DataFrame, order: Sequence[str] = ()) -> Commit:
        """Insert or replace whole rows. If ``df`` has duplicate keys, pass ``order`` to keep the last row per key."""
        return self._add(
            last_per_key(df, self.layout.key, order) if order else df, self._tidied()
        )

    def insert_new(self, df: DataFrame, order: Sequence[str] = ()) -> Commit:
        """Insert only rows with new keys. If ``df`` has duplicate keys, pass ``order`` to keep the first per key."""
        key_cols = list(self.layout.key)
        manifest = self._tidied()
        existing_df = self._versions(self._parts(self.days_of(df)) if manifest else {})
        new_df = (first_per_key(df, key_cols, order) if order else df).join(
            existing_df, key_cols, "left_anti"
        )
        return self._add(new_df, manifest, replaces=False)

    def upsert_newer(self, df: DataFrame, *revision: Column | str) -> Commit:
        """Upsert rows unless their key is already stored with an equal or higher ``revision``.

        A revision is one or more integers, compared lexicographically with nulls dropped. The operation is
        idempotent and independent of arrival order. A stored revision of a different length comes from a
        different source type, is not comparable, and is always replaced.
        """
        key_cols = list(self.layout.key)
        manifest = self._tidied()
        new_rev = F.col("offered")
        old_rev = F.col(REVISION)
        incoming_df = df.withColumn(
            "offered",
            F.array_compact(F.array(*(column(c).cast(BIGINT) for c in revision))),
        )
        existing_df = self._revisions(self._parts(self.days_of(df)) if manifest else {})
        joined_df = last_per_key(incoming_df, key_cols, ["offered"]).join(
            existing_df.select(*key_cols, REVISION), key_cols, "left"
        )
        newer_df = joined_df.filter(
            old_rev.isNull()
            | (F.size(new_rev) != F.size(old_rev))
            | (new_rev > old_rev)
        )
        return self._add(newer_df, manifest, revision=new_rev)

    def replace(self, df: DataFrame) -> Commit:
        """Overwrite the table's contents with ``df``."""
        return self._add(df, {})

    def compact(self, since: datetime | None = None) -> Commit:
        """Rewrite the current rows in one commit, dropping any before ``since``. Safe for concurrent readers."""
        return self._add(
            self._since(self._revisions(self._parts(since=since)), since),
            {},
            revision=F.col(REVISION),
        )

    def compact_into(self, location: str, since: datetime | None = None) -> KeyedTable:
        """Like ``compact``, but write to a new table that contains no obsolete files."""
        if files.exists(self.spark, location):
            raise FileExistsError(f"{location} exists already")
        compacted = KeyedTable(self.spark, location, self.layout)
        compacted._add(
            self._since(self._revisions(self._parts(since=since)), since),
            {},
            revision=F.col(REVISION),
        )
        return compacted

    def days_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition dates in ``df``. Only one string per day is collected to the driver."""
        if self.layout.time is None:
            return None
        return [
            day
            for (day,) in df.select(utc_day(self.layout.time).cast("string"))
            .distinct()
            .collect()
            if day
        ]

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.location}/_journal")

    def _parts(
        self, days: Sequence[str] | None = None, since: datetime | None = None
    ) -> SegmentsByPartition:
        start_day = as_utc(since).date().isoformat() if since else ""
        # Years beyond 9999 begin with a plus sign, which sorts before the digits.
        manifest = {
            day: segments
            for day, segments in self.parts().items()
            if day >= start_day or day.startswith("+")
        }
        return (
            manifest
            if days is None
            else {day: manifest[day] for day in days if day in manifest}
        )

    def _since(self, df: DataFrame, since: datetime | None) -> DataFrame:
        return (
            df if since is None else df.filter(F.col(self.layout.time) >= as_utc(since))
        )

    def _folder(self, write_number: int, day: str = "") -> str:
        return f"{self.location}/{WRITE}={write_number}" + (
            day and f"/{PARTITION}={day}"
        )

    def _versions(self, manifest: SegmentsByPartition) -> DataFrame:
        if paths := [
            self._folder(seg.number, day)
            for day, segments in manifest.items()
            for seg in segments
        ]:
            return (
                self.spark.read.schema(self.layout.file_schema)
                .option("basePath", self.location)
                .parquet(*paths)
            )
        return files.create_empty_df(self.spark, self.layout.file_schema)

    def _current(self, versions: DataFrame, **extra: Column) -> DataFrame:
        if self.layout.bulky and not extra:
            return self._picked(versions, versions).select(*self.columns)
        aggs = {name: F.max_by(name, WRITE) for name in self.layout.values}
        latest_df = versions.groupBy(*self.layout.key).agg(
            *(expr.alias(name) for name, expr in (aggs | extra).items())
        )
        return latest_df.select(*self.columns, *extra)

    def _picked(self, versions: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the latest version of each key in ``candidates``, from which only keys and write numbers are read."""
        latest_writes = candidates.groupBy(*self.layout.key).agg(
            F.max(WRITE).alias(WRITE)
        )
        return skew_safe_join(
            versions, F.broadcast(latest_writes), latest_writes.columns, "semi"
        )

    def _revisions(self, manifest: SegmentsByPartition) -> DataFrame:
        versions = self._versions(manifest)
        if self.layout.bulky:
            return self._picked(versions, versions).select(*self.columns, REVISION)
        return self._current(versions, **{REVISION: F.max_by(REVISION, WRITE)})

    def _tidied(self) -> SegmentsByPartition:
        """Run tiered compaction: merge each partition's newest segments while enough share a compaction level."""
        manifest = self.parts()
        while to_compact := {
            day: segments[-_MERGE_FAN_IN:]
            for day, segments in manifest.items()
            if [seg.age for seg in segments[-_MERGE_FAN_IN:]]
            == [segments[-1].age] * _MERGE_FAN_IN
        }:
            commit, _ = self._write(self._revisions(to_compact), F.col(REVISION))
            for day, merged_segments in to_compact.items():
                replaces = any(seg.replaces for seg in merged_segments)
                manifest[day][-_MERGE_FAN_IN:] = [
                    Segment(commit.number, merged_segments[0].age + 1, replaces)
                ]
            self._journal.append(manifest)
        return manifest

    def _add(
        self,
        df: DataFrame,
        manifest: SegmentsByPartition,
        replaces: bool = True,
        revision: Column | None = None,
    ) -> Commit:
        commit, days = self._write(df, revision)
        self._journal.append(
            manifest
            | {
                day: [*manifest.get(day, []), Segment(commit.number, 0, replaces)]
                for day in days
            }
        )
        log.info("stored %d rows in %s", commit.rows, self.location)
        return commit

    def _write(
        self, df: DataFrame, revision: Column | None
    ) -> tuple[Commit, list[str]]:
        """Write to a new directory, skipping any left by failed writes. Return the commit and the days written."""
        layout, metrics = self.layout, Observation()
        write_number = (
            max(
                [
                    len(self._journal),
                    *(segments[-1].number for segments in self.parts().values()),
                ]
            )
            + 1
        )
        while files.exists(self.spark, self._folder(write_number)):
            write_number += 1
        typed_df = df.select(
            *(F.col(field.name).cast(field.dataType) for field in layout.schema),
            F.lit(revision).cast(ArrayType(BIGINT)).alias(REVISION),
            *(utc_day(layout.time).alias(name) for name in layout.partitions),
        )
        if not layout.bulky:
            # Rebalancing writes one file for a small partition and splits a large one across many tasks.
            typed_df = typed_df.hint(
                "rebalance", *layout.partitions
            ).sortWithinPartitions(*layout.partitions, *layout.key)
        days = F.collect_set(F.col(PARTITION) if layout.time else F.lit("")).cast(
            "array<string>"
        )
        observed_df = typed_df.observe(
            metrics, F.count("*").alias("rows"), F.to_json(days).alias("days")
        )
        options = _SMALL_ROW_GROUP_OPTIONS if layout.bulky else {}
        observed_df.write.options(**options).partitionBy(*layout.partitions).parquet(
            self._folder(write_number)
        )
        return Commit(write_number, metrics.get["rows"]), json.loads(
            metrics.get["days"]
        )
