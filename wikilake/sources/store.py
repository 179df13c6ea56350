"""Parquet tables with atomic multi-table commits.

Plain Parquet has no upsert, and overwriting a folder loses data if the job fails. Every write
therefore goes to a new folder, a *segment*, and a numbered commit file lists the segments that make
up each table. Readers use the latest commit, so partial output is never visible, and committed data
is never modified or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from wikilake.operators.keyed import broadcast_if_small
from wikilake.session import create_empty_df
from wikilake.sources.files import HadoopFolder

# Upserts accumulate as change segments until their count exceeds this limit. They are then compacted
# into one change segment or, if they exceed this fraction of the base's size, into a new base.
MAX_CHANGE_SEGMENTS = 12
COMPACTION_THRESHOLD_RATIO = 0.25
# When a table has more appended segments than this, the smaller half of them is compacted.
MAX_APPENDED_SEGMENTS = 64

_COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class Table:
    """A table definition: name, schema, upsert key and file layout.

    ``bulky`` marks a table with large rows and fixed-width keys. Reads broadcast its changed keys
    when possible to avoid shuffling the rows.
    """

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    bulky: bool = False

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.ddl).fieldNames()

    @property
    def base(self) -> str:
        return f"{self.name}/base"

    @property
    def changes(self) -> str:
        return f"{self.name}/changes"


class Snapshot:
    """The tables of a store as of one commit. Version 0 is the store before its first commit."""

    def __init__(self, store: Store, number: int):
        self._store = store
        self.number = number
        commit = (
            json.loads(store.files.read(_get_commit_path(number))) if number else {}
        )
        self.segments: dict[str, list[str]] = commit.get("segments", {})
        self.notes: dict[str, Any] = commit.get("notes", {})

    def has(self, table: Table) -> bool:
        """Return whether ``table`` has ever been written."""
        return table.base in self.segments or table.changes in self.segments

    def read(self, table: Table) -> DataFrame:
        """Read ``table``, merging its changes on read. A table that was never written is empty."""
        df = self._scan(table.base, table.ddl, self.segments.get(table.base, []))
        if change_segments := self.segments.get(table.changes):
            older_df, latest_df = (
                self._changes(table, segments).filter(~col("deleted")).drop("deleted")
                for segments in (change_segments[:-1], change_segments[-1:])
            )
            df = self._not_overwritten(table, df.unionByName(older_df)).unionByName(
                latest_df
            )
        return df.select(*table.columns)

    def _changes(self, table: Table, segments: list[str]) -> DataFrame:
        return self._scan(table.changes, f"{table.ddl}, deleted BOOLEAN", segments)

    def _not_overwritten(self, table: Table, df: DataFrame) -> DataFrame:
        """Drop rows superseded by a later upsert of their key, preserving predicate pushdown."""
        keys_df = self._changes(table, self.segments[table.changes]).select(
            *table.key, "segment"
        )
        later_df = (broadcast_if_small(keys_df) if table.bulky else keys_df).alias(
            "later"
        )
        key_condition = " AND ".join(f"own.{name} = later.{name}" for name in table.key)
        is_superseded = expr(f"{key_condition} AND own.segment < later.segment")
        return df.alias("own").join(later_df, is_superseded, "left_anti")

    def _scan(self, folder: str, ddl: str, segments: list[str]) -> DataFrame:
        spark = self._store.spark
        ddl = f"{ddl}, segment STRING"
        if not segments:
            return create_empty_df(spark, ddl)
        path = f"{self._store.root}/{folder}"
        reader = spark.read.schema(ddl).option("basePath", path)
        return reader.parquet(*(f"{path}/{segment}" for segment in segments))


class Transaction(Snapshot):
    """A pending commit. It reads its own writes, which other readers see only after it commits.

    Different tables may be written from different threads.
    """

    def __init__(self, store: Store, number: int):
        super().__init__(store, number)
        self._writes = count()

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table and return them, read back from storage."""
        columns = table.columns
        segment = self._write(table, table.base, df.select(*columns))
        base_segments = self.segments.setdefault(table.base, [])
        base_segments.append(segment)
        if len(base_segments) > MAX_APPENDED_SEGMENTS:
            base_segments.sort(
                key=lambda name: self._store.files.size(f"{table.base}/{name}")
            )
            midpoint = len(base_segments) // 2
            merged_df = self._scan(
                table.base, table.ddl, base_segments[:midpoint]
            ).select(*columns)
            base_segments[:midpoint] = [self._write(table, table.base, merged_df)]
        return self._scan(table.base, table.ddl, [segment]).select(*columns)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self.segments[table.base] = [
            self._write(table, table.base, df.select(*table.columns))
        ]
        self.segments[table.changes] = []

    def rebase_with(self, table: Table, df: DataFrame, keys_df: DataFrame) -> None:
        """Apply a large upsert by rewriting the table. ``keys_df`` holds the keys of ``df``."""
        unchanged_df = self.read(table).join(keys_df, list(table.key), "left_anti")
        self.replace(table, unchanged_df.unionByName(df.select(*table.columns)))

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows by key and return them, read back from storage.

        The cost scales with the size of ``df``, not the table. Keys must be unique in ``df``.
        If it has a ``deleted`` column, rows where it is true are tombstones that delete their key.
        """
        columns = table.columns
        deleted = col("deleted") if "deleted" in df.columns else lit(False)
        segment = self._write(
            table, table.changes, df.select(*columns, deleted.alias("deleted"))
        )
        change_segments = self.segments.setdefault(table.changes, [])
        change_segments.append(segment)
        if len(change_segments) > MAX_CHANGE_SEGMENTS and not self.rebase_if_due(table):
            merged_df = self._not_overwritten(
                table, self._changes(table, change_segments)
            ).drop("segment")
            self.segments[table.changes] = [
                self._write(table, table.changes, merged_df)
            ]
        return self._scan(table.changes, table.ddl, [segment]).select(*columns)

    def rebase_if_due(self, table: Table) -> bool:
        """Compact change segments into a new base if they are large enough to justify a rewrite."""
        change_bytes = self._bytes(table.changes)
        should_compact = change_bytes > COMPACTION_THRESHOLD_RATIO * self._bytes(
            table.base
        )
        if should_compact:
            self.replace(table, self.read(table))
        return should_compact

    def _bytes(self, folder: str) -> int:
        files = self._store.files
        return sum(
            files.size(f"{folder}/{name}") for name in self.segments.get(folder, [])
        )

    def _write(self, table: Table, folder: str, df: DataFrame) -> str:
        """Write a segment in the table's layout, so that lookups can prune files in any segment."""
        if table.sort_by:
            df = df.repartitionByRange(*table.sort_by).sortWithinPartitions(
                *table.sort_by
            )
        elif table.partition_by:
            # Rebalance so each task writes to few partitions and skewed ones are split across tasks.
            df = df.hint("rebalance", *table.partition_by)
        # Names sort in write order; the random suffix avoids collisions with failed attempts.
        segment = f"segment={self.number + 1:010d}-{next(self._writes):06d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.option("compression", "zstd").partitionBy(*table.partition_by)
        writer.parquet(f"{self._store.root}/{folder}/{segment}")
        return segment


class Store:
    """A folder of tables and the commit log that tracks their segments."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = HadoopFolder(spark, self.root)

    def exists(self) -> bool:
        return self._newest() > 0

    def version(self, number: int | None = None) -> Snapshot:
        """Return a snapshot of the store as of a commit, by default the latest."""
        return Snapshot(self, self._newest() if number is None else number)

    def read(self, table: Table) -> DataFrame:
        return self.version().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the writes in the ``with`` block atomically. Nothing is committed if it raises.

        Raises ``FileExistsError`` if another writer has committed since the transaction began.
        """
        txn = Transaction(self, self._newest())
        yield txn
        commit = {"segments": txn.segments, "notes": txn.notes}
        self.files.create(
            _get_commit_path(txn.number + 1), json.dumps(commit, indent=1)
        )

    def compact(self, *tables: Table) -> None:
        """Compact each table into a single segment, using its configured layout."""
        with self.transaction() as txn:
            for table in tables:
                txn.replace(table, txn.read(table))

    def unused_segments(self) -> list[str]:
        """List segment paths not referenced by the latest commit, for retention cleanup."""
        return [
            f"{self.root}/{folder}/{name}"
            for folder, active_segments in self.version().segments.items()
            for name in self.files.names(folder)
            if name not in active_segments
        ]

    def _newest(self) -> int:
        # Commit numbers are contiguous, so exponential search finds the latest in O(log n) probes.
        low, high = 0, 1
        while self.files.exists(_get_commit_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self.files.exists(_get_commit_path(mid)):
                low = mid
            else:
                high = mid
        return low


def _get_commit_path(number: int) -> str:
    return f"{_COMMITS_DIR}/{number:010d}.json"
