"""Shared streaming job logic: file ingestion and idempotent micro-batch commits.

Rows can arrive days late and be redelivered any number of times, and none may be dropped, so a
watermark could never evict state. Jobs therefore keep their state in Parquet tables alongside
their output, where it uses no executor memory and survives failures. Each micro-batch processes
only the keys it affects.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from wikilake.operators.keyed import union_by_name
from wikilake.schemas import TABLES
from wikilake.sources.store import Store, Table, Transaction

# Maximum input bytes per feed per micro-batch. A larger backlog is split across micro-batches.
INCREMENT_BYTES = 2**30


class StreamingJob(ABC):
    """Base class for jobs that merge incoming files from their ``feeds`` into a store's tables."""

    feeds: ClassVar[tuple[str, ...]]

    def __init__(self, store: Store):
        self.store = store

    def prepare(self, feed: str, df: DataFrame) -> DataFrame:
        """Project a feed to the columns :meth:`apply` needs, using only row-level transforms."""
        return df

    @abstractmethod
    def apply(self, txn: Transaction, *feed_dfs: DataFrame) -> None:
        """Merge one micro-batch per feed into the tables. Must be idempotent for replayed rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of the last committed micro-batch."""

    def start(
        self,
        landing: str,
        interval: str | None = None,
        max_files: int | None = None,
        max_bytes: int = INCREMENT_BYTES,
    ) -> StreamingQuery:
        """Start streaming files from ``<landing>/<feed>``, resuming from the last checkpoint.

        The query stops after processing all available files, or keeps polling if given a trigger
        ``interval`` such as "1 minute". Each micro-batch is limited to ``max_files`` files per
        feed if set, and to ``max_bytes`` otherwise.
        """
        rate_limit = {"maxBytesPerTrigger": max_bytes}
        if max_files:
            rate_limit = {"maxFilesPerTrigger": max_files}
        streams = []
        for feed in self.feeds:
            reader = self.store.spark.readStream.schema(TABLES[feed]).options(
                **rate_limit
            )
            # Track files by name alone, so those with old modification times are not skipped.
            df = reader.option("maxFileAge", "36500d").parquet(f"{landing}/{feed}")
            streams.append(self.prepare(feed, df).select(struct("*").alias(feed)))
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            union_by_name(streams)
            .writeStream.foreachBatch(self._commit)
            .option("checkpointLocation", f"{self.store.root}/_progress")
            .trigger(**trigger)
            .start()
        )

    def _commit(self, batch_df: DataFrame, _batch_id: int) -> None:
        batch_df.persist()
        try:
            feed_dfs = (
                batch_df.dropna(subset=feed).select(f"{feed}.*") for feed in self.feeds
            )
            with Store(batch_df.sparkSession, self.store.root).transaction() as txn:
                self.apply(txn, *feed_dfs)
        finally:
            batch_df.unpersist()


def append_deduplicated(
    txn: Transaction,
    table: Table,
    df: DataFrame,
    key_cols: Sequence[str],
    predicate: Column,
) -> DataFrame:
    """Deduplicate ``df`` on ``key_cols``, then append and return the rows not yet in ``table``.

    Only existing rows that match ``predicate`` are checked for duplicate keys.
    """
    existing_keys = txn.read(table).filter(predicate).select(*key_cols)
    return txn.append(
        table,
        df.dropDuplicates(list(key_cols)).join(
            existing_keys, list(key_cols), "left_anti"
        ),
    )
