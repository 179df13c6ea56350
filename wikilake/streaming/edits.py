"""Streaming jobs that use page edits to determine what the crawler should fetch and when.

State is sorted by page ID, so a micro-batch reads only the files that overlap its key ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wikilake.functions.times import floor_time, micros_between
from wikilake.operators.keyed import (
    skew_join,
    key_ranges_predicate,
    min_max_predicate,
    union_by_name,
)
from wikilake.session import run_concurrently
from wikilake.sources.store import Store, Table, Transaction
from wikilake.streaming.job import StreamingJob, append_deduplicated

# Session gap: a burst ends when a page has no edits for longer than this.
BURST_GAP_SECONDS = 30 * 60

_PAGE_KEY = ("page_id",)
_EDIT_SCHEMA = "rev_id BIGINT, page_id BIGINT, rev_time TIMESTAMP"


class EditBurstsJob(StreamingJob):
    """Sessionizes each page's edits into bursts. A late edit can extend a burst or merge two."""

    feeds = ("page_revisions",)
    EDITS = Table("edits", _EDIT_SCHEMA)
    BURSTS = Table(
        "bursts",
        """page_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, edits BIGINT,
        last_rev_id BIGINT""",
        key=("page_id", "started_at"),
        sort_by=("page_id", "ended_at"),
    )

    def prepare(self, feed: str, df: DataFrame) -> DataFrame:
        return df.select(*self.EDITS.columns)

    def apply(self, txn: Transaction, edits: DataFrame) -> None:
        new_edits = append_deduplicated(
            txn, self.EDITS, edits, ["rev_id"], min_max_predicate(edits, "rev_id")
        )
        min_rev_micros = new_edits.agg(F.min(unix_micros("rev_time"))).first()[0]
        if min_rev_micros is not None:
            cutoff = timestamp_micros(lit(min_rev_micros - BURST_GAP_SECONDS * 10**6))
            is_candidate = key_ranges_predicate(new_edits, "page_id") & (
                col("ended_at") >= cutoff
            )
            existing_bursts = txn.read(self.BURSTS).filter(is_candidate)
            txn.upsert(self.BURSTS, compute_burst_changes(existing_bursts, new_edits))

    def result(self) -> DataFrame:
        return self.store.read(self.BURSTS)


def compute_burst_changes(bursts: DataFrame, edits: DataFrame) -> DataFrame:
    """Return bursts created or updated by new ``edits``, plus superseded ones marked ``deleted``.

    Edits in the same 30-minute tumbling window always share a burst, so they are pre-aggregated.
    This leaves at most two rows per page per half hour, even for hot pages, which bounds the
    input to the window functions below.
    """
    partial_bursts = edits.groupBy(
        "page_id", floor_time("rev_time", BURST_GAP_SECONDS).alias("cell")
    ).agg(
        F.min("rev_time").alias("started_at"),
        F.max("rev_time").alias("ended_at"),
        count("*").alias("edits"),
        F.max(struct("rev_time", "rev_id"))["rev_id"].alias("last_rev_id"),
    )
    earliest_edits = edits.groupBy("page_id").agg(F.min("rev_time").alias("earliest"))
    candidate_bursts = (
        skew_join(bursts, earliest_edits, ["page_id"], "inner")
        .filter(micros_between("ended_at", "earliest") <= BURST_GAP_SECONDS * 10**6)
        .withColumn("stored_as", col("started_at"))
    )
    page_window = Window.partitionBy("page_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        page_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_continuation = (
        micros_between(previous_end, "started_at") <= BURST_GAP_SECONDS * 10**6
    )
    # Emit an existing burst under both its merged key and its old key, so a stale key is deleted.
    burst_keys = array_distinct(array("start", coalesce("stored_as", "start")))
    return (
        union_by_name([partial_bursts, candidate_bursts])
        .withColumn("opens", when(is_continuation, None).otherwise(col("started_at")))
        .withColumn("start", F.max("opens").over(page_window))
        .withColumn("started_at", explode(burst_keys))
        .groupBy(
            "page_id",
            "started_at",
            (col("started_at") != col("start")).alias("deleted"),
        )
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("edits").alias("edits"),
            F.max(struct("ended_at", "last_rev_id"))["last_rev_id"].alias(
                "last_rev_id"
            ),
            count("cell").alias("new_pieces"),
        )
        .filter("deleted OR new_pieces > 0")
    )


class RecrawlQueueJob(StreamingJob):
    """Maintains the queue of pages with edits newer than their highest fetched revision."""

    feeds = ("page_revisions", "page_records")
    HELD = Table(
        "held", "page_id BIGINT, held_rev_id BIGINT", key=_PAGE_KEY, sort_by=_PAGE_KEY
    )
    PENDING = Table(
        "pending",
        _EDIT_SCHEMA,
        key=(*_PAGE_KEY, "rev_id"),
        sort_by=(*_PAGE_KEY, "rev_id"),
    )
    QUEUE = Table(
        "queue",
        """page_id BIGINT, held_rev_id BIGINT, wanted_rev_id BIGINT, pending BIGINT,
        waiting_since TIMESTAMP""",
        key=_PAGE_KEY,
    )

    def __init__(self, store: Store, archived_pages: DataFrame):
        super().__init__(store)
        if not store.exists():
            with store.transaction() as txn:
                txn.replace(
                    self.HELD, archived_pages.withColumnRenamed("rev_id", "held_rev_id")
                )

    def prepare(self, feed: str, df: DataFrame) -> DataFrame:
        if feed == "page_revisions":
            return df.select(*self.PENDING.columns)
        return df.select("page_id", col("rev_id").alias("fetched"))

    def apply(self, txn: Transaction, edits: DataFrame, records: DataFrame) -> None:
        activity = union_by_name([records, edits.select("page_id")])
        page_filter = key_ranges_predicate(activity, "page_id")
        fetched_revisions = (
            activity.groupBy("page_id")
            .agg(F.max("fetched").alias("fetched"))
            .join(txn.read(self.HELD).filter(page_filter), "page_id", "left")
            .withColumn("held_rev_id", greatest("held_rev_id", "fetched"))
        )
        affected_pages = txn.upsert(self.HELD, fetched_revisions)

        existing_edits = (
            txn.read(self.PENDING)
            .filter(page_filter)
            .withColumn("was_stored", lit(True))
        )
        merged_edits = (
            skew_join(
                union_by_name([existing_edits, edits]),
                affected_pages,
                ["page_id"],
                "inner",
            )
            .groupBy(*self.PENDING.columns, "held_rev_id")
            .agg((count("was_stored") > 0).alias("was_stored"))
            .withColumn(
                "deleted", (col("rev_id") <= col("held_rev_id")).eqNullSafe(True)
            )
        )
        # Only insert new edits that are still pending and delete existing ones covered by a fetch.
        pending_changes = merged_edits.filter(col("was_stored") == col("deleted"))

        is_pending = col("rev_id") > col("held_rev_id")
        queue_changes = (
            merged_edits.fillna({"held_rev_id": 0})
            .groupBy("page_id", "held_rev_id")
            .agg(
                F.max("rev_id").alias("wanted_rev_id"),
                count_if(is_pending).alias("pending"),
                F.min(when(is_pending, col("rev_time"))).alias("waiting_since"),
            )
            .withColumn("deleted", col("pending") == 0)
        )
        run_concurrently(
            self.store.spark,
            lambda: txn.upsert(self.PENDING, pending_changes),
            lambda: txn.upsert(self.QUEUE, queue_changes),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.QUEUE)
