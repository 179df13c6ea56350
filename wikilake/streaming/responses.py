"""Streaming jobs that ingest page responses, monitor fetch health and refresh the archive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from wikilake.crawl.listings import ENTRY_KEY, get_listed_titles
from wikilake.crawl.pages import (
    OUTCOMES,
    REQUEST_KEY,
    decode_pages,
    get_archive_page_columns,
    is_ok,
)
from wikilake.crawl.runs import filter_by_run_ids
from wikilake.functions.columns import byte_length
from wikilake.functions.times import floor_time, micros_between, utc_date
from wikilake.operators.keyed import (
    skew_join,
    get_latest_per_key,
    min_max_predicate,
    union_by_name,
)
from wikilake.schemas import ARCHIVE_SCHEMA, TABLES
from wikilake.session import (
    collect_small,
    run_concurrently,
    create_empty_df,
    materialize,
)
from wikilake.sources.archive import PAGES, PROVENANCE_COLUMNS, Archive
from wikilake.sources.store import Table, Transaction
from wikilake.streaming.job import StreamingJob, append_deduplicated

LATENESS_THRESHOLD_SECONDS = 3600
WINDOW_SECONDS = 600
# A window raises an alert if its failure rate exceeds 1 / ALERT_RATE_DENOMINATOR.
ALERT_RATE_DENOMINATOR = 5

_BATCH_COUNTS_KEY = "listed_batches"
_RESPONSE_KEY = ["run_id", "response_id"]
_COUNTER_COLUMNS = ("requests", *OUTCOMES, "body_bytes")


class ResponseLandingJob(StreamingJob):
    """Ingests responses from an at-least-once feed into a deduplicated raw table."""

    feeds = ("page_responses",)
    RAW = Table(
        "page_responses",
        f"{TABLES['page_responses']}, fetch_date DATE",
        partition_by=("run_id", "fetch_date"),
    )

    def prepare(self, feed: str, df: DataFrame) -> DataFrame:
        return df.withColumn("fetch_date", utc_date("fetched_at"))

    def apply(self, txn: Transaction, responses: DataFrame) -> None:
        append_deduplicated(
            txn,
            self.RAW,
            responses,
            ["response_id"],
            min_max_predicate(responses, *_RESPONSE_KEY),
        )

    def result(self) -> DataFrame:
        """Return the raw table with a ``late`` flag for late-arriving rows."""
        is_late = (
            micros_between("fetched_at", "landed_at")
            > LATENESS_THRESHOLD_SECONDS * 10**6
        )
        return self.store.read(self.RAW).withColumn("late", is_late)


class FetchHealthJob(StreamingJob):
    """Aggregates requests, outcomes and downloaded bytes per run and 10-minute tumbling window."""

    feeds = ("page_responses",)
    COUNTED = Table(
        "counted",
        "response_id BIGINT, run_id BIGINT, window_start TIMESTAMP, outcome STRING, bytes BIGINT",
    )
    WINDOWS = Table(
        "windows",
        "run_id BIGINT, window_start TIMESTAMP, "
        + ", ".join(f"{name} BIGINT" for name in _COUNTER_COLUMNS),
        key=("run_id", "window_start"),
    )

    def prepare(self, feed: str, df: DataFrame) -> DataFrame:
        return decode_pages(df, with_text=False).select(
            *_RESPONSE_KEY,
            floor_time("fetched_at", WINDOW_SECONDS).alias("window_start"),
            "outcome",
            zeroifnull(byte_length("body")).alias("bytes"),
        )

    def apply(self, txn: Transaction, responses: DataFrame) -> None:
        key_filter = min_max_predicate(responses, *_RESPONSE_KEY)
        new_responses = append_deduplicated(
            txn, self.COUNTED, responses, ["response_id"], key_filter
        )
        window_key = list(self.WINDOWS.key)
        deltas = new_responses.groupBy(*window_key).agg(
            F.count("*").alias("requests"),
            *(
                count_if(col("outcome") == outcome).alias(outcome)
                for outcome in OUTCOMES
            ),
            F.sum("bytes").alias("body_bytes"),
        )
        joined = deltas.alias("new").join(
            txn.read(self.WINDOWS).alias("old"), window_key, "left"
        )
        totals = (
            (col(f"new.{name}") + zeroifnull(f"old.{name}")).alias(name)
            for name in _COUNTER_COLUMNS
        )
        txn.upsert(self.WINDOWS, joined.select(*window_key, *totals))

    def result(self) -> DataFrame:
        failures = col("requests") - col("ok")
        should_alert = failures * ALERT_RATE_DENOMINATOR > col("requests")
        return self.store.read(self.WINDOWS).withColumn("alert", should_alert)


class ArchiveRefreshJob(StreamingJob):
    """Upserts responses for listed titles into an archive.

    Each page records the run and response that wrote it, and only a later one overwrites it.
    Crawls can therefore arrive out of order, and replaying a micro-batch is idempotent.

    ``read_listings`` is called for each micro-batch and returns the current listing responses.
    Pages with unlisted titles are deferred and retried when their run has new listing batches.
    """

    feeds = ("page_responses",)
    SET_ASIDE = Table(
        "set_aside", "response_id BIGINT, run_id BIGINT, title STRING, reason STRING"
    )
    UNLISTED = Table(
        "unlisted",
        f"response_id BIGINT, run_id BIGINT, title STRING, page STRUCT<{ARCHIVE_SCHEMA}>",
        key=("response_id",),
    )

    def __init__(self, archive: Archive, read_listings: Callable[[], DataFrame]):
        super().__init__(archive.create())
        self.archive = archive
        self._read_listings = read_listings

    def start(self, *arguments, **options) -> StreamingQuery:
        """Retry deferred pages against new listings before starting, even with no new responses."""
        if self.archive.version().has(self.UNLISTED):
            empty_df = create_empty_df(
                self.store.spark, f"{self.UNLISTED.ddl}, outcome STRING"
            )
            with self.archive.transaction() as txn:
                self.apply(txn, empty_df)
        return super().start(*arguments, **options)

    def prepare(self, feed: str, df: DataFrame) -> DataFrame:
        return decode_pages(df).select("response_id", *REQUEST_KEY, "outcome", "page")

    def apply(self, txn: Transaction, responses: DataFrame) -> None:
        listings = self._read_listings()
        changed_run_ids, response_runs = run_concurrently(
            self.store.spark,
            lambda: _record_changed_runs(txn, listings),
            lambda: collect_small(responses.select("run_id").distinct(), "runs"),
        )
        run_ids = sorted({*changed_run_ids, *(row.run_id for row in response_runs)})
        if not run_ids:
            return
        entries = get_listed_titles(filter_by_run_ids(listings, run_ids)).select(
            *ENTRY_KEY, "title", "namespace"
        )
        listed_titles = materialize(
            get_latest_per_key(entries, REQUEST_KEY, ENTRY_KEY).select(
                *REQUEST_KEY, "namespace"
            )
        )
        deferred = filter_by_run_ids(
            txn.read(self.UNLISTED), changed_run_ids
        ).withColumn("waited", lit(True))
        joined = skew_join(
            union_by_name([responses.filter(is_ok()), deferred]),
            listed_titles,
            REQUEST_KEY,
        )
        is_listed = col("namespace").isNotNull()
        unlisted_changes = joined.filter(~is_listed | col("waited")).withColumn(
            "deleted", is_listed
        )
        rejected = (
            responses.filter(~is_ok())
            .withColumnRenamed("outcome", "reason")
            .drop("page")
        )

        page_updates = joined.filter(is_listed).select(
            *get_archive_page_columns(), *PROVENANCE_COLUMNS
        )
        latest_updates = get_latest_per_key(
            page_updates, ["page_id"], PROVENANCE_COLUMNS
        )
        # Only rows from these or later runs can supersede an update, so older files are skipped.
        existing_pages = txn.read(PAGES).filter(col("run_id") >= run_ids[0])
        existing_provenance = existing_pages.select(
            "page_id", struct(*PROVENANCE_COLUMNS).alias("held")
        )
        is_newer = col("held").isNull() | (struct(*PROVENANCE_COLUMNS) > col("held"))
        run_filter = col("run_id").isin(run_ids)
        run_concurrently(
            self.store.spark,
            lambda: txn.upsert(
                PAGES,
                latest_updates.join(existing_provenance, "page_id", "left").filter(
                    is_newer
                ),
            ),
            lambda: txn.upsert(
                self.UNLISTED, unlisted_changes.dropDuplicates(["response_id"])
            ),
            lambda: append_deduplicated(
                txn, self.SET_ASIDE, rejected, ["response_id"], run_filter
            ),
        )

    def result(self) -> DataFrame:
        return self.archive.pages()

    def set_aside(self) -> DataFrame:
        """Return rejected and deferred responses, each with the ``reason`` it was not applied."""
        version = self.archive.version()
        unlisted = version.read(self.UNLISTED).withColumn("reason", lit("not_listed"))
        return version.read(self.SET_ASIDE).unionByName(unlisted.drop("page"))


def _record_changed_runs(txn: Transaction, listings: DataFrame) -> list[int]:
    """Record each run's listing batch count and return the IDs of runs whose count changed."""
    batch_counts = collect_small(listings.groupBy("run_id").count(), "runs")
    previous_counts = txn.notes.get(_BATCH_COUNTS_KEY, {})
    txn.notes[_BATCH_COUNTS_KEY] = {
        str(run_id): count for run_id, count in batch_counts
    }
    return [
        run_id
        for run_id, count in batch_counts
        if previous_counts.get(str(run_id)) != count
    ]
