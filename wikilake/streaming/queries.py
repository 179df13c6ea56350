"""Queries that backfill each streaming job from a directory of input tables to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha1

from wikilake.session import new_shared_path, create_temp_folder
from wikilake.sources.archive import Archive
from wikilake.sources.store import Store
from wikilake.sources.tables import TableCatalog
from wikilake.streaming.backfill import backfill
from wikilake.streaming.edits import EditBurstsJob, RecrawlQueueJob
from wikilake.streaming.job import StreamingJob
from wikilake.streaming.listings import ListingFetchJoinJob, ListingProgressJob
from wikilake.streaming.responses import (
    ArchiveRefreshJob,
    FetchHealthJob,
    ResponseLandingJob,
)


def _run_backfill(job: StreamingJob, data_dir: str) -> DataFrame:
    spark = job.store.spark
    backfill(job, TableCatalog(spark, data_dir), create_temp_folder(spark, "landing"))
    return job.result()


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all page responses into a copy of the archive and return its pages.

    The last valid response from the latest run takes precedence, regardless of arrival order.
    """
    tables = TableCatalog(spark, data_dir)
    archive = Archive(spark, new_shared_path(spark, "archive")).create(
        tables["archive_pages"]
    )
    return _run_backfill(
        ArchiveRefreshJob(archive, lambda: tables["listing_responses"]), data_dir
    )


def stream_land_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw responses, with each body replaced by its SHA-1 hash.

    Duplicate deliveries can arrive arbitrarily far apart. Retries have their own IDs and are kept.
    """
    raw_responses = _run_backfill(
        ResponseLandingJob(Store(spark, new_shared_path(spark, "raw"))), data_dir
    )
    body_sha1 = sha1("body").alias("body_sha1")
    return raw_responses.select(
        "response_id", "run_id", "fetch_date", "title", "status", body_sha1, "late"
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request, failure and byte counts per run and 10-minute window.

    ``alert`` is set when the failure rate exceeds 20%, so an unhealthy crawl can be stopped
    early.
    """
    return _run_backfill(
        FetchHealthJob(Store(spark, new_shared_path(spark, "health"))), data_dir
    )


def stream_listing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's pagination progress and resume cursor.

    The state is 'waiting' if a batch is missing, 'failed' at an invalid batch, or 'done'.
    """
    return _run_backfill(
        ListingProgressJob(Store(spark, new_shared_path(spark, "progress"))), data_dir
    )


def stream_listing_fetch_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from listing each page to its first successful fetch, if any.

    Only responses fetched within six hours after the title was listed are matched.
    """
    return _run_backfill(
        ListingFetchJoinJob(Store(spark, new_shared_path(spark, "matches"))), data_dir
    )


def stream_recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages with edits newer than their highest fetched revision.

    Edits enqueue a page, and fetching its latest revision dequeues it.
    """
    store = Store(spark, new_shared_path(spark, "queue"))
    return _run_backfill(
        RecrawlQueueJob(store, TableCatalog(spark, data_dir)["archive_pages"]), data_dir
    )


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's edits sessionized into bursts.

    A burst ends after 30 minutes of inactivity, at which point one fetch covers all its edits.
    """
    return _run_backfill(
        EditBurstsJob(Store(spark, new_shared_path(spark, "bursts"))), data_dir
    )
