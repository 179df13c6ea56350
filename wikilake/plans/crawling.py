"""End-to-end wiki crawl pipeline: list, fetch, land, archive and publish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

from wikilake.crawl import fetching, listings
from wikilake.crawl.runs import CrawlRun, build_runs_df, build_settings_table
from wikilake.plans.archiving import LEDGER, RunReport, archive_runs
from wikilake.schemas import TABLES
from wikilake.sources.archive import Archive
from wikilake.sources.releases import ReleaseStore
from wikilake.sources.store import Store, Table
from wikilake.sources.wiki import WikiClient

LANDED_RUNS = Table("crawl_runs", TABLES["crawl_runs"])


def crawl_and_archive(
    client: WikiClient,
    runs: Sequence[CrawlRun],
    landing_store: Store,
    archive: Archive,
    releases: ReleaseStore | None = None,
    titles_per_listing: int | None = None,
) -> list[RunReport]:
    """Crawl and archive ``runs``. On restart, only data that has not been landed is requested.

    If ``titles_per_listing`` is set, runs without a limit list each namespace in ranges of roughly
    that many titles, based on the titles already in the archive.
    """
    with landing_store.transaction() as txn:
        runs_df = build_settings_table(archive.spark, runs)
        txn.append(
            LANDED_RUNS, runs_df.join(txn.read(LANDED_RUNS), "run_id", "left_anti")
        )
    settings_df = build_runs_df(archive.spark, runs)
    listing_requests_df = fetching.build_listing_requests(settings_df)
    if titles_per_listing:
        listing_requests_df = fetching.split_listings(
            listing_requests_df, archive.create().pages(), titles_per_listing
        )
    listing_responses = fetching.land_listings(
        listing_requests_df, client, landing_store
    )
    batches_df, _ = listings.get_usable_batches(listing_responses, settings_df)
    titles_df = fetching.title_requests(listings.get_entries_within_limit(batches_df))
    page_requests_df = titles_df.join(
        settings_df.select("run_id", "api_url", "user_agent"), "run_id"
    )
    page_responses = fetching.land_pages(page_requests_df, client, landing_store)
    return archive_runs(archive, runs, listing_responses, page_responses, releases)


def get_next_run_id(archive: Archive) -> int:
    """Return the last committed run ID plus one, so an interrupted run resumes with the same ID."""
    return (archive.read(LEDGER).agg(F.max("run_id")).first()[0] or 0) + 1
