"""Edit feed queries over a folder of input tables. Any output files go to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikilake.revisions import estimates, freshness, history
from wikilake.session import new_shared_path, write_table
from wikilake.sources.tables import TableCatalog


def latest_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each page.

    Ordering is by timestamp, then id, so an old revision imported with a new id is not selected.
    """
    return history.get_latest_revisions(TableCatalog(spark, data_dir)["page_revisions"])


def revision_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits that restore an earlier text.

    ``archived_undone`` is true when a crawl archived one of the reverted revisions, which are often
    vandalism.
    """
    tables = TableCatalog(spark, data_dir)
    return history.find_reverts(tables["page_revisions"], tables["archive_pages"])


def edit_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate edits, new pages and growth by namespace and month.

    Used to plan crawl frequency and storage capacity.
    """
    tables = TableCatalog(spark, data_dir)
    return history.aggregate_monthly_activity(
        tables["page_revisions"], tables["archive_pages"]
    )


def revision_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each revision's parent chain to its root.

    A chain that is not ``complete`` ends at a break in the page's history.
    """
    return history.compute_lineage(TableCatalog(spark, data_dir)["page_revisions"])


def stale_page_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that have changed on the wiki since they were archived.

    An incremental crawl only needs to fetch these pages.
    """
    tables = TableCatalog(spark, data_dir)
    return freshness.find_stale_pages(tables["archive_pages"], tables["page_revisions"])


def fetch_revision_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fetch returned the revision that was current at fetch time.

    A verdict of 'behind' suggests a stale cache or mirror.
    """
    tables = TableCatalog(spark, data_dir)
    return freshness.compute_fetch_lag(tables["page_records"], tables["page_revisions"])


def revision_capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each page's revision history the crawls have captured.

    A crawl captures only the latest revision. Long gaps show which pages need more frequent crawls.
    """
    tables = TableCatalog(spark, data_dir)
    capture_dfs = (
        tables[name] for name in ("snapshot_pages", "archive_pages", "page_records")
    )
    return freshness.compute_capture_rates(tables["page_revisions"], *capture_dfs)


def approx_changed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate the distinct pages edited in 1-, 7- and 28-day windows.

    The estimates give the size of a daily, weekly or four-weekly incremental crawl.
    """
    sketches = estimates.build_daily_sketches(
        TableCatalog(spark, data_dir)["page_revisions"]
    )
    return estimates.estimate_changed_pages(
        write_table(sketches, new_shared_path(spark, "sketches"))
    )


def approx_hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most edited pages.

    These are candidates for more frequent crawling.
    """
    return estimates.get_most_edited_pages(
        TableCatalog(spark, data_dir)["page_revisions"]
    )
