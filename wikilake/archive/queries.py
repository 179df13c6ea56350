"""Archive queries over a directory of input tables. Any output is written to the shared directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wikilake.archive import identity, lookups, merging, purging, quality
from wikilake.session import new_shared_path, write_table
from wikilake.sources.archive import Archive
from wikilake.sources.store import Store
from wikilake.sources.tables import TableCatalog

RECOVERY_POINT = datetime(2024, 6, 1, tzinfo=UTC)


def archive_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages into a new archive, reopen it as any job would, and return its contents."""
    archive_path = new_shared_path(spark, "archive")
    Archive(spark, archive_path).create(TableCatalog(spark, data_dir)["archive_pages"])
    return Archive(spark, archive_path).create().pages()


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last written record for each page.

    Only write order matters, so an older revision takes precedence if it was written later.
    """
    return merging.get_latest_records(TableCatalog(spark, data_dir)["page_records"])


def archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog of fetched records into the archive and read back the result.

    Each page's last written record updates its row or inserts a new one. The upsert runs as a
    single commit and is idempotent.
    """
    tables = TableCatalog(spark, data_dir)
    archive = Archive(spark, new_shared_path(spark, "archive")).create(
        tables["archive_pages"]
    )
    archive.upsert(merging.get_latest_records(tables["page_records"]))
    return archive.pages()


def archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archive with its snapshots and write each page's most recently retrieved row.

    Including every snapshot recovers pages that are missing from a rebuilt archive.
    """
    tables = TableCatalog(spark, data_dir)
    merged = merging.get_latest_page_versions(
        tables["archive_pages"], tables["snapshot_pages"]
    )
    return write_table(merged, new_shared_path(spark, "merged"))


def snapshot_restore(
    spark: SparkSession, data_dir: str, as_of: datetime = RECOVERY_POINT
) -> DataFrame:
    """Restore the archive to a point in time in a new location, and return each row with its origin.

    Start from the latest snapshot published by ``as_of`` and replay later records up to that time.
    """
    tables = TableCatalog(spark, data_dir)
    restored = merging.restore_pages_as_of(
        tables["snapshot_pages"],
        tables["release_assets"],
        tables["page_records"],
        as_of,
    )
    archive = Archive(spark, new_shared_path(spark, "archive")).create(restored)
    return archive.pages().join(restored.select("page_id", "origin"), "page_id", "left")


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change feed describing how each fetched record modifies the archive.

    The archive keeps no history, so only this feed shows where a write blanked a page or rolled it
    back to an older revision.
    """
    tables = TableCatalog(spark, data_dir)
    changes = merging.build_change_feed(tables["archive_pages"], tables["page_records"])
    return write_table(changes, new_shared_path(spark, "changes"))


def archive_title_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exact title lookups against an archive sorted by the lookup key.

    A title with several page ids returns one row per id. An unmatched request returns one row with
    null page columns.
    """
    tables = TableCatalog(spark, data_dir)
    archive = Archive(spark, new_shared_path(spark, "archive")).create(
        tables["archive_pages"]
    )
    return lookups.find_titles(
        archive.pages(), tables["title_requests"].filter(~col("by_prefix"))
    )


def archive_prefix_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run title prefix lookups.

    Each request returns the match count, the first ten page ids and the last matching title, for
    use in browsing and autocomplete.
    """
    tables = TableCatalog(spark, data_dir)
    requests = tables["title_requests"].filter("by_prefix")
    return lookups.find_prefixes(tables["archive_pages"], requests)


def missed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unmatched exact title lookups and suggest a likely page for each.

    Frequent misses indicate the need for a redirect or, if no similar page exists, a wider crawl.
    """
    tables = TableCatalog(spark, data_dir)
    requests = tables["title_requests"].filter(~col("by_prefix"))
    return lookups.summarize_missed_lookups(tables["archive_pages"], requests)


def archive_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid hashes, sizes, timestamps and namespaces in the archive.

    Crawls store the wiki's responses without validation. The result has one row per page and problem.
    """
    tables = TableCatalog(spark, data_dir)
    return quality.audit_pages(tables["archive_pages"], tables["wiki_namespaces"])


def archive_text_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of checksum-verified replacements for corrupt page text.

    Replacements come from snapshots and later fetches. The archive itself is not modified.
    """
    tables = TableCatalog(spark, data_dir)
    repairs = quality.find_text_repairs(
        tables["archive_pages"], tables["snapshot_pages"], tables["page_records"]
    )
    return write_table(repairs, new_shared_path(spark, "repairs"))


def namespace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's size and freshness metrics, with subtotals.

    ``level`` is 'model' for a content model within a namespace, 'namespace' for a namespace
    subtotal, or 'all' for the grand total.
    """
    tables = TableCatalog(spark, data_dir)
    return quality.summary(tables["archive_pages"], tables["wiki_namespaces"])


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that are archived under multiple page ids.

    These collisions result from page deletions and moves. All but the most recently retrieved page
    are flagged as ``superseded``.
    """
    return identity.find_title_collisions(
        TableCatalog(spark, data_dir)["archive_pages"]
    )


def page_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group page ids that refer to the same subject across renames and re-creations.

    Pages that ever had the same title are related. ``family_id`` is the lowest page id in a group.
    """
    tables = TableCatalog(spark, data_dir)
    return identity.group_related_pages(
        tables["snapshot_pages"], tables["archive_pages"], tables["page_records"]
    )


def hidden_revision_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the archive, snapshots and records with hidden revision text removed.

    The copies are safe to republish. The result is the log of purged rows, without their text.
    """
    tables = TableCatalog(spark, data_dir)
    store = Store(spark, new_shared_path(spark, "purged"))
    sources = {name: tables[name] for name in purging.SOURCE_ID_EXPRS}
    return purging.purge_hidden_revisions(store, sources, tables["page_revisions"])
