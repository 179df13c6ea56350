"""Scheduled jobs that read a directory of input tables and write to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikilake.content.links import link_changes, build_link_table
from wikilake.crawl.runs import load_runs
from wikilake.plans.archiving import archive_first_run, archive_runs
from wikilake.plans.dumping import export_history
from wikilake.plans.publishing import backfill_snapshots, publish_archive
from wikilake.session import new_shared_path, write_table
from wikilake.sources.archive import Archive
from wikilake.sources.releases import ReleaseStore, SqliteReleaseStore
from wikilake.sources.sqlite_reader import read_shards
from wikilake.sources.sqlite_writer import write_sqlite_shards
from wikilake.sources.tables import TableCatalog
from wikilake.sources.xml_dumps import read_dumps


def _apply_crawls(
    tables: TableCatalog, releases: ReleaseStore | None = None
) -> Archive:
    archive = Archive(tables.spark, new_shared_path(tables.spark, "archive"))
    response_dfs = tables["listing_responses"], tables["page_responses"]
    runs = load_runs(tables["crawl_runs"])
    archive_runs(archive.create(tables["archive_pages"]), runs, *response_dfs, releases)
    return archive


def archive_default_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the earliest crawl into a new archive with the default namespaces and limit.

    The defaults cover the first 100 listed pages of namespace 0, enough to smoke-test a new wiki.
    Returns the pages read back from the archive.
    """
    tables = TableCatalog(spark, data_dir)
    archive = Archive(spark, new_shared_path(spark, "archive"))
    archive_first_run(archive, tables["listing_responses"], tables["page_responses"])
    return archive.pages()


def archive_namespaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all crawls to the archive and return the pages read back from it.

    Each run lists its namespaces up to its limit and upserts the pages in its responses. A failed
    run keeps the listings before the failure and does not block later runs. Rejected entries and
    one ledger row per run are stored alongside the pages.
    """
    return _apply_crawls(TableCatalog(spark, data_dir)).pages()


def archive_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all crawls, publish after each run that requests it, and return all published rows.

    There is one row per tag, asset and page, as of the run that published it. Failed runs do not
    publish, and an existing asset is replaced only if the run has ``overwrite`` set.
    """
    releases = ReleaseStore(spark, new_shared_path(spark, "releases"))
    _apply_crawls(TableCatalog(spark, data_dir), releases)
    return releases.read_all()


def sqlite_release_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all crawls, publish zipped SQLite releases, and return the rows read back from them.

    This format is for consumers without Spark. There is one row per tag, asset and page, and
    ``file`` identifies the source zip file.
    """
    releases = SqliteReleaseStore(spark, new_shared_path(spark, "releases"))
    _apply_crawls(TableCatalog(spark, data_dir), releases)
    return releases.read_all()


def crawl_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all crawls and write the resulting changes to links, category tags and template calls.

    Each change is 'added', 'removed', 'mended', 'broken' or 'retargeted'. The last three can also
    affect pages that were not crawled, when their targets are created or moved.
    """
    tables = TableCatalog(spark, data_dir)
    updated_links_df = write_table(
        build_link_table(_apply_crawls(tables).pages()), new_shared_path(spark, "links")
    )
    changes_df = link_changes(
        build_link_table(tables.for_parsing("archive_pages")), updated_links_df
    )
    return write_table(changes_df, new_shared_path(spark, "link-changes"))


def snapshot_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish under the first crawl's date, then attempt to reuse the latest release's name.

    Earlier releases are backfilled first. Returns all published rows, which show that the second
    attempt is refused and leaves the existing release unchanged.
    """
    tables = TableCatalog(spark, data_dir)
    archive = Archive(spark, new_shared_path(spark, "archive")).create(
        tables["archive_pages"]
    )
    releases = ReleaseStore(spark, new_shared_path(spark, "releases"))
    release_names = backfill_snapshots(
        releases, tables["snapshot_pages"], tables["release_assets"]
    )
    first_crawl_date = min(
        (run.started_on for run in load_runs(tables["crawl_runs"])), default=None
    )
    publish_archive(archive, releases, today=first_crawl_date)
    if release_names:
        publish_archive(archive, releases, *release_names[-1])
    return releases.read_all().drop("run_id")


def snapshot_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the latest release's asset with the current archive, leaving the others unchanged.

    Use this to correct a faulty release. Returns all published rows.
    """
    tables = TableCatalog(spark, data_dir)
    releases = ReleaseStore(spark, new_shared_path(spark, "releases"))
    release_names = backfill_snapshots(
        releases, tables["snapshot_pages"], tables["release_assets"]
    )
    if release_names:
        releases.publish(tables["archive_pages"], *release_names[-1], overwrite=True)
    return releases.read_all().drop("run_id")


def sqlite_shard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as SQLite files, and return the rows read back from them.

    Each file is self-contained and readable without Spark. ``shard`` identifies each page's file.
    """
    output_dir = new_shared_path(spark, "sqlite")
    write_sqlite_shards(TableCatalog(spark, data_dir)["archive_pages"], output_dir)
    return read_shards(spark, output_dir)


def history_dump_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every verified revision as XML history dumps, and return the rows read back from them.

    The archive overwrites old revisions, but many are retained in snapshots and pending records.
    """
    tables = TableCatalog(spark, data_dir)
    output_dir = new_shared_path(spark, "dumps")
    table_names = ("archive_pages", "snapshot_pages", "page_records", "wiki_namespaces")
    export_history(*(tables[name] for name in table_names), output_dir)
    return read_dumps(spark, output_dir)
