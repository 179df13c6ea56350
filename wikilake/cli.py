"""Command-line interface for scheduled jobs, SQLite import/export and predefined queries."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wikilake.catalog import all_queries
from wikilake.crawl.runs import load_runs
from wikilake.plans.archiving import LEDGER, REJECTS, RunReport, archive_runs
from wikilake.plans.crawling import crawl_and_archive, get_next_run_id
from wikilake.plans.importing import import_archive, import_releases
from wikilake.plans.publishing import REFUSED, publish_archive
from wikilake.session import build_session
from wikilake.settings import load_settings
from wikilake.sources.archive import PAGES, Archive
from wikilake.sources.http import HttpClient
from wikilake.sources.releases import FORMATS
from wikilake.sources.sqlite_writer import DEFAULT_SHARD_BYTES, write_sqlite_shards
from wikilake.sources.store import Store
from wikilake.sources.tables import (
    ARCHIVE_FOLDER,
    LANDING_FOLDER,
    RELEASES_FOLDER,
    TableCatalog,
)
from wikilake.sources.wiki import LiveWikiClient
from wikilake.streaming.edits import EditBurstsJob, RecrawlQueueJob
from wikilake.streaming.job import INCREMENT_BYTES
from wikilake.streaming.listings import ListingFetchJoinJob, ListingProgressJob
from wikilake.streaming.responses import (
    ArchiveRefreshJob,
    FetchHealthJob,
    ResponseLandingJob,
)

SUCCESS, INCOMPLETE, MISUSE = 0, 1, 2

# The password for zip imports is read from the environment to keep it off the command line.
PASSWORD_ENV_VAR = "WIKILAKE_ZIP_PASSWORD"

# Streaming jobs that only read their input feeds and do not require --tables.
_SIMPLE_STREAMING_JOBS = {
    "land-responses": ResponseLandingJob,
    "fetch-health": FetchHealthJob,
    "listing-progress": ListingProgressJob,
    "listing-fetch-join": ListingFetchJoinJob,
    "edit-bursts": EditBurstsJob,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wikilake").setLevel(logging.INFO)
    try:
        return options.command(build_session("wikilake"), options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"wikilake: {error}", file=sys.stderr)
        return MISUSE


def _crawl(spark: SparkSession, options: Namespace) -> int:
    """Run or resume a crawl, archive the results, and optionally publish a release."""
    settings = load_settings(options.config)
    root = settings.output_path
    archive = Archive(spark, f"{root}/{ARCHIVE_FOLDER}")
    run = settings.run(get_next_run_id(archive), datetime.now(UTC).date())
    client = LiveWikiClient(HttpClient(pause=settings.pause), settings.max_in_flight)
    landing = Store(spark, f"{root}/{LANDING_FOLDER}")
    releases = FORMATS[settings.release_format](spark, f"{root}/{RELEASES_FOLDER}")
    titles_per_listing = settings.titles_per_listing
    return _report(
        crawl_and_archive(client, [run], landing, archive, releases, titles_per_listing)
    )


def _apply(spark: SparkSession, options: Namespace) -> int:
    """Apply pending crawl runs from a folder of input tables to the archive."""
    tables = TableCatalog(spark, options.tables)
    archive = Archive(spark, options.archive)
    responses = tables["listing_responses"], tables["page_responses"]
    releases = (
        FORMATS[options.format](spark, options.releases) if options.releases else None
    )
    runs = load_runs(tables["crawl_runs"])
    return _report(
        archive_runs(archive, runs, *responses, releases, commit_each_run=True)
    )


def _report(reports: Sequence[RunReport]) -> int:
    for report in reports:
        print(json.dumps(asdict(report)))
    has_failures = any(
        report.failed or report.publication == REFUSED for report in reports
    )
    return INCOMPLETE if has_failures else SUCCESS


def _stream(spark: SparkSession, options: Namespace) -> int:
    """Run a streaming job that reads files from the landing folder and updates its store."""
    store = Store(spark, options.store)
    if options.job in _SIMPLE_STREAMING_JOBS:
        job = _SIMPLE_STREAMING_JOBS[options.job](store)
    elif not options.tables:
        raise ValueError(f"the job {options.job} needs --tables")
    elif options.job == "recrawl-queue":
        job = RecrawlQueueJob(
            store, TableCatalog(spark, options.tables)["archive_pages"]
        )
    else:
        tables = TableCatalog(spark, options.tables)
        job = ArchiveRefreshJob(
            Archive(spark, options.store), lambda: tables["listing_responses"]
        )
    job.start(
        options.landing, options.interval, max_bytes=options.max_bytes
    ).awaitTermination()
    return SUCCESS


def _publish(spark: SparkSession, options: Namespace) -> int:
    """Publish the current version of an archive."""
    archive = Archive(spark, options.archive)
    releases = FORMATS[options.format](spark, options.releases)
    outcome = publish_archive(
        archive, releases, options.tag, options.asset, options.overwrite
    )
    return INCOMPLETE if outcome == REFUSED else SUCCESS


def _compact(spark: SparkSession, options: Namespace) -> int:
    """Compact an archive, sorting it for lookups, and list its unused segment folders."""
    archive = Archive(spark, options.archive).require()
    archive.compact(PAGES, REJECTS, LEDGER)
    print(*archive.unused_segments(), sep="\n")
    return SUCCESS


def _export_sqlite(spark: SparkSession, options: Namespace) -> int:
    """Export an archive to SQLite files."""
    pages = Archive(spark, options.archive).pages()
    manifest = write_sqlite_shards(
        pages, options.folder, options.shard_bytes, options.zip
    )
    manifest.show(truncate=False)
    return SUCCESS


def _import_sqlite(spark: SparkSession, options: Namespace) -> int:
    """Upsert pages from plain or zipped SQLite files into an archive."""
    archive = Archive(spark, options.archive)
    import_archive(archive, options.folder, **_read_options(options))
    return SUCCESS


def _import_releases(spark: SparkSession, options: Namespace) -> int:
    """Load a folder of zipped SQLite releases into a single snapshot table."""
    store = Store(spark, options.store)
    results = import_releases(store, options.folder, **_read_options(options))
    results.show(truncate=False)
    return SUCCESS if results.dropna(subset="problem").isEmpty() else INCOMPLETE


def _read_options(options: Namespace) -> dict[str, str | None]:
    return {
        "unpack_folder": options.unpack_folder,
        "password": os.environ.get(PASSWORD_ENV_VAR),
    }


def _query(spark: SparkSession, options: Namespace) -> int:
    """Run a predefined query on a folder of input tables or on crawl output."""
    result = options.query(spark, options.tables)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
    return SUCCESS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "wikilake", description="Crawl, archive and analyse a wiki."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    add_command("crawl", _crawl).add_argument(
        "--config", help="a YAML file of settings"
    )

    apply = add_command("apply", _apply, "tables", "archive")
    apply.add_argument("--releases", help="where the runs that ask for it publish")

    stream = add_command("stream", _stream)
    stream.add_argument(
        "job", choices=[*_SIMPLE_STREAMING_JOBS, "recrawl-queue", "refresh-archive"]
    )
    stream.add_argument("landing", help="has a folder of Parquet files for each feed")
    stream.add_argument("store")
    stream.add_argument("--tables", help="the tables that the last two jobs start from")
    stream.add_argument(
        "--interval", help="such as '1 minute'; by default stop when caught up"
    )
    stream.add_argument(
        "--max-bytes", type=int, default=INCREMENT_BYTES, help="per increment"
    )

    publish = add_command("publish", _publish, "archive", "releases")
    publish.add_argument("--tag", help="by default today's UTC date")
    publish.add_argument("--asset", help="by default named after the tag")
    publish.add_argument("--overwrite", action="store_true")
    for publisher in (apply, publish):
        publisher.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of releases"
        )

    add_command("compact", _compact, "archive")

    export = add_command("export-sqlite", _export_sqlite, "archive", "folder")
    export.add_argument("--shard-bytes", type=int, default=DEFAULT_SHARD_BYTES)
    export.add_argument("--zip", action="store_true")

    for importer in (
        add_command("import-sqlite", _import_sqlite, "folder", "archive"),
        add_command("import-releases", _import_releases, "folder", "store"),
    ):
        importer.add_argument(
            "--unpack-folder", help="a shared mount for large databases"
        )

    queries = add_command("query", _query).add_subparsers(required=True, metavar="NAME")
    for name, query_fn in all_queries().items():
        docstring = inspect.getdoc(query_fn)
        query = queries.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        query.set_defaults(query=query_fn)
        query.add_argument(
            "tables", help="the folder of the input tables, or of a crawl"
        )
        query.add_argument(
            "--output", help="write Parquet to this new folder, not to the screen"
        )
    return parser
