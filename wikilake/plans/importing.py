"""Import existing SQLite data from a working archive or a directory of zipped releases."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_extract_all,
    substr,
    try_element_at,
    when,
    zeroifnull,
)

from wikilake.operators.keyed import get_latest_per_key
from wikilake.schemas import TABLES
from wikilake.session import (
    collect_small,
    run_concurrently,
    materialize,
    materialize_measured,
)
from wikilake.sources.archive import Archive
from wikilake.sources.files import HadoopFolder
from wikilake.sources.releases import SqliteReleaseStore
from wikilake.sources.sqlite_reader import list_files, read_databases
from wikilake.sources.store import Store, Table

log = logging.getLogger(__name__)

IMPORTED_PAGES = Table(
    "snapshot_pages", TABLES["snapshot_pages"], partition_by=("snapshot_id",)
)
IMPORT_LOG = Table(
    "import_log",
    "file STRING, snapshot_id BIGINT, pages BIGINT, problem STRING, path STRING",
)
_PAGE_KEY = ["snapshot_id", "page_id"]

# Extracts the snapshot ID from a file path such as "snapshot-104/a.zip". The last match is used.
SNAPSHOT_ID_PATTERN = r"snapshot(?:_id)?[-_=](-?\d+)"


def import_archive(archive: Archive, input_path: str, **read_options) -> None:
    """Upsert pages from a SQLite file or a directory of them, as a baseline for later crawls.

    Any unreadable file fails the import. If a page appears in several files, the most recently
    retrieved row is kept.
    """
    files_df = list_files(archive.spark, input_path)
    pages_df = read_databases(files_df, strict=True, **read_options)
    archive.upsert(get_latest_per_key(pages_df, ["page_id"], ["retrieved_at", "path"]))


def import_releases(
    store: Store,
    input_dir: str,
    snapshot_pattern: str = SNAPSHOT_ID_PATTERN,
    **read_options,
) -> DataFrame:
    """Import new files under ``input_dir`` into ``store`` and return a log row per attempted file.

    Each file is imported atomically. Unreadable files are logged with their ``problem`` and retried
    on the next import. Pages are deduplicated per snapshot, even across different paths. In a
    :class:`SqliteReleaseStore` directory, only files from complete releases are imported.
    ``read_options`` are passed to :func:`read_databases`.
    """
    relative_path = substr(
        "path", lit(len(HadoopFolder(store.spark, input_dir).uri()) + 2)
    )
    id_matches = regexp_extract_all("path", lit(snapshot_pattern), 1)
    snapshot_id = try_element_at(id_matches, lit(-1)).try_cast("long")
    releases = SqliteReleaseStore(store.spark, input_dir)
    paths_df = (
        releases.paths() if releases.names() else list_files(store.spark, input_dir)
    )

    def add_file_metadata(df: DataFrame) -> DataFrame:
        return df.withColumns({"file": relative_path, "snapshot_id": snapshot_id})

    with store.transaction() as txn:
        imported_df = txn.read(IMPORT_LOG).filter(col("problem").isNull())
        files_df = materialize(
            add_file_metadata(paths_df).join(imported_df, "path", "left_anti")
        )
        raw_df, metrics = materialize_measured(
            read_databases(files_df.dropna(), **read_options),
            unreadable=count("problem"),
        )
        file_stats_df = raw_df.groupBy("path").agg(
            count("*").alias("pages"), F.max("problem").alias("problem")
        )
        missing_id_error = when(
            col("snapshot_id").isNull(), "the path names no snapshot"
        )
        outcomes_df = files_df.join(file_stats_df, "path", "left").withColumn(
            "problem", coalesce("problem", missing_id_error)
        )
        is_valid = col("problem").isNull()
        # The limit drops no rows. It only gives the planner an accurate row count estimate.
        unreadable_df = (
            raw_df.filter(~is_valid).select("path").limit(metrics["unreadable"])
        )
        valid_df = add_file_metadata(raw_df.join(unreadable_df, "path", "left_anti"))
        snapshots = collect_small(
            files_df.select("snapshot_id").dropna().distinct(), "snapshots"
        )
        partition_filter = col("snapshot_id").isin(
            [row.snapshot_id for row in snapshots]
        )
        existing_df = txn.read(IMPORTED_PAGES).filter(partition_filter)
        new_df = get_latest_per_key(valid_df, _PAGE_KEY, ["retrieved_at", "path"]).join(
            existing_df, _PAGE_KEY, "left_anti"
        )
        page_count = zeroifnull(when(is_valid, col("pages")))
        _, report_df = run_concurrently(
            store.spark,
            lambda: txn.append(IMPORTED_PAGES, new_df),
            lambda: txn.append(IMPORT_LOG, outcomes_df.withColumn("pages", page_count)),
        )
    if metrics["unreadable"]:
        log.warning(
            "%d files below %s are unreadable", metrics["unreadable"], input_dir
        )
    return report_df
