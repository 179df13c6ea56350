"""Snapshot queries over a folder of input tables. Any output files go to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikilake.session import new_shared_path, write_table
from wikilake.snapshots import changes, estimates
from wikilake.snapshots.text_store import TextStore
from wikilake.sources.tables import TableCatalog


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages added, removed or changed in each snapshot, for release notes.

    A page that was only refetched does not count as changed.
    """
    return changes.diff_pages(TableCatalog(spark, data_dir)["snapshot_pages"])


def snapshot_line_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines changed in each page between snapshots.

    Unlike the change in size, this distinguishes a minor correction from a full rewrite.
    """
    return changes.diff_page_lines(TableCatalog(spark, data_dir)["snapshot_pages"])


def snapshot_page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page version with the range of snapshots in which it was valid.

    This reconstructs the history that upserts overwrite. ``valid_to`` is exclusive, and null for
    the current version.
    """
    versions = changes.build_page_versions(
        TableCatalog(spark, data_dir)["snapshot_pages"]
    )
    return write_table(versions, new_shared_path(spark, "history"))


def snapshot_delta_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the snapshots with deduplicated texts and report storage growth per release.

    Most pages are unchanged between releases, so this uses far less storage than full copies.
    """
    store = TextStore(spark, new_shared_path(spark, "texts"))
    store.add(TableCatalog(spark, data_dir)["snapshot_pages"])
    return store.growth()


def approx_page_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page size quantiles per snapshot and namespace.

    Used to size requests, shards and storage.
    """
    return estimates.estimate_size_quantiles(
        TableCatalog(spark, data_dir)["snapshot_pages"]
    )


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each snapshot and use the sketches to estimate pairwise overlap.

    A snapshot that is nearly identical to an adjacent one is the first candidate for deletion.
    """
    sketches = estimates.build_content_sketches(
        TableCatalog(spark, data_dir)["snapshot_pages"]
    )
    return estimates.estimate_overlaps(
        write_table(sketches, new_shared_path(spark, "sketches"))
    )
