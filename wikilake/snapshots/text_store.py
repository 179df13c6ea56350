"""Content-addressed storage for full snapshots, with texts deduplicated by SHA-256."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, struct, to_json, xxhash64

from wikilake.functions.columns import byte_length, digest, total
from wikilake.operators.keyed import skew_join, bulky
from wikilake.schemas import ARCHIVE_COLUMNS, TABLES
from wikilake.session import collect_small, run_concurrently, create_local_df
from wikilake.sources.store import Store, Table, Snapshot

TEXTS = Table("texts", "digest BINARY, text STRING, bytes BIGINT, added_by BIGINT")
INDEX = Table(
    "index",
    TABLES["snapshot_pages"].replace("text STRING", "digest BINARY"),
    partition_by=("snapshot_id",),
)
_SIZES_SCHEMA = "snapshot_id BIGINT, pages BIGINT, text_bytes BIGINT"


class TextStore(Store):
    """A store of distinct texts and a per-snapshot page index that references them by digest."""

    def add(self, snapshot_pages: DataFrame) -> None:
        """Add snapshots not yet in the store, committing only if they can be rebuilt exactly."""
        with self.transaction() as txn:
            existing_sizes = txn.notes.get("snapshots", [])
            is_new = ~col("snapshot_id").isin(
                [entry["snapshot_id"] for entry in existing_sizes]
            )
            pages = snapshot_pages.filter(is_new).withColumn("digest", digest("text"))
            texts = pages.groupBy("digest").agg(
                first("text").alias("text"), F.min("snapshot_id").alias("added_by")
            )
            new_texts = texts.join(txn.read(TEXTS), "digest", "left_anti")
            run_concurrently(
                self.spark,
                lambda: txn.append(
                    TEXTS, new_texts.withColumn("bytes", byte_length("text"))
                ),
                lambda: txn.append(INDEX, pages),
            )
            new_sizes = _verify_and_get_sizes(
                pages, _rebuild_snapshots(txn).filter(is_new)
            )
            txn.notes["snapshots"] = existing_sizes + new_sizes

    def snapshots(self) -> DataFrame:
        """Rebuild all snapshots. Filtering on ``snapshot_id`` prunes the other index partitions."""
        return _rebuild_snapshots(self.version())

    def growth(self) -> DataFrame:
        """Return each snapshot's rebuilt size, the data it added and the cumulative store size."""
        version = self.version()
        rebuilt_sizes = create_local_df(
            self.spark, version.notes.get("snapshots", []), _SIZES_SCHEMA
        )
        added_sizes = (
            version.read(TEXTS)
            .groupBy(col("added_by").alias("snapshot_id"))
            .agg(count("*").alias("new_texts"), F.sum("bytes").alias("new_bytes"))
        )
        sizes = rebuilt_sizes.join(added_sizes, "snapshot_id", "left").fillna(0)
        # An unpartitioned window is safe here because there is only one row per snapshot.
        cumulative_window = Window.orderBy("snapshot_id")
        return sizes.withColumn(
            "stored_bytes", F.sum("new_bytes").over(cumulative_window)
        )


def _rebuild_snapshots(version: Snapshot) -> DataFrame:
    pages = skew_join(version.read(INDEX), bulky(version.read(TEXTS)), ["digest"])
    return pages.select("snapshot_id", *ARCHIVE_COLUMNS)


def _verify_and_get_sizes(
    source_df: DataFrame, rebuilt_df: DataFrame
) -> list[dict[str, int]]:
    """Verify each rebuilt snapshot's size and checksum against the source and return the sizes."""
    metadata_json = to_json(
        struct(*(name for name in ARCHIVE_COLUMNS if name != "text"))
    )
    checksum = xxhash64("text", metadata_json).cast("decimal(20, 0)")

    def collect_stats(pages: DataFrame) -> set[Row]:
        stats = pages.groupBy("snapshot_id").agg(
            count("*").alias("pages"),
            total(byte_length("text")).alias("text_bytes"),
            F.sum(checksum).cast("string").alias("checksum"),
        )
        return set(collect_small(stats, "snapshots"))

    expected, actual = run_concurrently(
        source_df.sparkSession,
        lambda: collect_stats(source_df),
        lambda: collect_stats(rebuilt_df),
    )
    if mismatched_ids := sorted({row.snapshot_id for row in expected ^ actual}):
        raise ValueError(
            f"the snapshots {mismatched_ids} do not rebuild from the store"
        )
    return [row.asDict() for row in sorted(actual)]
