"""Merge archives with each other and with fetched records."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    desc,
    lit,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from wikilake.functions.columns import digest
from wikilake.functions.times import format_timestamp
from wikilake.operators.keyed import get_latest_per_key, union_by_name
from wikilake.operators.ordered import previous_non_null, scan
from wikilake.schemas import ARCHIVE_COLUMNS


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return each page's last written record as an archive row, even if it is stale or empty."""
    latest_records = get_latest_per_key(records, ["page_id"], ["record_id"])
    with_timestamp = latest_records.withColumn(
        "retrieved_at", format_timestamp("fetched_at")
    )
    return with_timestamp.select("record_id", *ARCHIVE_COLUMNS)


def get_latest_page_versions(pages: DataFrame, snapshot_pages: DataFrame) -> DataFrame:
    """Return each page's most recently retrieved row across the archive and its snapshots.

    On ties, prefer the archive, whose ``snapshot_id`` is null, and then the later snapshot.
    """
    order_by = ["retrieved_at", col("snapshot_id").isNull(), "snapshot_id"]
    # The collected set of digests is bounded because a page has one row per copy of the archive.
    return get_latest_per_key(
        union_by_name([pages, snapshot_pages]),
        ["page_id"],
        order_by,
        copies=count("*"),
        distinct_texts=size(collect_set(digest("text"))).cast("long"),
    )


def restore_pages_as_of(
    snapshot_pages: DataFrame,
    release_assets: DataFrame,
    records: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Reconstruct the archive at the ``as_of`` timestamp.

    Start from the latest snapshot published by then and replay the records fetched between its
    publication and ``as_of``. ``origin`` shows whether a page came from the snapshot or a record.
    """
    release = (
        release_assets.filter(col("published_at") <= as_of)
        .orderBy(desc("published_at"), desc("snapshot_id"))
        .select("snapshot_id", unix_micros("published_at").alias("published"))
        .first()
    )
    in_base_snapshot = lit(False)
    should_replay = col("fetched_at") <= as_of
    if release:
        in_base_snapshot = col("snapshot_id") == release.snapshot_id
        should_replay &= col("fetched_at") > timestamp_micros(lit(release.published))
    replay_records = records.filter(should_replay)
    updated_page_ids = replay_records.select("page_id").distinct()
    unchanged_pages = snapshot_pages.filter(in_base_snapshot).join(
        updated_page_ids, "page_id", "left_anti"
    )
    return union_by_name(
        df.select(*ARCHIVE_COLUMNS, lit(origin).alias("origin"))
        for df, origin in (
            (unchanged_pages, "snapshot"),
            (get_latest_records(replay_records), "record"),
        )
    )


def build_change_feed(pages: DataFrame, records: DataFrame) -> DataFrame:
    """Classify the change each record makes to its page when records are applied in write order."""
    page_state = struct(
        "namespace",
        "title",
        "rev_id",
        digest("text").alias("digest"),
        (col("text") == "").alias("blank"),
    ).alias("new")
    # The archived row has a null record id, so it sorts first.
    writes = union_by_name(
        [
            records.select("page_id", "record_id", page_state).distinct(),
            pages.select("page_id", page_state),
        ]
    )
    old, new = col("old"), col("new")
    with_previous = scan(
        writes,
        ["page_id"],
        ["record_id"],
        cuts_from=records,
        old=previous_non_null(new),
    )
    change_type = (
        when(old.isNull(), "insert")
        .when(new.blank & ~old.blank, "blanked")
        .when(new.rev_id < old.rev_id, "rollback")
        .when(~new.rev_id.eqNullSafe(old.rev_id) | (new.digest != old.digest), "edit")
        .otherwise("refresh")
    )
    is_moved = old.isNotNull() & (
        (new.namespace != old.namespace) | (new.title != old.title)
    )
    return with_previous.filter(col("record_id").isNotNull()).select(
        "record_id",
        "page_id",
        change_type.alias("change"),
        is_moved.alias("moved"),
        old.rev_id.alias("old_rev_id"),
        new.rev_id.alias("new_rev_id"),
        old.title.alias("old_title"),
        new.title.alias("new_title"),
    )
