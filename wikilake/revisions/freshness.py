"""Measure how far the archive and the fetched records lag behind the wiki."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from wikilake.operators.keyed import skew_join, union_by_name
from wikilake.operators.ordered import previous_non_null, running_sum, scan
from wikilake.revisions.history import (
    HISTORY_ORDER,
    apply_history_window,
    deduplicate_revisions,
)


def find_stale_pages(pages_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return the pages to refetch: 'missing', archived at an 'unknown' revision, or 'stale'."""
    edits_df = deduplicate_revisions(revisions_df)
    sort_key = struct(*HISTORY_ORDER)
    archived_df = pages_df.select("page_id", "rev_id").join(
        edits_df, ["page_id", "rev_id"], "left"
    )
    is_known_revision = col("rev_time").isNotNull()
    archived_df = archived_df.select(
        "page_id",
        when(is_known_revision, "stale").otherwise("unknown").alias("reason"),
        col("rev_id").alias("archived_rev_id"),
        when(is_known_revision, sort_key).alias("held_at"),
    )
    return (
        skew_join(edits_df, archived_df, ["page_id"])
        .filter(col("held_at").isNull() | (sort_key > col("held_at")))
        .fillna({"reason": "missing"})
        .groupBy("page_id", "reason", "archived_rev_id")
        .agg(
            F.max(sort_key)["rev_id"].alias("latest_rev_id"),
            count("*").alias("revisions_behind"),
            F.min("rev_time").alias("behind_since"),
        )
    )


def compute_fetch_lag(records_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Compare each fetched record with the revision that was current at fetch time.

    This as-of join unions fetches and edits into one timeline per page, which avoids joining each
    fetch to every edit of that page.
    """
    event_cols = ["page_id", "time", "is_fetch", "id", "rev_id"]
    edits_df = revisions_df.select(
        "page_id", "rev_time", lit(False), "rev_id", "rev_id"
    )
    fetches_df = records_df.select(
        "page_id", "fetched_at", lit(True), "record_id", "rev_id"
    )
    events_df = edits_df.toDF(*event_cols).union(fetches_df)
    edit = when(~col("is_fetch"), struct("rev_id", "time"))
    order = ["time", "is_fetch", "id"]
    as_of_df = scan(
        events_df.distinct(),
        ["page_id"],
        order,
        cuts_from=events_df,
        edit=previous_non_null(edit),
    )
    fetched_rev_id = col("rev_id")
    current_rev_id = col("edit.rev_id")
    status = (
        when(current_rev_id.isNull() | (fetched_rev_id == 0), "unknown")
        .when(fetched_rev_id == current_rev_id, "current")
        .when(fetched_rev_id < current_rev_id, "behind")
        .otherwise("ahead")
    )
    return as_of_df.filter("is_fetch").select(
        col("id").alias("record_id"),
        "page_id",
        "rev_id",
        current_rev_id.alias("current_rev_id"),
        col("edit.time").alias("current_since"),
        status.alias("verdict"),
    )


def compute_capture_rates(revisions_df: DataFrame, *source_dfs: DataFrame) -> DataFrame:
    """Compute each page's fraction of revisions with text in ``source_dfs`` and its longest gap."""
    with_text_df = union_by_name(
        df.filter(col("text") != "").select("page_id", "rev_id") for df in source_dfs
    )
    captured_df = with_text_df.distinct().withColumn("captured", lit(1))
    flagged_df = deduplicate_revisions(revisions_df).join(
        captured_df, ["page_id", "rev_id"], "left"
    )
    # Gaps and islands: a segment is a captured revision plus the uncaptured ones that follow it.
    segments_df = (
        apply_history_window(
            flagged_df, revisions_df, stretch=running_sum(col("captured"))
        )
        .groupBy("page_id", "stretch")
        .agg(count("*").alias("length"), count("captured").alias("captured"))
    )
    return segments_df.groupBy("page_id").agg(
        F.sum("length").alias("revisions"),
        F.sum("captured").alias("captured"),
        (F.sum("captured") / F.sum("length")).alias("capture_rate"),
        F.max(col("length") - col("captured")).alias("longest_gap"),
    )
