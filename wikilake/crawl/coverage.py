"""Detect added, removed and renamed pages from complete listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    expr,
    lag,
    lead,
    min_by,
    when,
)

from wikilake.crawl.listings import (
    BATCH_KEY,
    LISTING_KEY,
    decode_batches,
    explode_entries,
)
from wikilake.operators.keyed import skew_join
from wikilake.session import materialize


def get_complete_listings(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the ``(namespace, run_id)`` pairs with complete coverage, and their entries.

    A run covers a namespace if all its listings for that namespace are complete: batch numbers are
    contiguous from 0, every batch is valid and free of API errors, and only the last has no cursor.
    A page's absence is only meaningful with complete coverage. A listing's namespace is taken from
    its first batch.
    """
    is_valid = col("fault").isNull() & col("api_code").isNull()
    batches = materialize(
        decode_batches(responses).select(
            *BATCH_KEY, "namespace", is_valid.alias("sound"), "has_cursor", "entries"
        )
    )
    last_index = count("*") - 1
    terminal_batch = F.min(when(~col("has_cursor"), col("batch_no")))
    is_contiguous = (F.min("batch_no") == 0) & (F.max("batch_no") == last_index)
    listings = batches.groupBy(*LISTING_KEY).agg(
        min_by("namespace", "batch_no").alias("namespace"),
        (
            is_contiguous & bool_and("sound") & terminal_batch.eqNullSafe(last_index)
        ).alias("whole"),
    )
    coverage = listings.groupBy("namespace", "run_id").agg(
        bool_and("whole").alias("covers")
    )
    complete_runs = coverage.filter("covers").drop("covers")
    listing_keys = skew_join(
        listings.drop("whole"), complete_runs, ["namespace", "run_id"], "inner"
    )
    entries = explode_entries(
        skew_join(batches.drop("namespace"), listing_keys, LISTING_KEY, "inner")
    )
    return complete_runs, entries.filter(col("title").isNotNull()).select(
        "namespace", "run_id", col("listed_page_id").alias("page_id"), "title"
    )


def detect_listing_changes(responses: DataFrame) -> DataFrame:
    """Find pages added, removed or renamed between consecutive runs that cover a namespace."""
    complete_runs, entries = get_complete_listings(responses)
    run_window = Window.partitionBy("namespace").orderBy("run_id")
    adjacent_runs = complete_runs.withColumns(
        {
            "before": lag("run_id").over(run_window),
            "after": lead("run_id").over(run_window),
        }
    )
    # Emit each entry twice: as the new side of one comparison and the old side of the next.
    comparison_expr = """inline(array(
        named_struct('later', run_id, 'earlier', before, 'is_new', true),
        named_struct('later', after, 'earlier', run_id, 'is_new', false)))"""
    title_pairs = (
        skew_join(
            entries.filter(col("page_id") != 0),
            adjacent_runs,
            ["namespace", "run_id"],
            "inner",
        )
        .select("namespace", "page_id", "title", expr(comparison_expr))
        .dropna(subset=["later", "earlier"])
        .withColumnsRenamed({"later": "run_id", "earlier": "previous_run_id"})
        .groupBy("namespace", "run_id", "page_id", "previous_run_id")
        .agg(
            F.min(when(~col("is_new"), col("title"))).alias("old_title"),
            F.min(when(col("is_new"), col("title"))).alias("new_title"),
        )
    )
    old, new = col("old_title"), col("new_title")
    change = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("renamed")
    )
    return title_pairs.filter(~old.eqNullSafe(new)).select(
        "namespace",
        "run_id",
        "page_id",
        "previous_run_id",
        change.alias("change"),
        old,
        new,
    )


def find_unlisted_pages(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Find archived pages that are absent from the latest complete listings of all namespaces.

    Entries without a page ID are matched by title. ``successor_page_id`` identifies the page that
    now uses the title.
    """
    complete_runs, entries = get_complete_listings(responses)
    latest_runs = complete_runs.groupBy("namespace").agg(
        F.max("run_id").alias("run_id")
    )
    latest_entries = skew_join(entries, latest_runs, ["namespace", "run_id"], "inner")
    listed_titles = latest_entries.groupBy("title").agg(
        F.min("page_id").alias("successor_page_id"),
        bool_or(col("page_id") == 0).alias("vouched"),
    )
    unlisted = pages.join(
        latest_entries.select("page_id").distinct(), "page_id", "left_anti"
    )
    unlisted_with_coverage = skew_join(unlisted, latest_runs, ["namespace"], "inner")
    return (
        skew_join(unlisted_with_coverage, listed_titles, ["title"])
        .filter(~col("vouched").eqNullSafe(True))
        .select(
            "page_id",
            "namespace",
            "title",
            "retrieved_at",
            "run_id",
            "successor_page_id",
        )
    )
