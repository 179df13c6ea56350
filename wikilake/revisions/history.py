"""Page history analysis over revisions ordered by timestamp, then revision id.

Edits can be heavily skewed toward one page, so all order-dependent operations use ``scan``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from wikilake.functions.columns import total
from wikilake.functions.times import micros_between, utc_date
from wikilake.operators.chains import find_chain_ends
from wikilake.operators.keyed import get_latest_per_key
from wikilake.operators.ordered import (
    WindowStep,
    next_non_null,
    previous_non_null,
    position,
    running_sum,
    scan,
)

HISTORY_ORDER = ["rev_time", "rev_id"]


def deduplicate_revisions(revisions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per revision with its page id, timestamp, id and any extra ``columns``.

    The result is partitioned by page and revision id, so a join on both needs no further shuffle.
    """
    return revisions.select("page_id", *HISTORY_ORDER, *columns).dropDuplicates(
        ["page_id", "rev_id"]
    )


def apply_history_window(
    df: DataFrame, revisions: DataFrame, **steps: WindowStep
) -> DataFrame:
    """Compute ``steps`` per page in revision order over ``df``, derived from ``revisions``."""
    return scan(df, ["page_id"], HISTORY_ORDER, cuts_from=revisions, **steps)


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each page's latest revision. Timestamp takes priority, as old imports get new ids."""
    df = revisions.select(
        "page_id", "rev_id", "parent_id", "rev_time", "rev_size", "rev_sha1"
    )
    return get_latest_per_key(df, ["page_id"], HISTORY_ORDER)


def find_reverts(revisions: DataFrame, pages: DataFrame) -> DataFrame:
    """Find edits that restore an earlier text, flagging those that revert an archived revision."""
    archived = pages.select("page_id", "rev_id", lit(1).alias("archived"))
    flagged = deduplicate_revisions(revisions, "rev_sha1").join(
        archived, ["page_id", "rev_id"], "left"
    )
    numbered = apply_history_window(
        flagged,
        revisions,
        number=position(),
        archived_before=running_sum(col("archived"), inclusive=False),
        replaced_at=next_non_null(col("rev_time")),
    )
    cumulative_archived = col("archived_before") + zeroifnull("archived")
    revision_info = struct(
        "rev_id", "number", "replaced_at", cumulative_archived.alias("archived_so_far")
    )
    matched = scan(
        numbered.filter(col("rev_sha1") != ""),
        ["page_id", "rev_sha1"],
        HISTORY_ORDER,
        cuts_from=revisions,
        restored=previous_non_null(revision_info),
    )
    restored = col("restored")
    reverted_count = col("number") - restored.number - 1
    return matched.filter(reverted_count > 0).select(
        "rev_id",
        "page_id",
        restored.rev_id.alias("restored_rev_id"),
        reverted_count.alias("undone"),
        floor(micros_between(restored.replaced_at, "rev_time") / 10**6).alias(
            "seconds_live"
        ),
        (col("archived_before") > restored.archived_so_far).alias("archived_undone"),
    )


def aggregate_monthly_activity(revisions: DataFrame, pages: DataFrame) -> DataFrame:
    """Aggregate edits, pages and growth by UTC month and namespace (-1 for unarchived pages)."""
    size = col("rev_size")
    previous = col("before")
    edits = apply_history_window(
        deduplicate_revisions(revisions, "rev_size"),
        revisions,
        before=previous_non_null(struct(size)),
    )
    size_delta = size - when(previous.isNull(), 0).otherwise(previous.rev_size)
    per_page = edits.groupBy(
        "page_id", trunc(utc_date("rev_time"), "month").alias("month")
    ).agg(
        count("*").alias("edits"),
        lit(1).alias("pages"),
        count_if(previous.isNull()).alias("new_pages"),
        total(when(size_delta > 0, size_delta)).alias("bytes_added"),
        total(when(size_delta < 0, -size_delta)).alias("bytes_removed"),
    )
    measures = ("edits", "pages", "new_pages", "bytes_added", "bytes_removed")
    return (
        per_page.join(pages.select("page_id", "namespace"), "page_id", "left")
        .groupBy(coalesce("namespace", lit(-1)).alias("namespace"), "month")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def compute_lineage(revisions: DataFrame) -> DataFrame:
    """Return each revision's root ancestor, its depth, and whether the root created the page.

    A valid parent has a lower id and belongs to the same page; any other reference ends the chain.
    """
    parent_id = col("parent_id")
    edges = (
        revisions.select("page_id", "rev_id", "parent_id")
        .distinct()
        .select(
            "page_id",
            col("rev_id").alias("node"),
            when(parent_id < col("rev_id"), parent_id).alias("successor"),
            struct("rev_id", "parent_id").alias("label"),
        )
    )
    return find_chain_ends(edges, ["page_id"]).select(
        col("node").alias("rev_id"),
        "page_id",
        col("label.rev_id").alias("root_rev_id"),
        col("steps").alias("depth"),
        col("label.parent_id").eqNullSafe(0).alias("complete"),
    )
