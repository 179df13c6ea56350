"""Page change detection between consecutive snapshots.

A page appears at most once per snapshot, so window partition sizes are bounded by the number of
releases. Texts are compared by digest where possible to avoid shuffling them.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat_ws,
    expr,
    first,
    lag,
    lead,
    lit,
    max_by,
    regexp_count,
    struct,
    when,
    zeroifnull,
)

from wikilake.functions.columns import byte_length, digest
from wikilake.operators.keyed import broadcast_if_small, bulky
from wikilake.schemas import ARCHIVE_COLUMNS
from wikilake.session import collect_small, create_local_df, materialize

_COMPARED_COLUMNS = [
    name for name in ARCHIVE_COLUMNS if name not in ("page_id", "retrieved_at")
]


def _with_adjacent_snapshot_ids(snapshot_pages: DataFrame) -> DataFrame:
    """Add the ids of the adjacent snapshots to each row as ``previous_id`` and ``next_id``."""
    snapshot_rows = collect_small(
        snapshot_pages.select("snapshot_id").distinct(), "snapshots"
    )
    ids = sorted(row.snapshot_id for row in snapshot_rows)
    adjacent_ids = (
        {"previous_id": previous_id, "snapshot_id": snapshot_id, "next_id": next_id}
        for previous_id, snapshot_id, next_id in zip(
            [None, *ids], ids, [*ids[1:], None]
        )
    )
    ddl = "previous_id BIGINT, snapshot_id BIGINT, next_id BIGINT"
    lookup_df = create_local_df(snapshot_pages.sparkSession, adjacent_ids, ddl)
    return snapshot_pages.join(broadcast(lookup_df), "snapshot_id")


def _page_window() -> WindowSpec:
    return Window.partitionBy("page_id").orderBy("snapshot_id")


def _previous_snapshot_value(column: str) -> Column:
    """Return ``column`` from the immediately preceding snapshot, or null if the page was absent."""
    is_consecutive = lag("snapshot_id").over(_page_window()) == col("previous_id")
    return when(is_consecutive, lag(column).over(_page_window()))


def diff_pages(snapshot_pages: DataFrame) -> DataFrame:
    """Return the pages added, removed or changed in each snapshot, with the changed columns."""
    fields = (
        digest(name).alias(name) if name == "text" else name
        for name in _COMPARED_COLUMNS
    )
    row_struct = struct(*fields, byte_length("text").alias("bytes"))
    in_next_snapshot = (
        lead("snapshot_id").over(_page_window()).eqNullSafe(col("next_id"))
    )
    df = _with_adjacent_snapshot_ids(snapshot_pages).withColumn("row", row_struct)
    df = df.withColumns(
        {"before": _previous_snapshot_value("row"), "stays": in_next_snapshot}
    )
    # Each row yields a diff for its own snapshot, plus a removal if the next one lacks the page.
    comparisons = """inline(array(
        named_struct('later', nvl2(previous_id, snapshot_id, NULL), 'old', before, 'new', row),
        named_struct('later', if(stays, NULL, next_id), 'old', row, 'new', NULL)))"""
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in _COMPARED_COLUMNS
    )
    return (
        df.select("page_id", expr(comparisons))
        .filter(col("later").isNotNull() & ~old.eqNullSafe(new))
        .select(
            col("later").alias("snapshot_id"),
            "page_id",
            change_type.alias("change"),
            when(change_type == "changed", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            old.title.alias("old_title"),
            new.title.alias("new_title"),
            old.rev_id.alias("old_rev_id"),
            new.rev_id.alias("new_rev_id"),
            (zeroifnull(new.bytes) - zeroifnull(old.bytes)).alias("byte_change"),
        )
    )


def build_page_versions(snapshot_pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 page history, merging consecutive unchanged snapshots into one row."""
    state = struct("namespace", "title", "rev_id", digest("text").alias("digest"))
    is_new = ~_previous_snapshot_value("state").eqNullSafe(col("state"))
    return (
        _with_adjacent_snapshot_ids(snapshot_pages)
        .withColumns({"state": state, "text_bytes": byte_length("text")})
        .withColumn("is_new", is_new.cast("int"))
        .withColumn("version", F.sum("is_new").over(_page_window()))
        .groupBy("page_id", "version")
        .agg(
            F.min("snapshot_id").alias("valid_from"),
            max_by("next_id", "snapshot_id").alias("valid_to"),
            *(
                first(f"state.{name}").alias(name)
                for name in ("namespace", "title", "rev_id")
            ),
            first("text_bytes").alias("text_bytes"),
            F.max("retrieved_at").alias("last_retrieved_at"),
        )
    )


def diff_page_lines(snapshot_pages: DataFrame) -> DataFrame:
    """Count the lines kept, added and removed in a minimal diff of each changed page text.

    Changes are detected by digest first, so only the texts of changed pages are shuffled.
    """
    old, new = col("old"), col("text")

    def count_lines(text: Column) -> Column:
        return when(text == "", 0).otherwise(regexp_count(text, lit("\n")) + 1)

    changed_pages = materialize(
        _with_adjacent_snapshot_ids(snapshot_pages)
        .withColumn("digest", digest("text"))
        .withColumn("old_digest", _previous_snapshot_value("digest"))
        .filter("digest != old_digest")
        .select("page_id", "previous_id", "snapshot_id")
    )
    changed_ids = broadcast_if_small(changed_pages)
    join_keys = ["page_id", "snapshot_id"]
    texts = bulky(snapshot_pages.select(*join_keys, "text"))
    old_texts = texts.toDF("page_id", "previous_id", "old").join(
        changed_ids, ["page_id", "previous_id"]
    )
    common_lines_udf = arrow_udf(_common_lines_batch, "long")
    return (
        bulky(texts.join(changed_ids, join_keys, "left_semi"))
        .join(old_texts, join_keys)
        .withColumn("lines_kept", common_lines_udf(old, new))
        .select(
            "snapshot_id",
            "page_id",
            "lines_kept",
            (count_lines(new) - col("lines_kept")).alias("lines_added"),
            (count_lines(old) - col("lines_kept")).alias("lines_removed"),
        )
    )


def _common_lines_batch(old: pa.Array, new: pa.Array) -> pa.Array:
    return pa.array(map(common_lines, old.to_pylist(), new.to_pylist()), pa.int64())


def common_lines(old_text: str, new_text: str, width: int = 2**14) -> int:
    """Return the length of the longest common subsequence (LCS) of two texts' lines.

    One row of the dynamic programming table is stored as a bit vector (Crochemore et al., "A fast
    and practical bit-vector algorithm for the longest common subsequence problem", 2001). The table
    is processed in chunks of ``width`` lines to bound memory use for pages of any length.
    """
    if not old_text or not new_text:
        return 0
    old_lines = old_text.split("\n")
    new_lines = new_text.split("\n")
    lcs_length, carries = 0, [0] * len(new_lines)
    for chunk in batched(old_lines, width):
        line_masks = defaultdict(int)
        for index, line in enumerate(chunk):
            line_masks[line] |= 1 << index
        unmatched = full_mask = (1 << len(chunk)) - 1
        for index, line in enumerate(new_lines):
            matched = unmatched & line_masks.get(line, 0)
            bit_sum = unmatched + matched + carries[index]
            carries[index] = bit_sum >> len(chunk)
            unmatched = (bit_sum | (unmatched - matched)) & full_mask
        lcs_length += len(chunk) - unmatched.bit_count()
    return lcs_length
