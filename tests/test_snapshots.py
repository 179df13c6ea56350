"""Test line diffs against a reference LCS implementation, and text store round trips."""

from __future__ import annotations

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import left, lit

from tests.dirty_wiki import generate_dirty_tables
from tests.support import frame, page, rows
from wikilake.snapshots import text_store
from wikilake.snapshots.changes import common_lines, diff_page_lines
from wikilake.snapshots.text_store import TextStore

SNAPSHOTS = generate_dirty_tables(seed=2)["snapshot_pages"]


def lines(text):
    return text.split("\n") if text else []


def compute_lcs_length(old, new):
    lengths = [0] * (len(new) + 1)
    for old_line in old:
        prev_lengths = lengths[:]
        for index, new_line in enumerate(new):
            extended = prev_lengths[index] + (old_line == new_line)
            lengths[index + 1] = max(extended, prev_lengths[index + 1], lengths[index])
    return lengths[-1]


@settings(max_examples=500, derandomize=True, database=None, deadline=None)
@given(st.text("ab\r\n\n", max_size=60), st.text("ab\r\n\n", max_size=60))
def test_common_lines_matches_reference_lcs_length(old, new):
    expected = compute_lcs_length(lines(old), lines(new))
    assert common_lines(old, new) == common_lines(old, new, width=3) == expected


def test_diff_page_lines_compares_changed_pages_with_previous_snapshot(spark):
    texts = {(row["snapshot_id"], row["page_id"]): row["text"] for row in SNAPSHOTS}
    prev_ids = {
        later: earlier for earlier, later in pairwise(sorted({key[0] for key in texts}))
    }
    expected = []
    for (snapshot_id, page_id), new in sorted(texts.items()):
        old = texts.get((prev_ids.get(snapshot_id), page_id), new)
        if old != new:
            lcs_length = compute_lcs_length(lines(old), lines(new))
            counts = (
                lcs_length,
                len(lines(new)) - lcs_length,
                len(lines(old)) - lcs_length,
            )
            expected.append((snapshot_id, page_id, *counts))
    assert expected
    assert rows(diff_page_lines(frame(spark, "snapshot_pages", SNAPSHOTS))) == expected


def test_diff_page_lines_does_not_truncate_long_pages(spark):
    old_lines = [f"line {index}" for index in range(20_000)]
    versions = [old_lines, [*old_lines[1:], old_lines[0], "the end"]]
    pages = (
        page(1, "A", "\n".join(text), snapshot_id=i) for i, text in enumerate(versions)
    )
    assert rows(diff_page_lines(frame(spark, "snapshot_pages", pages))) == [
        (1, 1, 19_999, 2, 1)
    ]


def test_text_store_rebuilds_snapshots_added_in_overlapping_batches(spark, tmp_path):
    snapshots_df = frame(spark, "snapshot_pages", SNAPSHOTS)
    store = TextStore(spark, tmp_path)
    store.add(snapshots_df.filter("snapshot_id < 6"))
    store.add(snapshots_df)
    assert rows(store.snapshots()) == rows(snapshots_df)
    assert rows(store.read(text_store.TEXTS), "text") == rows(
        snapshots_df.select("text").distinct()
    )


def test_text_store_does_not_commit_snapshots_that_fail_to_rebuild(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        text_store, "digest", lambda text: left(text, lit(1)).cast("binary")
    )
    store = TextStore(spark, tmp_path)
    with pytest.raises(ValueError, match="do not rebuild"):
        store.add(frame(spark, "snapshot_pages", SNAPSHOTS))
    assert not store.exists()
