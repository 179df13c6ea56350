"""Compare estimates with exact results on inputs large enough to exceed sketch capacity."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

from tests.support import edit, frame, rows
from wikilake.revisions.estimates import (
    estimate_changed_pages,
    build_daily_sketches,
    get_most_edited_pages,
)
from wikilake.session import write_table
from wikilake.snapshots.estimates import (
    QUANTILES,
    build_content_sketches,
    estimate_overlaps,
    estimate_size_quantiles,
)


def test_estimates_changed_pages_per_window_from_persisted_daily_sketches(
    spark, tmp_path
):
    rng = Random(1)
    day_offsets = [0, 1, 6, 7, 27, 28, 29, 90]
    edits = [
        edit(rev_id, rng.randrange(50_000), minutes=rng.choice(day_offsets) * 24 * 60)
        for rev_id in range(80_000)
    ]
    page_ids_by_day = defaultdict(list)
    for row in edits:
        page_ids_by_day[row["rev_time"].date()].append(row["page_id"])

    sketches_df = build_daily_sketches(
        frame(spark, "page_revisions", edits + edits[:5000])
    )
    actual = rows(
        estimate_changed_pages(write_table(sketches_df, str(tmp_path / "days")))
    )
    assert [row[:2] for row in actual] == [
        (day, len(page_ids_by_day[day])) for day in sorted(page_ids_by_day)
    ]
    for day, _, *estimates in actual:
        for window_days, estimate in zip((1, 7, 28), estimates):
            exact = len(
                set().union(
                    *(
                        page_ids_by_day[day - timedelta(lag)]
                        for lag in range(window_days)
                    )
                )
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_most_edited_pages_have_exact_counts(spark):
    rng = Random(2)
    edits = [edit(rev_id, int(5000 ** rng.random())) for rev_id in range(20_000)]
    exact_counts = Counter(sorted(row["page_id"] for row in edits))
    revisions_df = frame(spark, "page_revisions", edits + [edits[0]] * 5000)
    assert rows(get_most_edited_pages(revisions_df, top=20)) == sorted(
        exact_counts.most_common(20)
    )


def test_size_quantiles_are_observed_values_within_rank_tolerance(spark):
    pages_df = spark.range(60_001).selectExpr(
        "1L AS snapshot_id",
        "int(id = 0) AS namespace",
        "repeat('é', id * id % 997) AS text",
    )
    sizes = sorted(2 * (i * i % 997) for i in range(1, 60_001))
    large_group, single_page_group = rows(estimate_size_quantiles(pages_df))
    assert single_page_group == (1, 1, 1, 0, 0, 0, 0)
    assert (large_group[2], large_group[-1]) == (len(sizes), sizes[-1])
    for quantile, estimate in zip(QUANTILES.values(), large_group[3:]):
        assert estimate in sizes
        assert bisect_left(sizes, estimate) <= (quantile + 0.005) * len(sizes)
        assert bisect_right(sizes, estimate) >= (quantile - 0.005) * len(sizes)


def test_estimates_overlaps_from_separately_persisted_sketches(spark, tmp_path):
    def write_sketch(snapshot_id, id_range, text_expr):
        pages_df = spark.range(*id_range).selectExpr(
            f"{snapshot_id} AS snapshot_id", "id AS page_id", f"{text_expr} AS text"
        )
        return write_table(
            build_content_sketches(pages_df), str(tmp_path / str(snapshot_id))
        )

    baseline_df = write_sketch(1, (0, 100_000), "'same'")
    half_edited_df = write_sketch(4, (0, 100_000), "if(id % 2 = 0, 'same', 'edited')")
    disjoint_df = write_sketch(7, (100_000, 100_001), "'same'")
    actual = rows(
        estimate_overlaps(baseline_df.union(half_edited_df).union(disjoint_df))
    )
    assert (
        actual[0][:4] == (1, 4, 100_000, 100_000) and abs(actual[0][4] - 1 / 3) < 0.02
    )
    assert actual[1:] == [(1, 7, 100_000, 1, 0.0), (4, 7, 100_000, 1, 0.0)]
