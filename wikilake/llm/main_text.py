"""Extract the main text of web pages by diffing each against its nearest neighbour in URL order.

Adjacent pages in a host's URL order usually share a template. Their lines are aligned by longest
common subsequence (LCS). Shared lines are removed as template text, and the lines unique to a page
identify the element that contains the article.

Diffing alone would keep ads and comments, which vary between pages, and drop sentences that two
articles happen to share. Markup heuristics cover both cases: elements marked up as boilerplate are
removed, and a shared line is kept if it is marked up as article prose.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    make_valid_utf8,
    md5,
    regexp_extract,
    sequence,
    unhex,
    zeroifnull,
)
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from wikilake.llm.article import Article, get_non_boilerplate_mask
from wikilake.llm.batches import map_batches, map_texts, slice_batches, sanitize_text
from wikilake.llm.html_lines import Page, parse_page
from wikilake.llm.layout import AFTER, BEFORE, WITHIN, RangePartitioner
from wikilake.operators.keyed import (
    skew_join,
    broadcast_if_small,
    bulky,
    get_latest_per_key,
    union_by_name,
)
from wikilake.schemas import arrow_schema
from wikilake.session import materialize

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^#]*)"
_OUTLINE_SCHEMA = "lines BINARY, headline BINARY, slots BINARY"
_RUNS_SCHEMA = f"""
    digest BINARY, page_id BIGINT, host STRING, {_OUTLINE_SCHEMA}, range INT, run BIGINT,
    prefix_before INT, prefix_after INT, is_waiting BOOLEAN,
    neighbour_id BIGINT, shared ARRAY<INT>, neighbour_slots BINARY
"""
_PAIR_COLUMNS = ["digest", "neighbour_id", "shared", "neighbour_slots"]
# Hash of a line's text and DOM path, plus its length (0 for boilerplate lines).
_LINE_DTYPE = np.dtype([("key", "<u8"), ("size", "<u4")])
_SLOT_DTYPE = np.dtype("<u8")
_PAGES_PER_RANGE = 500
_BATCH_BYTES = 2**20
_BATCH_ROWS = 1000
# The search radius for a non-duplicate neighbour grows by this factor on each pass.
_SEARCH_GROWTH_FACTOR = 4


class _PageOutline(NamedTuple):
    """Page features used for pairing: packed lines, headline hash and block path hashes."""

    lines: bytes
    headline: bytes | None
    slots: bytes


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` from ``html``, one block per line.

    ``neighbour_id`` is the page used for the diff, and ``n_shared_lines`` is the LCS length. The
    neighbour is the nearest non-duplicate page in the host's URL order, at any distance. A run of
    consecutive duplicates counts as one page, represented by its nearer end. Ties go to the
    candidate whose path shares the longest prefix with the next path towards the page, then to the
    earlier candidate. Blank pages are skipped because they reveal no template. Pages without a
    neighbour, such as those with a null or relative URL, fall back to markup heuristics alone. Null
    or empty HTML yields ''. Duplicate rows are preserved.

    Pages are split by URL into overlapping ranges of bounded size, so large hosts and runs are
    spread across tasks and the pairing does not depend on range boundaries.
    """
    url = sanitize_text("url")
    parsed_df = pages_df.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        sanitize_text("html").alias("html"),
    )
    page_key = concat_ws(
        "#", sanitize_text(col("page_id").cast("string")), "host", "path", "html"
    )
    parsed_df = parsed_df.withColumn("digest", unhex(md5(page_key)))
    runs_df = _find_duplicate_runs(parsed_df.filter("host != '' AND html != ''"))
    pairs_df = union_by_name(
        df.filter("shared IS NOT NULL").select(*_PAIR_COLUMNS)
        for df in (runs_df, *_align_with_distant_runs(runs_df))
    )
    joined_df = skew_join(bulky(parsed_df.drop("host", "path")), pairs_df, ["digest"])
    joined_df = joined_df.withColumn(
        "n_shared_lines", zeroifnull(array_size("shared")).cast("long")
    )
    articles_df = map_texts(
        joined_df,
        ["html", "shared", "neighbour_slots"],
        lambda *columns: [list(map(_extract_article_text, *columns))],
        "text STRING",
        keep=["page_id", "url", "neighbour_id", "n_shared_lines"],
    )
    return articles_df.select(
        "page_id", "url", "text", "neighbour_id", "n_shared_lines"
    )


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence, using linear memory."""
    common_keys = set(left).intersection(right)
    positions = [position for position, key in enumerate(left) if key in common_keys]
    left, right = [left[i] for i in positions], [
        key for key in right if key in common_keys
    ]
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left, right = (
        left[prefix_len : len(left) - suffix_len],
        right[prefix_len : len(right) - suffix_len],
    )
    if len(left) < 2 or not right:
        matches = [i for i, key in enumerate(left) if key in right]
    else:
        # Hirschberg's algorithm: split `right` where the two halves of `left` align best.
        mid = len(left) // 2
        forward_lengths = _lcs_prefix_lengths(left[:mid], right)
        split = int(
            np.argmax(
                forward_lengths
                + _lcs_prefix_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        matches = longest_common_subsequence(left[:mid], right[:split])
        matches += [
            mid + i for i in longest_common_subsequence(left[mid:], right[split:])
        ]
    middle_positions = [positions[prefix_len + i] for i in matches]
    return (
        positions[:prefix_len]
        + middle_positions
        + positions[len(positions) - suffix_len :]
    )


def _lcs_prefix_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    right_keys = np.array(right, np.uint64)
    lengths = np.zeros(len(right) + 1, np.int32)
    for key in np.array(left, np.uint64):
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_keys == key))
        )
    return lengths


def _find_duplicate_runs(pages_df: DataFrame) -> DataFrame:
    """Return each distinct page's outline and the index of its ``run`` of duplicates in URL order.

    At run boundaries within a host, ``prefix_before`` and ``prefix_after`` hold the common prefix
    length of the adjacent paths. A single-page run is paired immediately if it has an adjacent
    non-duplicate page.
    """
    sort_columns = ["host", "path", "page_id"]
    partitioner = RangePartitioner(pages_df, sort_columns, _PAGES_PER_RANGE)
    outlines_df = map_texts(
        partitioner.numbered(borrow=(BEFORE, AFTER)),
        ["html"],
        lambda texts: zip(*map(_build_outline, texts)),
        _OUTLINE_SCHEMA,
        keep=["range", "side", *sort_columns, "digest"],
    )
    partitioned_df = partitioner.gather(outlines_df)
    sorted_df = partitioned_df.sortWithinPartitions(
        "range", "side", *sort_columns, "digest"
    )
    runs_df = materialize(
        map_batches(
            sorted_df,
            partial(_number_runs_in_partition, arrow_schema(_RUNS_SCHEMA)),
            _RUNS_SCHEMA,
        )
    )

    # An unpartitioned window is safe here: there is one row per range, and the range count is capped.
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    run_counts_df = runs_df.groupBy("range").agg(F.max("run").alias("n_runs"))
    offsets_df = run_counts_df.select(
        "range", zeroifnull(F.sum("n_runs").over(preceding_window)).alias("start")
    )
    return runs_df.join(broadcast(offsets_df), "range").withColumn(
        "run", expr("start + run")
    )


def _align_with_distant_runs(runs_df: DataFrame) -> Iterator[DataFrame]:
    """Search increasingly distant runs until each pending page is paired or its host is exhausted."""
    boundaries_df = union_by_name(
        runs_df.filter(col(prefix_column).isNotNull()).select(
            "host",
            col("run").alias("other_run"),
            lit(side).alias("side"),
            col(prefix_column).alias("prefix"),
            col("page_id").alias("neighbour_id"),
            *(col(name).alias(f"neighbour_{name}") for name in _PageOutline._fields),
        )
        for side, prefix_column in ((BEFORE, "prefix_after"), (AFTER, "prefix_before"))
    )
    pending_df = runs_df.filter("is_waiting").select(
        "digest", "host", "run", "lines", "headline"
    )
    unpaired_df = pending_df
    prev_radius = 0
    radius = 1
    while not unpaired_df.isEmpty():
        distances = sequence(lit(prev_radius + 1), lit(radius))
        probes_df = (
            unpaired_df.withColumn("distance", explode(distances))
            .withColumn("side", explode(lit([BEFORE, AFTER])))
            .withColumn("other_run", expr("run + side * distance"))
        )
        target_runs_df = broadcast_if_small(
            materialize(probes_df.select("other_run").distinct())
        )
        candidates_df = boundaries_df.join(target_runs_df, "other_run", "left_semi")
        aligned_df = map_texts(
            skew_join(
                bulky(probes_df), candidates_df, ["host", "other_run", "side"], "inner"
            ),
            ["lines", "headline", "neighbour_lines", "neighbour_headline"],
            lambda *columns: [list(map(_align_lines, *columns))],
            "shared ARRAY<INT>",
            keep=[
                "digest",
                "distance",
                "prefix",
                "side",
                "neighbour_id",
                "neighbour_slots",
            ],
        )
        sort_keys = [
            col("shared").isNotNull(),
            -col("distance"),
            "prefix",
            -col("side"),
        ]
        best_df = materialize(
            get_latest_per_key(
                aligned_df, ["digest"], sort_keys, farthest=F.max("distance")
            )
        )
        yield best_df
        needs_wider_search = col("shared").isNull() & (col("farthest") == radius)
        unpaired_df = pending_df.join(
            best_df.filter(needs_wider_search), "digest", "left_semi"
        )
        prev_radius = radius
        radius = radius * _SEARCH_GROWTH_FACTOR


def _number_runs_in_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "lines")
    )
    buffer, buffer_bytes = [], 0
    for _, range_rows in groupby(rows, itemgetter("range")):
        for row in _number_runs_in_range(range_rows):
            buffer.append(row)
            buffer_bytes += len(row["lines"])
            if buffer_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _number_runs_in_range(rows: Iterable[dict]) -> Iterator[dict]:
    """Assign run indices within a range. Run 0 continues a run from an earlier range."""
    distinct_rows = (
        next(group) for _, group in groupby(rows, itemgetter("side", "digest"))
    )
    get_content = itemgetter("lines", "headline")
    run = 0
    for (prev_row, row), (_, next_row) in pairwise(
        pairwise(chain([None], distinct_rows, [None]))
    ):
        if row["side"] != WITHIN:
            continue
        adjacent = (
            {"prefix_before": prev_row}
            if _is_same_host_successor(row, prev_row)
            else {}
        )
        adjacent |= (
            {"prefix_after": next_row} if _is_same_host_successor(next_row, row) else {}
        )
        prefix_lengths, pairs = {}, {}
        for column, other in adjacent.items():
            shared = _align_lines(*get_content(row), *get_content(other))
            if shared is not None:
                pairs[column] = dict(
                    neighbour_id=other["page_id"],
                    shared=shared,
                    neighbour_slots=other["slots"],
                )
            differs = shared is not None or bool(row["lines"]) != bool(other["lines"])
            if (
                differs
                or _align_lines(*get_content(other), *get_content(row)) is not None
            ):
                prefix_lengths[column] = len(commonprefix([row["path"], other["path"]]))
        duplicate_sides = adjacent.keys() - prefix_lengths.keys()
        run += "prefix_before" not in duplicate_sides
        best_pair = (
            pairs[max(pairs, key=prefix_lengths.get)]
            if pairs and not duplicate_sides
            else {}
        )
        line_sizes = np.frombuffer(row["lines"], _LINE_DTYPE)["size"]
        is_waiting = bool(adjacent and not best_pair and line_sizes.any())
        yield row | prefix_lengths | best_pair | {"run": run, "is_waiting": is_waiting}


def _is_same_host_successor(row: dict | None, prev_row: dict | None) -> bool:
    """Return whether ``row`` follows ``prev_row`` on the same host, excluding wraparound."""

    def sort_key(page: dict) -> tuple:
        return (
            page["path"],
            page["page_id"] is not None,
            page["page_id"],
            page["digest"],
        )

    return (
        bool(row and prev_row)
        and row["host"] == prev_row["host"]
        and sort_key(prev_row) < sort_key(row)
    )


def _build_outline(html: str) -> _PageOutline:
    page = parse_page(html)
    lines = [
        (
            xxh3_64_intdigest(line.text.encode(), page.blocks[line.block].path),
            len(line.text) * is_content,
        )
        for line, is_content in zip(page.lines, get_non_boilerplate_mask(page))
    ]
    block_paths = np.array(sorted({block.path for block in page.blocks}), _SLOT_DTYPE)
    return _PageOutline(
        np.array(lines, _LINE_DTYPE).tobytes(), _headline(page), block_paths.tobytes()
    )


def _align_lines(
    lines: bytes,
    headline: bytes | None,
    other_lines: bytes,
    other_headline: bytes | None,
) -> list[int] | None:
    """Return the indices of lines shared with another page, or None if it is a duplicate or blank."""
    if not other_lines:
        return None
    left = np.frombuffer(lines, _LINE_DTYPE)
    right = np.frombuffer(other_lines, _LINE_DTYPE)
    shared = longest_common_subsequence(left["key"].tolist(), right["key"].tolist())
    line_sizes = left["size"].tolist()
    total_size = sum(line_sizes)
    shared_size = sum(line_sizes[i] for i in shared)
    same_headline = headline is not None and headline == other_headline
    return (
        shared
        if shared_size < total_size
        and (2 * shared_size < total_size or not same_headline)
        else None
    )


def _headline(page: Page) -> bytes | None:
    """Hash the title and h1 headings. Return None, which never matches, if either is missing."""
    headings = [line.text for line in page.lines if page.blocks[line.block].tag == "h1"]
    encoded = ascii((page.title, headings)).encode()
    return xxh3_64_digest(encoded) if page.title and headings else None


def _extract_article_text(
    html: str, shared: list[int] | None, slots: bytes | None
) -> str:
    page = parse_page(html)
    neighbour_paths = set(np.frombuffer(slots or b"", _SLOT_DTYPE).tolist())
    return "\n".join(
        Article(
            page, get_non_boilerplate_mask(page), set(shared or ()), neighbour_paths
        ).lines()
    )
