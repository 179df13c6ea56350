"""Pack documents into training sequences using best-fit decreasing bin packing.

Pieces are processed from longest to shortest, and each goes into the open sequence with the least
free space that still fits it. A segment tree over the remaining capacities finds that sequence in
logarithmic time (Ding et al., "Fewer truncations improve language modeling", 2024).

Pieces of equal length are interchangeable, so the algorithm needs only a count per length and
places them in runs. The plan size is bounded by the capacity and does not grow with the corpus.
Spark ranks the pieces within each length and joins them to the plan. The result matches a single
best-fit pass over the whole corpus, without the space wasted by packing shards separately.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from wikilake.llm.batches import named
from wikilake.llm.tokenizing import ID_DTYPE, token_count
from wikilake.operators.keyed import broadcast_if_small
from wikilake.session import collect_small, create_local_df, materialize


class PlacementRun(NamedTuple):
    """Consecutive equal-length pieces assigned to consecutive sequences, ``per_sequence`` each."""

    length: int
    first_rank: int
    n_pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def split_into_pieces(documents: DataFrame, capacity: int) -> DataFrame:
    """Split each document's packed ``ids`` at every multiple of ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, its ``start`` offset in the document,
    ``length`` and ``ids``. Documents with null or empty ids produce no rows.
    """
    piece_bytes = capacity * ID_DTYPE.itemsize
    starts = sequence(lit(1), octet_length("ids"), lit(piece_bytes))
    slices = transform(starts, lambda start: substring("ids", start, piece_bytes))
    pieces = documents.filter(octet_length("ids") > 0).select(
        "doc_id", posexplode(slices).alias("piece", "ids")
    )
    start = (col("piece").cast("long") * capacity).alias("start")
    return pieces.select(
        "doc_id", "piece", start, token_count("ids").alias("length"), "ids"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other
    length raises an error. Input columns are preserved, except that existing ``sequence_id`` and
    ``offset`` columns are replaced. The order of equal-length pieces depends only on their ids.
    Duplicate rows and rows with null ids are all placed, and empty input returns no rows.
    """
    spark = pieces.sparkSession
    input_cols = [named(name) for name in pieces.drop("sequence_id", "offset").columns]
    pieces = materialize(
        pieces.select(col("length").cast("long"), struct(*input_cols).alias("row"))
    )
    counts = dict(collect_small(pieces.groupBy("length").count(), "lengths", capacity))
    if not all(length and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    runs = [run._asdict() for run in plan_packing(counts, capacity)]
    plan_df = create_local_df(
        spark, runs, ", ".join(f"{name} BIGINT" for name in PlacementRun._fields)
    )
    placed = (
        _rank_within_length(pieces, counts)
        .join(broadcast_if_small(plan_df, len(runs)), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_pieces")
    )
    return placed.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and ``pieces`` metadata."""
    fields = ("offset", "length", "doc_id", "piece")
    members = sort_array(collect_list(struct(*fields, "ids"))).alias("members")
    token_ids = aggregate(
        "members", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    metadata = transform("members", lambda piece: piece.dropFields("ids"))
    sequences = packed_pieces.groupBy("sequence_id").agg(members)
    return sequences.select(
        "sequence_id", token_ids.alias("ids"), metadata.alias("pieces")
    )


def plan_packing(counts: Mapping[int, int], capacity: int) -> Iterator[PlacementRun]:
    """Yield best-fit decreasing placements, given the number of pieces of each length."""
    sequences = _OpenSequences(capacity)
    n_sequences = 0
    for length, count in sorted(counts.items(), reverse=True):
        rank = 0
        while n_remaining := count - rank:
            free_space, ids = sequences.take_tightest(length) or (
                capacity,
                range(n_sequences, n_sequences + n_remaining),
            )
            # Adding a piece only makes a sequence a better fit, so assign it as many as it holds.
            per_seq = min(free_space // length, n_remaining)
            used_ids = ids[: n_remaining // per_seq]
            yield PlacementRun(
                length,
                rank,
                per_seq * len(used_ids),
                used_ids.start,
                per_seq,
                capacity - free_space,
            )
            rank += per_seq * len(used_ids)
            sequences.add(free_space - per_seq * length, used_ids)
            if free_space == capacity:
                n_sequences += len(used_ids)
            else:
                sequences.add(free_space, ids[len(used_ids) :])


class _OpenSequences:
    """Sequence id ranges grouped by free space and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 2 ** capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._by_room: list[list[range]] = [[] for _ in range(capacity)]

    def add(self, free_space: int, ids: range) -> None:
        if free_space and ids:
            self._by_room[free_space].append(ids)
            self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(free_space, ids)`` for ``length``, or return None if nothing fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._leaves
        ids = self._by_room[free_space].pop()
        self._update(free_space)
        return free_space, ids

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._by_room[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def _rank_within_length(pieces: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Rank pieces from 0 within each length, salting a group of n pieces into sqrt(n) buckets."""
    salt_rows = [
        {"length": length, "lanes": isqrt(count)} for length, count in counts.items()
    ]
    salt_counts = create_local_df(
        pieces.sparkSession, salt_rows, "length BIGINT, lanes BIGINT"
    )
    salt = pmod(xxhash64("row.doc_id", "row.piece"), col("lanes"))
    salted = pieces.join(broadcast(salt_counts), "length").select(
        "length", salt.alias("lane"), "row"
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    sizes = salted.groupBy("length", "lane").count()
    offsets = sizes.select(
        "length", "lane", (running_total - col("count")).alias("lane_rank")
    )
    bucket_window = Window.partitionBy("length", "lane").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("lane_rank") + row_number().over(bucket_window) - 1
    return salted.join(offsets, ["length", "lane"]).select(
        "length", "row", rank.alias("rank")
    )
