"""Tests for sequence packing, compared with a naive best-fit decreasing implementation."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.support import unpack_token_ids
from tests.support import rows
from wikilake.llm import packing
from wikilake.llm.queries import WORD_TOKENIZER, packed_pieces
from wikilake.llm.tables import read_table, tokenizer_path
from wikilake.session import create_local_df

PIECES_SCHEMA = "doc_id BIGINT, piece INT, length BIGINT"


def best_fit_decreasing(lengths, capacity):
    sequence_lengths = []
    for length in sorted(lengths, reverse=True):
        candidates = [used for used in sequence_lengths if used + length <= capacity]
        if candidates:
            sequence_lengths[sequence_lengths.index(max(candidates))] += length
        else:
            sequence_lengths.append(length)
    return sorted(sequence_lengths)


def get_sequence_lengths(packed_df):
    """Return the sorted sequence lengths, asserting that pieces and sequence IDs are contiguous."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())


@settings(max_examples=500, derandomize=True, database=None, deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_packing_plan_matches_best_fit_decreasing(case):
    capacity, lengths = case[0], case[1] * 3
    sequence_lengths = Counter()
    for run in packing.plan_packing(Counter(lengths), capacity):
        for i in range(run.n_pieces):
            sequence_lengths[run.first_sequence + i // run.per_sequence] += run.length
    assert sorted(sequence_lengths.values()) == best_fit_decreasing(lengths, capacity)


def test_packing_plan_size_is_bounded_for_large_corpus():
    rng = Random(1)
    counts = {length: rng.randrange(10**10) for length in range(1, 2049)}
    runs = list(packing.plan_packing(counts, 2048))
    assert (
        sum(run.n_pieces for run in runs) == sum(counts.values()) and len(runs) < 20_000
    )


def test_packing_handles_skew_duplicates_null_ids_and_column_collisions(strained):
    rng = Random(2)
    lengths = [7] * 300 + [rng.randint(1, 50) for _ in range(300)]
    records = [
        {"doc_id": n or None, "piece": 0, "length": size}
        for n, size in enumerate(lengths)
    ]
    colliding_columns = {name: lit("x") for name in ("offset", "rank", "lane", "row")}
    pieces = create_local_df(strained, records * 2, PIECES_SCHEMA).withColumns(
        colliding_columns
    )
    packed_df = packing.pack_pieces(pieces, 50)
    assert get_sequence_lengths(packed_df) == best_fit_decreasing(lengths * 2, 50)
    assert rows(packed_df) == rows(packing.pack_pieces(pieces.repartition(5), 50))


@pytest.mark.parametrize("length", [None, 0, 51])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="length from 1 to 50"):
        packing.pack_pieces(
            create_local_df(spark, [{"length": length}], PIECES_SCHEMA), 50
        )


def test_splits_only_oversized_documents_and_preserves_token_ids(spark):
    ids = {size: list(range(100 * size, 101 * size)) for size in (0, 1, 3, 4, 5, 8)}
    records = [
        {"doc_id": size, "ids": np.array(ids[size], "<u4").tobytes()} for size in ids
    ]
    docs = create_local_df(
        spark, [*records, {"doc_id": 9}], "doc_id BIGINT, ids BINARY"
    )
    packed_df = packing.pack_pieces(packing.split_into_pieces(docs, 4), 4)
    assert rows(packed_df, "doc_id", "start", "length") == [
        *[(1, 0, 1), (3, 0, 3), (4, 0, 4)],
        *[(5, 0, 4), (5, 4, 1), (8, 0, 4), (8, 4, 4)],
    ]
    restored = defaultdict(dict)
    for sequence in packing.assemble_sequences(packed_df).collect():
        for offset, length, doc_id, piece in sequence.pieces:
            restored[doc_id][piece] = unpack_token_ids(sequence.ids)[
                offset : offset + length
            ]
    assert all(
        pieces[0] + pieces.get(1, []) == ids[size] for size, pieces in restored.items()
    )


def test_packed_sample_matches_reference_tokenizer(spark, data_root):
    folder, expected = str(data_root / "sf0.001"), []
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    for doc_id, text in rows(read_table(spark, folder, "documents"), "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = ids[start : start + 2048]
            expected.append((doc_id, piece, start, len(chunk), zlib.crc32(chunk)))
    packed_df = packed_pieces(spark, folder)
    assert rows(packed_df.drop("sequence_id", "offset")) == expected
    assert get_sequence_lengths(packed_df) == best_fit_decreasing(
        [row[3] for row in expected], 2048
    )
