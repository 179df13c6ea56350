"""Tests for the partitioning, batching and caching helpers that bound per-task memory."""

from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit

from tests.llm.support import documents
from tests.support import rows
from wikilake.llm import batches, words
from wikilake.llm.layout import (
    AFTER,
    BEFORE,
    WITHIN,
    RangePartitioner,
    replicate_to_tiles,
)


def test_ranges_split_hot_key_and_overlap_by_one_row_with_wraparound(spark):
    df = spark.range(900).selectExpr("if(id < 800, 'hot', string(id)) AS key", "id")
    partitioned_df = RangePartitioner(df, ["key", "id"], size=15).numbered(
        borrow=(BEFORE, AFTER)
    )
    window = Window.partitionBy("range").orderBy("side", "key", "id")
    neighbour_columns = {
        "before": lag("id").over(window),
        "after": lead("id").over(window),
    }
    result = partitioned_df.withColumns(neighbour_columns).filter(col("side") == WITHIN)
    assert rows(result, "id", "before", "after") == [
        (id_, (id_ - 1) % 900, (id_ + 1) % 900) for id_ in range(900)
    ]
    assert max(Counter(rows(result, "range")).values()) < 20


def test_each_block_pair_appears_in_exactly_one_tile(spark):
    tiles = replicate_to_tiles(spark.range(4), col("id"), lit(4))
    low_df, high_df = (
        tiles.filter(side).select("tile", "id") for side in ("is_low", "is_high")
    )
    pairs_df = low_df.join(high_df.toDF("tile", "other"), "tile")
    assert rows(pairs_df, "id", "other") == list(
        combinations_with_replacement(range(4), 2)
    )


def test_map_texts_bounds_batch_size_without_splitting_texts(spark):
    docs = documents(spark, ["x" * 100_000] * 30 + ["y" * 2_000_000]).coalesce(1)
    docs = docs.withColumns({"a.b": lit(1), "SIZE": lit("replaced")})
    result = batches.map_texts(
        docs,
        ["text"],
        lambda texts: [list(map(len, texts)), [len(texts)] * len(texts)],
        "size BIGINT, together BIGINT",
        keep=["a.b", "SIZE"],
    )
    assert result.columns == ["a.b", "size", "together"]
    assert tuple(result.agg(F.sum("size"), F.max("together")).first()) == (5_000_000, 6)


def test_invalid_utf8_is_sanitized_before_reaching_python(spark):
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    result = batches.map_texts(
        invalid_df, [batches.sanitize_text("text")], lambda x: [x], "text STRING", []
    )
    assert rows(result) == [("a\N{REPLACEMENT CHARACTER}b",)]


BYTE_FRAGMENTS = st.sampled_from([b"a", b"\0", b" ", b"\n", b"\x0e", b"b" * 7])


@settings(max_examples=200, derandomize=True, database=None, deadline=None)
@given(st.lists(st.lists(BYTE_FRAGMENTS).map(b"".join)))
def test_words_match_bytes_split_and_hash_consistently_without_collisions(texts):
    parsed = words.Words(texts)
    word_lists = [
        parsed.spelled(indices)
        for indices in parsed.by_text(np.arange(len(parsed.starts)))
    ]
    assert word_lists == [text.split() for text in texts]
    word_hash_pairs = set(zip(b" ".join(texts).split(), parsed.hashes))
    assert len(word_hash_pairs) == len(dict(word_hash_pairs)) == len(set(parsed.hashes))


def test_word_cache_memoizes_until_full_and_returns_correct_results(monkeypatch):
    monkeypatch.setattr(words, "_CACHED_WORDS", 32)
    monkeypatch.setattr(words, "_WORDS_PER_LOOKUP", 8)
    cache_misses = Counter()

    def translate(uncached_words):
        cache_misses.update(uncached_words)
        return map(bytes.upper, uncached_words)

    texts = [b"", *(b"the w%d" % i for i in range(100))]
    joined = words.WordCache().join(words.Words(texts), translate)
    assert joined == [text.upper().replace(b" ", b"") for text in texts]
    assert cache_misses[b"w7"] == 1 < cache_misses[b"the"] < 10
