"""Tests for SimHash fingerprints, and for block-based near-duplicate search against brute force."""

from __future__ import annotations

from itertools import combinations
from random import Random
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, replace_words
from tests.support import rows
from wikilake.llm import simhash
from wikilake.session import create_local_df


def compute_fingerprints(spark, texts):
    return [value for _, value in rows(simhash.fingerprint(documents(spark, texts)))]


def apart(first, second):
    return ((first ^ second) % 2**64).bit_count()


def test_hamming_distance_grows_with_fraction_of_changed_words(spark):
    def mean_distance(n_changed):
        edited = [
            replace_words(text, {i: f"new{i}" for i in range(n_changed)})
            for text in texts
        ]
        return mean(
            map(apart, original_fingerprints, compute_fingerprints(spark, edited))
        )

    texts = [generate_prose(seed, 300) for seed in range(40)]
    original_fingerprints = compute_fingerprints(spark, texts)
    assert (
        mean_distance(1) < 3
        and 12 < mean_distance(100) < 22
        and mean_distance(300) > 28
    )


def test_fingerprint_depends_only_on_words_and_does_not_truncate_long_text(spark):
    long_text = generate_prose(1, 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "one two three four",
        long_text,
        f"{long_text} {long_text.replace('a', 'y')}",
    ]
    actual = compute_fingerprints(spark, texts)
    assert (
        actual[:3] == [0, 0, 0] and actual[4] == actual[-3] and apart(*actual[-2:]) > 5
    )
    assert compute_fingerprints(spark, texts[::-1] * 2) == actual[::-1] * 2


def test_cosine_similarity_estimate_and_hex_encoding(spark):
    others = (lit(value).cast("long") for value in (0, 0xFFFF, -1))
    similarities = [
        simhash.estimate_cosine_similarity(lit(0).cast("long"), other)
        for other in others
    ]
    result_df = spark.range(1).select(
        *similarities, *(simhash.to_hex(col("id") + n) for n in (-1, 10))
    )
    assert tuple(result_df.first()) == (
        1,
        pytest.approx(0.5**0.5),
        0,
        "f" * 16,
        "0" * 15 + "a",
    )


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_neighbour_search_matches_brute_force_with_skewed_buckets(
    spark, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "_FINGERPRINTS_PER_BLOCK", 16)
    rng, values = Random(radius), []
    for centre in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(120):
            flipped = centre ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randrange(5))
            )
            values.append(flipped - 2**64 * (flipped >= 2**63))
    records = (
        {"fingerprint": value, "n_near": "x", "count": "y"} for value in [*values, None]
    )
    df = create_local_df(
        spark, records, "fingerprint BIGINT, n_near STRING, count STRING"
    )

    pairs = ((*pair, apart(*pair)) for pair in combinations(sorted(set(values)), 2))
    assert rows(simhash.find_near_pairs(df, radius)) == [
        pair for pair in pairs if pair[2] <= radius
    ]
    expected_counts = [
        (value, sum(apart(value, other) <= radius for other in values) - 1)
        for value in values
    ]
    counts_df = simhash.with_neighbour_counts(df, radius)
    assert rows(counts_df, "fingerprint", "n_near") == [
        (None, None),
        *sorted(expected_counts),
    ]
