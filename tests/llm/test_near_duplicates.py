"""Tests for SetSketch, and for near-duplicate clustering against a brute-force reference."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_prose,
    replace_words,
)
from tests.support import assert_same_rows, rows
from wikilake.llm import near_duplicates, queries, setsketch
from wikilake.llm.hashing import mix64
from wikilake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)

STRICT_RULE = SimilarityConfig(threshold=0.85)


def make_hashes(start, count):
    return mix64(np.arange(start, start + count, dtype=np.uint64))


def numbered(start, n_shingles):
    return " ".join(f"w{i}" for i in range(start, start + n_shingles + 4))


def assert_equals_brute_force(docs):
    result = cluster_near_duplicates(docs, STRICT_RULE).toArrow()
    assert_same_rows(result, run_reference_sql("near_duplicates", documents=docs))


@pytest.mark.parametrize("size", [1, 40, 50_000])
def test_merged_sketches_equal_sketch_of_union(size):
    first, second, empty = setsketch.sketch(
        [make_hashes(0, size), make_hashes(size, 9), make_hashes(0, 0)]
    )
    (union,) = setsketch.sketch([make_hashes(0, size + 9)])
    assert (setsketch.merge(first, second) == union).all()
    assert union.all() and not empty.any()


def test_joint_estimator_has_lower_variance_than_register_matching_and_no_false_negatives():
    first = setsketch.sketch([make_hashes(1000 * trial, 300) for trial in range(400)])
    second = setsketch.sketch(
        [make_hashes(1000 * trial + 10, 350) for trial in range(400)]
    )
    true_jaccard = 290 / 360
    estimator = setsketch.JaccardEstimator(first, second, np.full(400, 300), 350)
    assert estimator.similarity().mean() == pytest.approx(true_jaccard, abs=0.005)
    assert estimator.similarity().std() < (first == second).mean(axis=1).std()
    assert estimator.may_reach(true_jaccard, 1e-5).all()
    assert not estimator.may_reach(0.9, 1e-5).any()


def test_sample_matches_brute_force(spark, sample, sample_docs):
    result = queries.near_duplicates(spark, sample).toArrow()
    assert_same_rows(
        result, run_reference_sql("near_duplicates", documents=sample_docs)
    )
    assert not all(result["kept"].to_pylist())


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    texts = [numbered(0, 85), numbered(0, 100), numbered(1000, 84), numbered(1000, 100)]
    texts += [numbered(2000 + 8 * step, 100) for step in range(30)]
    result = rows(
        cluster_near_duplicates(documents(spark, texts), STRICT_RULE),
        "doc_id",
        "component_id",
    )
    assert [component for _, component in result] == [0, 0, 2, 3, *[4] * 30]


def test_large_group_of_borderline_candidates_matches_brute_force_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_BLOCK_SHINGLES", 8000)
    session = spark.newSession()
    session.conf.set("spark.wikilake.broadcastKeys", "0")
    rng, texts = Random(1), [generate_prose(1, 140)]
    for i in range(250):
        edits = {rng.randrange(140): f"e{rng.randrange(3)}" for _ in range(1 + i % 4)}
        texts.append(replace_words(rng.choice(texts), edits))
    assert_equals_brute_force(documents(session, texts + [texts[7]] * 100))


def test_shared_boilerplate_does_not_link_documents_or_require_tiling(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_links_in_tiles", None)
    texts = [f"{generate_prose(0, 200)} {numbered(100 * i, 30)}" for i in range(300)]
    assert_equals_brute_force(documents(spark, [*texts, texts[5] + " too"]))


def test_handles_edge_case_texts_and_long_texts_differing_only_in_suffix(spark):
    long_text = numbered(0, 280_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É",
        "é",
        long_text,
        f"{long_text} {numbered(10**6, 60_000)}",
    ]
    assert_equals_brute_force(documents(spark, texts))


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark,
        [generate_prose(1), generate_prose(2), generate_prose(1) + " more", None, None],
    )
    docs = docs.withColumns(
        {name: lit(7) for name in ("kept", "class", "digest", "a.b")}
    )
    null_id_df = docs.limit(1).withColumn("doc_id", lit(None).cast("long"))
    deduplicated_df = drop_near_duplicates(docs.union(docs).union(null_id_df))
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (None, 7),
        (0, 7),
        (1, 7),
        (3, 7),
        (4, 7),
    ]
