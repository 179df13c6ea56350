"""Tests for quality counts against reference SQL, and for divergence rules on synthetic text."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    documents,
    generate_prose,
)
from tests.support import assert_same_rows, rows
from wikilake.llm.quality import (
    assess_quality,
    drop_low_quality,
    jensen_shannon_distance,
    fit_language_profiles,
)
from wikilake.llm.queries import document_quality
from wikilake.llm.tables import read_table

CLEAN_TEXTS = [generate_prose(seed, 50 + 20 * seed) for seed in range(40)]
LOW_QUALITY_TEXTS = [
    generate_prose(1, 300).upper(),
    generate_prose(2, 300).replace(" ", "### "),
    " ".join(word for word in generate_prose(3, 400).split() if len(word) > 5),
    " ".join(map(str, Random(4).sample(range(10**6), 200))),
]


@pytest.fixture(scope="module")
def references(spark):
    return fit_language_profiles(documents(spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS * 4))


def assert_counts_match_sql(quality_df, docs):
    expected = run_reference_sql("quality_counts", documents=docs)
    assert_same_rows(quality_df.select(expected.column_names).toArrow(), expected)


def test_jensen_shannon_distance_bounds_and_symmetry():
    uniform, left, right = np.array([[0.5, 0.5], [1, 0], [0, 1]])
    assert (
        jensen_shannon_distance(uniform, uniform),
        jensen_shannon_distance(left, right),
    ) == (0, 1)
    assert (
        jensen_shannon_distance(uniform, left)
        == jensen_shannon_distance(left, uniform)
        == pytest.approx(0.5579, 1e-4)
    )


def test_counts_and_base_rules_on_edge_cases_and_thresholds(spark, references):
    distinct_words = [f"w{i}" for i in range(50)]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n\nx\n \n \nx \nx\r\n#*$%&|<>@",
        generate_prose(1, 60_000),
    ]
    texts += [
        " ".join(words)
        for words in (distinct_words[1:], distinct_words, distinct_words + ["a"] * 50)
    ]
    docs = documents(spark, [*texts, texts[-1] + " a"])
    quality_df = assess_quality(docs, references)
    assert_counts_match_sql(quality_df, docs)
    base_failed = [row[1] for row in rows(quality_df, "doc_id", "base_failed")]
    assert base_failed[-4:] == [True, False, False, True]


def test_divergence_rejects_only_low_quality_text_that_passes_base_rules(
    spark, references
):
    quality_df = assess_quality(
        documents(spark, CLEAN_TEXTS + LOW_QUALITY_TEXTS), references
    )
    assert rows(quality_df, "doc_id", "base_failed", "kept") == [
        (doc_id, False, doc_id < len(CLEAN_TEXTS))
        for doc_id in range(len(CLEAN_TEXTS + LOW_QUALITY_TEXTS))
    ]


def test_language_profile_is_robust_to_low_quality_text(spark, references):
    clean_profiles = fit_language_profiles(documents(spark, CLEAN_TEXTS).repartition(3))
    assert references["en"].char_shares == pytest.approx(
        clean_profiles["en"].char_shares, abs=0.01
    )
    assert references["en"].words[0] == "the"


@pytest.mark.parametrize("lang", [None, "xx"])
def test_unknown_language_falls_back_to_nearest_profile(spark, references, lang):
    quality_df = assess_quality(
        documents(spark, [CLEAN_TEXTS[9], LOW_QUALITY_TEXTS[0]], lang), references
    )
    assert rows(quality_df, "doc_id", "kept") == [(0, True), (1, False)]


def test_divergence_is_skipped_for_short_texts_and_rare_languages(spark, references):
    quality_df = assess_quality(documents(spark, ["TOO SHORT"]), references)
    assert rows(quality_df, "char_distance", "word_distance") == [(None, None)]
    small_corpus = documents(spark, LOW_QUALITY_TEXTS)
    assert fit_language_profiles(small_corpus) == {}
    assert set(rows(assess_quality(small_corpus, {}), "kept", "char_distance")) == {
        (True, None)
    }


def test_drop_low_quality_preserves_columns_and_duplicate_rows(spark, references):
    docs = documents(spark, [CLEAN_TEXTS[9], LOW_QUALITY_TEXTS[0], None]).drop("lang")
    docs = docs.withColumns({name: lit(7) for name in ("kept", "others", "a.b")})
    filtered_df = drop_low_quality(docs.union(docs), references)
    assert (filtered_df.columns, rows(filtered_df)) == (
        docs.columns,
        rows(docs)[:1] * 2,
    )


def test_sample_quality_matches_sql_and_labels(spark, sample, sample_docs):
    quality_df = document_quality(spark, sample)
    assert_counts_match_sql(quality_df, sample_docs)
    labelled_df = quality_df.filter("NOT base_failed").join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    pass_rate = dict(
        rows(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rate[0] < 0.1 and pass_rate[1] > 0.99
