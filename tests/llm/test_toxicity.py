"""Tests for toxicity scoring on held-out documents, using invented insults in synthetic text."""

from __future__ import annotations

import zlib
from random import Random

import pytest
from pyspark.sql.functions import avg, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    replace_words,
    write_tables,
)
from tests.support import rows
from wikilake.llm.queries import document_toxicity
from wikilake.llm.tables import TABLES, read_table
from wikilake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from wikilake.session import create_local_df

INSULTS = ["grumbold", "snarkwit", "plonk", "dröhnkopf"]


def insulting(seed):
    rng = Random(seed)
    return replace_words(
        generate_prose(seed),
        {i: rng.choice(INSULTS) for i in rng.sample(range(120), 3)},
    )


TRAINING_TEXTS = [
    insulting(seed) if seed % 7 == 0 else generate_prose(seed) for seed in range(300)
]
LABELS = [{"doc_id": seed, "toxic": int(seed % 7 == 0)} for seed in range(300)]


def train(spark, labels=LABELS, **limits):
    labels_df = create_local_df(spark, labels, TABLES["labels"])
    return train_toxicity(documents(spark, TRAINING_TEXTS), labels_df, **limits)


def compute_scores(spark, model, texts):
    return [row[1] for row in rows(score_toxicity(documents(spark, texts), model))]


@pytest.fixture(scope="module")
def model(spark):
    return train(spark)


def test_classifies_unseen_documents(spark, model):
    assert min(compute_scores(spark, model, map(insulting, range(1000, 1050)))) > 0.5
    assert (
        max(
            compute_scores(
                spark, model, (generate_prose(seed, 500) for seed in range(1000, 1100))
            )
        )
        < 0.5
    )


def test_detects_insults_at_end_of_long_text_in_uppercase_and_inflected(spark, model):
    long_text = generate_prose(1, 100_000)
    inflected = {5: "Grumboldish!", 20: "snarkwits,", 70: "(plonked)"}
    texts = [
        long_text,
        f"{long_text} {insulting(2)}",
        insulting(3).upper(),
        replace_words(generate_prose(4), inflected),
    ]
    assert [score > 0.5 for score in compute_scores(spark, model, texts)] == [
        False,
        True,
        True,
        True,
    ]


def test_detects_insults_despite_unicode_punctuation_and_invisible_characters(
    spark, model
):
    obfuscated = [
        "“plonk”",
        "«\xa0snarkwit\xa0»",
        "so—plonk…",
        "grum\xadbold",
        "pl\u200bonk",
    ]
    texts = [
        replace_words(generate_prose(1), dict.fromkeys((5, 20, 70), word))
        for word in obfuscated
    ]
    clean_score, *toxic_scores = compute_scores(
        spark, model, [generate_prose(1).replace(" ", "”\xa0“"), *texts]
    )
    assert clean_score < 0.5 < min(toxic_scores)


def test_edge_case_texts_score_low_and_empty_texts_score_zero(spark, model):
    scores = compute_scores(spark, model, EDGE_CASE_TEXTS)
    assert scores[:3] == [0, 0, 0] and all(0 < score < 0.5 for score in scores[3:])


def test_duplicate_null_and_invalid_labels_do_not_affect_model(spark, model):
    invalid_labels = [
        {"doc_id": 1},
        {"doc_id": 2, "toxic": 5},
        {"doc_id": 7, "toxic": 0},
        {"toxic": 0},
    ]
    assert train(spark, LABELS * 2 + invalid_labels) == model


@pytest.mark.parametrize(
    "options",
    [{"labels": []}, {"labels": LABELS[1:7]}, {"max_bytes": 10}, {"max_docs": 3}],
)
def test_model_trained_without_toxic_examples_flags_nothing(spark, options):
    assert (
        max(
            compute_scores(
                spark, train(spark, **options), [insulting(1), generate_prose(1)]
            )
        )
        < 0.5
    )


def test_drop_toxic_preserves_columns_and_duplicate_rows(spark, model):
    docs = documents(spark, [generate_prose(1), None, insulting(2)])
    docs = docs.withColumns({name: lit(7) for name in ("score", "others", "a.b")})
    filtered_df = drop_toxic(docs.union(docs), model)
    assert (filtered_df.columns, rows(filtered_df)) == (
        docs.columns,
        sorted(rows(docs)[:2] * 2),
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def train_and_score(labels):
        docs = (
            {"doc_id": doc_id, "text": text}
            for doc_id, text in enumerate(TRAINING_TEXTS)
        )
        folder = write_tables(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return rows(document_toxicity(spark, folder))

    held_out = [zlib.crc32(str(label["doc_id"]).encode()) % 5 == 0 for label in LABELS]
    flipped = [
        label | {"toxic": label["toxic"] ^ flip}
        for label, flip in zip(LABELS, held_out)
    ]
    predictions = train_and_score(LABELS)
    assert (
        predictions == train_and_score(flipped)
        and [row[1] for row in predictions] == held_out
    )


def test_held_out_accuracy_on_sample(spark, data_root):
    folder = str(data_root / "sf0.1")
    held_out_df = document_toxicity(spark, folder).filter("held_out")
    labelled_df = held_out_df.join(read_table(spark, folder, "labels"), "doc_id")
    positive_rate = dict(rows(labelled_df.groupBy("toxic").agg(avg("predicted"))))
    assert positive_rate[0] < 0.01 and positive_rate[1] > 0.85
