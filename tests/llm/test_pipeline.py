"""Tests for the corpus pipeline on synthetic documents, and for every job on empty tables."""

from __future__ import annotations

import inspect
from functools import partial

from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_prose,
    replace_words,
    write_tables,
)
from tests.support import rows
from wikilake.llm import queries
from wikilake.llm.chat import audit_conversations, format_conversations, text_parts
from wikilake.llm.simhash import fingerprint, with_neighbour_counts
from wikilake.llm.tables import read_table
from wikilake.session import run_concurrently, materialize

CLEAN_TEXTS = [
    *(generate_prose(seed, 200) for seed in range(150)),
    generate_prose(150, 5000),
]
LOW_QUALITY_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_prose(200, 300).upper(),
    "buy now and " * 100,
]
TOXIC_TEXTS = [
    replace_words(generate_prose(seed), {9: "grumbold", 50: "snarkwit"})
    for seed in range(300, 330)
]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[3],
    replace_words(CLEAN_TEXTS[4], {100: "changed"}),
    CLEAN_TEXTS[5] + " and a few more words",
]


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    texts = [*CLEAN_TEXTS, *DUPLICATE_TEXTS, *TOXIC_TEXTS, *LOW_QUALITY_TEXTS]
    records = [
        {"doc_id": doc_id, "text": text, "lang": "en"}
        for doc_id, text in enumerate(texts)
    ]
    labels = (
        {"doc_id": doc_id, "toxic": int(text in TOXIC_TEXTS)}
        for doc_id, text in enumerate(texts)
    )
    folder = write_tables(tmp_path, documents=[*records, records[0]], labels=labels)
    docs = read_table(spark, folder, "documents")
    docs = docs.withColumns(
        {name: lit("x") for name in ("kept", "score", "ids", "length")}
    )

    n_remaining = len(texts)
    for (_, stage), dropped in zip(
        corpus_pipeline.STAGES, (LOW_QUALITY_TEXTS, TOXIC_TEXTS, DUPLICATE_TEXTS)
    ):
        columns = docs.columns
        n_remaining = n_remaining - len(dropped)
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == columns
        assert set(rows(docs, "doc_id", "text")) == set(enumerate(texts[:n_remaining]))

    packed_df = corpus_pipeline.run(spark, folder)
    assert rows(packed_df) == rows(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert rows(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in range(len(CLEAN_TEXTS))
    ]
    assert packed_df.filter(
        "offset + length > 2048 OR octet_length(ids) != 4 * length"
    ).isEmpty()


def test_every_job_on_empty_tables_returns_no_rows(spark, tmp_path):
    folder = write_tables(tmp_path)
    turns = read_table(spark, folder, "conversations").withColumn(
        "parts", text_parts("text")
    )
    jobs = [
        partial(job, spark, folder)
        for name, job in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(job).parameters) == ["spark", "folder"]
        and name[0] != "_"
    ]
    jobs += [
        partial(corpus_pipeline.run, spark, folder),
        lambda: audit_conversations(format_conversations(turns)),
        lambda: with_neighbour_counts(
            fingerprint(read_table(spark, folder, "documents"))
        ),
    ]
    results = run_concurrently(
        spark, *(partial(lambda job: job().collect(), job) for job in jobs)
    )
    assert results == [[]] * 11
