"""Tests for tokenization against the tokenizers library, and for token file round trips."""

from __future__ import annotations

import json
import shutil
from itertools import accumulate
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    unpack_token_ids,
)
from tests.support import rows
from wikilake.llm import token_files
from wikilake.llm.bpe import ByteBpe
from wikilake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from wikilake.llm.tables import tokenizer_path
from wikilake.llm.token_files import TokenFiles
from wikilake.llm.tokenizing import TextTokenizer
from wikilake.session import create_local_df


def get_reference_token_ids(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.fixture(scope="module")
def texts(sample_docs):
    rng = Random(1)
    fragments = [*"aaeSÉßİ日1٣.,!'<| \n\t\xa0\x1c\N{COMBINING ACUTE ACCENT}😀"]
    fragments += ["  ", "the", "'ll", "<|endoftext|>"]
    code_points = [
        point for point in range(0, 0x33000, 7) if not 0xD800 <= point < 0xE000
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
        " ".join(f"a{chr(point)}b {chr(point)}." for point in code_points),
        "".join(rng.choices("acgt", k=50_000)),
        *(text for (text,) in rows(sample_docs.filter("doc_id < 200"), "text")),
    ]


@pytest.fixture(scope="module")
def tokenizer(spark):
    return TextTokenizer(spark, tokenizer_path(WORD_TOKENIZER))


@pytest.fixture(scope="module")
def stored(spark, tokenizer, sample_docs, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tokens")
    TokenFiles(spark, str(folder)).write(sample_docs, tokenizer, end_id=1)
    return folder


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_text_tokenizer_matches_reference_on_full_texts(spark, texts, name):
    encoded_df = TextTokenizer(spark, tokenizer_path(name)).encode(
        documents(spark, texts)
    )
    assert [
        unpack_token_ids(ids) for _, ids in rows(encoded_df)
    ] == get_reference_token_ids(name, texts)


def test_batched_bpe_matches_reference_and_round_trips(spark, texts):
    bpe = ByteBpe(spark, tokenizer_path(BYTE_TOKENIZER))
    docs = documents(spark, texts).withColumn("ids", lit("replaced"))
    encoded_df = bpe.encode(docs, keep=["doc_id", "ids"])
    actual = rows(bpe.decode(encoded_df, keep=encoded_df.columns))
    assert [unpack_token_ids(ids) for _, ids, _ in actual] == get_reference_token_ids(
        BYTE_TOKENIZER, texts
    )
    assert [text for _, _, text in actual] == [text or "" for text in texts]


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = Random(2)
    path = tokenizer_path(BYTE_TOKENIZER)
    id_lists = [
        rng.choices([*range(90, 260), 50256, 99_999], k=i % 9) for i in range(500)
    ]
    packed = [
        b"".join(id_.to_bytes(4, "little") for id_ in ids) or None for ids in id_lists
    ]
    records = ({"doc_id": doc_id, "ids": ids} for doc_id, ids in enumerate(packed))
    decoded_df = ByteBpe(spark, path).decode(
        create_local_df(spark, records, "doc_id BIGINT, ids BINARY")
    )
    expected = Tokenizer.from_file(path).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert [text for _, text in rows(decoded_df)] == expected


def test_byte_bpe_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="only plain byte-level"):
        ByteBpe(spark, tokenizer_path(WORD_TOKENIZER))


def test_edge_case_and_duplicate_rows_are_stored_in_doc_id_order(
    spark, tokenizer, tmp_path
):
    doc_ids = [None, -(2**63), -1, 0, 5, 6, 7, 2**63 - 1]
    records = [
        {"doc_id": id_, "text": text, "shard": 1}
        for id_, text in zip(doc_ids, EDGE_CASE_TEXTS)
    ]
    records.insert(4, records[4])
    docs = create_local_df(
        spark, records[::-1], "doc_id BIGINT, text STRING, shard INT"
    )
    files = TokenFiles(spark, str(tmp_path / "my tokens")).write(
        docs, tokenizer, end_id=70_000
    )
    expected = [
        [*ids, 70_000]
        for ids in get_reference_token_ids(WORD_TOKENIZER, [r["text"] for r in records])
    ]
    starts = accumulate(map(len, expected), initial=0)
    stored_rows = rows(files.read(), "start", "doc_id", "ids")
    actual = [
        (start, doc_id, unpack_token_ids(ids)) for start, doc_id, ids in stored_rows
    ]
    assert actual == list(zip(starts, (row["doc_id"] for row in records), expected))


def test_filtered_read_returns_only_matching_documents(spark, stored, sample_docs):
    files = TokenFiles(spark, str(stored))
    predicate = col("doc_id").isin(3, 5, 777)
    texts = [text for _, text in rows(sample_docs.filter(predicate), "doc_id", "text")]
    expected = get_reference_token_ids(WORD_TOKENIZER, texts)
    assert [
        unpack_token_ids(ids)[:-1] for _, _, ids in rows(files.read(predicate))
    ] == expected
    index_rows = rows(files.index(), "file", "offset", "doc_id")
    assert [doc_id for _, _, doc_id in index_rows] == list(range(sample_docs.count()))


def test_dictionary_improves_short_doc_compression(
    spark, stored, tokenizer, sample_docs, tmp_path
):
    def sum_short_doc_bytes(files):
        return files.index().filter("n_tokens < 300").agg(F.sum("size")).first()[0]

    baseline = TokenFiles(spark, str(tmp_path)).write(
        sample_docs, tokenizer, 1, dictionary_bytes=0
    )
    assert sum_short_doc_bytes(
        TokenFiles(spark, str(stored))
    ) < 0.85 * sum_short_doc_bytes(baseline)


def test_dictionary_training_includes_ends_of_long_documents(
    spark, tokenizer, tmp_path
):
    suffix = generate_prose(1, 200)
    docs = documents(spark, [f"{i} " + "the " * 5000 + suffix for i in range(40)])
    files = TokenFiles(spark, str(tmp_path / "with")).write(docs, tokenizer)
    baseline = TokenFiles(spark, str(tmp_path / "none")).write(
        docs, tokenizer, dictionary_bytes=0
    )
    size, baseline_size = (
        store.index().agg(F.sum("size")).first()[0] for store in (files, baseline)
    )
    assert size < 0.5 * baseline_size


def test_existing_output_corrupt_frame_and_dictionary_mismatch_raise(
    spark, stored, tokenizer, tmp_path
):
    folder = shutil.copytree(
        stored, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    files = TokenFiles(spark, str(folder))
    with pytest.raises(FileExistsError):
        files.write(documents(spark, ["a"]), tokenizer)
    # Simulate corruption by zeroing the last bytes of a shard.
    shard = min(folder.glob("shards/*"))
    shard.write_bytes(shard.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="ZstdError"):
        files.read().collect()
    (folder / "manifest.json").write_text(json.dumps({"dictionary_sha256": "other"}))
    with pytest.raises(ValueError, match="not the one in its manifest"):
        files.read()


def test_shards_from_failed_task_attempts_are_ignored(
    spark, tokenizer, tmp_path, monkeypatch
):
    original_write = token_files._write_shards

    def fail_first_attempt(*args):
        yield from original_write(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    monkeypatch.setattr(token_files, "_write_shards", fail_first_attempt)
    texts = [generate_prose(seed, 20) for seed in range(30)]
    files = TokenFiles(spark, str(tmp_path)).write(documents(spark, texts), tokenizer)
    assert len(list(tmp_path.glob("shards/*"))) == 2 * len(
        set(rows(files.index(), "file"))
    )
    assert [
        unpack_token_ids(ids) for _, _, ids in rows(files.read())
    ] == get_reference_token_ids(WORD_TOKENIZER, texts)
