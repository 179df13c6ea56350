"""Predefined corpus jobs. Each takes a Spark session and the folder containing the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2

from wikilake.llm.bpe import ByteBpe
from wikilake.llm.licenses import scan_licenses, load_standard_licenses
from wikilake.llm.main_text import extract_main_text
from wikilake.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from wikilake.llm.packing import split_into_pieces, pack_pieces
from wikilake.llm.quality import assess_quality, fit_language_profiles
from wikilake.llm.tables import read_table, spread, tokenizer_path
from wikilake.llm.token_files import TokenFiles
from wikilake.llm.tokenizing import TextTokenizer, token_count
from wikilake.llm.toxicity import score_toxicity, train_toxicity
from wikilake.session import create_temp_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 20% held-out test split, whose labels must not be trained on."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document grants or mentions."""
    return scan_licenses(_read_documents(spark, folder), load_standard_licenses(spark))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a shingle Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(threshold=0.85)
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write documents to token files, then read back their offsets, token counts and checksums."""
    tokenizer = TextTokenizer(spark, tokenizer_path(WORD_TOKENIZER))
    files = TokenFiles(spark, create_temp_folder(spark, "tokens"))
    stored = files.write(_read_documents(spark, folder), tokenizer, end_id=1).read()
    return stored.select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles.select(
        "page_id", "url", "text", n_chars, "neighbour_id", "n_shared_lines"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's quality metrics using language profiles fitted on the same corpus."""
    docs = _read_documents(spark, folder)
    return assess_quality(docs, fit_language_profiles(docs))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = _read_documents(spark, folder)
    model = train_toxicity(
        docs, read_table(spark, folder, "labels").filter(~is_held_out())
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "n_hits"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    tokenizer = ByteBpe(spark, tokenizer_path(BYTE_TOKENIZER))
    summary_cols = {"n_tokens": token_count("ids"), "ids_sha256": sha2("ids", 256)}
    encoded = tokenizer.encode(_read_documents(spark, folder)).withColumns(summary_cols)
    decoded = tokenizer.decode(encoded, keep=["doc_id", *summary_cols])
    return decoded.select(
        "doc_id", *summary_cols, sha2("text", 256).alias("decoded_sha256")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Assign every document piece to a training sequence using best-fit decreasing packing."""
    tokenizer = TextTokenizer(spark, tokenizer_path(WORD_TOKENIZER))
    pieces = split_into_pieces(
        tokenizer.encode(_read_documents(spark, folder), end_id=0), SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
