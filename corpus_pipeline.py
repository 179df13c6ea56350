"""From raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes the session, the previous stage's output, and the input table directory. Its
result is checkpointed to shared storage, so losing an executor does not recompute earlier stages.

All stages process texts of any length without truncation and return no rows for empty input. The
first three only filter rows and preserve all columns, however named; the last ignores extra columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from wikilake.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from wikilake.llm.packing import split_into_pieces, pack_pieces
from wikilake.llm.quality import drop_low_quality, fit_language_profiles
from wikilake.llm.queries import SEQUENCE_TOKENS, WORD_TOKENIZER, is_held_out
from wikilake.llm.tables import read_table, spread, tokenizer_path
from wikilake.llm.tokenizing import TextTokenizer
from wikilake.llm.toxicity import drop_toxic, train_toxicity
from wikilake.session import build_session, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or a poor match for their language profile.

    Null and empty texts are dropped. A null language falls back to the nearest profile.
    Duplicate rows are preserved.
    """
    docs = spread(docs)
    return drop_low_quality(docs, fit_language_profiles(docs))


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Training data includes labelled documents that earlier stages dropped.

    Null texts, empty texts and duplicate rows are preserved. A score of exactly 0.5 is toxic.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    model = train_toxicity(read_table(spark, sf_dir, "documents"), labels)
    return drop_toxic(spread(docs), model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, linked by shingle similarity >= 0.8.

    Null and empty texts never match and are preserved. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        spread(docs), SimilarityConfig(threshold=0.8, shingle_words=5)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents, split them into pieces, and assign each piece a sequence and offset.

    A null or empty text yields only the end token. Duplicate rows are packed separately.
    """
    encoded = TextTokenizer(spark, tokenizer_path(WORD_TOKENIZER)).encode(
        spread(docs), end_id=0
    )
    return pack_pieces(split_into_pieces(encoded, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
