"""Corpus input tables and tokenizer paths."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(
        f"{str(folder).rstrip('/')}/{name}.parquet"
    )


def spread(docs: DataFrame) -> DataFrame:
    """Repartition stored documents by ``doc_id`` if too few partitions would leave cores idle."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= cores
        else docs.repartition(cores, "doc_id")
    )


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
