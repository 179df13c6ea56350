"""Synthetic corpora for testing the training-data operators."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wikilake.llm.tables import TABLES
from wikilake.schemas import arrow_schema
from wikilake.session import create_local_df
from wikilake.specs import load_sql_spec

_COMMON_WORDS = "the the the of of and and to in a is it".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree\n\nfour",
    "naïve É ß İ ǅ ﬁ J\N{COMBINING CARON} \N{COMBINING ACUTE ACCENT}x 𠮟 😀 \x00 \x1c\x85\xa0 "
    "\N{IDEOGRAPHIC SPACE} ΟΔΟΣ. 日本語",
    "it's we'll 'd 1234 3.14 a--b (c)!!  <|endoftext|>  <|ENDOFTEXT|>x<|startoftext|>",
    "x" * 70_000,
]


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic prose with realistic stop words, capitalization and full stops."""
    rng, words = Random(seed), []
    for _ in range(n_words):
        is_common = rng.random() < 0.35
        word = (
            rng.choice(_COMMON_WORDS)
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.title() if starts_sentence else word) + "." * (rng.random() < 0.08)
        )
    return " ".join(words)


def replace_words(text: str, replacements: dict[int, str]) -> str:
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(text.split())
    )


def documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str = "en"
) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    records = (
        {"doc_id": doc_id, "text": text, "lang": lang}
        for doc_id, text in enumerate(texts)
    )
    return create_local_df(spark, records, TABLES["documents"])


def write_tables(output_dir: Path, **table_rows: Iterable[dict]) -> str:
    """Write all corpus tables as Parquet; omitted tables are written empty."""
    for name, ddl in TABLES.items():
        table = pa.Table.from_pylist(list(table_rows.get(name, ())), arrow_schema(ddl))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def run_reference_sql(name: str, **tables: DataFrame) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""}) as conn:
        for table_name, df in tables.items():
            conn.register(table_name, df.toArrow())
        return conn.sql(load_sql_spec(name)).to_arrow_table()


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()
