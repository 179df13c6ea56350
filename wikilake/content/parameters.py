"""Extract parameter names and values from infoboxes and other template calls."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, posexplode, transform

from wikilake.content.current import articles
from wikilake.functions.wikitext import (
    TEMPLATE_CALL_PATTERN,
    TEMPLATE_PREFIX,
    template_title,
)
from wikilake.operators.keyed import broadcast_if_small
from wikilake.session import materialize

_DELIMITER_PATTERN = re.compile(r"\{\{|\[\[|\}\}|\]\]|[|=]")
_OPENING_DELIMITERS = ("{{", "[[")
_WHITESPACE = " \t\r\n"
_CALLS_SCHEMA = (
    "ARRAY<STRUCT<name: STRING, names: ARRAY<STRING>, `values`: ARRAY<STRING>>>"
)


def extract_template_parameters(pages: DataFrame) -> DataFrame:
    """Return one row per parameter of each closed template call in an article.

    Unclosed calls still count towards ``call_no``. Article IDs are selected separately so the
    text can be parsed without shuffling it for deduplication.
    """
    # A regular expression cannot match arbitrarily nested brackets, so use a Python UDF.
    split_calls_udf = arrow_udf(_split_calls_batch, _CALLS_SCHEMA)
    article_ids = broadcast_if_small(materialize(articles(pages).select("page_id")))
    calls = transform(
        "calls", lambda call: call.withField("name", template_title(call["name"]))
    )
    named_calls = F.filter(calls, lambda call: call["name"] != TEMPLATE_PREFIX)
    return (
        pages.filter((col("namespace") == 0) & col("text").contains("{{"))
        .join(article_ids, "page_id", "left_semi")
        .select("page_id", split_calls_udf("text").alias("calls"))
        .select("page_id", posexplode(named_calls).alias("call_index", "call"))
        .select(
            "*",
            posexplode(arrays_zip("call.names", "call.values")).alias("index", "pair"),
        )
        .select(
            "page_id",
            (col("call_index") + 1).alias("call_no"),
            (col("index") + 1).alias("param_no"),
            col("call.name").alias("template"),
            col("pair.names").alias("name"),
            col("pair.values").alias("value"),
        )
    )


def _split_calls_batch(texts: pa.Array) -> pa.Array:
    string_list = pa.list_(pa.string())
    call_type = pa.struct(
        {"name": pa.string(), "names": string_list, "values": string_list}
    )
    return pa.array(map(split_calls, texts.to_pylist()), pa.list_(call_type))


def split_calls(text: str) -> list[tuple[str, list[str | None], list[str]]]:
    """Parse template calls, including nested ones, into (raw name, parameter names, values)."""
    tokens = list(_DELIMITER_PATTERN.finditer(text))
    index_by_offset = {token.start(): index for index, token in enumerate(tokens)}
    # Scan right to left, mapping each token to the next relevant one at the same depth. This lets
    # the parser skip nested brackets in one step and detect unclosed calls up front.
    next_index: list[int | None] = [None] * (len(tokens) + 1)
    closing_stack = []
    for index in reversed(range(len(tokens))):
        delimiter = tokens[index].group()
        if delimiter in _OPENING_DELIMITERS:
            next_index[index] = (
                next_index[closing_stack.pop() + 1] if closing_stack else None
            )
        elif delimiter == "]]":
            closing_stack.append(index)
            next_index[index] = next_index[index + 1]
        elif delimiter == "}}":
            closing_stack.append(index)
            next_index[index] = index
        elif next_index[index + 1] is not None:
            next_index[index] = index

    calls = []
    for call in re.finditer(TEMPLATE_CALL_PATTERN, text):
        names, values = [], []
        index, name, start = (
            next_index[index_by_offset[call.end()]],
            None,
            call.end() + 1,
        )
        while index is not None and tokens[index].group() != "}}":
            index = next_index[index + 1]
            token = tokens[index]
            if token.group() != "=":
                names.append(name)
                values.append(text[start : token.start()].strip(_WHITESPACE))
                name, start = None, token.end()
            elif name is None:
                name = text[start : token.start()].strip(_WHITESPACE)
                start = token.end()
        calls.append((call.group(1), names, values))
    return calls
