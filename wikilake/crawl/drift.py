"""Detect schema drift by profiling JSON response fields, including those the fixed schema drops."""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, regexp_replace, split

from wikilake.crawl.pages import decode_pages
from wikilake.functions.columns import evaluate_once

_STRING_CHARS_PATTERN = r'(?:[^"\\]++|\\.)*+'
_KEY_PATTERN = rf'"{_STRING_CHARS_PATTERN}"\s*+:'
# Used to strip string contents, numbers and whitespace while preserving keys and quotes.
_CONTENT_PATTERN = (
    rf'({_KEY_PATTERN})|("){_STRING_CHARS_PATTERN}(")|[-\d][-+.\deE]*+|\s++'
)
_SKELETON_TOKEN_PATTERN = re.compile(rf'({_KEY_PATTERN})|""|[][{{}}]')
# Maps a value's first character to its JSON type. Numbers are stripped, so they have no entry.
_JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def profile_json_fields(responses: DataFrame) -> DataFrame:
    """Count well-formed responses by run, key path and JSON type.

    Each body is reduced to a *skeleton*: its JSON structure with string contents and numbers
    removed. Most bodies share a few skeletons, so these are counted first and only the distinct
    ones are parsed.
    """
    typed_paths_udf = arrow_udf(_extract_typed_paths_batch, "array<string>")
    skeleton_counts = (
        decode_pages(responses, with_text=False)
        .filter(col("outcome").isin("ok", "no_revision"))
        .withColumn(
            "skeleton",
            evaluate_once(regexp_replace("body", _CONTENT_PATTERN, "$1$2$3")),
        )
        .select(
            "run_id", "response_id", _mask_page_id(col("skeleton")).alias("skeleton")
        )
        .distinct()
        .groupBy("run_id", "skeleton")
        .count()
    )
    type_and_path = split("field", ":", 2)
    field_counts = (
        skeleton_counts.withColumn("field", explode(typed_paths_udf("skeleton")))
        .groupBy(
            "run_id",
            type_and_path[1].alias("path"),
            type_and_path[0].alias("json_type"),
        )
        .agg(F.sum("count").alias("responses"))
    )
    first_run_id = F.min("run_id").over(Window.partitionBy("path", "json_type"))
    return field_counts.withColumn("first_run_id", first_run_id)


def _mask_page_id(skeleton: Column) -> Column:
    """Mask the first page ID key, which would otherwise make every skeleton unique."""
    # Before the "query" key, the pattern can only skip scalars and non-nested objects or arrays.
    atom = rf'(?:"{_STRING_CHARS_PATTERN}"|[^"\[\]{{}}])'
    prefix = rf'\A(\{{(?:(?!"query":){atom}|[\[{{]{atom}*+[\]}}])*+"query":\{{'
    normalized = rf'(?:"normalized":\[(?:\{{{atom}*+\}},?)*+\],)?'
    return regexp_replace(skeleton, rf'{prefix}{normalized}"pages":\{{")-?\d++', "$1")


def _extract_typed_paths_batch(skeletons: pa.Array) -> pa.Array:
    return pa.array(
        map(_extract_typed_paths, skeletons.to_pylist()), pa.list_(pa.string())
    )


def _extract_typed_paths(skeleton: str) -> list[str]:
    """Return the sorted, distinct ``type:path`` entries in a skeleton's leading JSON object."""
    fields, path_stack, path = set(), [], ()
    for token in _SKELETON_TOKEN_PATTERN.finditer(
        skeleton if skeleton.startswith("{") else ""
    ):
        if token[1]:
            # Keys directly under query.pages are page IDs, not field names.
            is_page_id = path_stack[-1] == ("query", "pages")
            path = (
                *path_stack[-1],
                "<id>" if is_page_id else json.loads(token[1][:-1]),
            )
            fields.add(
                f"{_JSON_TYPES.get(skeleton[token.end()], 'number')}:{'.'.join(path)}"
            )
        elif token[0] in "[{":
            path_stack.append(path)
        elif token[0] in "]}":
            path = path_stack.pop()
            if not path_stack:
                break
    return sorted(fields)
