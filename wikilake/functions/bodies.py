"""Strict parsing of the wiki API's JSON responses.

A response body is valid if it starts with one complete JSON value that matches the expected schema.
Unknown keys, missing keys, nulls and trailing text are allowed. Otherwise the entire body is treated
as malformed, even if it could be partially parsed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    coalesce,
    from_json,
    lit,
    ltrim,
    map_entries,
    octet_length,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    transform,
    try_variant_get,
    when,
)

# The subset of response fields that the archive uses. Field names match the API's keys.
LISTING_SCHEMA = """
    `continue` STRUCT<`continue`: STRING, apcontinue: STRING>,
    query STRUCT<allpages: ARRAY<STRUCT<pageid: BIGINT, ns: INT, title: STRING>>>
"""
_PAGE_SCHEMA_TEMPLATE = """
    query STRUCT<pages: MAP<STRING, STRUCT<
        pageid: BIGINT, ns: INT, title: STRING,
        revisions: ARRAY<STRUCT<
            revid: BIGINT, parentid: BIGINT, timestamp: STRING, size: BIGINT, sha1: STRING,
            slots: STRUCT<main: STRUCT<{text}contentmodel: STRING, contentformat: STRING>>>>>>>
"""
PAGE_SCHEMA = _PAGE_SCHEMA_TEMPLATE.format(text="`*`: STRING, ")
PAGE_SCHEMA_WITHOUT_TEXT = _PAGE_SCHEMA_TEMPLATE.format(text="")

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "_unreadable",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    # Raise the parser's default limits, which reject long values and deep nesting.
    **dict.fromkeys(("maxStringLen", "maxNestingDepth", "maxNumLen"), str(2**31 - 1)),
}

# The parser also rejects keys over 50,000 characters, and that limit is not configurable. No schema
# has such a key, so it is safe to truncate. The pattern scans string by string and skips values.
_MAX_KEY_CHARS = 20_000
_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_LONG_KEY_PATTERN = (
    rf'(?="{_JSON_CHAR_PATTERN}{{{_MAX_KEY_CHARS}}}+){_JSON_STRING_PATTERN}\s*+:'
)
_KEY_TRUNCATION_PATTERN = rf'\G((?:[^"]++|(?!{_LONG_KEY_PATTERN}){_JSON_STRING_PATTERN})*+"{_JSON_CHAR_PATTERN}{{{_MAX_KEY_CHARS}}}+){_JSON_CHAR_PATTERN}*+"'


def parse_body(body: Column, fields_ddl: str) -> Column:
    """Parse the body into a struct of ``fields_ddl``. Check :func:`is_malformed` before using it."""
    # A top-level JSON null is a valid empty response, but Spark would reject it.
    is_null = ltrim(body, lit(" \t\r\n")).startswith("null")
    with_truncated_keys = regexp_replace(body, _KEY_TRUNCATION_PATTERN, '$1"')
    schema = f"STRUCT<{fields_ddl}, error VARIANT, _unreadable STRING>"

    def try_parse(parsed: Column, is_retry: Column) -> Column:
        """Run one parse attempt. Only long, malformed bodies are retried with truncated keys."""
        should_parse = ~is_retry | is_malformed(parsed) & (
            octet_length(body) > _MAX_KEY_CHARS
        )
        json_text = (
            when(is_retry, with_truncated_keys).when(is_null, "{}").otherwise(body)
        )
        return when(
            should_parse, from_json(json_text, schema, _STRICT_JSON_OPTIONS)
        ).otherwise(parsed)

    return aggregate(lit([False, True]), lit(None).cast(schema), try_parse)


def is_malformed(parsed: Column) -> Column:
    return parsed.isNull() | parsed["_unreadable"].isNotNull()


def api_code(parsed: Column) -> Column:
    """Return the API error code from a well-formed body. Such errors often come with HTTP 200."""
    code = try_variant_get(parsed["error"], "$.code", "variant")
    is_string = schema_of_variant(code) == "STRING"
    return when(~is_malformed(parsed) & is_string, code.cast("string"))


def extract_response_page(parsed: Column) -> Column:
    """Return the page with the lowest ID among those with a revision, breaking ties by map key."""
    pages_with_revisions = F.filter(
        map_entries(parsed["query"]["pages"]),
        lambda entry: size(entry["value"]["revisions"]) > 0,
    )
    sortable_pages = transform(
        pages_with_revisions,
        lambda entry: struct(
            coalesce(entry["value"]["pageid"], lit(0)).alias("page_id"),
            entry["key"].alias("key"),
            entry["value"].alias("page"),
        ),
    )
    return array_min(sortable_pages)["page"]
