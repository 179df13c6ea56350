"""Detect licenses by matching digests of their canonical text.

Canonicalization follows the SPDX matching guidelines. It ignores only case, punctuation,
whitespace, list markers, copyright lines and spelling variants, so changing a single word prevents
a match. Digests are computed for each full document and each candidate span of complete lines,
then hash-joined to the digests of known licenses.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    inline_outer,
    lower,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from wikilake.llm.batches import map_texts, cache_per_worker, sanitize_text
from wikilake.llm.license_texts import iter_standard_digests, iter_standard_texts
from wikilake.llm.words import WordCache, Words
from wikilake.session import collect_small, create_local_df, materialize

# Maps spelling variants in license texts to their canonical form.
_EQUIVALENT_WORDS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "owner": "holder",
    "owners": "holders",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "v": "version",
    "whilst": "while",
    "wilful": "willful",
    "&": "and",
}
_TOKEN_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+|&")
# Require a copyright symbol or a year, so wrapped lines that start with "copyright" do not match.
_COPYRIGHT_LINE_PATTERN = re.compile(
    r"[^\w©]*?(?:copyright\W{0,3}(?:\(c\)|©|\d{4}|[\[<{]y)|\(c\) *\d{4}|©)",
    re.IGNORECASE,
)
_RIGHTS_RESERVED_PATTERN = re.compile(r"all\s+rights\s+reserved", re.IGNORECASE)
# Detect list markers by format, since their position in a line depends on wrapping.
_LIST_MARKER_PATTERN = re.compile(r"\W*(?:\d{1,2}\)|(?:[a-z]|[ivx]{2,4})[.)])")
_SECTION_NUMBER_PATTERN = re.compile(r"[0-9](?<!\S.)[0-9]?\.(?!\S)")
_WHITESPACE_AND_COMMENT_CHARS = " \t\r\n\f*#/>"
_LOOKBACK_LENGTH = 200

_PREFIX_BYTES = 12
_DIGEST_SCHEMA = "digest BINARY, opening BINARY, size BIGINT"
_SPAN_TYPE = "STRUCT<digest: BINARY, first_line: INT, last_line: INT>"


def load_standard_licenses(spark: SparkSession) -> DataFrame:
    """Return digests of common licenses, their headers and their one-sentence notices."""
    text_rows = (
        {"license": name, "text": text} for name, text in iter_standard_texts()
    )
    digests_df = digest_licenses(
        create_local_df(spark, text_rows, "license STRING, text STRING")
    )
    precomputed_rows = (
        dict(zip(digests_df.columns, entry)) for entry in iter_standard_digests()
    )
    return digests_df.union(
        create_local_df(spark, precomputed_rows, f"license STRING, {_DIGEST_SCHEMA}")
    )


def read_licenses(spark: SparkSession, directory: str) -> DataFrame:
    """Return digests of the license files in a directory, such as the SPDX list's ``<id>.txt``."""
    license_name = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    files_df = spark.read.text(directory, wholetext=True)
    return digest_licenses(files_df.select(license_name, col("value").alias("text")))


def digest_licenses(licenses_df: DataFrame) -> DataFrame:
    """Compute the ``digest``, ``opening`` and ``size`` of the canonical ``text`` per ``license``."""

    def compute_digests(texts: list[str]) -> Iterable[tuple]:
        canonical_texts = (
            b"".join(lines) for lines, _ in _LicenseScanner(()).canonical_lines(texts)
        )
        return zip(
            *(
                (_digest(text), text[:_PREFIX_BYTES], len(text))
                for text in canonical_texts
            )
        )

    return map_texts(
        licenses_df,
        [sanitize_text("text")],
        compute_digests,
        _DIGEST_SCHEMA,
        keep=["license"],
    )


def scan_licenses(docs_df: DataFrame, licenses_df: DataFrame) -> DataFrame:
    """Match the ``text`` of each ``doc_id`` against the small digest catalog ``licenses_df``.

    The result contains the hex ``canonical_sha256`` of the full text, the ``whole_text_license``
    matching the full text (or null), the sorted ``licenses`` found anywhere in it, and their
    ``matches`` with 1-based first and last line numbers. A text cataloged under several names
    matches all of them, and ``whole_text_license`` is the name that sorts first.

    Texts are never truncated, and null or empty texts match nothing. Duplicate rows are
    deduplicated, and empty input returns no rows. A null id is treated like any other id, and
    extra columns are ignored.
    """
    spark = docs_df.sparkSession
    catalog_df = materialize(
        licenses_df.filter("size > 0 AND license IS NOT NULL").distinct()
    )
    # Raises if the catalog is too large to broadcast.
    entries = collect_small(catalog_df.select("opening", "size"), "licence texts")
    get_scanner = cache_per_worker(
        spark, _LicenseScanner, {(bytes(prefix), size) for prefix, size in entries}
    )
    digests_df = map_texts(
        docs_df,
        [sanitize_text("text")],
        lambda texts: zip(*get_scanner().scan(texts)),
        f"whole BINARY, spans ARRAY<{_SPAN_TYPE}>",
        keep=["doc_id"],
    )
    spans_df = digests_df.select("doc_id", "whole", inline_outer("spans"))
    joined_df = spans_df.join(
        broadcast(catalog_df.select("digest", "license")), "digest", "left"
    )
    match = when(
        col("license").isNotNull(), struct("first_line", "last_line", "license")
    )
    return joined_df.groupBy(
        "doc_id", lower(F.hex("whole")).alias("canonical_sha256")
    ).agg(
        F.min(when(expr("digest = whole"), col("license"))).alias("whole_text_license"),
        sort_array(collect_set("license")).alias("licenses"),
        sort_array(collect_set(match)).alias("matches"),
    )


def _digest(canonical_text: bytes) -> bytes:
    return hashlib.sha256(canonical_text).digest()


def _canonicalize_word(word: str) -> bytes:
    normalized = unicodedata.normalize("NFKC", word).casefold()
    if _LIST_MARKER_PATTERN.fullmatch(normalized):
        return b""
    if (stripped := normalized.rstrip(".,")).isalpha():
        return _EQUIVALENT_WORDS.get(stripped, stripped).encode()
    tokens = _TOKEN_PATTERN.findall(normalized)
    canonical_tokens = (
        _EQUIVALENT_WORDS.get(token, token).removesuffix(".0") for token in tokens
    )
    return "".join(canonical_tokens).encode()


def _canonicalize_words(words: list[bytes]) -> Iterator[bytes]:
    return (_canonicalize_word(word.decode()) for word in words)


def _strip_list_marker(number: re.Match) -> str:
    """Strip a number like "2." at the start of a sentence, but keep it in "under version 2."."""
    context = number.string[max(number.start() - _LOOKBACK_LENGTH, 0) : number.start()]
    stripped = context.rstrip(_WHITESPACE_AND_COMMENT_CHARS)
    in_sentence = stripped[-1:].isalnum() and context.count("\n", len(stripped)) < 2
    return (
        number[0]
        if in_sentence and stripped.split()[-1].lower() not in ("and", "or")
        else ""
    )


class _LicenseScanner:
    def __init__(self, prefix_size_pairs: Iterable[tuple[bytes, int]]):
        self._sizes = defaultdict(list)
        for prefix, size in prefix_size_pairs:
            self._sizes[prefix].append(size)
        self._opening_lengths = {len(prefix) for prefix in self._sizes}
        self._words = WordCache()

    def canonical_lines(
        self, texts: list[str]
    ) -> Iterator[tuple[list[bytes], dict[int, str]]]:
        """Return each text's canonicalized lines and its copyright lines keyed by line number."""
        lines_per_text = [
            _SECTION_NUMBER_PATTERN.sub(_strip_list_marker, text).split("\n")
            for text in texts
        ]
        copyright_lines = [
            {
                line_no: line
                for line_no, line in enumerate(lines, 1)
                if _COPYRIGHT_LINE_PATTERN.match(line)
            }
            for lines in lines_per_text
        ]
        for lines, line_numbers in zip(lines_per_text, copyright_lines):
            for line_no in line_numbers:
                lines[line_no - 1] = ""
        words = Words([line.encode() for lines in lines_per_text for line in lines])
        canonical = iter(self._words.join(words, _canonicalize_words))
        return zip(
            (list(islice(canonical, len(lines))) for lines in lines_per_text),
            copyright_lines,
        )

    def scan(self, texts: list[str]) -> Iterator[tuple[bytes, list[tuple]]]:
        """Yield each text's digest and the digests of line spans with a known prefix and size."""
        for lines, copyright_lines in self.canonical_lines(texts):
            canonical = b"".join(lines)
            line_numbers = [line_no for line_no, line in enumerate(lines, 1) if line]
            offsets = [0, *accumulate(len(line) for line in lines if line)]
            start_lines, end_lines = dict(zip(offsets, line_numbers)), dict(
                zip(offsets[1:], line_numbers)
            )
            candidates = {(0, len(canonical))} if canonical else set()
            for start in start_lines:
                for length in self._opening_lengths:
                    sizes = self._sizes.get(canonical[start : start + length], ())
                    candidates.update(
                        (start, start + size)
                        for size in sizes
                        if start + size in end_lines
                    )
            spans = [
                (_digest(canonical[start:end]), start_lines[start], end_lines[end])
                for start, end in candidates
            ]
            # Copyright lines are not part of a license, but may contain "all rights reserved".
            for line_no, line in copyright_lines.items():
                if match := _RIGHTS_RESERVED_PATTERN.search(line):
                    spans.append(
                        (_digest(_canonicalize_word(match[0])), line_no, line_no)
                    )
            yield _digest(canonical), spans
