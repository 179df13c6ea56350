"""Tests for licence detection by full canonical text. Holders and custom terms are fictional."""

from __future__ import annotations

import hashlib
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, lower

from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import rows
from wikilake.llm.license_texts import iter_standard_texts
from wikilake.llm.licenses import read_licenses, scan_licenses, load_standard_licenses
from wikilake.llm.queries import document_licenses

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
LICENSE_TEXTS = dict(reversed(list(iter_standard_texts())))
MIT = LICENSE_TEXTS["MIT"]
BSD = LICENSE_TEXTS["BSD-3-Clause"]
CASES = {
    "as it is": (MIT, "MIT", ["MIT"]),
    "title and copyright": (
        f"MIT License\n\nCopyright (c) 2024 Ann Other\n{MIT}",
        "MIT",
        ["MIT"],
    ),
    "case and quotes": (
        MIT.swapcase().replace('"', "”").replace("\n", "\r\n"),
        "MIT",
        ["MIT"],
    ),
    "as a comment": (textwrap.indent(textwrap.fill(MIT, 12), " * "), "MIT", ["MIT"]),
    "spelling": (
        MIT.replace("sublicense", "sub-licence").replace(" and ", " & "),
        "MIT",
        ["MIT"],
    ),
    "other markers": (
        BSD.replace("1.", "*").replace("2.", "(b)").replace("HOLDER ", "OWNER "),
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    "one word changed": (MIT.replace("free of charge", "for a charge"), None, []),
    "cut short": (MIT[:500], None, []),
    "inside a text": (
        f"{generate_prose(1, 50_000)}\n{MIT}\n{generate_prose(2)}",
        None,
        ["MIT"],
    ),
    "two notices": (
        "Intro\nLicensed under CC BY-NC 4.0.\nMore\nreleased under the GPL v3",
        None,
        ["CC-BY-NC-4.0", "GPL-3.0"],
    ),
    "wrapped version": ("Licensed under the GPL version\n2.", "GPL-2.0", ["GPL-2.0"]),
    "denied": ("This is not released under the MIT License.", None, []),
    "reserved": (
        "© 2020 A. Other. All rights reserved.",
        None,
        ["LicenseRef-All-Rights-Reserved"],
    ),
}


@pytest.fixture(scope="module")
def scanned(spark):
    docs = documents(spark, (text for text, _, _ in CASES.values()))
    return dict(
        zip(
            CASES,
            scan_licenses(docs, load_standard_licenses(spark)).sort("doc_id").collect(),
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_detection_depends_only_on_normalized_text(scanned, case):
    assert (scanned[case].whole_text_license, scanned[case].licenses) == CASES[case][1:]


def test_digest_of_enumerated_terms_ignores_case_and_line_wrapping(spark):
    terms = (
        "You may: 1. copy it under (i) this name, or (ii) another; and 2. sell it, if a. you ask,"
        " and (b) we agree, or 3) a year has passed. 4. This is version 2. It ends after 30 days."
    )
    wrapped = [textwrap.fill(terms, width) for width in range(9, 60)]
    equivalent = [
        terms,
        *wrapped,
        *(textwrap.indent(text.upper(), "// ") for text in wrapped),
    ]
    modified = [terms.replace("version 2.", "version 3."), terms.replace("30", "60")]
    result = scan_licenses(
        documents(spark, [*equivalent, *modified]), load_standard_licenses(spark)
    )
    assert rows(result.groupBy("canonical_sha256").count(), "count") == [
        (1,),
        (1,),
        (len(equivalent),),
    ]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_long_licenses_match_standalone_or_embedded_unless_modified(spark):
    def rewrap(text):
        paragraphs = (
            " ".join(paragraph.split()) for paragraph in text.upper().split("\n\n")
        )
        return "\n\n".join(textwrap.fill(paragraph, 60) for paragraph in paragraphs)

    files = {
        name: name
        for name in ("Apache-2.0", "GFDL-1.3", "LGPL-2.1", "MPL-2.0", "CC0-1.0")
    }
    files |= {"GPL-2.0": "GPL-2", "GPL-3.0": "GPL-3", "LGPL-3.0": "LGPL-3"}
    cases = []
    for name, file in files.items():
        text = (SYSTEM_LICENSES_DIR / file).read_text()
        cases.append((text, name, [name]))
        cases.append(
            (
                f"{generate_prose(1)}\n\n{rewrap(text)}\n\n{generate_prose(2)}",
                None,
                [name],
            )
        )
        cases.append((text.replace(" any ", " no ").replace(" ANY ", " NO "), None, []))
    result = scan_licenses(
        documents(spark, (case[0] for case in cases)), load_standard_licenses(spark)
    )
    assert rows(result, "doc_id", "whole_text_license", "licenses") == [
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    ]


def test_matches_include_line_numbers(scanned):
    assert scanned["two notices"].matches == [(2, 2, "CC-BY-NC-4.0"), (4, 4, "GPL-3.0")]


def test_reads_license_directory_and_matches_both_names_for_duplicate_text(
    spark, tmp_path
):
    for name, text in {
        "B.txt": "Do as you like!",
        "A.txt": "do as\nyou like",
        "C": "...",
    }.items():
        (tmp_path / name).write_text(text)
    docs = documents(spark, ["DO AS YOU LIKE.", "..."])
    result = scan_licenses(docs, read_licenses(spark, str(tmp_path)))
    assert rows(
        result, "doc_id", "canonical_sha256", "whole_text_license", "licenses"
    ) == [
        (0, hashlib.sha256(b"doasyoulike").hexdigest(), "A", ["A", "B"]),
        (1, hashlib.sha256(b"").hexdigest(), None, []),
    ]


def test_edge_case_rows_are_deduplicated_and_match_no_license(spark):
    docs = documents(spark, EDGE_CASE_TEXTS).withColumns(
        {"license": lit(1), "digest": lit(2)}
    )
    result = scan_licenses(docs.union(docs), load_standard_licenses(spark))
    assert rows(result, "doc_id", "licenses") == [
        (doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))
    ]


def test_sample_detections_match_documents_mentioning_a_license(
    spark, sample, sample_docs
):
    mentions = sample_docs.filter(lower("text").rlike("licen[sc]e|rights reserved"))
    result = document_licenses(spark, sample).filter("size(licenses) > 0")
    assert rows(result, "doc_id") == rows(mentions, "doc_id") != []
