"""Tests for API response validation and field extraction. The malformed bodies are synthetic."""

from __future__ import annotations

import json
import string
from datetime import UTC, datetime
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import col

from tests.support import at, batch, frame, make_page_body, make_response, rows
from wikilake.crawl.listings import decode_batches, get_listed_entries
from wikilake.crawl.pages import decode_pages
from wikilake.functions.times import is_valid_timestamp, format_timestamp
from wikilake.functions.urls import form_urlencode
from wikilake.session import create_local_df

VALID_BODY = make_page_body(1, "A")
EXPECTED_OUTCOMES = {
    VALID_BODY: "ok",
    f" \r\n\t{VALID_BODY}": "ok",
    VALID_BODY + '{"another": ': "ok",
    '{"query":{"pages":{"1":{"revisions":[null]}}}}': "ok",
    "{}": "no_revision",
    " null": "no_revision",
    '{"_unreadable":"x"}': "no_revision",
    '{"query":{"pages":{"1":null}}}': "no_revision",
    '{"query":{"pages":{"-1":{"title":"A","missing":""}}}}': "no_revision",
    '{"query":{"pages":{"1":{"revisions":[]}}}}': "no_revision",
    None: "decode",
    "": "decode",
    "  ": "decode",
    '""': "decode",
    "<html>": "decode",
    VALID_BODY[:-1]: "decode",
    f"[{VALID_BODY}]": "decode",
    f"﻿{VALID_BODY}": "decode",
    f"/**/{VALID_BODY}": "decode",
    VALID_BODY.replace('"', "'"): "decode",
    VALID_BODY.replace('"pageid": 1', '"pageid": "1"'): "decode",
    VALID_BODY.replace('"pageid": 1', '"pageid": ""'): "decode",
    VALID_BODY.replace('"revid": 1', '"revid": 01'): "decode",
    VALID_BODY.replace('"revid": 1', '"revid": 1, "unknown": NaN'): "decode",
    VALID_BODY.replace('"text"', '"raw\nline feed"'): "decode",
    VALID_BODY.replace('"text"', r'"bad \x escape"'): "decode",
    '{"query":{"pages":[]}}': "decode",
    '{"query":{"pages":{"1":5}}}': "decode",
    '{"query":{"pages":{"1":{"revisions":[5]}}}}': "decode",
    '{"query":{"pages":{"1":{"revisions":[{"slots":[]}]}}}}': "decode",
}


def decode_response(spark, body, **fields):
    return decode_pages(
        frame(spark, "page_responses", [make_response(1, "A", body, **fields)])
    ).first()


@pytest.mark.parametrize("with_text", [True, False])
def test_decoding_requires_strict_json_matching_schema(spark, with_text):
    responses_df = frame(
        spark,
        "page_responses",
        (make_response(1, "A", body) for body in EXPECTED_OUTCOMES),
    )
    assert (
        dict(rows(decode_pages(responses_df, with_text), "body", "outcome"))
        == EXPECTED_OUTCOMES
    )


def test_transport_error_overrides_valid_body_but_http_status_does_not(spark):
    assert decode_response(spark, VALID_BODY, error="").outcome == "transport"
    assert decode_response(spark, VALID_BODY, status=500).outcome == "ok"


def test_api_error_decodes_as_no_revision_with_error_code(spark):
    row = decode_response(
        spark, '{"error":{"code":"ratelimited","info":["slow down"]}}'
    )
    assert (row.outcome, row.api_code, row.page) == ("no_revision", "ratelimited", None)


def test_missing_fields_default_to_zero_or_empty_string(spark):
    body = '{"query":{"pages":{"x":{"title":null,"revisions":[{"revid":7}]}}}}'
    row = decode_response(spark, body, fetched_at=at(seconds=7.999))
    assert tuple(row.page) == (
        0,
        0,
        "",
        "",
        7,
        0,
        "",
        "",
        0,
        "",
        "",
        "2024-03-10T04:00:07Z",
    )


def test_selects_first_revision_and_main_slot_of_lowest_page_with_revisions(spark):
    text = 'é 𠮟 "quoted" \\ \0\r\n'
    first_revision = {
        "revid": 1,
        "slots": {"extra": {"*": "aside"}, "main": {"*": text}},
    }
    pages = {
        "5": {"pageid": 5, "revisions": [{"revid": 9}]},
        "3": {"pageid": 3, "revisions": [first_revision, {"revid": 2}]},
        "1": {"pageid": 1},
    }
    page = decode_response(spark, json.dumps({"query": {"pages": pages}})).page
    assert (page.page_id, page.rev_id, page.text) == (3, 1, text)


def test_batch_fault_precedence_is_transport_then_status_then_decode(spark):
    batches = [
        batch(0, ["A"], error="reset", status=503, body="<html>"),
        batch(1, ["A"], status=503, body="<html>"),
        batch(2, ["A"], status=None),
        batch(3, [], body='{"query":{"allpages":[{"title":"A"},{"pageid":"2"}]}}'),
        batch(4, [], body='{"error":{"code":"maxlag"}}'),
    ]
    decoded_df = decode_batches(frame(spark, "listing_responses", batches))
    assert rows(decoded_df, "batch_no", "fault", "entry_count", "api_code") == [
        (0, "transport", 0, None),
        (1, "status", 0, None),
        (2, "status", 0, None),
        (3, "decode", 0, None),
        (4, None, 0, "maxlag"),
    ]


def test_listed_entries_preserve_positions_and_deduplicate_batches(spark):
    body = '{"query":{"allpages":[{"title":"A"},null,{},{"title":"A"}]}}'
    entries_df = get_listed_entries(
        frame(spark, "listing_responses", [batch(0, [], body=body)] * 3)
    )
    assert rows(entries_df, "pos", "listed_page_id", "title") == [
        (0, 0, "A"),
        (1, None, None),
        (2, 0, ""),
        (3, 0, "A"),
    ]


def test_oversized_json_keys_are_ignored_but_must_be_well_formed(spark):
    key = 'k"𠮟\\' * 30_000
    text = '"' + "x" * 60_000 + '": \\'
    base_payload = json.loads(make_page_body(1, "A", text))
    payload = {
        key: text,
        "more": {f"{key}!": [text, {"𠮟" * 60_000: 1}]},
        **base_payload,
        "z" * 60_000: 0,
    }
    valid_bodies = [
        json.dumps(payload),
        json.dumps(payload, ensure_ascii=False, separators=(" , ", " : ")),
    ]
    malformed_bodies = [
        valid_bodies[0].replace('z":', suffix) for suffix in ('\\x":', '\n":', ":")
    ]
    responses = [
        make_response(id_, "A", body)
        for id_, body in enumerate(valid_bodies + malformed_bodies)
    ]
    decoded_df = decode_pages(frame(spark, "page_responses", responses))
    actual = rows(decoded_df.select("response_id", "outcome", col("page.text") == text))
    assert [row[1:] for row in actual] == [("ok", True)] * 2 + [("decode", None)] * 3


def test_form_urlencode_matches_quote_plus(spark):
    titles = [*string.printable, "", "%7E", "a b+c", "é百科𠮟"]
    df = create_local_df(spark, ({"title": title} for title in titles), "title STRING")
    encoded = dict(rows(df.select("title", form_urlencode("title"))))
    assert encoded == {title: quote_plus(title) for title in titles}


def test_format_timestamp_truncates_to_utc_seconds_regardless_of_session_timezone(
    strained,
):
    times = [
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(2024, 9, 29, 3, tzinfo=UTC),
    ]
    df = create_local_df(strained, ({"time": time} for time in times), "time TIMESTAMP")
    assert rows(df.select(format_timestamp("time"))) == [
        ("1969-12-31T23:59:59Z",),
        ("2024-09-29T03:00:00Z",),
    ]


def test_timestamp_validation_requires_valid_datetime_in_canonical_format(spark):
    expected = {
        "2024-02-29T23:59:59Z": True,
        "2023-02-29T00:00:00Z": False,
        "2024-01-01T24:00:00Z": False,
        "2024-01-01T00:00:60Z": False,
        "2024-01-01T00:00:00.5Z": False,
        "2024-01-01T00:00:00Z\n": False,
        "2024-1-1T00:00:00Z": False,
        "": False,
        None: False,
    }
    df = create_local_df(spark, ({"text": text} for text in expected), "text STRING")
    assert dict(rows(df.select("text", is_valid_timestamp(col("text"))))) == expected
