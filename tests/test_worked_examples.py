"""Test queries against hand-computed results on small datasets with ties, nulls and boundary values."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from xml.etree import ElementTree

import pytest

from tests.support import (
    at,
    batch,
    edit,
    frame,
    page,
    make_page_body,
    make_response,
    rows,
    sha1,
    write_file,
)
from wikilake.catalog import all_queries
from wikilake.plans.dumping import export_history
from wikilake.schemas import TABLES
from wikilake.sources.xml_dumps import read_dumps


@pytest.fixture
def query(spark, tmp_path):
    """Run a query on the given tables, leaving the rest empty, and return the selected or all columns."""

    def run_query(name, *columns, **tables):
        for table in TABLES:
            write_file(tmp_path / f"{table}.parquet", table, tables.get(table, []))
        return rows(all_queries()[name](spark, str(tmp_path)), *columns)

    return run_query


def listing(run_id, entries, namespace=0, **fields):
    """Build a complete, single-batch listing response from (page id, title) pairs."""
    body = json.dumps(
        {"query": {"allpages": [{"pageid": i, "title": t} for i, t in entries]}}
    )
    return (
        batch(0, [], run_id=run_id, ns_ord=namespace, namespace=namespace, body=body)
        | fields
    )


def record(record_id, page_id, text="", **fields):
    return page(page_id, "A", text, record_id=record_id, fetched_at=at()) | fields


def test_listing_churn(query):
    listings = [
        listing(1, [(1, "A"), (2, "B"), (3, "C"), (0, "No id")]),
        listing(2, [], status=500),
        listing(3, [(1, "Z"), (1, "A"), (2, "b"), (4, "D")]),
    ]
    assert query("listing_churn", listing_responses=listings * 2) == [
        (0, 3, 2, 1, "renamed", "B", "b"),
        (0, 3, 3, 1, "removed", "C", None),
        (0, 3, 4, 1, "added", None, "D"),
    ]


def test_vanished_pages(query):
    listings = [
        listing(1, [(0, "By title"), (9, "Reborn"), (8, "Reborn")]),
        listing(1, [(2, "Project:Moved")], namespace=4),
        batch(0, [], more=True, run_id=2),
    ]
    titles = ["Gone", "Moved", "By title", "Reborn"]
    pages = [
        *(page(n, title) for n, title in enumerate(titles, 1)),
        page(5, "X", namespace=6),
    ]
    columns = "page_id", "run_id", "successor_page_id"
    actual = query(
        "vanished_pages", *columns, listing_responses=listings, archive_pages=pages
    )
    assert actual == [(1, 1, None), (4, 1, 8)]


def test_retry_worklist(query):
    valid_body = make_page_body(1, "A")
    responses = [
        make_response(1, "A", valid_body),
        make_response(2, "A", valid_body, run_id=2),
        make_response(3, "A", "<html>", run_id=2),
        make_response(4, "A", "{}", run_id=5),
        make_response(5, "a", None, error=""),
        make_response(6, "Mended", None),
        make_response(7, "Mended", valid_body),
    ]
    assert query("retry_worklist", page_responses=responses * 2) == [
        ("A", 5, "no_revision", 1, 2, 3),
        ("a", 1, "transport", None, 1, 1),
    ]


def test_fetch_outages(query):
    states = (
        [{"status": 503}] * 3
        + [{"status": None}, {"error": ""}, {}]
        + [{"status": 429}] * 4
    )
    responses = [
        make_response(n, "AB"[n % 2], "<", **state) for n, state in enumerate(states)
    ]
    responses.append(make_response(10, "A", None, status=429, run_id=2))
    assert query("fetch_outages", page_responses=responses * 2) == [
        (1, 0, at(), at(), 5, 1, 2)
    ]


def test_response_retention(query):
    old_body = make_page_body(1, "A", rev_id=1)
    new_body = make_page_body(1, "A", rev_id=2)
    responses = [
        make_response(9, "A", old_body, run_id=1),
        make_response(2, "A", old_body, run_id=2),
        make_response(3, "A", new_body, run_id=2),
        make_response(4, "B", "<html>", run_id=2),
        make_response(5, "A", new_body, run_id=7),
        make_response(6, "B", None, run_id=9),
    ]
    assert query("response_retention", page_responses=responses * 2) == [
        (2, 2, "A", "last_copy", len(old_body)),
        (5, 7, "A", "recent", len(new_body)),
        (6, 9, "B", "recent", None),
    ]


def test_response_schema_drift(query):
    bodies = [
        '{"query": {"pages": {"12": {"n 1": -1.5e3}, "x": {"n 1": "{\\"a\\": 1}"}}}} {"after": 1}',
        '{"l": [[1, {"\\u00e9": true}], {"é": false}, "s"], "w": {"query":{"pages":{"7": null}}}}',
        "null",
        '{"cut": ',
    ]
    responses = [make_response(n, "A", body) for n, body in enumerate(bodies)]
    responses.append(make_response(9, "A", '{"l": []}', run_id=2))
    assert query("response_schema_drift", page_responses=responses * 2) == [
        (1, "l", "array", 1, 1),
        (1, "l.é", "boolean", 1, 1),
        (1, "query", "object", 1, 1),
        (1, "query.pages", "object", 1, 1),
        (1, "query.pages.<id>", "object", 1, 1),
        (1, "query.pages.<id>.n 1", "number", 1, 1),
        (1, "query.pages.<id>.n 1", "string", 1, 1),
        (1, "w", "object", 1, 1),
        (1, "w.query", "object", 1, 1),
        (1, "w.query.pages", "object", 1, 1),
        (1, "w.query.pages.7", "null", 1, 1),
        (2, "l", "array", 1, 1),
    ]


def test_refetch_waste(query):
    old_body = make_page_body(1, "A", rev_id=1)
    new_body = make_page_body(1, "A", rev_id=2)
    responses = [
        make_response(1, "A", old_body),
        make_response(5, "A", new_body),
        make_response(2, "A", new_body, run_id=2),
    ]
    actual = query(
        "refetch_waste", page_responses=responses * 2, archive_pages=[page(1, "A")]
    )
    assert actual == [
        (1, 2, 2 * len(new_body), 1, len(new_body)),
        (2, 1, len(new_body), 1, len(new_body)),
    ]


def test_missed_lookups(query):
    lookups = [
        (0, "main_page "),
        (0, "main_page "),
        (0, "Main Page"),
        (4, "Main Page"),
        (0, "None"),
    ]
    requests = [
        {"request_id": n, "namespace": namespace, "title": title, "by_prefix": False}
        for n, (namespace, title) in enumerate([*lookups, (None, "A"), (0, None)])
    ]
    pages = [page(1, "Main Page"), page(2, "Main Page")]
    assert query("missed_lookups", title_requests=requests, archive_pages=pages) == [
        (0, "None", 1, None, None),
        (0, "main_page ", 2, 2, "Main Page"),
        (4, "Main Page", 1, 2, "Main Page"),
    ]


def test_title_and_prefix_lookups(query):
    lookups = [
        ("A", False),
        ("a", False),
        (None, False),
        ("A", True),
        ("A_", True),
        ("", True),
    ]
    requests = [
        {"request_id": n, "namespace": 0, "title": title, "by_prefix": by_prefix}
        for n, (title, by_prefix) in enumerate(lookups)
    ]
    pages = [
        page(3, "A"),
        page(1, "AB"),
        page(2, "A"),
        page(4, "A", namespace=4),
        page(5, "é"),
    ]
    tables = {"title_requests": requests, "archive_pages": pages}
    actual = query("archive_title_lookup", "request_id", "page_id", **tables)
    assert actual == [(0, 2), (0, 3), (1, None), (2, None)]
    actual = query("archive_prefix_lookup", **tables)
    assert actual == [
        (3, 3, [2, 3, 1], "AB"),
        (4, 0, [], None),
        (5, 4, [2, 3, 1, 5], "é"),
    ]


def test_archive_text_repair(query):
    pages = [page(n, "A", "", rev_id=5, rev_sha1=sha1("was")) for n in (1, 2, 3)]
    pages += [
        page(4, "A", "no hash", rev_sha1=""),
        page(5, "A", "x", rev_sha1=sha1("x").upper()),
    ]
    records = [
        record(1, 1, "newer", rev_id=9),
        record(2, 2, "b", rev_id=4),
        record(3, 2, "a", rev_id=4),
        record(4, 3, "unverified", rev_sha1="0"),
    ]
    snapshots = [
        page(1, "A", "was", rev_id=5),
        page(2, "A", "no revision", rev_id=None),
    ]
    snapshots = [row | {"snapshot_id": 1} for row in snapshots]
    tables = {
        "archive_pages": pages,
        "page_records": records,
        "snapshot_pages": snapshots,
    }
    assert query("archive_text_repair", **tables) == [
        (1, 5, "same_revision", 5, "was"),
        (2, 5, "other_revision", 4, "a"),
        (3, 5, "none", None, None),
    ]


def test_upsert_change_feed(query):
    records = [
        record(1, 1, "a", rev_id=5),
        record(2, 1, "a", rev_id=5, title="a"),
        record(3, 1, "b", rev_id=4, title="a"),
        record(4, 1, "", rev_id=3, title="a", namespace=2),
        record(5, 2),
    ]
    tables = {
        "archive_pages": [page(1, "A", "a", rev_id=None)],
        "page_records": records * 2,
    }
    assert query("upsert_change_feed", **tables) == [
        (1, 1, "edit", False, None, 5, "A", "A"),
        (2, 1, "refresh", True, 5, 5, "A", "a"),
        (3, 1, "rollback", False, 5, 4, "a", "a"),
        (4, 1, "blanked", True, 4, 3, "a", "a"),
        (5, 2, "insert", False, None, 1, None, "A"),
    ]


def test_snapshot_restore(query):
    as_of = datetime(2024, 6, 1, tzinfo=UTC)
    microsecond = timedelta(microseconds=1)
    publish_times = {1: at(), 2: at(), 3: as_of + microsecond}
    assets = [
        {"snapshot_id": n, "published_at": time} for n, time in publish_times.items()
    ]
    snapshots = [
        page(p, "A", f"snapshot {n}", snapshot_id=n)
        for n in publish_times
        for p in (1, 2)
    ]
    records = [
        record(1, 1, "at the release"),
        record(2, 2, "later fetch", fetched_at=as_of),
        record(3, 2, "later write", fetched_at=at() + microsecond),
        record(4, 3, "at the point", fetched_at=as_of),
        record(5, 3, "too late", fetched_at=as_of + microsecond),
    ]
    tables = {
        "release_assets": assets,
        "snapshot_pages": snapshots,
        "page_records": records,
    }
    assert query("snapshot_restore", "page_id", "text", "origin", **tables) == [
        (1, "snapshot 2", "snapshot"),
        (2, "later write", "record"),
        (3, "at the point", "record"),
    ]


def test_snapshot_diff_and_history(query):
    snapshots = [
        page(1, "A", "a", snapshot_id=1, parent_id=None),
        page(1, "B", "é", snapshot_id=5, rev_sha1=sha1("a"), rev_size=1),
        page(
            1,
            "B",
            "é",
            snapshot_id=9,
            rev_sha1=sha1("a"),
            rev_size=1,
            retrieved_at="2025",
        ),
        page(2, "C", "ccc", snapshot_id=1, rev_id=None),
        page(2, "C", "ccc", snapshot_id=9, rev_id=None),
    ]
    assert query("snapshot_diff", snapshot_pages=snapshots) == [
        (5, 1, "changed", "title,text,parent_id", "A", "B", 1, 1, 1),
        (5, 2, "removed", None, "C", None, None, None, -3),
        (9, 2, "added", None, None, "C", None, None, 3),
    ]
    columns = "page_id", "version", "valid_from", "valid_to"
    actual = query("snapshot_page_history", *columns, snapshot_pages=snapshots)
    assert actual == [(1, 1, 1, 5), (1, 2, 5, None), (2, 1, 1, 5), (2, 2, 9, None)]


def test_revision_reverts(query):
    hashes = ["a", "a", None, "", None, "", "a"]
    edits = [edit(n, minutes=n // 2, rev_sha1=value) for n, value in enumerate(hashes)]
    edits += [
        edit(10 + n, 2, minutes=-n, rev_sha1=value) for n, value in enumerate("aba")
    ]
    pages = [page(1, "A", rev_id=2), page(2, "B", rev_id=12)]
    actual = query("revision_reverts", page_revisions=edits * 2, archive_pages=pages)
    assert actual == [(6, 1, 1, 4, 120, True), (10, 2, 12, 1, 60, False)]


def test_stale_pages_and_capture_rate(query):
    edits = [edit(9, minutes=-5), edit(1), edit(2), edit(3, minutes=1)]
    edits += [edit(20, 2), edit(30, 3), edit(40, 4)]
    archived_rev_ids = {1: 1, 2: None, 3: 30, 5: 50}
    pages = [
        page(page_id, "A", "text", rev_id=rev_id)
        for page_id, rev_id in archived_rev_ids.items()
    ]
    tables = {"page_revisions": edits * 2, "archive_pages": pages}
    assert query("stale_page_worklist", **tables) == [
        (1, "stale", 1, 3, 2, at()),
        (2, "unknown", None, 20, 1, at()),
        (4, "missing", None, 40, 1, at()),
    ]
    actual = query("revision_capture_rate", **tables)
    assert actual == [
        (1, 4, 1, 0.25, 2),
        (2, 1, 0, 0, 1),
        (3, 1, 1, 1, 0),
        (4, 1, 0, 0, 1),
    ]


def test_fetch_revision_lag(query):
    records = [record(n, 1, rev_id=n) for n in range(4)] + [
        record(4, 1, fetched_at=at(seconds=-1))
    ]
    tables = {
        "page_revisions": [edit(1), edit(2), edit(3, minutes=1)],
        "page_records": records * 2,
    }
    assert query(
        "fetch_revision_lag", "record_id", "current_rev_id", "verdict", **tables
    ) == [
        *[(0, 2, "unknown"), (1, 2, "behind"), (2, 2, "current")],
        *[(3, 2, "ahead"), (4, None, "unknown")],
    ]


def test_monthly_activity_and_lineage(query):
    edits = [
        edit(1, rev_size=10, parent_id=0),
        edit(2, rev_size=4, parent_id=1, rev_time=datetime(2024, 4, 1, tzinfo=UTC)),
        edit(3, 2, rev_size=None, parent_id=2),
        edit(4, 2, rev_size=7, parent_id=3),
    ]
    tables = {"page_revisions": edits * 2, "archive_pages": [page(1, "A")]}
    assert query("edit_activity_monthly", **tables) == [
        (-1, date(2024, 3, 1), 2, 1, 1, 0, 0),
        (0, date(2024, 3, 1), 1, 1, 1, 10, 0),
        (0, date(2024, 4, 1), 1, 1, 0, 0, 6),
    ]
    actual = query(
        "revision_lineage", "rev_id", "root_rev_id", "depth", "complete", **tables
    )
    assert actual == [
        (1, 1, 0, True),
        (2, 1, 1, True),
        (3, 3, 0, False),
        (4, 3, 1, False),
    ]


def test_categories_and_templates_with_cycles(query):
    texts = {
        "Category:A": "[[Category:B]]",
        "Category:B": "[[Category:A]] [[Category:Contents]]",
        "Category:Alone": "",
        "Template:T": "{{U}} {{T}}",
        "Template:U": "{{T}} {{Absent}}",
    }
    pages = [
        page(n, title, texts[title], namespace=14) for n, title in enumerate(texts)
    ]
    pages.append(page(9, "Article", "[[Category:A]] [[Category:B]] {{t}}"))
    assert query("category_rollup", archive_pages=pages) == [
        ("Category:A", 1, 1, 1, 2),
        ("Category:Alone", 0, 0, 0, None),
        ("Category:B", 1, 1, 1, 1),
        ("Category:Contents", 0, 1, 2, 0),
    ]
    assert query("template_impact", archive_pages=pages) == [
        ("Template:Absent", None, 1, 3, 1),
        ("Template:T", 3, 2, 2, 1),
        ("Template:U", 4, 1, 2, 1),
    ]


def test_crawl_link_changes(query):
    pages = [
        page(1, "Untouched", "[[New]] [[Moved]] [[Reborn]] [[Never]]"),
        page(2, "Moved", "[[Untouched]] {{Old}}"),
        page(3, "Reborn"),
    ]
    fetched = [
        (2, "Away", "[[Untouched]] [[Untouched]] [[Category:C]]"),
        (4, "Reborn"),
        (5, "New"),
    ]
    tables = {
        "archive_pages": pages,
        "crawl_runs": [{"run_id": 1}],
        "listing_responses": [batch(0, ["Away", "Reborn", "New"])],
        "page_responses": [
            make_response(row[0], row[1], make_page_body(*row)) for row in fetched
        ],
    }
    assert query("crawl_link_changes", **tables) == [
        (1, "link", "Moved", "broken", 2, None),
        (1, "link", "New", "mended", None, 5),
        (1, "link", "Reborn", "retargeted", 3, 4),
        (2, "category", "Category:C", "added", None, None),
        (2, "template", "Template:Old", "removed", None, None),
    ]


def test_hidden_revision_purge(query):
    tables = {
        "page_revisions": [edit(1), edit(2), edit(3, rev_sha1="")],
        "archive_pages": [page(1, "A", "é", rev_id=None), page(2, "Other page", "é")],
        "snapshot_pages": [page(1, "A", "", snapshot_id=7, rev_id=2)],
        "page_records": [
            record(4, 1, "é"),
            record(4, 1, "é"),
            record(5, 1, "é ", rev_id=3),
        ],
    }
    assert query("hidden_revision_purge", **tables) == [
        ("archive_pages", 0, 1, None, "same_text", 2),
        ("page_records", 4, 1, 1, "hidden", 2),
    ]


def test_history_dumps(spark, tmp_path):
    special_chars = " <a> &amp; ]]> \r\n\0 𠮟 "
    same_timestamp = {"retrieved_at": "2024-03-10T04:00:00Z"}
    tables = {
        "archive_pages": [
            page(1, "Old name", "loses the tie", rev_id=10, **same_timestamp),
            page(2, "", "", parent_id=None, content_model=None, content_format=""),
            page(3, "Damaged", "text", rev_sha1="0"),
        ],
        "snapshot_pages": [
            page(
                1,
                "Oldest name",
                special_chars,
                snapshot_id=1,
                rev_id=9,
                rev_sha1=sha1(special_chars).upper(),
            ),
            page(4, "No revision", snapshot_id=1, rev_id=None),
        ],
        "page_records": [record(1, 1, "wins", rev_id=10, title="A & B")] * 2,
        "wiki_namespaces": [
            {"namespace": 4, "prefix": "R&D"},
            {"namespace": 0, "prefix": ""},
        ],
    }
    output_dir = tmp_path / "dumps"
    input_dfs = (frame(spark, name, content) for name, content in tables.items())
    excluded_df = export_history(*input_dfs, str(output_dir), file_bytes=1)
    assert rows(excluded_df, "page_id", "reason") == [
        (3, "unverified"),
        (4, "no_revision"),
    ]
    columns = (
        "page_id",
        "position",
        "rev_id",
        "title",
        "parent_id",
        "content_model",
        "text",
    )
    assert rows(read_dumps(spark, str(output_dir)), *columns) == [
        (
            1,
            1,
            9,
            "A & B",
            0,
            "wikitext",
            special_chars.replace("\0", "\N{REPLACEMENT CHARACTER}"),
        ),
        (1, 2, 10, "A & B", 0, "wikitext", "wins"),
        (2, 1, 1, "", None, None, ""),
    ]
    documents = [ElementTree.parse(path).getroot() for path in output_dir.glob("*.xml")]
    prefixes = [
        [element.text for element in root[0].iter("namespace")] for root in documents
    ]
    assert prefixes == [[None, "R&D"]] * 2
