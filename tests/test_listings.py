"""Tests for how pagination, limits and failures determine which titles a crawl fetches."""

from __future__ import annotations

from tests.support import batch, frame, make_listing_body, rows
from wikilake.crawl import fetching, listings
from wikilake.crawl.recorded import RecordedWiki
from wikilake.crawl.runs import UNLIMITED, CrawlRun, build_runs_df
from wikilake.sources.store import Store


def get_planned_titles(spark, batches, *runs):
    """Return one string per run with its planned titles concatenated in fetch order."""
    worklist_df = listings.build_worklist(
        frame(spark, "listing_responses", batches), build_runs_df(spark, runs)
    )
    titles_by_run = {run.run_id: "" for run in runs}
    for run_id, _, title in rows(worklist_df, "run_id", "seq", "title"):
        titles_by_run[run_id] += title
    return list(titles_by_run.values())


def test_limit_truncates_listing_and_non_positive_limit_keeps_first_batch(spark):
    limits = [-1, 0, 1, 2, 3, 9, UNLIMITED]
    runs = [CrawlRun(run_id, page_limit=limit) for run_id, limit in enumerate(limits)]
    batches = [
        batch(batch_no, titles, more=batch_no < 2, run_id=run.run_id)
        for run in runs
        for batch_no, titles in enumerate(["AB", "CD", "E"])
    ]
    assert get_planned_titles(spark, batches, *runs) == [
        "AB",
        "AB",
        "A",
        "AB",
        "ABC",
        "ABCDE",
        "ABCDE",
    ]


def test_pagination_continues_after_empty_batch_and_stops_at_empty_token(spark):
    last_body = '{"continue":{"continue":"","apcontinue":"x"},"query":{"allpages":[{"title":"A"}]}}'
    batches = [batch(0, [], more=True), batch(1, [], body=last_body), batch(2, "B")]
    assert get_planned_titles(spark, batches, CrawlRun(1)) == ["A"]


def test_worklist_filters_to_configured_namespaces_and_keeps_duplicates(spark):
    namespace_titles = [(4, "P"), (1, "T"), (0, "AA"), (4, "P")]
    batches = [
        batch(0, titles, ns_ord=ns_ord, namespace=namespace)
        for ns_ord, (namespace, titles) in enumerate(namespace_titles)
    ]
    assert get_planned_titles(spark, batches, CrawlRun(1, [4, 0, 4])) == ["PAAP"]


def test_failed_batch_discards_its_listing_and_subsequent_listings(spark):
    batches = [
        batch(0, "A"),
        batch(0, "B", more=True, ns_ord=1),
        batch(1, "C", ns_ord=1, status=500),
        batch(0, "D", ns_ord=2),
    ]
    limited_run_batches = [row | {"run_id": 2} for row in batches]
    runs = CrawlRun(1), CrawlRun(2, page_limit=1)
    assert get_planned_titles(spark, batches + limited_run_batches, *runs) == [
        "A",
        "ABD",
    ]


def test_validation_reports_stop_reason_per_listing(spark):
    batches = [
        batch(0, "AB", ns_ord=0),
        batch(0, "ABCD", more=True, ns_ord=1),
        batch(0, "AB", more=True, ns_ord=2),
        batch(0, "AB", more=True, ns_ord=3),
        batch(5, "C", ns_ord=3, error="timeout"),
    ]
    runs_df = build_runs_df(spark, [CrawlRun(1, page_limit=3)])
    report_df = listings.validate_listings(
        frame(spark, "listing_responses", batches), runs_df
    )
    assert rows(
        report_df, "ns_ord", "ending", "batches", "entries", "kept", "last_batch_no"
    ) == [
        (0, "complete", 1, 2, 2, 0),
        (1, "limit", 1, 4, 3, 0),
        (2, "cut_short", 1, 2, 2, 0),
        (3, "transport", 2, 2, 0, 5),
    ]


def test_replay_follows_cursors_instead_of_batch_numbers(spark, tmp_path):
    batches = [
        batch(0, [], body=make_listing_body("A", cursor="2")),
        batch(1, [], body=make_listing_body("BC", cursor="2")),
        batch(2, [], body=make_listing_body("", cursor="1")),
        batch(3, "D"),
        batch(0, "A", more=True, ns_ord=1),
        batch(1, "B", ns_ord=2),
    ]
    recorded_df = frame(spark, "listing_responses", batches)
    requests_df = recorded_df.select(*listings.LISTING_KEY).distinct()
    landed_df = fetching.land_listings(
        requests_df, RecordedWiki(recorded_df), Store(spark, tmp_path)
    )
    report_df = fetching.build_scan_report(landed_df)
    assert rows(report_df, "ns_ord", "step", "batch_no", "entries", "stop_reason") == [
        (0, 0, 0, 1, None),
        (0, 1, 2, 0, None),
        (0, 2, 1, 2, "loop"),
        (1, 0, 0, 1, "unanswered"),
    ]
