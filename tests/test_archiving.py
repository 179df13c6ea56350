"""Tests for the main archiving job and its outputs: pages, rejects, ledger and releases."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    batch,
    frame,
    page,
    make_page_body,
    get_query_plan,
    make_response,
    rows,
    run_sql,
    sha1,
    write_file,
)
from wikilake.crawl.listings import get_listed_entries
from wikilake.crawl.pages import decode_pages, decode_requested_pages
from wikilake.crawl.runs import CrawlRun, load_runs
from wikilake.operators.keyed import BROADCAST_KEYS_SETTING
from wikilake.plans.archiving import LEDGER, REJECTS, archive_first_run, archive_runs
from wikilake.sources.archive import PAGES, Archive
from wikilake.sources.files import HadoopFolder
from wikilake.sources.releases import ReleaseStore, SqliteReleaseStore
from wikilake.sources.store import Transaction
from wikilake.sources.tables import TableCatalog
from wikilake.specs import load_sql_spec
from wikilake.streaming.responses import ArchiveRefreshJob

INITIAL_PAGES = [
    page(1, "Older", "newest text", rev_id=9),
    page(2, "Blank", "kept?"),
    page(3, "Reborn"),
]
RUNS = [
    CrawlRun(1, [0, 4]),
    CrawlRun(2, [0, 4, 10]),
    CrawlRun(3),
    CrawlRun(4, page_limit=2),
]
BATCHES = [
    batch(0, ["Older", "Blank", "Reborn", "alias", "Both", None, "Silent", "Flaky"]),
    batch(0, ["Both"], ns_ord=1, namespace=4),
    batch(0, ["Early"], run_id=2),
    batch(0, ["Lost"], more=True, run_id=2, ns_ord=1, namespace=4),
    batch(1, [], status=500, run_id=2, ns_ord=1, namespace=4),
    batch(0, ["Lost"], run_id=2, ns_ord=2, namespace=10),
    batch(0, ["Missing", "Broken", "Spare"], run_id=4),
]
RESPONSES = [
    make_response(1, "Older", make_page_body(1, "Older", "older text", rev_id=8)),
    make_response(2, "Blank", make_page_body(2, "Blank", "")),
    make_response(3, "Reborn", make_page_body(4, "Reborn")),
    make_response(4, "alias", make_page_body(5, "Alias", ns=99)),
    make_response(5, "Both", make_page_body(6, "Both")),
    make_response(6, "Flaky", make_page_body(7, "Flaky")),
    make_response(7, "Flaky", None, error="reset", status=None),
    make_response(8, "Early", make_page_body(8, "Early"), run_id=2),
    make_response(9, "Lost", make_page_body(9, "Lost"), run_id=2),
    make_response(10, "Missing", '{"error":{"code":"gone"}}', run_id=4),
    make_response(11, "Broken", "<html>", status=502, run_id=4),
    make_response(12, "Spare", make_page_body(10, "Spare"), run_id=4),
]


def create_archive(spark, folder):
    return Archive(spark, folder / "archive").create(
        frame(spark, "archive_pages", INITIAL_PAGES)
    )


def apply(archive, runs=RUNS, **options):
    listings = frame(archive.spark, "listing_responses", BATCHES)
    responses = frame(archive.spark, "page_responses", RESPONSES * 2)
    return archive_runs(archive, runs, listings, responses, **options)


def read_archive_tables(archive):
    return [
        rows(table)
        for table in (archive.pages(), archive.read(REJECTS), archive.read(LEDGER))
    ]


def shuffles_texts(df):
    exchanges = re.findall(r"\) Exchange\nInput .*", get_query_plan(df))
    # valueWithExtremumOrdering is the max_by aggregation buffer, which holds the entire row.
    return bool(
        re.search(r"\b(text|body|page|valueWithExtremumOrdering)#", " ".join(exchanges))
    )


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    archive = create_archive(spark, tmp_path_factory.mktemp("archived"))
    apply(archive)
    return archive


@pytest.fixture(scope="module")
def stored(archived):
    return {row.page_id: row for row in archived.pages().collect()}


def test_latest_fetch_overwrites_even_with_older_revision_or_empty_text(stored):
    assert (stored[1].rev_id, stored[1].text) == (8, "older text")
    assert (stored[2].text, stored[2].retrieved_at) == ("", "2024-03-10T04:00:00Z")


def test_existing_page_is_retained_when_its_title_is_reused(stored):
    assert stored[3].asDict() == INITIAL_PAGES[2]
    assert stored[4].title == "Reborn"


def test_id_and_title_come_from_response_and_namespace_from_last_listing(stored):
    assert (stored[5].title, stored[5].namespace) == ("Alias", 0)
    assert stored[6].namespace == 4


def test_failed_fetches_and_listings_write_no_pages_and_have_no_fallback(stored):
    assert sorted(stored) == [1, 2, 3, 4, 5, 6, 8]


def test_entries_without_a_page_are_rejected_with_a_reason(archived):
    assert rows(
        archived.read(REJECTS), "run_id", "title", "reason", "status", "detail"
    ) == [
        (1, None, "decode", None, None),
        (1, "Flaky", "transport", None, "reset"),
        (1, "Silent", "transport", None, None),
        (4, "Broken", "decode", 502, None),
        (4, "Missing", "no_revision", 200, "gone"),
    ]


def test_ledger_records_every_run(archived):
    assert rows(archived.read(LEDGER)) == [
        (1, False, 9, 3, 3, 2, 6, None),
        (2, True, 1, 0, 1, 0, 7, "batch 1 of namespace 4: status 500"),
        (3, False, 0, 0, 0, 0, 7, None),
        (4, False, 2, 2, 0, 0, 7, None),
    ]


def test_sample_crawl_ledger_matches_sql(spark, data_root, tmp_path):
    tables = TableCatalog(spark, data_root / "sf0.001")
    archive = Archive(spark, tmp_path)
    input_dfs = tables["listing_responses"], tables["page_responses"]
    archive_runs(
        archive.create(tables["archive_pages"]),
        load_runs(tables["crawl_runs"]),
        *input_dfs,
    )
    expected = run_sql(data_root / "sf0.001", load_sql_spec("run_ledger"))
    assert_same_rows(archive.read(LEDGER).drop("failure").toArrow(), expected)


def test_rerun_is_idempotent(archived):
    version_before = archived.version().number
    assert apply(archived) == []
    assert archived.version().number == version_before


def test_out_of_order_run_raises(archived):
    with pytest.raises(ValueError, match="run 0 comes before run 4"):
        apply(archived, [CrawlRun(0)])


def test_interrupted_job_resumes_with_same_result(
    spark, tmp_path, archived, monkeypatch
):
    archive = create_archive(spark, tmp_path)
    original_create = HadoopFolder.create

    def interrupt_second_run(folder, name, text):
        if archive.version().number == 2:
            raise KeyboardInterrupt
        original_create(folder, name, text)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFolder, "create", interrupt_second_run)
        apply(archive, commit_each_run=True)
    assert archive.unused_segments()
    assert rows(archive.read(LEDGER), "run_id", "archive_rows") == [
        (1, archive.pages().count())
    ]

    assert [report.run_id for report in apply(archive, commit_each_run=True)] == [
        2,
        3,
        4,
    ]
    assert read_archive_tables(archive) == read_archive_tables(archived)


def test_only_successful_runs_publish_and_overwrite_is_opt_in(spark, tmp_path):
    release_options = {
        "publish": True,
        "release_tag": "weekly",
        "release_asset": "wiki.zip",
    }
    runs = [
        CrawlRun(1, [0, 4], **release_options),
        CrawlRun(2, [0, 4], **release_options, overwrite=True),
        CrawlRun(3, **release_options),
        CrawlRun(4, page_limit=2, publish=True, started_on=date(2024, 3, 31)),
    ]
    releases = ReleaseStore(spark, tmp_path / "releases")
    reports = apply(create_archive(spark, tmp_path), runs, releases=releases)
    assert [report.publication for report in reports] == [
        "published",
        None,
        "refused",
        "published",
    ]
    assert rows(releases.read_all().groupBy("tag", "asset", "run_id").count()) == [
        ("2024.03.31", "archive-2024.03.31.zip", 4, 7),
        ("weekly", "wiki.zip", 1, 6),
    ]


def test_interrupted_publish_is_retried_before_new_runs(spark, tmp_path, monkeypatch):
    archive = create_archive(spark, tmp_path)
    releases = ReleaseStore(spark, tmp_path / "releases")
    runs = [CrawlRun(1, [0, 4], publish=True, release_tag="first"), CrawlRun(2)]

    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ReleaseStore, "publish", interrupt)
        apply(archive, runs, releases=releases)
    apply(archive, runs[1:], releases=releases)
    assert rows(releases.read_all().groupBy("tag", "run_id").count()) == [
        ("first", 1, 6)
    ]


def test_rerun_does_not_overwrite_corrected_release(spark, tmp_path):
    archive = create_archive(spark, tmp_path)
    releases = ReleaseStore(spark, tmp_path / "releases")
    runs = [
        CrawlRun(
            1, publish=True, release_tag="v1", release_asset="wiki", overwrite=True
        )
    ]
    apply(archive, runs, releases=releases)
    releases.publish(
        frame(spark, "archive_pages", [page(1, "Corrected")]), "v1", "wiki", True
    )
    apply(archive, runs, releases=releases)
    assert rows(releases.read_all(), "title") == [("Corrected",)]


def test_large_run_rewrites_pages_without_change_files(archived):
    assert archived.files.names(PAGES.changes) == []


def test_publishing_after_large_runs_does_not_shuffle_texts(strained, tmp_path):
    shuffle_flags = []

    class SpyReleaseStore(SqliteReleaseStore):
        def publish(self, pages, *args):
            shuffle_flags.append(shuffles_texts(pages))
            super().publish(pages, *args)

    runs = [
        CrawlRun(run_id, [0, 4], publish=True, release_tag=f"v{run_id}")
        for run_id in (1, 3)
    ]
    archive = create_archive(strained, tmp_path)
    releases = SpyReleaseStore(strained, tmp_path / "releases")
    apply(archive, runs, releases=releases)
    assert shuffle_flags == [False, False]
    first_release = releases.read("v1", "archive-v1.zip")
    assert rows(first_release, *archive.pages().columns) == rows(archive.pages())


def test_read_with_few_pending_upserts_does_not_shuffle_texts(unaided, tmp_path):
    archive = create_archive(unaided, tmp_path)
    with archive.transaction() as txn:
        txn.upsert(
            PAGES, txn.read(PAGES).filter("page_id = 2").replace("kept?", "edited")
        )
    assert not shuffles_texts(archive.pages())
    assert rows(archive.pages(), "page_id", "text") == [
        (1, "newest text"),
        (2, "edited"),
        (3, ""),
    ]


def test_bodies_are_not_shuffled_when_keys_exceed_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_KEYS_SETTING, "50")
    responses = [make_response(i, f"P{i}", make_page_body(i, "P")) for i in range(1000)]
    listings = frame(
        session, "listing_responses", [batch(0, [r["title"] for r in responses[::5]])]
    )
    decoded_df = decode_requested_pages(
        get_listed_entries(listings), frame(session, "page_responses", responses)
    )
    assert not shuffles_texts(decoded_df)
    decoded_ids = {page_id for (page_id,) in rows(decoded_df, "page.page_id")}
    assert decoded_ids >= set(range(0, 1000, 5)) and len(decoded_ids) < 300


def test_superseded_and_unlisted_responses_do_not_affect_output(strained, tmp_path):
    titles = [f"P{i}" for i in range(100)]
    responses = [
        make_response(start_id + i, prefix + title, make_page_body(start_id + i, title))
        for start_id, prefix in ((0, ""), (100, ""), (200, "Unlisted "))
        for i, title in enumerate(titles)
    ]
    archive = Archive(strained, tmp_path)
    listings = frame(strained, "listing_responses", [batch(0, titles)])
    archive_first_run(
        archive, listings, frame(strained, "page_responses", responses * 2)
    )
    assert rows(archive.pages(), "page_id") == [
        (page_id,) for page_id in range(100, 200)
    ]
    assert rows(archive.read(LEDGER)) == [(1, False, 100, 0, 100, 0, 100, None)]


def test_deduplication_and_merge_do_not_shuffle_texts(
    unaided, tmp_path, archived, monkeypatch
):
    archive = create_archive(unaided, tmp_path)
    original_replace = Transaction.replace
    shuffle_flags = []

    def spy_replace(txn, table, pages):
        shuffle_flags.append(shuffles_texts(pages))
        original_replace(txn, table, pages)

    monkeypatch.setattr(Transaction, "replace", spy_replace)
    apply(archive)
    assert shuffle_flags == [False]
    assert read_archive_tables(archive) == read_archive_tables(archived)


def test_large_and_deeply_nested_bodies_are_archived(spark, tmp_path):
    texts = {1: "x" * 21_000_000, 2: "deep"}
    nested_prefix = '{"unknown":' + "[" * 1200 + "9" * 2000 + "]" * 1200 + ","
    bodies = [
        make_page_body(1, "A", texts[1]),
        nested_prefix + make_page_body(2, "B", texts[2])[1:],
    ]
    records = [make_response(i, title, bodies[i]) for i, title in enumerate("AB")]
    write_file(tmp_path / "page_responses/0.parquet", "page_responses", records)
    responses = spark.read.parquet(str(tmp_path / "page_responses"))
    listings = frame(spark, "listing_responses", [batch(0, "AB")])
    assert rows(decode_pages(responses, with_text=False), "outcome") == [("ok",)] * 2

    batch_archive = Archive(spark, tmp_path / "batch")
    stream_archive = Archive(spark, tmp_path / "stream")
    archive_first_run(batch_archive, listings, responses)
    ArchiveRefreshJob(stream_archive, lambda: listings).start(
        str(tmp_path)
    ).awaitTermination()
    for archive in (batch_archive, stream_archive):
        checksums = rows(archive.pages().selectExpr("page_id", "sha1(text)"))
        assert checksums == [(page_id, sha1(text)) for page_id, text in texts.items()]


def test_archives_first_hundred_articles_of_first_run_by_default(spark, tmp_path):
    titles = [f"Page {i}" for i in range(120)]
    batches = [batch(0, titles), batch(0, titles[::-1], ns_ord=1, namespace=4)]
    batches.append(batch(0, titles[::-1], run_id=2))
    responses = [
        make_response(
            1000 * run_id + page_id,
            title,
            make_page_body(page_id, title),
            run_id=run_id,
        )
        for run_id in (1, 2)
        for page_id, title in enumerate(titles)
    ]
    archive = Archive(spark, tmp_path)
    input_dfs = frame(spark, "listing_responses", batches), frame(
        spark, "page_responses", responses
    )
    archive_first_run(archive, *input_dfs)
    assert rows(archive.pages(), "page_id", "namespace") == [
        (page_id, 0) for page_id in range(100)
    ]
