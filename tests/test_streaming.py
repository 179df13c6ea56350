"""Test streaming jobs one micro-batch at a time, restarting from the checkpoint on each run."""

from __future__ import annotations

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    batch,
    edit,
    frame,
    page,
    make_page_body,
    make_response,
    rows,
    write_file,
)
from wikilake.operators.keyed import key_ranges_predicate
from wikilake.sources.archive import Archive
from wikilake.sources.files import HadoopFolder
from wikilake.sources.store import Store
from wikilake.streaming.edits import EditBurstsJob, RecrawlQueueJob
from wikilake.streaming.listings import ListingFetchJoinJob, ListingProgressJob
from wikilake.streaming.responses import (
    ArchiveRefreshJob,
    FetchHealthJob,
    ResponseLandingJob,
)

BODY = make_page_body(1, "A")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture
def deliver(tmp_path):
    """Provide a helper that writes rows to a job's feeds, processes them and returns the result."""
    file_ids = count()

    def run_job(job, *feed_records):
        for feed, records in zip(job.feeds, feed_records):
            write_file(
                tmp_path / "landing" / feed / f"{next(file_ids)}.parquet", feed, records
            )
        job.start(str(tmp_path / "landing")).awaitTermination()
        return job.result()

    return run_job


def test_response_landing_deduplicates_and_skips_processed_files(
    store, deliver, tmp_path
):
    on_time = make_response(1, "A", BODY, landed_at=at(hours=1))
    late = make_response(2, "A", None, landed_at=at(hours=1, microseconds=1))
    deliver(ResponseLandingJob(store), [on_time, on_time])
    (tmp_path / "landing/page_responses/0.parquet").write_text("no longer readable")
    landed_df = deliver(ResponseLandingJob(store), [late, on_time])
    assert rows(landed_df, "response_id", "body", "late") == [
        (1, BODY, False),
        (2, None, True),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_responses_are_counted_exactly_once_despite_crash_before_or_after_commit(
    store, deliver, monkeypatch, committed
):
    original_create = HadoopFolder.create

    def simulate_crash(*args):
        if committed:
            original_create(*args)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(HadoopFolder, "create", simulate_crash)
        deliver(FetchHealthJob(store), [make_response(i, "A", BODY) for i in range(4)])

    failures = [
        make_response(4, "A", "<"),
        make_response(5, "A", None, error="", fetched_at=at(minutes=10)),
    ]
    health_df = deliver(FetchHealthJob(store), failures)
    assert rows(
        health_df, "window_start", "requests", "ok", "transport", "decode", "alert"
    ) == [
        (at(minutes=0), 5, 4, 0, 1, False),
        (at(minutes=10), 1, 0, 1, 0, True),
    ]


def test_late_arriving_crawl_does_not_overwrite_newer_crawl(spark, tmp_path, deliver):
    initial_df = frame(
        spark, "archive_pages", [page(1, "A", "start"), page(9, "Z", "untouched")]
    )
    listings_df = frame(
        spark, "listing_responses", [batch(0, "AB"), batch(0, "A", run_id=2)]
    )
    archive = Archive(spark, tmp_path / "archive").create(initial_df)
    newer = [make_response(1, "A", make_page_body(1, "A", "run 2"), run_id=2)]
    older = [
        make_response(2, "A", make_page_body(1, "A", "run 1")),
        make_response(3, "B", make_page_body(2, "B", "run 1")),
        make_response(4, "B", "<html>"),
        make_response(5, "C", make_page_body(3, "C")),
    ]
    for micro_batch in (newer, older, older):
        refreshed_df = deliver(
            ArchiveRefreshJob(archive, lambda: listings_df), micro_batch
        )
    assert rows(refreshed_df, "page_id", "text") == [
        (1, "run 2"),
        (2, "run 1"),
        (9, "untouched"),
    ]
    quarantined_df = ArchiveRefreshJob(archive, lambda: listings_df).set_aside()
    assert rows(quarantined_df, "response_id", "reason") == [
        (4, "decode"),
        (5, "not_listed"),
    ]


def test_archive_refresh_includes_crawls_listed_after_job_start(
    spark, tmp_path, deliver
):
    listings = [batch(0, "A")]
    archive = Archive(spark, tmp_path / "archive")
    job = ArchiveRefreshJob(
        archive, lambda: frame(spark, "listing_responses", listings)
    )
    early = [
        make_response(1, "A", BODY),
        make_response(2, "B", make_page_body(2, "B"), run_id=2),
    ]
    assert rows(deliver(job, early * 2), "title") == [("A",)]

    listings.append(batch(0, "C", run_id=3))
    later = [make_response(3, "C", make_page_body(3, "C"), run_id=3)]
    assert rows(deliver(job, later), "title") == [("A",), ("C",)]

    listings.append(batch(0, "B", run_id=2))
    assert rows(deliver(job), "title") == [("A",), ("B",), ("C",)]
    assert rows(job.set_aside()) == []


def test_backlog_is_processed_in_bounded_micro_batches(store, tmp_path):
    feed_dir = tmp_path / "landing/page_revisions"
    for i in range(3):
        write_file(feed_dir / f"{i}.parquet", "page_revisions", [edit(i)])
    job = EditBurstsJob(store)
    job.start(str(feed_dir.parent), max_bytes=1).awaitTermination()
    assert (rows(job.result(), "edits"), store.version().number) == ([(3,)], 3)


def test_state_is_clustered_by_page_id_for_file_skipping(spark, tmp_path, deliver):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = EditBurstsJob(Store(session, tmp_path / "store"))
    state_df = deliver(job, [edit(i, i) for i in range(4000)])
    edits_df = frame(session, "page_revisions", [edit(1, 7), edit(2, 3990)])
    assert rows(
        state_df.filter(key_ranges_predicate(edits_df, "page_id")), "page_id"
    ) == [(7,), (3990,)]
    footers = (
        pq.read_metadata(uri.removeprefix("file://")) for uri in state_df.inputFiles()
    )
    id_stats = [footer.row_group(0).column(0).statistics for footer in footers]
    assert (
        len(id_stats) == 8
        and sum(stats.min <= 7 or stats.max >= 3990 for stats in id_stats) == 2
    )


def test_listing_progress_waits_for_missing_batches(store, deliver):
    def run_job(*batches):
        return rows(
            deliver(ListingProgressJob(store), batches).drop("run_id", "ns_ord")
        )

    assert run_job(batch(2, "D"), batch(3, "X")) == [("waiting", 2, 0, 0, None)]
    assert run_job(batch(0, "AB", more=True)) == [("waiting", 3, 1, 2, "1")]
    assert run_job(batch(1, "C", more=True), batch(2, "D")) == [("done", 4, 3, 4, None)]


def test_responses_join_entries_within_six_hours_in_any_arrival_order(store, deliver):
    def run_job(batches, responses):
        joined_df = deliver(ListingFetchJoinJob(store), batches, responses)
        return rows(joined_df, "title", "answers", "first_ok_response_id", "wait_ms")

    fetch_times = at(microseconds=-1), at(hours=6), at(hours=6, microseconds=1)
    early = [
        make_response(i, "A", BODY, fetched_at=time)
        for i, time in enumerate(fetch_times)
    ]
    assert run_job([], early) == []
    assert run_job([batch(0, "AB")], []) == [
        ("A", 1, 1, 21_600_000),
        ("B", 0, None, None),
    ]
    immediate = [make_response(7, "A", BODY), make_response(8, "B", "<html>")]
    assert run_job([], immediate + early) == [("A", 2, 7, 0), ("B", 1, None, None)]


def test_recrawl_queue_adds_edited_pages_and_removes_up_to_date_pages(
    spark, store, deliver
):
    archived_df = frame(spark, "archive_pages", [page(1, "A", rev_id=10)])

    def run_job(edits, *fetched):
        records = [page(page_id, "A", rev_id=rev_id) for page_id, rev_id in fetched]
        queue_df = deliver(RecrawlQueueJob(store, archived_df), edits, records)
        return rows(queue_df, "page_id", "held_rev_id", "wanted_rev_id", "pending")

    assert run_job([edit(10), edit(11), edit(12)], (2, 20)) == [(1, 10, 12, 2)]
    assert run_job([edit(12), edit(20, 2), edit(30, 3)], (1, 11)) == [
        (1, 11, 12, 1),
        (3, 0, 30, 1),
    ]
    assert run_job([edit(11)], (1, 12), (1, 5)) == [(3, 0, 30, 1)]


def test_late_edit_merges_bursts_or_moves_burst_start(store, deliver):
    def run_job(*edits):
        bursts_df = deliver(EditBurstsJob(store), edits)
        return rows(bursts_df, "started_at", "ended_at", "edits", "last_rev_id")

    last_burst = (at(minutes=90.001), at(minutes=90.001), 1, 3)
    assert len(run_job(edit(1), edit(2, minutes=60), edit(3, minutes=90.001))) == 3
    assert run_job(edit(4, minutes=30), edit(1)) == [
        (at(minutes=0), at(minutes=60), 3, 2),
        last_burst,
    ]
    assert run_job(edit(5, minutes=-30)) == [
        (at(minutes=-30), at(minutes=60), 4, 2),
        last_burst,
    ]


def test_running_job_processes_new_files_as_they_arrive(store, tmp_path):
    feed_dir = tmp_path / "landing/page_revisions"
    for i in range(2):
        write_file(feed_dir / f"{i}.parquet", "page_revisions", [edit(i)])
    job = EditBurstsJob(store)
    query = job.start(str(feed_dir.parent), interval="100 milliseconds", max_files=1)
    try:
        query.processAllAvailable()
        write_file(feed_dir / ".draft", "page_revisions", [edit(2)])
        (feed_dir / ".draft").rename(feed_dir / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert (rows(job.result(), "edits"), store.version().number) == ([(3,)], 3)
