"""Streaming jobs that track listing pagination progress and join listed titles to responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from wikilake.crawl.listings import (
    BATCH_KEY,
    ENTRY_KEY,
    LISTING_KEY,
    decode_batches,
    get_listed_titles,
)
from wikilake.crawl.pages import REQUEST_KEY, decode_pages, is_ok
from wikilake.functions.columns import total
from wikilake.operators.keyed import skew_join, min_max_predicate, union_by_name
from wikilake.operators.ordered import next_non_null, running_sum, scan
from wikilake.session import run_concurrently
from wikilake.sources.store import Table, Transaction
from wikilake.streaming.job import StreamingJob, append_deduplicated

# A response matches an entry if it was fetched at most this long after the entry was listed.
RESPONSE_WINDOW_SECONDS = 6 * 3600


class ListingProgressJob(StreamingJob):
    """Reassembles listings from out-of-order batches and tracks each listing's resume cursor."""

    feeds = ("listing_responses",)
    BATCHES = Table(
        "batches",
        """run_id BIGINT, ns_ord BIGINT, batch_no BIGINT, fault STRING, has_cursor BOOLEAN,
        next_apcontinue STRING, entry_count BIGINT""",
    )
    PROGRESS = Table(
        "progress",
        """run_id BIGINT, ns_ord BIGINT, state STRING, received BIGINT, accepted BIGINT,
        entries BIGINT, resume_apcontinue STRING""",
        key=tuple(LISTING_KEY),
    )

    def apply(self, txn: Transaction, responses: DataFrame) -> None:
        run_filter = min_max_predicate(responses, "run_id")
        decoded = decode_batches(responses).select(*self.BATCHES.columns)
        new_batches = append_deduplicated(
            txn, self.BATCHES, decoded, BATCH_KEY, run_filter
        )
        affected_listings = new_batches.select(*LISTING_KEY).distinct()
        stored_batches = txn.read(self.BATCHES).filter(run_filter)
        txn.upsert(self.PROGRESS, listing_progress(stored_batches, affected_listings))

    def result(self) -> DataFrame:
        return self.store.read(self.PROGRESS)


def listing_progress(batches: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the pagination progress of each listing in ``listings``.

    Batches are accepted in order from 0 until one is missing, invalid or final. A batch is in
    sequence if all lower-numbered batches are present and have a continuation cursor.
    """
    batch_no = col("batch_no")
    with_cursor_counts = scan(
        skew_join(batches, listings, LISTING_KEY, "left_semi"),
        LISTING_KEY,
        ["batch_no"],
        cuts_from=batches,
        cursors_before=running_sum(
            col("has_cursor") & (batch_no >= 0), inclusive=False
        ),
    )
    is_in_sequence = batch_no == col("cursors_before")
    is_valid = col("fault").isNull()
    is_accepted = is_in_sequence & is_valid
    terminal_state = when(
        is_in_sequence & ~col("has_cursor"), when(is_valid, "done").otherwise("failed")
    )
    return with_cursor_counts.groupBy(*LISTING_KEY).agg(
        coalesce(F.max(terminal_state), lit("waiting")).alias("state"),
        count("*").alias("received"),
        count_if(is_accepted).alias("accepted"),
        total(when(is_accepted, col("entry_count"))).alias("entries"),
        max_by("next_apcontinue", when(is_accepted, batch_no)).alias(
            "resume_apcontinue"
        ),
    )


class ListingFetchJoinJob(StreamingJob):
    """Joins listing entries to page responses by run and title, regardless of arrival order."""

    feeds = ("listing_responses", "page_responses")
    _ENTRY = "run_id BIGINT, ns_ord BIGINT, batch_no BIGINT, pos INT, title STRING"
    ENTRIES = Table("entries", f"{_ENTRY}, fetched_at TIMESTAMP")
    ANSWERS = Table(
        "answers",
        "response_id BIGINT, run_id BIGINT, title STRING, fetched_at TIMESTAMP, ok BOOLEAN",
    )
    MATCHES = Table(
        "matches",
        f"{_ENTRY}, answers BIGINT, first_ok_response_id BIGINT, wait_ms BIGINT",
        key=tuple(ENTRY_KEY),
    )

    def prepare(self, feed: str, df: DataFrame) -> DataFrame:
        if feed == "listing_responses":
            return df
        decoded = decode_pages(df, with_text=False)
        return decoded.withColumn("ok", is_ok()).select(*self.ANSWERS.columns)

    def apply(self, txn: Transaction, batches: DataFrame, responses: DataFrame) -> None:
        run_filter = min_max_predicate(
            batches.select("run_id").union(responses.select("run_id")), "run_id"
        )
        entries = get_listed_titles(batches).select(*self.ENTRIES.columns)
        appended_dfs = run_concurrently(
            self.store.spark,
            lambda: append_deduplicated(
                txn, self.ENTRIES, entries, ENTRY_KEY, run_filter
            ),
            lambda: append_deduplicated(
                txn, self.ANSWERS, responses, ["response_id"], run_filter
            ),
        )
        affected_requests = union_by_name(
            df.select(*REQUEST_KEY) for df in appended_dfs
        ).distinct()
        stored_dfs = (
            txn.read(table).filter(run_filter) for table in (self.ENTRIES, self.ANSWERS)
        )
        txn.upsert(self.MATCHES, match_responses(*stored_dfs, affected_requests))

    def result(self) -> DataFrame:
        return self.store.read(self.MATCHES)


def match_responses(
    entries: DataFrame, responses: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return each entry's response count and first successful response within its window.

    Only the runs and titles in ``requests`` are included. Each entry adds a window start and end
    event to its title's timeline, and the count is the difference in the running response count
    between the two. This avoids a many-to-many join for frequently listed and polled titles.
    """
    start_event, response_event, end_event = 0, 1, 2
    event_type = col("kind")
    window_micros = RESPONSE_WINDOW_SECONDS * 10**6
    boundary_events = entries.withColumn("kind", explode(lit([start_event, end_event])))
    events = union_by_name(
        [boundary_events, responses.withColumn("kind", lit(response_event))]
    ).withColumn(
        "time",
        unix_micros("fetched_at")
        + when(event_type == end_event, window_micros).otherwise(0),
    )
    timeline = scan(
        skew_join(events, requests, REQUEST_KEY, "left_semi"),
        REQUEST_KEY,
        ["time", "kind", "response_id", "ns_ord", "batch_no"],
        cuts_from=events,
        so_far=running_sum(event_type == response_event),
        next_ok=next_non_null(when(col("ok"), struct("response_id", "time"))),
    )
    wait_micros = col("next_ok.time") - col("time")
    is_within_window = (event_type == start_event) & (wait_micros <= window_micros)
    return (
        timeline.filter(event_type != response_event)
        .groupBy(*ENTRY_KEY, "title")
        .agg(
            (F.max("so_far") - F.min("so_far")).alias("answers"),
            F.max(when(is_within_window, col("next_ok.response_id"))).alias(
                "first_ok_response_id"
            ),
            F.max(when(is_within_window, floor(wait_micros / 1000))).alias("wait_ms"),
        )
    )
