"""Main job: apply landed crawls to the archive, record them in the ledger and optionally publish.

Listing and page responses for all pending runs are decoded together, skipping unused responses.
The ledger and each commit are then derived from IDs and outcomes, without reading page text.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, posexplode, sort_array, struct

from wikilake.crawl import listings, pages
from wikilake.crawl.runs import (
    DEFAULT_LIMIT,
    DEFAULT_NAMESPACES,
    CrawlRun,
    filter_by_run_ids,
    build_runs_df,
)
from wikilake.functions.columns import total
from wikilake.operators.keyed import (
    broadcast_if_small,
    bulky,
    get_latest_per_key,
    union_by_name,
)
from wikilake.plans.publishing import set_pending_publication, publish_pending
from wikilake.session import (
    collect_small,
    run_concurrently,
    create_local_df,
    materialize,
)
from wikilake.sources.archive import PAGES, PROVENANCE_COLUMNS, Archive
from wikilake.sources.releases import ReleaseStore
from wikilake.sources.store import COMPACTION_THRESHOLD_RATIO, Table

log = logging.getLogger(__name__)

REJECTS = Table(
    "rejects",
    """run_id BIGINT, ns_ord BIGINT, batch_no BIGINT, pos INT, namespace INT, listed_page_id BIGINT,
    title STRING, reason STRING, response_id BIGINT, status INT, detail STRING""",
)
LEDGER = Table(
    "ledger",
    """run_id BIGINT, failed BOOLEAN, entries BIGINT, rejected BIGINT, inserted BIGINT,
    updated BIGINT, archive_rows BIGINT, failure STRING""",
)


@dataclass(frozen=True)
class RunReport:
    """Summary of a run: its ledger row and, if it tried to publish, the publication status.

    ``failed`` is set if the run read an invalid listing batch, and ``failure`` describes the error.
    Listings before the failure are still archived. Rejected entries never fail a run.
    """

    run_id: int
    failed: bool
    entries: int
    rejected: int
    inserted: int
    updated: int
    archive_rows: int
    failure: str | None
    publication: str | None = None


def archive_runs(
    archive: Archive,
    runs: Iterable[CrawlRun],
    listing_responses: DataFrame,
    page_responses: DataFrame,
    releases: ReleaseStore | None = None,
    commit_each_run: bool = False,
) -> list[RunReport]:
    """Apply runs that are not yet in the archive's ledger, in order, and return a report for each.

    Pages, rejects and ledger rows are committed atomically, so the job is safe to restart at any
    point. Runs share one commit unless ``commit_each_run`` is set or a run publishes. A run
    publishes if it has ``publish`` set, has not failed and ``releases`` is provided.
    """
    archive.create()
    applied_ids = {
        row.run_id
        for row in collect_small(archive.read(LEDGER).select("run_id"), "runs")
    }
    runs = sorted(runs, key=lambda run: run.run_id)
    if releases is not None:
        publish_pending(archive, releases)
    pending_runs = [run for run in runs if run.run_id not in applied_ids]
    if not pending_runs:
        return []
    if applied_ids and pending_runs[0].run_id < max(applied_ids):
        raise ValueError(
            f"run {pending_runs[0].run_id} comes before run {max(applied_ids)}, which is applied"
        )

    crawl = _decode_crawl(pending_runs, listing_responses, page_responses)
    reports, uncommitted = [], []
    for run, report in zip(
        pending_runs, _build_run_reports(pending_runs, crawl, archive.pages())
    ):
        uncommitted.append(report)
        is_last = run is pending_runs[-1]
        should_publish = releases is not None and run.publish and not report.failed
        if should_publish or commit_each_run or is_last:
            # Publishing reads every page and would re-merge large uncompacted upserts on each pass.
            allow_compaction = should_publish or is_last
            _commit(
                archive,
                uncommitted,
                crawl,
                run if should_publish else None,
                allow_compaction,
            )
            uncommitted = []
        if should_publish:
            report = replace(report, publication=publish_pending(archive, releases))
        reports.append(report)
    return reports


def archive_first_run(
    archive: Archive,
    listing_responses: DataFrame,
    page_responses: DataFrame,
    namespaces: Sequence[int] = DEFAULT_NAMESPACES,
    limit: int = DEFAULT_LIMIT,
) -> list[RunReport]:
    """Archive the earliest landed crawl, for callers without a run settings table."""
    run_id = listing_responses.agg(F.min("run_id")).first()[0]
    runs = [] if run_id is None else [CrawlRun(run_id, namespaces, limit)]
    return archive_runs(archive, runs, listing_responses, page_responses)


@dataclass(frozen=True)
class _DecodedCrawl:
    batches: DataFrame
    fetched: DataFrame
    outcomes: DataFrame
    failures: dict[int, str]


def _decode_crawl(
    runs: Sequence[CrawlRun], listing_responses: DataFrame, page_responses: DataFrame
) -> _DecodedCrawl:
    run_ids = [run.run_id for run in runs]
    settings_df = build_runs_df(listing_responses.sparkSession, runs)
    batches_df, failures = listings.get_usable_batches(
        filter_by_run_ids(listing_responses, run_ids), settings_df
    )
    entries_df = listings.get_entries_within_limit(batches_df)
    responses_df = filter_by_run_ids(page_responses, run_ids)
    requested_df = materialize(pages.get_requested_responses(entries_df, responses_df))
    fetched_df = materialize(
        pages.decode_requested_pages(entries_df, responses_df, requested_df)
    )
    outcomes_df = materialize(pages.get_requested_outcomes(requested_df, fetched_df))
    return _DecodedCrawl(batches_df, fetched_df, outcomes_df, failures)


def _build_run_reports(
    runs: Sequence[CrawlRun], crawl: _DecodedCrawl, archived_df: DataFrame
) -> list[RunReport]:
    """Compute the ledger row for each run before any of the runs is written."""
    valid_df = crawl.outcomes.filter(pages.is_ok())
    # Pages already in the archive get a null run_id, which sorts before every other run.
    writes_df = union_by_name(
        [valid_df.select("page_id", "run_id"), archived_df.select("page_id")]
    )
    page_runs_df = writes_df.groupBy("page_id").agg(
        collect_set(struct("run_id")).alias("runs")
    )
    ranked_df = page_runs_df.select(posexplode(sort_array("runs")).alias("turn", "run"))
    metric_dfs = [
        crawl.batches.selectExpr("run_id", "kept AS entries"),
        valid_df.selectExpr("run_id", "listed AS accepted"),
        ranked_df.selectExpr(
            "run.run_id", "int(turn = 0) AS inserted", "int(turn > 0) AS updated"
        ),
    ]
    metric_cols = ("entries", "accepted", "inserted", "updated")
    totals_df = (
        union_by_name(metric_dfs)
        .groupBy("run_id")
        .agg(*(total(name) for name in metric_cols))
    )
    counts_by_run = {
        run_id: values for run_id, *values in collect_small(totals_df, "runs")
    }

    zero_counts = [0] * len(metric_cols)
    _, _, archive_rows, _ = counts_by_run.get(None, zero_counts)
    reports = []
    for run in runs:
        entries, accepted, inserted, updated = counts_by_run.get(
            run.run_id, zero_counts
        )
        archive_rows += inserted
        reports.append(
            RunReport(
                run_id=run.run_id,
                failed=run.run_id in crawl.failures,
                entries=entries,
                rejected=entries - accepted,
                inserted=inserted,
                updated=updated,
                archive_rows=archive_rows,
                failure=crawl.failures.get(run.run_id),
            )
        )
    return reports


def _get_latest_writes(
    outcomes_df: DataFrame, fetched_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the archive rows for each page's last write in listing order, and their page IDs.

    The ID and title come from the response, and the namespace from the listing. The last write
    wins, even if it has an older revision or empty text.
    """
    writes_df = outcomes_df.filter(pages.is_ok()).select(
        "page_id", "row_id", "namespace", "place"
    )
    latest_df = materialize(
        get_latest_per_key(writes_df, ["page_id"], ["place"]).drop("place")
    )
    page_count = latest_df.count()
    row_ids_df = broadcast_if_small(latest_df.select("row_id", "namespace"), page_count)
    upserts_df = bulky(fetched_df.filter(pages.is_ok())).join(row_ids_df, "row_id")
    page_ids_df = broadcast_if_small(latest_df.select("page_id"), page_count)
    return (
        upserts_df.select(*pages.get_archive_page_columns(), *PROVENANCE_COLUMNS),
        page_ids_df,
    )


def _commit(
    archive: Archive,
    reports: Sequence[RunReport],
    crawl: _DecodedCrawl,
    publishing_run: CrawlRun | None,
    allow_compaction: bool,
) -> None:
    run_ids = [report.run_id for report in reports]
    outcomes_df = filter_by_run_ids(crawl.outcomes, run_ids)
    fetched_df = filter_by_run_ids(crawl.fetched, run_ids)

    def write_pages() -> None:
        upsert_count = sum(report.inserted + report.updated for report in reports)
        if (
            allow_compaction
            and upsert_count > COMPACTION_THRESHOLD_RATIO * reports[-1].archive_rows
        ):
            txn.rebase_with(PAGES, *_get_latest_writes(outcomes_df, fetched_df))
            return
        if upsert_count:
            upserts_df, _ = _get_latest_writes(outcomes_df, fetched_df)
            txn.upsert(PAGES, upserts_df)
        if allow_compaction:
            txn.rebase_if_due(PAGES)

    def write_rejects() -> None:
        if any(report.rejected for report in reports):
            entries_df = listings.get_entries_within_limit(
                filter_by_run_ids(crawl.batches, run_ids)
            )
            joined_df = pages.join_entry_outcomes(
                entries_df, outcomes_df.drop("namespace")
            )
            txn.append(REJECTS, pages.get_rejected_entries(joined_df))

    def write_ledger() -> None:
        ledger_df = create_local_df(archive.spark, map(asdict, reports), LEDGER.ddl)
        txn.append(LEDGER, ledger_df)

    with archive.transaction() as txn:
        run_concurrently(archive.spark, write_pages, write_rejects, write_ledger)
        set_pending_publication(txn, publishing_run)
    for report in reports:
        log.log(
            logging.ERROR if report.failed else logging.INFO, "committed %s", report
        )
