"""Crawl queries over a directory of input tables. Any writes go to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from wikilake.crawl import coverage, drift, fetching, listings, monitoring, pages
from wikilake.crawl.listings import BATCH_KEY, ENTRY_KEY, LISTING_KEY
from wikilake.crawl.recorded import RecordedWiki
from wikilake.crawl.runs import load_runs, build_runs_df
from wikilake.functions.times import format_timestamp
from wikilake.session import materialize, new_shared_path, write_table
from wikilake.sources.store import Store
from wikilake.sources.tables import TableCatalog


def _load_page_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableCatalog(spark, data_dir).for_parsing("page_responses")


def _load_runs_df(catalog: TableCatalog) -> DataFrame:
    return build_runs_df(catalog.spark, load_runs(catalog["crawl_runs"]))


def _load_configured_responses(catalog: TableCatalog) -> DataFrame:
    return listings.filter_configured_namespaces(
        catalog["listing_responses"], _load_runs_df(catalog)
    )


def _load_entry_outcomes(catalog: TableCatalog) -> DataFrame:
    entries = listings.get_listed_entries(catalog["listing_responses"])
    return pages.join_entry_outcomes(
        entries, pages.get_final_outcomes(catalog.for_parsing("page_responses"))
    )


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded listing by following its cursors, and land the reachable batches.

    ``step`` is a batch's position in the cursor chain, and the last batch has the ``stop_reason``.
    A replay shows what a crawl would see without calling the API again.
    """
    recorded = TableCatalog(spark, data_dir)["listing_responses"]
    requests = recorded.select(*LISTING_KEY).distinct()
    landing = Store(spark, new_shared_path(spark, "landing"))
    return fetching.build_scan_report(
        fetching.land_listings(requests, RecordedWiki(recorded), landing)
    )


def listing_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listed entry with its position and its batch's next cursor.

    Failed batches produce no rows. A JSON null entry keeps its position and has null fields.
    """
    entries = listings.get_listed_entries(
        TableCatalog(spark, data_dir)["listing_responses"]
    )
    return entries.select(
        *ENTRY_KEY,
        "namespace",
        "listed_page_id",
        "listed_ns",
        "title",
        "next_apcontinue",
    )


def listing_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why pagination stopped in each listing.

    ``ending`` shows whether a listing is 'complete', hit its 'limit', was 'cut_short' or failed,
    which indicates how reliable the run's results are.
    """
    catalog = TableCatalog(spark, data_dir)
    return listings.validate_listings(
        catalog["listing_responses"], _load_runs_df(catalog)
    )


def namespace_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed entries in the namespaces that their run is configured to archive."""
    entries = listings.get_listed_entries(
        _load_configured_responses(TableCatalog(spark, data_dir))
    )
    return entries.select(*ENTRY_KEY, "namespace", "listed_page_id", "title")


def listing_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches of configured listings that are read before pagination stops."""
    batches = listings.apply_pagination_cutoff(
        _load_configured_responses(TableCatalog(spark, data_dir))
    )
    return batches.select(
        *BATCH_KEY, "namespace", "entries_before", "entry_count", "kept", "ending"
    )


def namespace_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of each configured listing that fall within its run's page limit."""
    responses = _load_configured_responses(TableCatalog(spark, data_dir))
    batches = listings.attach_entries(
        listings.apply_pagination_cutoff(responses), responses
    )
    return listings.get_entries_within_limit(batches).select(
        *ENTRY_KEY, "namespace", "listed_page_id", "title"
    )


def listing_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each run's listings into one numbered sequence of entries, keeping duplicates."""
    batches = listings.decode_batches(
        TableCatalog(spark, data_dir)["listing_responses"]
    )
    batches = batches.select(
        *BATCH_KEY, "namespace", col("entry_count").alias("kept"), "entries"
    )
    entries = listings.assign_entry_sequence(materialize(batches))
    return entries.select(
        "run_id", "seq", "ns_ord", "namespace", "listed_page_id", "title"
    )


def listing_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles that each run must fetch, with their sequence numbers.

    ``seq`` numbers a run's entries from 1. Duplicate titles are kept because their order determines
    which write wins.
    """
    catalog = TableCatalog(spark, data_dir)
    return listings.build_worklist(catalog["listing_responses"], _load_runs_df(catalog))


def request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing and page URLs for each run.

    Each row includes the user agent, so it has everything an external downloader needs.
    """
    catalog = TableCatalog(spark, data_dir)
    return fetching.build_request_table(
        catalog["listing_responses"], _load_runs_df(catalog)
    )


def page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request every listed title once per run from the recorded wiki, and land the responses.

    Failed requests also produce rows. ``listed`` counts the listing entries for the title.
    """
    catalog = TableCatalog(spark, data_dir)
    requests = fetching.title_requests(
        listings.get_listed_entries(catalog["listing_responses"])
    )
    client = RecordedWiki(page_responses=catalog["page_responses"])
    responses = fetching.land_pages(
        requests, client, Store(spark, new_shared_path(spark, "landing"))
    )
    return responses.select(
        "run_id", "title", "listed", "response_id", "status", "body", "error"
    )


def page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each page response into its outcome and, if successful, its archive row.

    The outcome is 'ok' or the failure type: 'transport', 'decode' or 'no_revision'.
    """
    responses = TableCatalog(spark, data_dir)["page_responses"].dropDuplicates(
        ["response_id"]
    )
    return pages.decode_pages(responses).select(
        "response_id", "outcome", "api_code", "page.*"
    )


def has_revision_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses that contain a page revision, with the page and revision ids."""
    decoded = pages.decode_pages(_load_page_responses(spark, data_dir), with_text=False)
    ok_responses = decoded.filter(pages.is_ok())
    return ok_responses.select(
        "response_id", "run_id", "title", "page.page_id", "page.rev_id"
    ).distinct()


def page_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten successful responses into the twelve non-null archive columns."""
    responses = TableCatalog(spark, data_dir)["page_responses"].dropDuplicates(
        ["response_id"]
    )
    ok_responses = pages.decode_pages(responses).filter(pages.is_ok())
    return ok_responses.select("response_id", "run_id", "page.*")


def retrieval_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC retrieval timestamp that each response's page would be archived with."""
    responses = TableCatalog(spark, data_dir)["page_responses"]
    fetches = responses.select("response_id", "title", "fetched_at").distinct()
    return fetches.select(
        "response_id", "title", format_timestamp("fetched_at").alias("retrieved_at")
    )


def title_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listed entry to the final response for its title."""
    return _load_entry_outcomes(TableCatalog(spark, data_dir)).select(
        *ENTRY_KEY, "title", "response_id", "status", "outcome", "fetched_page_id"
    )


def error_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write listed pages that could not be archived to a quarantine table.

    A failed page never stops a crawl, so it is reported here with the failure reason and the API
    error, if any.
    """
    rejects = pages.get_rejected_entries(
        _load_entry_outcomes(TableCatalog(spark, data_dir))
    )
    return write_table(rejects, new_shared_path(spark, "rejects"))


def listing_fetch_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed pages that were fetched with a different id, title or namespace.

    Pages are fetched by title, so if a page is moved or recreated mid-crawl, the archived page
    differs from the listed one.
    """
    return pages.get_mismatched_entries(
        _load_entry_outcomes(TableCatalog(spark, data_dir))
    )


def listing_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pages that were added, removed or renamed between complete listings.

    Runs with a partial listing of a namespace are skipped, so a failure never looks like a deletion.
    """
    return coverage.detect_listing_changes(
        TableCatalog(spark, data_dir)["listing_responses"]
    )


def vanished_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived pages that the wiki no longer lists.

    The archive never deletes pages, so this query is how upstream deletions are detected. Only the
    latest complete listings are considered.
    """
    catalog = TableCatalog(spark, data_dir)
    return coverage.find_unlisted_pages(
        catalog["archive_pages"], catalog["listing_responses"]
    )


def retry_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles whose latest fetch failed.

    ``failed_runs`` and ``attempts`` are counted since the last success, to distinguish transient
    failures from permanent ones.
    """
    return monitoring.find_failing_titles(_load_page_responses(spark, data_dir))


def fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in each run when the wiki was down or rejecting requests.

    An outage is at least five consecutive responses without status 200.
    """
    return monitoring.detect_outages(TableCatalog(spark, data_dir)["page_responses"])


def refetch_waste(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's downloads of revisions that were already archived or fetched.

    This shows what crawling incrementally from the edit feed would save over a full refetch.
    """
    archived_pages = TableCatalog(spark, data_dir)["archive_pages"]
    return monitoring.summarize_duplicate_downloads(
        _load_page_responses(spark, data_dir), archived_pages
    )


def response_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a pruned copy of the raw responses and return metadata for the retained rows.

    The copy has the last two runs and one response for every revision ever fetched, so all archived
    data keeps its source. The original table is not modified.
    """
    retained = monitoring.apply_response_retention(
        _load_page_responses(spark, data_dir)
    )
    pruned = write_table(
        retained, new_shared_path(spark, "responses"), partition_by=["run_id"]
    )
    body_bytes = octet_length("body").cast("long").alias("body_bytes")
    return pruned.select("response_id", "run_id", "title", "reason", body_bytes)


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields in each run's responses to detect schema drift.

    Decoding ignores unknown fields, so an API change would otherwise go unnoticed.
    ``first_run_id`` is the run in which a path first appeared with that type.
    """
    return drift.profile_json_fields(_load_page_responses(spark, data_dir))
