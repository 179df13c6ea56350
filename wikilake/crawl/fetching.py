"""Fetch listings and pages from a wiki and write the raw responses to the landing store.

Responses are persisted before any downstream processing. A task retry, a second action or a job
restart then reads the stored table instead of calling the API again.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    lead,
    lit,
    pmod,
    posexplode,
    rank,
    regexp_replace,
    translate,
    when,
    xxhash64,
)

from wikilake.crawl.listings import LISTING_KEY, decode_batches, get_listed_titles
from wikilake.crawl.pages import REQUEST_KEY
from wikilake.crawl.runs import UNLIMITED
from wikilake.functions.urls import build_listing_url, build_page_url
from wikilake.operators.keyed import skew_join, min_max_predicate
from wikilake.schemas import TABLES
from wikilake.session import materialize, materialize_measured
from wikilake.sources.store import Store, Table
from wikilake.sources.wiki import WikiClient

log = logging.getLogger(__name__)

LANDED_LISTINGS = Table(
    "listing_responses", f"{TABLES['listing_responses']}, step BIGINT"
)
LANDED_PAGES = Table("page_responses", f"{TABLES['page_responses']}, listed BIGINT")

# Gap between the ns_ord values of consecutive listings, reserved for splitting them into ranges.
_RANKS_PER_NAMESPACE = 10**9


def build_request_table(listing_responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the distinct listing and page URLs that each run requests."""
    settings = runs.select("run_id", "api_url", "user_agent")
    url_cols = map(col, ("api_url", "namespace", "sent_continue", "sent_apcontinue"))
    listing_urls = listing_responses.join(settings, "run_id").select(
        "run_id",
        build_listing_url(*url_cols).alias("url"),
        lit("listing").alias("kind"),
        "user_agent",
    )
    # Distinct titles never encode to the same URL, so deduplicate on the shorter title instead.
    titles = get_listed_titles(listing_responses).select(*REQUEST_KEY).distinct()
    page_urls = titles.join(settings, "run_id").select(
        "run_id", build_page_url("api_url", "title"), lit("page"), "user_agent"
    )
    return listing_urls.distinct().union(page_urls)


def build_listing_requests(runs: DataFrame) -> DataFrame:
    """Return one request per configured listing. Duplicate namespaces get separate listings."""
    listings = runs.select("*", posexplode("namespaces").alias("ns_ord", "namespace"))
    unbounded = lit(None).cast("string")
    return listings.drop("namespaces").withColumns(
        {
            "ns_ord": col("ns_ord").cast("long") * _RANKS_PER_NAMESPACE,
            "first_name": unbounded,
            "last_name": unbounded,
        }
    )


def split_listings(
    requests: DataFrame, known_pages: DataFrame, titles_per_listing: int
) -> DataFrame:
    """Split unlimited listings into ranges of about ``titles_per_listing`` to fetch in parallel.

    Range boundaries are sampled from the titles in ``known_pages``. The ranges have no gaps even
    if the wiki has changed since; a title on a boundary is listed twice but fetched once.
    """
    # The wiki sorts titles without their namespace prefix and with underscores for spaces.
    unprefixed_title = when(col("namespace") == 0, col("title")).otherwise(
        regexp_replace("title", "^[^:]*:", "")
    )
    sort_key = translate(unprefixed_title, " ", "_").alias("first_name")
    is_boundary = pmod(xxhash64("title"), lit(titles_per_listing)) == 0
    boundaries = known_pages.filter(is_boundary & (unprefixed_title != "")).select(
        "namespace", sort_key
    )
    range_starts = boundaries.union(
        requests.select("namespace", "first_name")
    ).distinct()
    window = Window.partitionBy("namespace").orderBy("first_name")
    ranges = range_starts.withColumns(
        {"last_name": lead("first_name").over(window), "part": rank().over(window) - 1}
    )
    is_unlimited = col("page_limit") == UNLIMITED
    splits = (
        requests.filter(is_unlimited)
        .drop("first_name", "last_name")
        .join(ranges, "namespace")
    )
    ranked_splits = splits.withColumn("ns_ord", col("ns_ord") + col("part")).drop(
        "part"
    )
    return requests.filter(~is_unlimited).unionByName(ranked_splits)


def title_requests(entries: DataFrame) -> DataFrame:
    """Return one request per run and title, with its number of listing entries in ``listed``."""
    valid_entries = entries.filter(col("title").isNotNull())
    return valid_entries.groupBy(*REQUEST_KEY).agg(count("*").alias("listed"))


def land_listings(requests: DataFrame, client: WikiClient, landing: Store) -> DataFrame:
    """Fetch and store the listings of runs not yet landed, and return all landed batches."""
    with landing.transaction() as txn:
        landed_runs = (
            _read_landed_responses(landing, LANDED_LISTINGS, requests)
            .select("run_id")
            .distinct()
        )
        pending = requests.join(landed_runs, "run_id", "left_anti")
        txn.append(LANDED_LISTINGS, client.follow_listings(pending))
    return txn.read(LANDED_LISTINGS)


def land_pages(requests: DataFrame, client: WikiClient, landing: Store) -> DataFrame:
    """Fetch and store the titles not yet landed, and return all landed responses.

    Titles are fetched in waves of about ``client.wave_size``. Each wave is committed separately,
    so an executor loss or an interrupted job refetches at most part of one wave.
    """
    pending = requests.join(
        _read_landed_responses(landing, LANDED_PAGES, requests),
        REQUEST_KEY,
        "left_anti",
    )
    pending, metrics = materialize_measured(pending, titles=count("*"))
    num_waves = math.ceil(metrics["titles"] / client.wave_size)
    pending = pending.withColumn("wave", pmod(xxhash64(*REQUEST_KEY), lit(num_waves)))
    if num_waves > 1:
        pending = materialize(pending.repartition("wave"), partition_by=["wave"])
    for wave in range(num_waves):
        log.info(
            "fetching wave %d of %d for %d titles",
            wave + 1,
            num_waves,
            metrics["titles"],
        )
        wave_requests = pending.filter(col("wave") == wave)
        with landing.transaction() as txn:
            txn.append(
                LANDED_PAGES, client.fetch_pages(wave_requests, wave_id=txn.number + 1)
            )
    return landing.read(LANDED_PAGES)


def _read_landed_responses(
    landing: Store, table: Table, requests: DataFrame
) -> DataFrame:
    """Read landed responses in the ``run_id`` range of ``requests``, skipping files outside it."""
    version = landing.version()
    responses = version.read(table)
    return (
        responses.filter(min_max_predicate(requests, "run_id"))
        if version.has(table)
        else responses
    )


def build_scan_report(responses: DataFrame) -> DataFrame:
    """Return one row per landed batch, with a ``stop_reason`` on the last batch of each listing.

    The reason is 'bad', 'end', 'loop' if its cursor was already sent, or otherwise 'unanswered'.
    """
    batches = decode_batches(responses)
    cursor_cols = ["next_continue", "next_apcontinue"]
    sent_cursors = responses.select(
        *LISTING_KEY, "sent_continue", "sent_apcontinue", "step"
    )
    joined = skew_join(
        batches,
        sent_cursors.toDF(*LISTING_KEY, *cursor_cols, "next_step"),
        [*LISTING_KEY, *cursor_cols],
    )
    stop_reason = (
        when(col("fault").isNotNull(), "bad")
        .when(~col("has_cursor"), "end")
        .when(col("next_step").isNull(), "unanswered")
        .when(col("next_step") <= col("step"), "loop")
    )
    return joined.select(
        *LISTING_KEY,
        "step",
        "batch_no",
        "namespace",
        col("entry_count").alias("entries"),
        stop_reason.alias("stop_reason"),
    )
