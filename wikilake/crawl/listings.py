"""Transform raw namespace listing responses into the ordered titles that a crawl must fetch.

A *listing* is one pass over a namespace, keyed by ``(run_id, ns_ord)``. It is paginated into
*batches*, each with *entries* and a cursor to the next batch. Ordering is always stored in columns,
and order-dependent logic uses only batch keys and counts, so no window runs over the entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    explode,
    format_string,
    least,
    lit,
    posexplode,
    when,
)

from wikilake.crawl.runs import DEFAULT_LIMIT
from wikilake.functions.bodies import LISTING_SCHEMA, api_code, is_malformed, parse_body
from wikilake.functions.columns import map_lookup, evaluate_once
from wikilake.operators.keyed import bulky, get_latest_per_key
from wikilake.operators.ordered import position, running_sum, scan
from wikilake.session import collect_small, materialize

LISTING_KEY = ["run_id", "ns_ord"]
BATCH_KEY = [*LISTING_KEY, "batch_no"]
ENTRY_KEY = [*BATCH_KEY, "pos"]


def decode_batches(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by batch key and decode their bodies.

    For a failed batch, ``fault`` is 'transport', 'status' or 'decode', and ``cause`` has the
    details. Only valid batches have ``entries``, an ``api_code`` or a cursor (``next_continue``
    and ``next_apcontinue``).
    """
    parsed = col("parsed")
    fault = (
        when(col("error").isNotNull(), "transport")
        .when(~col("status").eqNullSafe(200), "status")
        .when(is_malformed(parsed), "decode")
    )
    is_valid = fault.isNull()
    status_error = when(fault == "status", format_string("status %s", "status"))
    cursor = parsed["continue"]
    has_cursor = is_valid & (coalesce(cursor["continue"], lit("")) != "")
    entries = when(is_valid, parsed["query"]["allpages"])
    return (
        responses.dropDuplicates(BATCH_KEY)
        .withColumn("parsed", evaluate_once(parse_body(col("body"), LISTING_SCHEMA)))
        .withColumns(
            {
                "fault": fault,
                "cause": when(
                    ~is_valid, coalesce("error", status_error, lit("malformed body"))
                ),
                "api_code": when(is_valid, api_code(parsed)),
                "has_cursor": has_cursor,
                "next_continue": when(has_cursor, cursor["continue"]),
                "next_apcontinue": when(
                    has_cursor, coalesce(cursor["apcontinue"], lit(""))
                ),
                "entries": entries,
                "entry_count": coalesce(array_size(entries), lit(0)).cast("long"),
            }
        )
        .drop("parsed", "status", "body", "error")
    )


def explode_entries(batches: DataFrame) -> DataFrame:
    """Explode batches into one row per entry, with its position in the batch as ``pos``.

    Missing fields default to 0 or ''. A JSON null entry keeps its position and has null fields.
    """
    entry = col("entry")

    def get_field(name: str, default: int | str) -> Column:
        return when(entry.isNotNull(), coalesce(entry[name], lit(default)))

    return (
        batches.select("*", posexplode("entries").alias("pos", "entry"))
        .withColumns(
            {
                "listed_page_id": get_field("pageid", 0),
                "listed_ns": get_field("ns", 0),
                "title": get_field("title", ""),
            }
        )
        .drop("entries", "entry")
    )


def get_listed_entries(responses: DataFrame) -> DataFrame:
    """Return all entries of valid batches, ignoring the page limit and pagination cutoff."""
    return explode_entries(decode_batches(responses))


def get_listed_titles(responses: DataFrame) -> DataFrame:
    """Return the non-null entries from :func:`get_listed_entries`."""
    return get_listed_entries(responses).filter(col("title").isNotNull())


def filter_configured_namespaces(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter responses to their run's configured namespaces and add the run's ``page_limit``."""
    run_namespaces = runs.select(
        "run_id", "page_limit", explode(array_distinct("namespaces")).alias("namespace")
    )
    return responses.join(run_namespaces, ["run_id", "namespace"])


def apply_pagination_cutoff(responses: DataFrame) -> DataFrame:
    """Return the batches read before pagination stops. Every response needs a ``page_limit``.

    Pagination stops after the first batch that fails, has no cursor or reaches the limit.
    ``ending`` holds the reason and is null on earlier batches. The first batch is always read.
    ``kept`` counts the batch's entries within the limit; a limit of 0 or less keeps the entire
    first batch. The ``entries`` column is dropped; use :func:`attach_entries` to add it back.
    """
    limit = col("page_limit")
    entry_count = col("entry_count")
    entries_before = col("entries_before")
    batches = scan(
        decode_batches(responses).drop("entries"),
        LISTING_KEY,
        ["batch_no"],
        cuts_from=responses,
        rank=position(),
        entries_before=running_sum(entry_count, inclusive=False),
        stops_before=running_sum(~col("has_cursor"), inclusive=False),
    )
    is_read = (col("rank") == 1) | (
        (col("stops_before") == 0) & (entries_before < limit)
    )
    stop_reason = when(~col("has_cursor"), "complete").when(
        entries_before + entry_count >= limit, "limit"
    )
    return batches.filter(is_read).withColumns(
        {
            "ending": coalesce("fault", stop_reason),
            "kept": when(
                limit > 0, least(entry_count, limit - entries_before)
            ).otherwise(entry_count),
        }
    )


def attach_entries(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Add parsed ``entries`` to batches with ``kept > 0``. Batches are parsed independently."""
    bodies = responses.select(*BATCH_KEY, "body").dropDuplicates(BATCH_KEY)
    entries = parse_body(col("body"), LISTING_SCHEMA)["query"]["allpages"]
    nonempty_batches = batches.filter("kept > 0").join(bulky(bodies), BATCH_KEY)
    return nonempty_batches.withColumn("entries", evaluate_once(entries)).drop("body")


def validate_listings(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Report the last batch, stop reason and entry counts of every listing, configured or not."""
    with_limits = responses.join(runs.select("run_id", "page_limit"), "run_id", "left")
    batches = apply_pagination_cutoff(with_limits.fillna({"page_limit": DEFAULT_LIMIT}))
    last_batches = get_latest_per_key(
        batches.select(
            *BATCH_KEY, "fault", "ending", "api_code", "rank", "entry_count", "kept"
        ),
        LISTING_KEY,
        ["batch_no"],
        entries=F.sum("entry_count"),
        within_limit=F.sum("kept"),
    )
    return last_batches.select(
        *LISTING_KEY,
        coalesce("ending", lit("cut_short")).alias("ending"),
        col("rank").alias("batches"),
        "entries",
        when(col("fault").isNull(), col("within_limit")).otherwise(0).alias("kept"),
        col("batch_no").alias("last_batch_no"),
        "api_code",
    )


def get_usable_batches(
    responses: DataFrame, runs: DataFrame
) -> tuple[DataFrame, dict[int, str]]:
    """Return the batches whose entries should be fetched, and an error message per failed run.

    A run fails when it reads a failed batch. That entire listing and the run's later listings are
    excluded.
    """
    metadata_cols = [*BATCH_KEY, "namespace", "cause"]
    responses = filter_configured_namespaces(responses, runs)
    batches = materialize(
        apply_pagination_cutoff(responses).select(*metadata_cols, "kept")
    )
    first_failures = get_latest_per_key(
        batches.filter("cause IS NOT NULL").select(*metadata_cols),
        ["run_id"],
        [-col("ns_ord")],
    )
    failure_rows = collect_small(first_failures, "failed runs")
    failed_ns_ord = map_lookup(
        "run_id", {batch.run_id: batch.ns_ord for batch in failure_rows}, "BIGINT"
    )
    errors_by_run = {
        batch.run_id: f"batch {batch.batch_no} of namespace {batch.namespace}: {batch.cause}"
        for batch in failure_rows
    }
    usable_batches = batches.filter(
        failed_ns_ord.isNull() | (col("ns_ord") < failed_ns_ord)
    )
    return materialize(attach_entries(usable_batches, responses)), errors_by_run


def get_entries_within_limit(batches: DataFrame) -> DataFrame:
    """Return the entries within the page limit. Entries that later fail still count toward it."""
    return explode_entries(batches).filter(col("pos") < col("kept"))


def assign_entry_sequence(batches: DataFrame) -> DataFrame:
    """Return the entries within the limit, with a 1-based ``seq`` per run in listing order."""
    offset = running_sum(col("kept"), inclusive=False)
    offsets = scan(
        batches.select(*BATCH_KEY, "kept"), ["run_id"], BATCH_KEY[1:], offset=offset
    )
    with_offsets = bulky(batches).join(offsets.drop("kept"), BATCH_KEY)
    return get_entries_within_limit(with_offsets).withColumn(
        "seq", col("offset") + col("pos") + 1
    )


def build_worklist(responses: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's numbered titles to fetch, after namespace, limit and failure filtering."""
    batches, _ = get_usable_batches(responses, runs)
    entries = assign_entry_sequence(batches)
    return entries.select(
        "run_id", "seq", "ns_ord", "namespace", "listed_page_id", "title"
    )
