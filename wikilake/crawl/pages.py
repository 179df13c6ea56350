"""Transform raw page responses into archive rows and rejected entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    struct,
    when,
)

from wikilake.crawl.listings import ENTRY_KEY
from wikilake.functions import bodies
from wikilake.functions.columns import evaluate_once
from wikilake.functions.times import format_timestamp
from wikilake.operators.keyed import skew_join, get_latest_per_key, prefilter_by_keys
from wikilake.schemas import ARCHIVE_COLUMNS
from wikilake.session import materialize

REQUEST_KEY = ["run_id", "title"]
OUTCOMES = ("ok", "transport", "decode", "no_revision")


def is_ok() -> Column:
    return col("outcome") == "ok"


def decode_pages(responses: DataFrame, with_text: bool = True) -> DataFrame:
    """Add ``outcome``, ``api_code`` and, for 'ok' responses, the archive row as a ``page`` struct.

    The HTTP status is ignored: any usable body is 'ok'. Jobs that only need metadata can pass
    ``with_text=False``, which skips parsing the page text and leaves it null.
    """
    schema = bodies.PAGE_SCHEMA if with_text else bodies.PAGE_SCHEMA_WITHOUT_TEXT
    parsed, page = col("parsed"), col("page")
    has_response = col("error").isNull()
    outcome = (
        when(~has_response, "transport")
        .when(col("malformed"), "decode")
        .when(page.isNull(), "no_revision")
        .otherwise("ok")
    )
    return (
        responses.withColumn(
            "parsed", evaluate_once(bodies.parse_body(col("body"), schema))
        )
        .withColumns(
            {
                "malformed": bodies.is_malformed(parsed),
                "api_code": when(has_response, bodies.api_code(parsed)),
            }
        )
        .withColumn("page", evaluate_once(bodies.extract_response_page(parsed)))
        .withColumn("outcome", outcome)
        .withColumn("page", when(is_ok(), _build_archive_row(with_text)))
        .drop("parsed", "malformed")
    )


def _build_archive_row(with_text: bool) -> Column:
    """Flatten a page and its first revision's main slot and metadata. Nulls default to 0 or ''."""
    revision = "page.revisions[0]"
    slot = "page.revisions[0].slots.main"
    field_exprs = {
        "page_id": "coalesce(page.pageid, 0)",
        "namespace": "coalesce(page.ns, 0)",
        "title": "coalesce(page.title, '')",
        "text": f"coalesce({slot}.`*`, '')" if with_text else "CAST(NULL AS STRING)",
        "rev_id": f"coalesce({revision}.revid, 0)",
        "parent_id": f"coalesce({revision}.parentid, 0)",
        "rev_timestamp": f"coalesce({revision}.timestamp, '')",
        "rev_sha1": f"coalesce({revision}.sha1, '')",
        "rev_size": f"coalesce({revision}.size, 0)",
        "content_model": f"coalesce({slot}.contentmodel, '')",
        "content_format": f"coalesce({slot}.contentformat, '')",
    }
    aliased_cols = (F.expr(f"{expr} AS {name}") for name, expr in field_exprs.items())
    return struct(*aliased_cols, format_timestamp("fetched_at").alias("retrieved_at"))


def get_final_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per run and title, which alone determines the outcome."""
    return get_latest_per_key(responses, REQUEST_KEY, ["response_id"])


def get_final_outcomes(responses: DataFrame) -> DataFrame:
    """Return the outcome of each final response. Bodies are decoded map-side and never shuffled."""
    outcomes = decode_pages(responses, with_text=False).select(
        *_get_outcome_columns(),
        col("page.page_id").alias("fetched_page_id"),
        col("page.title").alias("fetched_title"),
        col("page.namespace").alias("fetched_ns"),
    )
    return get_final_responses(outcomes)


def get_requested_responses(entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the final ``response_id`` for each request in ``entries``, without reading bodies.

    ``listed`` counts the entries for the request. ``place`` and ``namespace`` come from the last
    of those entries (last write wins).
    """
    entry_titles = entries.select(*ENTRY_KEY, "namespace", "title")
    requests = get_latest_per_key(
        entry_titles, REQUEST_KEY, ENTRY_KEY, listed=count("*")
    )
    final_ids = responses.groupBy(*REQUEST_KEY).agg(
        F.max("response_id").alias("response_id")
    )
    position = struct(*ENTRY_KEY).alias("place")
    return requests.join(final_ids, REQUEST_KEY).select(
        "response_id", "listed", position, "namespace"
    )


def decode_requested_pages(
    entries: DataFrame, responses: DataFrame, requested: DataFrame | None = None
) -> DataFrame:
    """Decode the outcome and ``page`` of each response from :func:`get_requested_responses`.

    Stored duplicates are preserved. Bodies are decoded map-side and never shuffled. For a very
    large request set, the prefilter lets some extra responses through, which
    :func:`get_requested_outcomes` drops. Pass ``requested`` if it is already materialized.
    ``row_id`` is a stable row identifier only once the result is materialized.
    """
    if requested is None:
        requested = materialize(get_requested_responses(entries, responses))
    raw_responses = responses.select(
        *REQUEST_KEY, "response_id", "status", "body", "error", "fetched_at"
    )
    decoded = decode_pages(prefilter_by_keys(raw_responses, requested, "response_id"))
    return decoded.select(
        *_get_outcome_columns(), "page", monotonically_increasing_id().alias("row_id")
    )


def get_requested_outcomes(requested: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return each requested response's outcome, ``page_id`` and ``row_id``, deduplicated."""
    outcomes = decoded.withColumn("page_id", col("page.page_id")).drop("page")
    matched = outcomes.join(requested, "response_id")
    return matched.groupBy(*matched.drop("row_id").columns).agg(
        F.min("row_id").alias("row_id")
    )


def get_archive_page_columns() -> list[str]:
    """Return the archive columns of a decoded ``page``, taking ``namespace`` from the listing."""
    return [name if name == "namespace" else f"page.{name}" for name in ARCHIVE_COLUMNS]


def _get_outcome_columns() -> list[Column | str]:
    detail = coalesce("error", "api_code").alias("detail")
    return [*REQUEST_KEY, "response_id", "status", "outcome", detail]


def join_entry_outcomes(entries: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join each listed entry to the outcome of its final response, on run and exact title.

    A null entry cannot be requested and defaults to 'decode'; a title with no response defaults to
    'transport'.
    """
    default_outcome = when(col("title").isNull(), "decode").otherwise("transport")
    entry_outcomes = skew_join(entries, outcomes, REQUEST_KEY)
    return entry_outcomes.withColumn("outcome", coalesce("outcome", default_outcome))


def get_rejected_entries(entry_outcomes: DataFrame) -> DataFrame:
    """Return the entries that produced no page, with the rejection reason."""
    return entry_outcomes.filter(~is_ok()).select(
        *ENTRY_KEY,
        "namespace",
        "listed_page_id",
        "title",
        col("outcome").alias("reason"),
        "response_id",
        "status",
        "detail",
    )


def get_mismatched_entries(entry_outcomes: DataFrame) -> DataFrame:
    """Return the entries whose fetched page differs from the listing in id, title or namespace."""
    listed = struct("listed_page_id", "title", "namespace")
    fetched = struct("fetched_page_id", "fetched_title", "fetched_ns")
    return entry_outcomes.filter(is_ok() & (listed != fetched)).select(
        *ENTRY_KEY,
        "listed_page_id",
        "fetched_page_id",
        col("title").alias("listed_title"),
        "fetched_title",
        col("namespace").alias("requested_ns"),
        "fetched_ns",
    )
