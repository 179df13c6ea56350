"""Wiki API source: takes DataFrames of requests and returns DataFrames of raw responses."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import batched, count
from typing import Protocol
from urllib.parse import quote_plus

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    monotonically_increasing_id,
)

from wikilake.functions.urls import (
    CURSOR_SUFFIX,
    LISTING_URL,
    build_page_url,
    build_range_suffix,
)
from wikilake.schemas import arrow_schema
from wikilake.sources.http import HttpResponse, HttpClient, SendFn

_RESPONSE_SCHEMA = "status INT, body STRING, error STRING, fetched_at TIMESTAMP"
_CURSOR_SCHEMA = "batch_no BIGINT, sent_continue STRING, sent_apcontinue STRING"
_RESPONSES_PER_BATCH = 64

# Response id layout: the wave id, then 10 bits for the partition and 33 for the row within it.
MAX_IN_FLIGHT = 2**10
_IDS_PER_WAVE = MAX_IN_FLIGHT * 2**33


class WikiClient(Protocol):
    """Crawl client interface. Requests carry the run's ``api_url`` and ``user_agent`` if needed."""

    wave_size: int

    def follow_listings(self, requests_df: DataFrame) -> DataFrame:
        """Return the responses for each listing, numbered by ``step`` in pagination order."""

    def fetch_pages(self, requests_df: DataFrame, wave_id: int) -> DataFrame:
        """Return each (run, title) request with the page response columns appended."""


@dataclass(frozen=True)
class LiveWikiClient:
    """Sends requests from Spark tasks, with at most ``max_in_flight`` concurrent requests.

    Each task sends requests sequentially and yields responses in small batches. Disable speculative
    execution for a crawl, as it would send duplicate requests.
    """

    send: SendFn = HttpClient()
    max_in_flight: int = 1
    wave_size: int = 100_000

    def __post_init__(self) -> None:
        if not 1 <= self.max_in_flight <= MAX_IN_FLIGHT:
            raise ValueError(f"max_in_flight must be between 1 and {MAX_IN_FLIGHT}")

    def follow_listings(self, requests_df: DataFrame) -> DataFrame:
        """Paginate each listing until it ends, reaches ``page_limit``, fails or repeats a cursor.

        Each cursor comes from the previous response, so a listing is sequential; different listings
        run in parallel.
        """
        base_url = format_string(LISTING_URL, "api_url", "namespace")
        url = concat(base_url, build_range_suffix("first_name", "last_name"))
        repartitioned_df = requests_df.withColumn("url", url).repartition(
            self.max_in_flight
        )
        responses_df = self._ask(
            repartitioned_df, _paginate, f"{_CURSOR_SCHEMA}, {_RESPONSE_SCHEMA}"
        )
        return responses_df.withColumn("step", col("batch_no"))

    def fetch_pages(self, requests_df: DataFrame, wave_id: int) -> DataFrame:
        """Fetch every title once. Response ids increase from one wave to the next.

        Each task fetches one sorted range of titles, matching the wiki's listing order.
        """
        repartitioned_df = requests_df.repartitionByRange(self.max_in_flight, "title")
        url = build_page_url("api_url", "title")
        sorted_df = repartitioned_df.sortWithinPartitions("title").withColumn(
            "url", url
        )
        response_id = monotonically_increasing_id() + wave_id * _IDS_PER_WAVE
        return self._ask(sorted_df, _fetch, _RESPONSE_SCHEMA).withColumn(
            "response_id", response_id
        )

    def _ask(
        self,
        requests_df: DataFrame,
        fetch_fn: Callable[[SendFn, dict], Iterator[dict]],
        response_ddl: str,
    ) -> DataFrame:
        ddl = f"{requests_df.schema.toNullable().toDDL()}, {response_ddl}"
        schema, send = arrow_schema(ddl), self.send

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            requests = (request for batch in batches for request in batch.to_pylist())
            responses = (
                request | response
                for request in requests
                for response in fetch_fn(send, request)
            )
            for rows in batched(responses, _RESPONSES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(rows), schema)

        responses_df = requests_df.mapInArrow(fetch_partition, ddl)
        return responses_df.withColumn("landed_at", col("fetched_at"))


def _add_fetched_at(response: HttpResponse) -> dict:
    return {**response._asdict(), "fetched_at": datetime.now(UTC)}


def _fetch(send: SendFn, request: dict) -> Iterator[dict]:
    yield _add_fetched_at(send(request["url"], request["user_agent"]))


def _paginate(send: SendFn, request: dict) -> Iterator[dict]:
    cursor = None
    seen_cursors = set()
    total_entries = 0
    for batch_no in count():
        suffix = CURSOR_SUFFIX % tuple(map(quote_plus, cursor)) if cursor else ""
        response = send(request["url"] + suffix, request["user_agent"])
        token, apcontinue = cursor or (None, None)
        yield dict(
            _add_fetched_at(response),
            batch_no=batch_no,
            sent_continue=token,
            sent_apcontinue=apcontinue,
        )
        seen_cursors.add(cursor)
        cursor, entry_count = _parse_cursor_and_count(response)
        total_entries += entry_count
        if (
            cursor is None
            or cursor in seen_cursors
            or total_entries >= request["page_limit"]
        ):
            return


def _parse_cursor_and_count(
    response: HttpResponse,
) -> tuple[tuple[str, str] | None, int]:
    """Parse the next cursor and entry count. Strict validation runs later on the landing table."""
    if response.error is not None or response.status != 200:
        return None, 0
    try:
        body, _ = json.JSONDecoder().raw_decode(response.body.lstrip())
        token = body["continue"]["continue"]
        apcontinue = body["continue"].get("apcontinue")
        entry_count = len((body.get("query") or {}).get("allpages") or ())
    except (ValueError, KeyError, TypeError, AttributeError):
        return None, 0
    return ((str(token), str(apcontinue or "")) if token else None), entry_count
