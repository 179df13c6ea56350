"""Builders for synthetic input rows and helpers for comparing results."""

from __future__ import annotations

import hashlib
import io
import json
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wikilake.schemas import TABLES, arrow_schema
from wikilake.session import create_local_df

START_TIME = datetime(2024, 3, 10, 4, tzinfo=UTC)


def at(**elapsed: float) -> datetime:
    return START_TIME + timedelta(**elapsed)


def sha1(text: str) -> str:
    return hashlib.sha1(text.encode()).hexdigest()


def page(page_id: int, title: str, text: str = "", **overrides: Any) -> dict:
    """Build a valid archive row."""
    return {
        "page_id": page_id,
        "namespace": 0,
        "title": title,
        "text": text,
        "rev_id": 1,
        "parent_id": 0,
        "rev_timestamp": "2024-01-01T00:00:00Z",
        "rev_sha1": sha1(text),
        "rev_size": len(text.encode()),
        "content_model": "wikitext",
        "content_format": "text/x-wiki",
        "retrieved_at": "2024-02-01T00:00:00Z",
    } | overrides


def edit(rev_id: int, page_id: int = 1, minutes: float = 0, **overrides: Any) -> dict:
    time = at(minutes=minutes)
    return {
        "rev_id": rev_id,
        "page_id": page_id,
        "rev_time": time,
        "landed_at": time,
    } | overrides


def make_listing_body(titles: Iterable[str | None], cursor: str | None = None) -> str:
    entries = [title and {"pageid": 999, "ns": 0, "title": title} for title in titles]
    continuation = (
        {}
        if cursor is None
        else {"continue": {"continue": "-||", "apcontinue": cursor}}
    )
    return json.dumps({**continuation, "query": {"allpages": entries}})


def make_page_body(
    page_id: int, title: str, text: str = "text", rev_id: int = 1, ns: int = 0
) -> str:
    revision = {
        "revid": rev_id,
        "slots": {"main": {"*": text, "contentmodel": "wikitext"}},
    }
    page_data = {"pageid": page_id, "ns": ns, "title": title, "revisions": [revision]}
    return json.dumps({"query": {"pages": {page_id: page_data}}})


def batch(
    batch_no: int, titles: Iterable[str | None], more: bool = False, **overrides: Any
) -> dict:
    """Build a successful listing response for run 1, with a pagination cursor if ``more`` is set."""
    return {
        "run_id": 1,
        "ns_ord": 0,
        "namespace": 0,
        "batch_no": batch_no,
        "sent_continue": "-||" if batch_no else None,
        "sent_apcontinue": str(batch_no) if batch_no else None,
        "status": 200,
        "body": make_listing_body(titles, str(batch_no + 1) if more else None),
        "fetched_at": START_TIME,
        "landed_at": START_TIME,
    } | overrides


def make_response(
    response_id: int, title: str, body: str | None, **overrides: Any
) -> dict:
    """Build a page response for run 1."""
    return {
        "response_id": response_id,
        "run_id": 1,
        "title": title,
        "status": 200,
        "body": body,
        "fetched_at": START_TIME,
        "landed_at": START_TIME,
    } | overrides


def frame(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema, filling missing columns with null."""
    return create_local_df(spark, records, TABLES[table_name])


def write_file(path: Path, table_name: str, records: Iterable[Mapping]) -> None:
    schema = arrow_schema(TABLES[table_name])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(records), schema), path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``df`` as tuples sorted with nulls first, selecting only ``columns`` if given."""
    collected = _to_tuples((df.select(*columns) if columns else df).toArrow())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def run_sql(folder: Path, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(str(folder / f"{name}.parquet")).create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(tuple(map(_to_hashable, row)) for row in _to_tuples(table))
        for table in (actual, expected)
    )
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    )


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _to_hashable(value: Any) -> Any:
    if isinstance(value, float):
        return round(value, 9)
    return tuple(value) if isinstance(value, list) else value
