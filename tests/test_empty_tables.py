"""Check that every query succeeds on empty tables, as for a wiki that has not been crawled yet."""

from __future__ import annotations

from functools import partial

from tests.support import write_file
from wikilake.catalog import all_queries
from wikilake.schemas import TABLES
from wikilake.session import run_concurrently


def test_queries_on_empty_tables_return_no_rows_except_grand_total(spark, tmp_path):
    for table in TABLES:
        write_file(tmp_path / f"{table}.parquet", table, [])

    def run_query(name, query):
        return name, query(spark, str(tmp_path)).collect()

    queries = all_queries()
    results = run_concurrently(
        spark, *(partial(run_query, *item) for item in queries.items())
    )
    empty_summary = [("all", None, None, None, 0, 0, 0, 0, None, None)]
    assert dict(results) == {name: [] for name in queries} | {
        "namespace_summary": empty_summary
    }
