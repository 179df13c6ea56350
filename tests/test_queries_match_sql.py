"""Test that every query with a reference SQL spec returns the same rows as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.dirty_wiki import generate_dirty_tables
from tests.support import assert_same_rows, run_sql, write_file
from wikilake.catalog import all_queries
from wikilake.schemas import TABLES
from wikilake.specs import list_spec_names, load_sql_spec

QUERIES = {
    name: query for name, query in all_queries().items() if name in list_spec_names()
}


@pytest.fixture(scope="module", params=["sample", "dirty"])
def wiki(request, spark, strained, data_root, tmp_path_factory):
    """Run the selected queries in a thread pool and yield the input folder and result futures."""
    session, folder = spark, data_root / "sf0.01"
    if request.param == "dirty":
        session, folder, tables = (
            strained,
            tmp_path_factory.mktemp("dirty"),
            generate_dirty_tables(seed=1),
        )
        for table in TABLES:
            write_file(folder / f"{table}.parquet", table, tables[table])

    def run_query(name):
        return QUERIES[name](session, str(folder)).toArrow()

    cases = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    query_names = [case["name"] for case in cases if case["wiki"] == request.param]
    pool = ThreadPoolExecutor(6)
    yield folder, {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(wiki, name):
    folder, futures = wiki
    expected = run_sql(folder, load_sql_spec(name))
    assert expected.num_rows, "the tables give this query nothing to find"
    assert_same_rows(futures[name].result(), expected)
