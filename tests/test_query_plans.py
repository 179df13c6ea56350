"""Test the physical plan properties that let jobs scale to a large wiki."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.support import get_query_plan, rows
from wikilake.catalog import all_queries
from wikilake.crawl.listings import get_listed_entries, assign_entry_sequence
from wikilake.crawl.pages import decode_requested_pages, get_requested_responses
from wikilake.operators.keyed import skew_join
from wikilake.session import materialize, materialize_bucketed
from wikilake.sources.archive import PAGES, Archive
from wikilake.sources.tables import TableCatalog

QUERIES = all_queries()
TEXT_FREE_QUERIES = [
    "archive_prefix_lookup",
    "edit_activity_monthly",
    "fetch_outages",
    "fetch_revision_lag",
    "missed_lookups",
    "revision_reverts",
    "stale_page_worklist",
]
SINGLE_PARSE_QUERIES = [
    "listing_decode",
    "listing_validate",
    "page_decode",
    "refetch_waste",
    "retry_worklist",
]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("name", TEXT_FREE_QUERIES)
def test_metadata_queries_prune_text_columns_and_avoid_cross_joins(spark, folder, name):
    plan = get_query_plan(QUERIES[name](spark, folder))
    assert "ReadSchema" in plan and not re.search(r"ReadSchema.*\b(text|body):", plan)
    assert not re.search("Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("name", SINGLE_PARSE_QUERIES)
def test_response_body_is_parsed_once_in_jvm(spark, folder, name):
    plan = get_query_plan(QUERIES[name](spark, folder), "simple")
    assert plan.count("from_json(") == 1
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name", ["snapshot_diff", "title_lookup_join", "external_link_hosts"]
)
def test_text_and_body_columns_are_not_shuffled(spark, folder, name):
    exchanges = re.findall(
        r"\) Exchange\nInput .*", get_query_plan(QUERIES[name](spark, folder))
    )
    assert exchanges and not any(
        re.search(r"\b(text|body)#", columns) for columns in exchanges
    )


@pytest.mark.parametrize(
    ("pages", "files", "spread"),
    [(10, 1, False), (25_000, 1, True), (25_000, 64, False)],
)
def test_for_parsing_repartitions_only_large_tables_with_few_files(
    spark, tmp_path, pages, files, spread
):
    texts_df = spark.range(pages, numPartitions=files).selectExpr(
        "sha2(string(id), 512) AS text"
    )
    texts_df.write.parquet(str(tmp_path / "archive_pages.parquet"))
    has_idle_cores = spark.sparkContext.defaultParallelism > 2
    plan = get_query_plan(TableCatalog(spark, tmp_path).for_parsing("archive_pages"))
    assert ("Exchange" in plan) == (spread and has_idle_cores)


def test_lookup_prunes_namespace_partitions_and_pushes_down_title_filter(
    spark, folder, tmp_path
):
    archive = Archive(spark, tmp_path).create(
        TableCatalog(spark, folder)["archive_pages"]
    )
    plan = get_query_plan(archive.lookup(10, "Template:S", by_prefix=True))
    assert re.search(r"PartitionFilters: .*namespace#\d+ = 10", plan)
    assert "StringStartsWith(title,Template:S)" in plan


def test_lookup_pushes_filters_down_to_uncompacted_upserts(spark, folder, tmp_path):
    archive = Archive(spark, tmp_path).create(
        TableCatalog(spark, folder)["archive_pages"]
    )
    with archive.transaction() as txn:
        txn.upsert(PAGES, txn.read(PAGES))
        txn.upsert(PAGES, txn.read(PAGES))
    text_scans = re.findall(
        r"(.*)\nReadSchema.*\btext:", get_query_plan(archive.lookup(0, "Main Page"))
    )
    base, older, newest = text_scans
    assert all(
        "EqualTo(title,Main Page)" in filters for filters in (base, older, newest)
    )
    plan = get_query_plan(archive.lookup(0, "Main Page"))
    assert len(re.findall(r"PartitionFilters: .*namespace#\d+ = 0", plan)) == 3


def get_operator_inputs(plan, operator):
    """Return the input columns of all formatted plan nodes whose name ends in ``operator``."""
    inputs = re.findall(rf"\) \w*{operator}\b.*\nInput (.*)", plan)
    assert inputs, f"the plan has no {operator}"
    return " ".join(inputs)


@pytest.mark.parametrize(
    "name", ["namespace_limit", "listing_union", "listing_worklist"]
)
def test_window_inputs_exclude_entries_and_body(spark, folder, name):
    window_inputs = get_operator_inputs(
        get_query_plan(QUERIES[name](spark, folder)), "Window"
    )
    assert not re.search(r"\b(entries|body)#", window_inputs)


def test_assign_entry_sequence_distributes_large_listing_across_partitions(spark):
    entry_expr = (
        "named_struct('pageid', id * 500 + n, 'ns', 0, 'title', string(id * 500 + n))"
    )
    batches_df = spark.range(4000).selectExpr(
        *("1L AS run_id", "0L AS ns_ord", "id AS batch_no", "500L AS kept"),
        f"transform(sequence(1, 500), n -> {entry_expr}) AS entries",
    )
    by_task = assign_entry_sequence(batches_df).groupBy(spark_partition_id())
    counts = [
        count
        for _, count in by_task.agg(expr("count_if(title = string(seq))")).collect()
    ]
    assert sum(counts) == 2_000_000 and max(counts) < 1_500_000


def test_final_responses_are_selected_without_reading_bodies(spark, folder):
    tables = TableCatalog(spark, folder)
    entries_df = materialize(get_listed_entries(tables["listing_responses"]))
    assert "body" not in get_query_plan(
        get_requested_responses(entries_df, tables["page_responses"])
    )
    plan = get_query_plan(
        decode_requested_pages(entries_df, tables["page_responses"]), "simple"
    )
    assert not re.search(r"Aggregate|Sort|- Exchange", plan)


def test_only_required_data_is_sent_to_python_workers(spark, folder):
    def explain(name):
        return get_query_plan(QUERIES[name](spark, folder))

    assert not re.search("Python|Arrow", explain("approx_hot_pages"))
    assert "body#" not in get_operator_inputs(
        explain("response_schema_drift"), "EvalPython"
    )
    for name in ("snapshot_line_diff", "template_parameters"):
        assert not re.search("Window|Aggregate|BatchEvalPython", explain(name))


def test_bucketed_table_joins_without_shuffle_and_leaves_no_catalog_entry(strained):
    tables_before = strained.catalog.listTables()
    bucketed_df = materialize_bucketed(
        strained.range(100).selectExpr("id", "-id AS value"), "id"
    )
    joined_df = (
        strained.range(200)
        .groupBy((col("id") % 50).alias("id"))
        .count()
        .join(bucketed_df, "id")
    )
    plan = get_query_plan(joined_df)
    assert "Bucketed: true" in plan and "value#" not in get_operator_inputs(
        plan, "Exchange"
    )
    assert rows(joined_df) == [(id_, 4, -id_) for id_ in range(50)]
    assert strained.catalog.listTables() == tables_before


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50KB"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50KB")
    facts_df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, 0) AS key"
    )
    joined_df = skew_join(facts_df, facts_df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.max(col("id") + col("count")))
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df, "simple")
