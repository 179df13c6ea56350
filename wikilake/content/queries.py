"""Content queries over a folder of input tables. Any files are written to the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikilake.content import graph, hierarchies, links, parameters
from wikilake.content.search import SearchIndex
from wikilake.session import new_shared_path, write_table
from wikilake.sources.tables import TableCatalog


def _load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return TableCatalog(spark, data_dir).for_parsing("archive_pages")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of every current page's links, category tags and template calls.

    References are parsed from wikitext because the archive has no link table. ``target_page_id``
    is null if the target is not archived.
    """
    return write_table(
        links.build_link_table(_load_pages(spark, data_dir)),
        new_shared_path(spark, "links"),
    )


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that are referenced by archived pages but missing from the archive.

    ``last_listed_run_id`` distinguishes archive gaps from pages that may never have existed.
    """
    tables = TableCatalog(spark, data_dir)
    return links.find_missing_targets(
        tables.for_parsing("archive_pages"), tables["listing_responses"]
    )


def orphan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan and dead-end articles.

    Orphans have no links from other articles, so readers cannot browse to them. Dead ends have no
    links to other articles.
    """
    return links.find_orphan_and_dead_end_articles(_load_pages(spark, data_dir))


def external_link_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the external hosts cited by archived pages.

    These sites also need to be preserved for the citations to remain useful.
    """
    return links.summarize_cited_hosts(_load_pages(spark, data_dir))


def redirect_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each archived redirect to its final page.

    Crawls store redirects unresolved. This query follows chains of any length and reports broken
    redirects and loops.
    """
    return links.resolve_redirects(TableCatalog(spark, data_dir)["archive_pages"])


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the link graph in the article namespace.

    All but the largest component are disconnected from the main body of the wiki.
    """
    return graph.find_link_components(_load_pages(spark, data_dir))


def link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every current page.

    Use the scores to prioritize pages for a partial crawl or an offline subset.
    """
    return graph.compute_page_rank(_load_pages(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article counts, subcategory count and depth for each category.

    Cycles and multiple parents are supported. A page counts once per ancestor category.
    """
    return hierarchies.compute_category_totals(_load_pages(spark, data_dir))


def template_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages that depend on each template.

    A template with many dependants and a null ``template_page_id`` is a significant archive gap.
    """
    return hierarchies.count_template_dependants(_load_pages(spark, data_dir))


def template_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract parameter names and values from template calls in articles.

    This makes infoboxes queryable as structured data.
    """
    return parameters.extract_template_parameters(
        TableCatalog(spark, data_dir)["archive_pages"]
    )


def archive_search(
    spark: SparkSession, data_dir: str, query: str = "river tower winter"
) -> DataFrame:
    """Write an inverted index of the articles and search it for ``query``.

    Results are scored with BM25.
    """
    index = SearchIndex(spark, new_shared_path(spark, "search"))
    return index.build(_load_pages(spark, data_dir)).search(query)
