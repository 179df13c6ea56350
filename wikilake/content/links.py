"""Link, category and template tables derived from wikitext, and reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    count,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from wikilake.content.current import get_current_pages, get_current_titles
from wikilake.crawl.listings import get_listed_titles
from wikilake.functions.wikitext import (
    category_targets,
    citations,
    link_targets,
    template_targets,
)
from wikilake.operators.chains import find_chain_ends
from wikilake.operators.keyed import skew_join
from wikilake.session import materialize

_TARGET_EXTRACTORS = {
    "link": link_targets,
    "category": category_targets,
    "template": template_targets,
}
# Current pages are already partitioned by title, so including it in a groupBy avoids a shuffle.
_PAGE_COLUMNS = ["title", "page_id"]


def _references(pages: DataFrame) -> DataFrame:
    """Return one row per link, category tag and template call in each current page."""
    by_kind = create_map(
        *(col for kind in _TARGET_EXTRACTORS for col in (lit(kind), F.col(kind)))
    )
    return (
        get_current_pages(pages, **_TARGET_EXTRACTORS)
        .select(*_PAGE_COLUMNS, explode(by_kind).alias("kind", "targets"))
        .select(*_PAGE_COLUMNS, "kind", explode("targets").alias("target"))
    )


def get_pages_with_links(pages: DataFrame) -> DataFrame:
    """Return current pages with a ``links`` array of distinct link targets."""
    return get_current_pages(
        pages, links=lambda text: array_distinct(link_targets(text))
    )


def build_link_table(pages: DataFrame) -> DataFrame:
    """Count references by page, kind and target, and look up the target's page ID if archived."""
    reference_counts = (
        _references(pages)
        .groupBy(*_PAGE_COLUMNS, "kind", "target")
        .agg(count("*").alias("occurrences"))
    )
    targets = (
        get_current_titles(pages)
        .select("title", "page_id")
        .toDF("target", "target_page_id")
    )
    resolved = skew_join(reference_counts, targets, ["target"])
    return resolved.select("page_id", "kind", "target", "occurrences", "target_page_id")


def link_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two link tables, returning references that were added, removed or changed target ID."""
    join_keys = ["page_id", "kind", "target"]
    old_links, new_links = (
        links.select(*join_keys, struct("target_page_id").alias(side))
        for links, side in ((before, "old"), (after, "new"))
    )
    old_id = F.col("old.target_page_id")
    new_id = F.col("new.target_page_id")
    change = (
        when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(old_id.isNull(), "mended")
        .when(new_id.isNull(), "broken")
        .otherwise("retargeted")
    )
    id_columns = old_id.alias("old_target_page_id"), new_id.alias("new_target_page_id")
    changed_links = old_links.join(new_links, join_keys, "full").filter(
        "NOT old <=> new"
    )
    return changed_links.select(*join_keys, change.alias("change"), *id_columns)


def find_missing_targets(pages: DataFrame, listing_responses: DataFrame) -> DataFrame:
    """Find referenced titles missing from the archive, with the last run that listed each."""
    referenced_titles = (
        _references(pages)
        .groupBy(*_PAGE_COLUMNS, "target")
        .count()
        .groupBy(F.col("target").alias("title"))
        .agg(
            count("*").alias("referring_pages"),
            F.sum("count").alias("occurrences"),
            F.min("page_id").alias("first_page_id"),
        )
    )
    last_listed = (
        get_listed_titles(listing_responses)
        .groupBy("title")
        .agg(F.max("run_id").alias("last_listed_run_id"))
    )
    archived = pages.select("title").distinct()
    return referenced_titles.join(archived, "title", "left_anti").join(
        last_listed, "title", "left"
    )


def find_orphan_and_dead_end_articles(pages: DataFrame) -> DataFrame:
    """Find articles with no inbound or no outbound article links, following up to one redirect."""
    current_pages = materialize(get_pages_with_links(pages))
    articles = current_pages.filter("is_article")
    targets = articles.select(
        F.col("title").alias("target"), F.col("page_id").alias("reached")
    )
    redirects = current_pages.select(
        "title", F.col("redirect").alias("target")
    ).dropna()
    aliases = skew_join(redirects, targets, ["target"], "inner").select(
        "title", "reached"
    )
    links = articles.select("page_id", explode("links").alias("target"))
    edges = (
        skew_join(links, targets.union(aliases), ["target"], "inner")
        .filter(F.col("page_id") != F.col("reached"))
        .select("page_id", "reached")
        .distinct()
    )
    endpoints = edges.select(
        posexplode(array("reached", "page_id")).alias("end", "page_id")
    )
    degrees = endpoints.groupBy("page_id").agg(
        count_if(F.col("end") == 0).alias("links_in"),
        count_if(F.col("end") == 1).alias("links_out"),
    )
    article_degrees = (
        articles.select("page_id", "title").join(degrees, "page_id", "left").fillna(0)
    )
    return article_degrees.filter("links_in = 0 OR links_out = 0")


def summarize_cited_hosts(pages: DataFrame) -> DataFrame:
    """Count citations, non-TLS citations and citing current pages per external host."""
    return (
        get_current_pages(pages, cited=citations)
        .select(*_PAGE_COLUMNS, inline("cited"))
        .filter(F.col("host") != "")
        .groupBy(*_PAGE_COLUMNS, "host")
        .agg(
            count("*").alias("citations"), count_if(~F.col("secure")).alias("insecure")
        )
        .groupBy("host")
        .agg(
            F.sum("citations").alias("citations"),
            F.sum("insecure").alias("insecure"),
            count("*").alias("pages"),
            F.min("page_id").alias("first_page_id"),
        )
    )


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Follow each redirect to its final target and classify it as 'resolved', 'broken' or 'loop'."""
    current_pages = materialize(
        get_current_pages(pages).select("page_id", "title", "redirect")
    )
    redirects = current_pages.filter(F.col("redirect").isNotNull())
    edges = redirects.select("title", "redirect", "redirect").toDF(
        "node", "successor", "label"
    )
    chain_ends = find_chain_ends(edges).toDF("title", "final_title", "steps")
    target_pages = current_pages.select(
        F.col("title").alias("final_title"), F.col("page_id").alias("final_page_id")
    )
    state = (
        when(F.col("steps").isNull(), "loop")
        .when(F.col("final_page_id").isNull(), "broken")
        .otherwise("resolved")
    )
    return skew_join(
        redirects.join(chain_ends, "title"), target_pages, ["final_title"]
    ).select(
        "page_id",
        "title",
        F.col("redirect").alias("target"),
        state.alias("state"),
        (F.col("steps") + 1).alias("hops"),
        "final_title",
        "final_page_id",
    )
