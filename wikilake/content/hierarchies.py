"""Rollups over the category hierarchy and transitive template dependencies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count_if,
    explode,
    explode_outer,
    expr,
    lit,
    when,
    zeroifnull,
)

from wikilake.content.current import get_current_pages
from wikilake.functions.wikitext import (
    CATEGORY_PREFIX,
    TEMPLATE_PREFIX,
    category_targets,
    template_targets,
)
from wikilake.operators.hierarchy import Hierarchy
from wikilake.operators.keyed import union_by_name
from wikilake.session import materialize

ROOT_CATEGORY = "Category:Contents"


def _build_membership_graph(
    pages: DataFrame, extractor: Callable[[Column], Column], prefix: str
) -> tuple[DataFrame, DataFrame]:
    """Return current pages with the ``nodes`` they reference, and every node's parent edges."""
    current_pages = get_current_pages(
        pages, nodes=lambda text: array_distinct(extractor(text))
    )
    weights = lit(1).alias("pages"), col("is_article").cast("int").alias("articles")
    members = materialize(current_pages.select("page_id", "title", "nodes", *weights))
    node_pages = members.filter(col("title").startswith(prefix))
    edges = node_pages.select(
        col("title").alias("node"), explode_outer("nodes").alias("parent")
    )
    return members, union_by_name(
        [edges, members.select(explode("nodes").alias("node"))]
    )


def compute_category_totals(pages: DataFrame, root: str = ROOT_CATEGORY) -> DataFrame:
    """Compute each category's direct and transitive article counts, subcategory count and depth."""
    members, edges = _build_membership_graph(pages, category_targets, CATEGORY_PREFIX)
    hierarchy = Hierarchy(edges, root)
    articles = members.filter("articles > 0")
    direct = articles.select(explode("nodes").alias("node")).groupBy("node").count()
    # Count each category as a member of itself, then subtract it from its own total below.
    categories = hierarchy.nodes().select(
        array("node").alias("nodes"), lit(1).alias("categories")
    )
    return (
        hierarchy.totals(
            union_by_name([articles, categories]), "articles", "categories"
        )
        .join(direct, "node", "left")
        .join(hierarchy.depths(), "node", "left")
        .select(
            col("node").alias("category"),
            zeroifnull("count").alias("direct_articles"),
            col("articles").alias("total_articles"),
            (col("categories") - 1).alias("subcategories"),
            "depth",
        )
    )


def count_template_dependants(pages: DataFrame) -> DataFrame:
    """Count each template's direct and transitive dependants, excluding the template itself."""
    members, edges = _build_membership_graph(pages, template_targets, TEMPLATE_PREFIX)
    calls = members.select("title", explode("nodes").alias("node"))
    direct = calls.groupBy("node").agg(
        count_if(expr("title != node")).alias("direct_pages")
    )
    # Templates in a cycle depend on themselves, so give all a self-dependency and subtract it below.
    is_template = col("title").startswith(TEMPLATE_PREFIX)
    nodes = when(is_template, array_append("nodes", col("title"))).otherwise(
        col("nodes")
    )
    templates = members.filter(is_template).select(
        "title", "page_id", "pages", "articles"
    )
    return (
        Hierarchy(edges)
        .totals(members.withColumn("nodes", nodes), "pages", "articles")
        .join(direct, "node")
        .join(
            templates.toDF("node", "template_page_id", "own_page", "own_article"),
            "node",
            "left",
        )
        .select(
            col("node").alias("template"),
            "template_page_id",
            "direct_pages",
            (col("pages") - zeroifnull("own_page")).alias("total_pages"),
            (col("articles") - zeroifnull("own_article")).alias("total_articles"),
        )
    )
