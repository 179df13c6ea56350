"""Find pages that share a title after moves and re-creations, since the archive never deletes rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from wikilake.functions.columns import digest, total
from wikilake.operators.components import connected_components
from wikilake.operators.keyed import skew_join, union_by_name
from wikilake.session import materialize


def find_title_collisions(pages: DataFrame) -> DataFrame:
    """Find pages with the same namespace and title, and compare each with the latest in its group."""
    title_key = ["namespace", "title"]
    duplicate_titles = (
        pages.groupBy(*title_key)
        .agg(count("*").alias("pages"))
        .filter(col("pages") > 1)
    )
    page_digests = pages.select(
        *title_key, "page_id", "retrieved_at", digest("text").alias("digest")
    )
    collisions = materialize(
        skew_join(page_digests, duplicate_titles, title_key, "inner")
    )
    latest_per_title = collisions.groupBy(*title_key).agg(
        F.max(struct("retrieved_at", "page_id", "digest")).alias("newest")
    )
    return skew_join(collisions, latest_per_title, title_key).select(
        "page_id",
        *title_key,
        "pages",
        col("newest.page_id").alias("newest_page_id"),
        (col("page_id") != col("newest.page_id")).alias("superseded"),
        (col("digest") == col("newest.digest")).alias("same_text"),
    )


def group_related_pages(*sources: DataFrame) -> DataFrame:
    """Group page ids into connected components by shared current or past titles across all sources."""
    page_titles = materialize(
        union_by_name(df.select("page_id", "title") for df in sources).distinct()
    )
    titled_pages = page_titles.filter(col("title") != "")
    # Link each page to the lowest page id for its title to connect them without generating all pairs.
    min_page_ids = titled_pages.groupBy("title").agg(F.min("page_id").alias("target"))
    edges = skew_join(
        titled_pages.withColumnRenamed("page_id", "source"), min_page_ids, ["title"]
    )
    title_counts = min_page_ids.groupBy(col("target").alias("node")).agg(
        count("*").alias("titles")
    )
    page_ids = page_titles.select(col("page_id").alias("node")).distinct()
    nodes = page_ids.join(title_counts, "node", "left")
    members = connected_components(nodes, edges.filter(col("source") != col("target")))
    members = materialize(members.toDF("page_id", "titles", "family_id"))
    family_sizes = members.groupBy("family_id").agg(
        count("*").alias("family_pages"), total("titles").alias("family_titles")
    )
    members_with_sizes = skew_join(members, family_sizes, ["family_id"])
    return members_with_sizes.select(
        "page_id", "family_id", "family_pages", "family_titles"
    )
