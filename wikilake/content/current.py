"""Deduplicate pages by title. The archive retains deleted pages, so titles are not unique."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wikilake.functions.wikitext import redirect_target, wikitext
from wikilake.operators.keyed import get_latest_per_key

_RECENCY_COLUMNS = ["retrieved_at", "page_id"]


def get_current_titles(pages: DataFrame) -> DataFrame:
    """Return the ID and namespace of each title's last retrieved page, without reading its text."""
    metadata = pages.select("title", "namespace", *_RECENCY_COLUMNS)
    return get_latest_per_key(metadata, ["title"], _RECENCY_COLUMNS).drop(
        "retrieved_at"
    )


def get_current_pages(
    pages: DataFrame, **extractors: Callable[[Column], Column]
) -> DataFrame:
    """Return the latest page per title with ``redirect``, ``is_article`` and extracted columns.

    Each extractor derives one column from the wikitext. Extractors run before the shuffle, so only
    their results are shuffled. An article is a non-redirect wikitext page in namespace 0.
    """
    text = wikitext(col("text"), col("content_model"))
    parsed_pages = pages.select(
        "title",
        "namespace",
        *_RECENCY_COLUMNS,
        col("content_model").eqNullSafe("wikitext").alias("is_wikitext"),
        redirect_target(text).alias("redirect"),
        *(extractor(text).alias(name) for name, extractor in extractors.items()),
    )
    is_article = (col("namespace") == 0) & col("is_wikitext") & col("redirect").isNull()
    current_pages = get_latest_per_key(parsed_pages, ["title"], _RECENCY_COLUMNS)
    return current_pages.withColumn("is_article", is_article).drop(
        "retrieved_at", "is_wikitext"
    )


def articles(pages: DataFrame, **extractors: Callable[[Column], Column]) -> DataFrame:
    """Return each article's ``page_id`` and ``title``, plus one column per extractor."""
    current_pages = get_current_pages(pages, **extractors)
    return current_pages.filter("is_article").select("page_id", "title", *extractors)
