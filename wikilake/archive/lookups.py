"""Batch page lookups by title or prefix. For a single lookup, use ``Archive.lookup``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    least,
    lit,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    trim,
    when,
)

from wikilake.functions.wikitext import ascii_lower
from wikilake.operators.keyed import skew_join, get_latest_per_key, union_by_name
from wikilake.operators.ordered import running_sum, scan
from wikilake.session import materialize

_TITLE_KEY = ["namespace", "title"]


def find_titles(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Join requests to pages on exact namespace and title, with nulls for unmatched requests.

    Matched and unmatched requests are computed separately. Unlike a single outer join, this lets
    Spark broadcast a small requests table instead of shuffling all page text.
    """
    matches = skew_join(requests, pages, _TITLE_KEY, "inner")
    results = union_by_name([matches, _find_unmatched_requests(pages, requests)])
    return results.select("request_id", "page_id", "rev_id", "text", "retrieved_at")


def summarize_missed_lookups(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the requests for each unmatched title and suggest a likely match.

    The suggestion is the most recently retrieved page, in any namespace, whose title matches after
    normalizing ASCII case, underscores and spacing.
    """
    normalized_title = ascii_lower(trim(regexp_replace("title", "[ _]++", " "))).alias(
        "spelling"
    )
    candidates = pages.select(
        normalized_title, "retrieved_at", "page_id", col("title").alias("likely_title")
    )
    suggestions = get_latest_per_key(
        candidates, ["spelling"], ["retrieved_at", "page_id"]
    )
    request_counts = (
        requests.dropna(subset=_TITLE_KEY)
        .groupBy(*_TITLE_KEY)
        .agg(count("*").alias("requests"))
    )
    unmatched = skew_join(
        _find_unmatched_requests(pages, request_counts).select("*", normalized_title),
        suggestions,
        ["spelling"],
    )
    likely_page_id = col("page_id").alias("likely_page_id")
    return unmatched.select(*_TITLE_KEY, "requests", likely_page_id, "likely_title")


def _find_unmatched_requests(pages: DataFrame, requests: DataFrame) -> DataFrame:
    return skew_join(
        requests, pages.select(*_TITLE_KEY).distinct(), _TITLE_KEY, "left_anti"
    )


def find_prefixes(pages: DataFrame, requests: DataFrame, limit: int = 10) -> DataFrame:
    """Return the match count, first ``limit`` page ids and last matching title for each prefix request.

    Titles that share a prefix form a contiguous range within a sorted namespace. Ranking the titles
    together with each distinct prefix's lower and upper bounds finds that range without joining a
    request to all of its matches, even for the empty prefix.
    """
    titles = pages.select(
        *_TITLE_KEY, "page_id", col("title").cast("binary").alias("place")
    )
    prefixes = requests.select(*_TITLE_KEY).dropna().distinct()
    # Appending 0xFF gives a safe upper bound because that byte never occurs in UTF-8. Bounds have a
    # null page id, so they sort before equal titles.
    lower_bound = col("title").cast("binary")
    bounds = prefixes.withColumn(
        "place", explode(array(lower_bound, concat(lower_bound, lit(b"\xff"))))
    )
    is_page = col("page_id").isNotNull()
    ranked = scan(
        union_by_name([titles, bounds]),
        ["namespace"],
        ["place", "page_id"],
        rank=running_sum(is_page),
    )
    ranked = materialize(ranked.drop("place"))

    low, high = col("low"), col("high")
    ranges = (
        ranked.filter(~is_page)
        .groupBy(*_TITLE_KEY)
        .agg((F.min("rank") + 1).alias("low"), F.max("rank").alias("high"))
        .filter(low <= high)
    )
    selected_ranks = array_union(
        sequence(low, least(low + limit - 1, high)), array(high)
    )
    ranked_pages = ranked.filter(is_page).withColumnRenamed("title", "match")
    selected_pages = skew_join(
        ranges.withColumn("rank", explode(selected_ranks)),
        ranked_pages,
        ["namespace", "rank"],
    )
    first_matches = collect_list(
        when(col("rank") < low + limit, struct("rank", "page_id"))
    )
    results = selected_pages.groupBy(*_TITLE_KEY).agg(
        F.max(high - low + 1).alias("matches"),
        sort_array(first_matches)["page_id"].alias("first_page_ids"),
        F.max("match").alias("last_title"),
    )
    return skew_join(requests, results, _TITLE_KEY).select(
        "request_id",
        coalesce("matches", lit(0)).alias("matches"),
        coalesce("first_page_ids", array().cast("array<bigint>")).alias(
            "first_page_ids"
        ),
        "last_title",
    )
