"""Audit and summarise archive data, which is stored without validation, and find repairs for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    grouping,
    grouping_id,
    lit,
    lower,
    sha1,
    struct,
    when,
)

from wikilake.functions.columns import byte_length, map_lookup, null_if_empty, total
from wikilake.functions.times import is_valid_timestamp
from wikilake.functions.wikitext import redirect_target, wikitext
from wikilake.operators.keyed import skew_join, union_by_name
from wikilake.session import collect_small, materialize


def has_valid_checksum() -> Column:
    """Check whether a row's text matches its stored SHA-1 hash. The result is never null."""
    return lower("rev_sha1").eqNullSafe(sha1("text"))


def audit_pages(pages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Return one row per page and failed data quality check, using a single scan and no shuffle."""
    prefix_by_namespace = dict(collect_small(namespaces, "namespaces"))
    prefixes = lit([f"{name}:" for name in prefix_by_namespace.values() if name]).cast(
        "array<string>"
    )
    title, prefix = col("title"), col("prefix")
    revised_at = col("rev_timestamp")
    retrieved_at = col("retrieved_at")
    has_hash = null_if_empty("rev_sha1").isNotNull()
    checks = {
        "no_metadata": (coalesce("rev_id", lit(0)) == 0) | ~has_hash,
        "sha1": has_hash & ~has_valid_checksum(),
        "size": col("rev_size") != byte_length("text"),
        "bad_stamp": ~is_valid_timestamp(retrieved_at)
        | ((revised_at != "") & ~is_valid_timestamp(revised_at)),
        "future_revision": (revised_at > retrieved_at)
        & is_valid_timestamp(revised_at)
        & is_valid_timestamp(retrieved_at),
        "unknown_namespace": prefix.isNull(),
        "wrong_namespace": when(
            prefix == "",
            exists(prefixes, lambda other_prefix: title.startswith(other_prefix)),
        ).otherwise(~title.startswith(concat(prefix, lit(":")))),
    }
    problems = array(*(when(failed, name) for name, failed in checks.items()))
    return (
        pages.withColumn(
            "prefix", map_lookup("namespace", prefix_by_namespace, "STRING")
        )
        .select("page_id", explode(problems).alias("problem"), "title")
        .filter(col("problem").isNotNull())
    )


def find_text_repairs(pages: DataFrame, *sources: DataFrame) -> DataFrame:
    """Find replacement text with a valid checksum in ``sources`` for each blanked or corrupt page.

    Prefer the archived revision, then fall back to the latest other revision.
    """
    is_corrupt = ~has_valid_checksum() & (
        (col("text") == "") | null_if_empty("rev_sha1").isNotNull()
    )
    corrupt_pages = materialize(
        pages.filter(is_corrupt).select(
            "page_id", col("rev_id").alias("archived_rev_id")
        )
    )
    candidates = union_by_name(
        df.select("page_id", "rev_id", "rev_sha1", "text") for df in sources
    )
    rev_id = col("rev_id")
    # The minimum struct is the preferred candidate. Bitwise NOT sorts ids descending without overflow.
    sort_key = struct(
        (~coalesce(rev_id == col("archived_rev_id"), lit(False))).alias("is_other"),
        rev_id.isNull().alias("is_unknown"),
        bitwise_not(rev_id).alias("age"),
        "text",
        rev_id,
    )
    replacements = (
        skew_join(candidates, corrupt_pages, ["page_id"], "inner")
        .groupBy("page_id")
        .agg(F.min(when(has_valid_checksum(), sort_key)).alias("donor"))
    )
    replacement = col("donor")
    repair_type = when(replacement.isNull(), "none").when(
        replacement.is_other, "other_revision"
    )
    return corrupt_pages.join(replacements, "page_id", "left").select(
        "page_id",
        "archived_rev_id",
        repair_type.otherwise("same_revision").alias("repair"),
        replacement.rev_id.alias("donor_rev_id"),
        replacement.text.alias("text"),
    )


def summary(pages: DataFrame, namespaces: DataFrame) -> DataFrame:
    """Aggregate size and freshness metrics by namespace and content model, by namespace, and overall."""
    text_bytes = byte_length("text")
    redirect = redirect_target(wikitext(col("text"), col("content_model")))
    content_model = coalesce("content_model", lit("")).alias("content_model")
    # Pre-aggregate at the finest grain so the rollup does not duplicate every page for each level.
    aggregates = pages.groupBy("namespace", content_model).agg(
        count("*").alias("pages"),
        count(redirect).alias("redirects"),
        count_if(text_bytes == 0).alias("empty_pages"),
        F.sum(text_bytes).alias("text_bytes"),
        F.max(text_bytes).alias("largest_bytes"),
        F.min("retrieved_at").alias("oldest_retrieved_at"),
    )
    count_columns = ("pages", "redirects", "empty_pages", "text_bytes")
    # A rollup of empty input has no grand total, so add a zero-page placeholder and filter it out below.
    aggregates = union_by_name(
        [aggregates, pages.sparkSession.range(1).select(col("id").alias("pages"))]
    )
    level = when(grouping("namespace") == 1, "all").when(
        grouping_id() == 1, "namespace"
    )
    totals = aggregates.rollup("namespace", "content_model").agg(
        level.otherwise("model").alias("level"),
        *(total(name).alias(name) for name in count_columns),
        F.max("largest_bytes").alias("largest_bytes"),
        F.min("oldest_retrieved_at").alias("oldest_retrieved_at"),
    )
    totals = totals.filter("pages > 0 OR level = 'all'")
    dimensions = ("level", "namespace", "content_model", "prefix")
    with_prefix = totals.join(namespaces, "namespace", "left")
    return with_prefix.select(
        *dimensions, *count_columns, "largest_bytes", "oldest_retrieved_at"
    )
