"""Approximate snapshot statistics from sketches whose size does not grow with the wiki."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from wikilake.functions.columns import byte_length

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_size_quantiles(
    snapshot_pages: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate text size quantiles per snapshot and namespace. The count and maximum are exact."""
    size = byte_length("text")
    estimates = percentile_approx(size, list(QUANTILES.values()), int(1 / rank_error))
    stats = snapshot_pages.groupBy("snapshot_id", "namespace").agg(
        count("*").alias("pages"),
        estimates.alias("sizes"),
        F.max(size).alias("max_bytes"),
    )
    quantile_columns = (
        col("sizes")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return stats.select(
        "snapshot_id", "namespace", "pages", *quantile_columns, "max_bytes"
    )


def build_content_sketches(snapshot_pages: DataFrame, log_size: int = 14) -> DataFrame:
    """Compute each snapshot's row count and a theta sketch of its ``(page_id, text)`` pairs.

    A sketch takes about 8 * 2^``log_size`` bytes and has a relative error of 2^(-``log_size`` / 2).
    """
    return snapshot_pages.groupBy("snapshot_id").agg(
        count("*").alias("pages"),
        theta_sketch_agg(xxhash64("page_id", "text"), log_size).alias("sketch"),
    )


def estimate_overlaps(sketches: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimate the content overlap (Jaccard similarity) of every pair of snapshots.

    Reads only the sketches, one row per release, without scanning the pages.
    """
    numbered = sketches.withColumn(
        "number", row_number().over(Window.orderBy("snapshot_id"))
    )
    newer = numbered.filter(col("number") > 1).select(
        struct(*sketches.columns).alias("newer"),
        explode(sequence(lit(1), col("number") - 1)).alias("number"),
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch", "newer.sketch")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch", "newer.sketch", log_size + 2)
    )
    return newer.join(numbered, "number").select(
        col("snapshot_id").alias("older_id"),
        col("newer.snapshot_id").alias("newer_id"),
        col("pages").alias("older_pages"),
        col("newer.pages").alias("newer_pages"),
        least(intersection_size / union_size, lit(1.0)).alias("overlap"),
    )
