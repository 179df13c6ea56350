"""Approximate edit feed statistics using mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    when,
)

from wikilake.functions.times import utc_date


def build_daily_sketches(revisions_df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Compute the exact edit count and a HyperLogLog sketch of edited pages for each UTC day."""
    edits_df = revisions_df.select(
        utc_date("rev_time").alias("day"), "page_id", "rev_id"
    ).distinct()
    return edits_df.groupBy("day").agg(
        count("*").alias("edits"),
        hll_sketch_agg("page_id", lg_config_k).alias("sketch"),
    )


def estimate_changed_pages(
    sketches_df: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate the distinct pages edited over trailing windows ending on each day with edits."""
    age = col("age")
    exploded_df = sketches_df.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    merged_sketches = {
        days: hll_union_agg(when(age < days, col("sketch"))) for days in window_days
    }
    return (
        exploded_df.groupBy(date_add("day", age).alias("day"))
        .agg(
            F.sum(when(age == 0, col("edits"))).alias("edits"),
            *(
                hll_sketch_estimate(merged_sketches[days]).alias(f"pages_{days}d")
                for days in window_days
            ),
        )
        .filter(col("edits").isNotNull())
    )


def get_most_edited_pages(revisions_df: DataFrame, top: int = 100) -> DataFrame:
    """Return the ``top`` most edited pages. Partial aggregation keeps exact counts cheap."""
    edits_df = revisions_df.select("rev_id", "page_id").distinct()
    edit_counts_df = edits_df.groupBy("page_id").agg(count("*").alias("edits"))
    return edit_counts_df.orderBy(desc("edits"), "page_id").limit(top)
