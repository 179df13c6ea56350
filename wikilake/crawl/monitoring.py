"""Reports on landed page responses: retry candidates, outages, duplicates and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from wikilake.crawl.pages import REQUEST_KEY, decode_pages, is_ok
from wikilake.functions.columns import byte_length
from wikilake.operators.ordered import running_sum, scan


def find_failing_titles(responses: DataFrame) -> DataFrame:
    """Return titles whose latest fetch failed, counting runs and attempts since last success."""
    attempts = decode_pages(responses, with_text=False).select(
        *REQUEST_KEY, "response_id", "outcome"
    )
    run_outcomes = (
        attempts.distinct()
        .groupBy(*REQUEST_KEY)
        .agg(
            max_by("outcome", "response_id").alias("outcome"),
            count("*").alias("attempts"),
        )
    )
    # Each window partition has at most one row per run, however often the title was polled.
    last_ok_run_id = F.max(when(is_ok(), col("run_id"))).over(
        Window.partitionBy("title")
    )
    return (
        run_outcomes.withColumn("last_ok", last_ok_run_id)
        .filter("last_ok IS NULL OR run_id > last_ok")
        .groupBy("title")
        .agg(
            F.max("run_id").alias("last_run_id"),
            max_by("outcome", "run_id").alias("reason"),
            F.max("last_ok").alias("last_ok_run_id"),
            count("*").alias("failed_runs"),
            F.sum("attempts").alias("attempts"),
        )
    )


def detect_outages(responses: DataFrame, min_responses: int = 5) -> DataFrame:
    """Find each run's outages: at least ``min_responses`` consecutive requests without a 200."""
    is_transport_error = col("error").isNotNull()
    is_up = ~is_transport_error & col("status").eqNullSafe(200)
    order_cols = ["fetched_at", "response_id"]
    statuses = responses.select(
        *REQUEST_KEY, *order_cols, is_transport_error.alias("lost"), is_up.alias("up")
    ).distinct()
    # Gaps and islands: consecutive failures share the same running count of successful requests.
    outage_id = running_sum(col("up"))
    return (
        scan(statuses, ["run_id"], order_cols, cuts_from=responses, stretch=outage_id)
        .filter(~col("up"))
        .groupBy("run_id", "stretch")
        .agg(
            F.min(struct(*order_cols))["response_id"].alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            count("*").alias("responses"),
            count_if("lost").alias("transport_errors"),
            count_distinct("title").alias("titles"),
        )
        .filter(col("responses") >= min_responses)
        .drop("stretch")
    )


def summarize_duplicate_downloads(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the count and size of successful downloads per run, in total and for duplicates.

    A download is a duplicate if ``pages`` or an earlier response contains the same page revision.
    The duplicates show what an incremental crawl based on the edit feed would save.
    """
    revision_key = ["page_id", "rev_id"]
    body_bytes = byte_length("body").alias("bytes")
    ok_responses = decode_pages(responses, with_text=False).filter(is_ok())
    download_stats = (
        ok_responses.select(
            "page.page_id", "page.rev_id", "run_id", "response_id", body_bytes
        )
        .distinct()
        .groupBy(*revision_key, "run_id")
        .agg(
            count("*").alias("downloads"),
            F.sum("bytes").alias("bytes"),
            min_by("bytes", "response_id").alias("first_bytes"),
        )
    )
    # Each window partition has at most one row per run, however often the revision was polled.
    first_run_id = F.min("run_id").over(Window.partitionBy(*revision_key))
    is_new = (col("run_id") == first_run_id) & col("archived").isNull()
    return (
        download_stats.join(
            pages.select(*revision_key, lit(True).alias("archived")),
            revision_key,
            "left",
        )
        .withColumn("new", is_new.cast("int"))
        .groupBy("run_id")
        .agg(
            F.sum("downloads").alias("downloads"),
            F.sum("bytes").alias("bytes"),
            F.sum(col("downloads") - col("new")).alias("repeats"),
            F.sum(col("bytes") - col("new") * col("first_bytes")).alias("repeat_bytes"),
        )
    )


def apply_response_retention(
    responses: DataFrame, num_recent_runs: int = 2
) -> DataFrame:
    """Retain all responses from recent runs and the latest per revision, with all their columns."""
    recent_runs = (
        responses.select("run_id")
        .distinct()
        .orderBy(desc("run_id"))
        .limit(num_recent_runs)
    )
    latest_per_revision = (
        decode_pages(responses, with_text=False)
        .filter(is_ok())
        .groupBy("page.page_id", "page.rev_id")
        .agg(F.max(struct("run_id", "response_id"))["response_id"].alias("response_id"))
        .select("response_id", lit("last_copy").alias("last_copy"))
    )
    return (
        responses.dropDuplicates(["response_id"])
        .join(latest_per_revision, "response_id", "left")
        .join(
            broadcast(recent_runs.withColumn("recent", lit("recent"))), "run_id", "left"
        )
        .select(*responses.columns, coalesce("recent", "last_copy").alias("reason"))
        .filter(col("reason").isNotNull())
    )
