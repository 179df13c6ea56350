"""Backfill a streaming job from historical tables."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx, unix_micros

from wikilake.operators.keyed import union_by_name
from wikilake.session import run_concurrently
from wikilake.sources.tables import TableCatalog
from wikilake.streaming.job import StreamingJob


def backfill(
    job: StreamingJob, tables: TableCatalog, landing: str, num_chunks: int = 3
) -> None:
    """Replay the job's feeds through ``landing`` in arrival order, in roughly equal chunks.

    The job restarts from its checkpoint for each chunk, just as a scheduled job does. Afterwards
    it can continue processing new files in the same landing directory.
    """
    arrival_times = union_by_name(
        tables[feed].select(_get_arrival_micros(feed).alias("time"))
        for feed in job.feeds
    )
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    upper_bounds = (
        arrival_times.agg(percentile_approx("time", quantiles, 1000)).first()[0] or []
    )

    def write_chunk(feed: str, lower: int, upper: int) -> None:
        df = tables.for_parsing(feed) if feed == "page_responses" else tables[feed]
        chunk = df.filter(
            (_get_arrival_micros(feed) > lower) & (_get_arrival_micros(feed) <= upper)
        )
        chunk.write.mode("append").parquet(f"{landing}/{feed}")

    for bounds in pairwise([-(2**63), *upper_bounds[:-1], 2**63 - 1]):
        run_concurrently(
            job.store.spark,
            *(partial(write_chunk, feed, *bounds) for feed in job.feeds),
        )
        job.start(landing).awaitTermination()


def _get_arrival_micros(feed: str) -> Column:
    return unix_micros("fetched_at" if feed == "page_records" else "landed_at")
