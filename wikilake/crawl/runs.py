"""Crawl run configuration."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, coalesce, col, lit

from wikilake.functions.columns import null_if_empty
from wikilake.functions.times import utc_date
from wikilake.schemas import TABLES
from wikilake.session import collect_small, create_local_df

# By default, a crawl archives the first 100 pages of the article namespace.
DEFAULT_NAMESPACES = (0,)
DEFAULT_LIMIT = 100

# Sentinel page limit for a crawl that fetches all pages.
UNLIMITED = 2**63 - 1

_CRAWL_SETTINGS_SCHEMA = """
    run_id BIGINT, namespaces ARRAY<INT>, page_limit BIGINT, api_url STRING, user_agent STRING
"""


@dataclass(frozen=True)
class CrawlRun:
    """Crawl and publishing settings for one run. Runs are applied in ``run_id`` order.

    ``page_limit`` applies per listing; 0 or less reads only the first batch. An empty
    ``release_tag`` defaults to the run's start date, and an empty ``release_asset`` to a name
    derived from the tag.
    """

    run_id: int
    namespaces: Sequence[int] = DEFAULT_NAMESPACES
    page_limit: int = DEFAULT_LIMIT
    api_url: str | None = None
    user_agent: str | None = None
    started_on: date | None = None
    publish: bool = False
    release_tag: str | None = None
    release_asset: str | None = None
    overwrite: bool = False


def load_runs(crawl_runs: DataFrame) -> list[CrawlRun]:
    """Load runs from a settings table, sorted by ``run_id`` and with defaults applied.

    Any non-empty value enables a flag, including '0'.
    """
    namespaces = coalesce("namespaces", lit(list(DEFAULT_NAMESPACES)))
    settings = crawl_runs.select(
        "run_id",
        array_compact(namespaces).alias("namespaces"),
        coalesce("page_limit", lit(DEFAULT_LIMIT)).alias("page_limit"),
        "api_url",
        null_if_empty("user_agent").alias("user_agent"),
        utc_date("started_at").alias("started_on"),
        null_if_empty("release_upload").isNotNull().alias("publish"),
        "release_tag",
        "release_asset",
        null_if_empty("release_overwrite").isNotNull().alias("overwrite"),
    )
    runs = (CrawlRun(**row.asDict()) for row in collect_small(settings, "runs"))
    return sorted(runs, key=lambda run: run.run_id)


def build_settings_table(spark: SparkSession, runs: Iterable[CrawlRun]) -> DataFrame:
    """Convert runs to a settings table that round-trips through :func:`load_runs`."""
    rows = (
        asdict(run)
        | {
            "started_at": datetime.combine(
                run.started_on or datetime.now(UTC), time(), UTC
            ),
            "release_upload": "true" if run.publish else None,
            "release_overwrite": "true" if run.overwrite else None,
        }
        for run in runs
    )
    return create_local_df(spark, rows, TABLES["crawl_runs"])


def build_runs_df(spark: SparkSession, runs: Iterable[CrawlRun]) -> DataFrame:
    """Return the crawl settings of ``runs`` as a DataFrame whose exact size the planner knows."""
    return create_local_df(spark, map(asdict, runs), _CRAWL_SETTINGS_SCHEMA)


def filter_by_run_ids(df: DataFrame, run_ids: Sequence[int]) -> DataFrame:
    """Filter to ``run_ids``, using predicate pushdown to skip the files of other runs."""
    return df.filter(col("run_id").isin(list(run_ids)))
