"""Spark session setup, shared working storage, and helpers for small driver-side datasets."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession

from wikilake.schemas import arrow_schema
from wikilake.sources.files import HadoopFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Row limit for collecting control tables (run settings, release names, etc.) to the driver.
MAX_CONTROL_ROWS = 100_000

_MAX_CONCURRENT_ACTIONS = 8


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning."""
    defaults = {
        # Joins rely on adaptive query execution to handle skewed keys.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Commits, incremental runs and iterations repeat the same plans; avoid recompiling them.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.session.timeZone": "UTC",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wikilake-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty subfolder of the shared folder that is deleted on application exit."""
    folder = new_shared_path(spark, prefix)
    HadoopFolder(spark, folder).make_temporary()
    return folder


def write_table(
    df: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist, and read it back."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize(df: DataFrame, partition_by: Iterable[str] = ()) -> DataFrame:
    """Materialize ``df`` in the shared folder so it is computed once and survives executor loss."""
    folder = create_temp_folder(df.sparkSession, "intermediate")
    return write_table(df, f"{folder}/rows", partition_by)


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucketed by ``key`` so joins on it do not shuffle this side.

    Spark supports bucketing only for catalog tables. The catalog entry is needed only to load the
    table, and dropping it does not delete the data files.
    """
    spark = df.sparkSession
    table_name = f"bucketed_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name, "parquet", path=f"{create_temp_folder(spark, 'bucketed')}/rows"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_measured(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also compute the aggregate ``metrics`` on the result."""
    materialized = materialize(df)
    agg_exprs = (metric.alias(name) for name, metric in metrics.items())
    return materialized, materialized.agg(*agg_exprs).first().asDict()


def collect_small(
    df: DataFrame, description: str, limit: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect a control table to the driver, raising if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame that has size statistics and needs no Python worker to scan."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema(ddl)))


def create_empty_df(spark: SparkSession, ddl: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{ddl}>>)) LIMIT 0")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
