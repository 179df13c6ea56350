"""Read one wiki's input tables from ``<table>.parquet`` files or from crawl output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikilake.schemas import TABLES
from wikilake.sources.archive import Archive
from wikilake.sources.files import HadoopFolder
from wikilake.sources.releases import ReleaseStore
from wikilake.sources.store import Store, Table

# Store subfolders within a crawl's output folder.
LANDING_FOLDER = "landing"
ARCHIVE_FOLDER = "archive"
RELEASES_FOLDER = "releases"

# Below this size, parsing a table in a single task is faster than shuffling it.
_REPARTITION_THRESHOLD_BYTES = 2 * 2**20


class TableCatalog:
    """``TableCatalog(spark, folder)["archive_pages"]`` reads that table with its declared schema.

    In a crawl's folder, tables resolve to the latest commits of its archive, landing store (raw
    responses and settings) and releases. Tables that a crawl does not produce are empty, unless a
    Parquet file or folder with that name exists alongside the stores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = str(folder).rstrip("/")
        self._files = HadoopFolder(spark, self._folder)
        self._landing = Store(spark, f"{self._folder}/{LANDING_FOLDER}")

    def __getitem__(self, name: str) -> DataFrame:
        ddl = TABLES[name]
        if self._is_plain(name):
            return self.spark.read.schema(ddl).parquet(f"{self._folder}/{name}.parquet")
        if name == "archive_pages":
            return Archive(self.spark, f"{self._folder}/{ARCHIVE_FOLDER}").pages()
        releases = ReleaseStore(self.spark, f"{self._folder}/{RELEASES_FOLDER}")
        if name == "snapshot_pages":
            return releases.snapshot_pages()
        if name == "release_assets":
            return releases.release_assets()
        return self._landing.read(Table(name, ddl))

    def _is_plain(self, name: str) -> bool:
        return self._files.exists(f"{name}.parquet") or not self._landing.exists()

    def for_parsing(self, name: str) -> DataFrame:
        """Read a table, rebalancing it if its partition count would leave most cores idle.

        Text compresses so well that a few small files can take minutes to parse. A table that is
        large enough to saturate the cluster is never shuffled here.
        """
        df = self[name]
        parallelism = self.spark.sparkContext.defaultParallelism
        if not self._is_plain(name) or 2 * df.rdd.getNumPartitions() >= parallelism:
            return df
        size_bytes = self._files.size(f"{name}.parquet")
        return (
            df.hint("rebalance") if size_bytes >= _REPARTITION_THRESHOLD_BYTES else df
        )
