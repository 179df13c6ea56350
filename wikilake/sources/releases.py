"""Published snapshots: compressed copies of the archive, identified by tag and asset name."""

from __future__ import annotations

import time
from collections import defaultdict
from datetime import UTC, date, datetime
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros

from wikilake.operators.keyed import content_checksum, union_by_name
from wikilake.schemas import ARCHIVE_SCHEMA, ARCHIVE_COLUMNS, TABLES
from wikilake.session import run_concurrently, create_empty_df, create_local_df
from wikilake.sources.files import HadoopFolder
from wikilake.sources.sqlite_reader import read_shards, list_shard_paths
from wikilake.sources.sqlite_writer import DEFAULT_SHARD_BYTES, write_sqlite_shards
from wikilake.sources.store import Store, Table, Transaction, Snapshot

# Default names: the tag is a UTC date, and the asset is named after the tag.
TAG_FORMAT = "%Y.%m.%d"
ASSET_FORMAT = "archive-{tag}.zip"

SNAPSHOT = Table("pages", ARCHIVE_SCHEMA)

# Commit metadata key for the folder of an asset's zip files. The value is null for Parquet assets.
_ZIPS_FOLDER = "zips"
_ID_FIELDS = ("run_id", "snapshot_id")


class AssetExistsError(FileExistsError):
    """Raised when the asset already exists under the tag and overwrite is disabled."""


def resolve_release_name(
    tag: str | None = None, asset: str | None = None, today: date | None = None
) -> tuple[str, str]:
    """Return the tag and asset name to publish under, using defaults for empty values."""
    tag = tag or (today or datetime.now(UTC)).strftime(TAG_FORMAT)
    return tag, asset or ASSET_FORMAT.format(tag=tag)


class ReleaseStore:
    """Stores each snapshot in its own ``tag=<tag>/asset=<asset>`` folder.

    Assets are committed independently, so publishing or replacing one never affects another, and
    an asset is visible only once complete. This class publishes Parquet but reads either format.
    """

    _COLUMNS = ("tag", "asset", "run_id", *ARCHIVE_COLUMNS)

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    def asset(self, tag: str, asset: str) -> Store:
        return Store(
            self.spark,
            f"{self.root}/tag={_escape_path_segment(tag)}/asset={_escape_path_segment(asset)}",
        )

    def publish(
        self,
        pages: DataFrame,
        tag: str,
        asset: str,
        overwrite: bool = False,
        run_id: int | None = None,
    ) -> None:
        """Write ``pages`` under a new or existing tag and record the source run id."""
        with self.asset(tag, asset).transaction() as txn:
            if txn.number and not overwrite:
                raise AssetExistsError(f"release {tag} already has the asset {asset}")
            # The snapshot id is the publish time in epoch microseconds.
            txn.notes.update({"run_id": run_id, "snapshot_id": time.time_ns() // 1000})
            self._write(pages, txn, tag, asset)

    def _write(self, pages: DataFrame, txn: Transaction, tag: str, asset: str) -> None:
        txn.replace(SNAPSHOT, pages)
        txn.notes[_ZIPS_FOLDER] = None

    def names(self) -> list[tuple[str, str]]:
        """Return the ``(tag, asset)`` pair of every committed snapshot."""
        root_dir = HadoopFolder(self.spark, self.root)
        candidates = (
            (unquote(tag.removeprefix("tag=")), unquote(asset.removeprefix("asset=")))
            for tag in root_dir.names()
            if tag.startswith("tag=")
            for asset in root_dir.names(tag)
        )
        return [name for name in candidates if self.asset(*name).exists()]

    def read(self, tag: str, asset: str) -> DataFrame:
        """Read one snapshot's pages, with leading ``tag``, ``asset`` and ``run_id`` columns."""
        return self._read(tag, asset).select(*self._COLUMNS)

    def read_all(self) -> DataFrame:
        """Read the union of all snapshots. Filtering on tag or asset prunes non-matching files."""
        return self._read_all().select(*self._COLUMNS)

    def snapshot_pages(self) -> DataFrame:
        """Return the pages of all snapshots with the ``snapshot_pages`` schema."""
        return self._read_all().select("snapshot_id", *ARCHIVE_COLUMNS)

    def release_assets(self) -> DataFrame:
        """Return the metadata of all snapshots with the ``release_assets`` schema."""
        records = (
            self._version(tag, asset).notes | {"tag": tag, "asset": asset}
            for tag, asset in self.names()
        )
        assets_df = create_local_df(self.spark, records, TABLES["release_assets"])
        return assets_df.withColumn("published_at", timestamp_micros("snapshot_id"))

    def _version(self, tag: str, asset: str) -> Snapshot:
        snapshot = self.asset(tag, asset).version()
        if not snapshot.number:
            raise FileNotFoundError(f"release {tag} has no asset {asset}")
        return snapshot

    def _zip_folder(self, tag: str, asset: str) -> str | None:
        folder_name = self._version(tag, asset).notes.get(_ZIPS_FOLDER)
        return folder_name and f"{self.asset(tag, asset).root}/{folder_name}"

    def _read(self, tag: str, asset: str) -> DataFrame:
        snapshot = self._version(tag, asset)
        zip_folder = self._zip_folder(tag, asset)
        pages = (
            read_shards(self.spark, zip_folder)
            if zip_folder
            else snapshot.read(SNAPSHOT)
        )
        ids = {name: lit(snapshot.notes.get(name)).cast("long") for name in _ID_FIELDS}
        file = col("shard") if zip_folder else lit(None).cast("string")
        return pages.withColumns(
            {"tag": lit(tag), "asset": lit(asset), "file": file, **ids}
        )

    def _read_all(self) -> DataFrame:
        ddl = f"tag STRING, asset STRING, run_id BIGINT, snapshot_id BIGINT, file STRING, {ARCHIVE_SCHEMA}"
        return union_by_name(
            [
                create_empty_df(self.spark, ddl),
                *(self._read(*name) for name in self.names()),
            ]
        )


class SqliteReleaseStore(ReleaseStore):
    """Publishes each asset as zipped SQLite: one file named after the asset, or shards by page id.

    The files are read back and checksummed against the source pages before the commit. On read,
    the ``file`` column holds each row's zip name. Overwriting a release deletes the old files only
    if this instance wrote them; files from earlier runs are left orphaned for their owner to delete.
    """

    _COLUMNS = ("tag", "asset", "run_id", "file", *ARCHIVE_COLUMNS)

    def __init__(
        self, spark: SparkSession, root: str, shard_bytes: int = DEFAULT_SHARD_BYTES
    ):
        super().__init__(spark, root)
        self._shard_bytes = shard_bytes
        self._written: dict[str, list[HadoopFolder]] = defaultdict(list)

    def publish(self, pages: DataFrame, tag: str, asset: str, *args, **kwargs) -> None:
        super().publish(pages, tag, asset, *args, **kwargs)
        written_dirs = self._written[self.asset(tag, asset).root]
        while len(written_dirs) > 1:
            written_dirs.pop(0).discard()

    def paths(self) -> DataFrame:
        """Return the ``path`` of every zip file in the committed releases."""
        folders = filter(None, (self._zip_folder(*name) for name in self.names()))
        path_dfs = (list_shard_paths(self.spark, folder) for folder in folders)
        return union_by_name([create_empty_df(self.spark, "path STRING"), *path_dfs])

    def _write(self, pages: DataFrame, txn: Transaction, tag: str, asset: str) -> None:
        asset_root = self.asset(tag, asset).root
        txn.notes[_ZIPS_FOLDER] = f"snapshot-{txn.notes['snapshot_id']}"
        output_path = f"{asset_root}/{txn.notes[_ZIPS_FOLDER]}"
        output_dir = HadoopFolder(self.spark, output_path)
        output_dir.make_new()
        self._written[asset_root].append(output_dir)
        write_sqlite_shards(
            pages,
            output_path,
            self._shard_bytes,
            zipped=True,
            sole_name=_escape_path_segment(asset),
        )
        dfs_to_compare = pages, read_shards(self.spark, output_path)
        jobs = (
            partial(content_checksum, df.select(*ARCHIVE_COLUMNS))
            for df in dfs_to_compare
        )
        if len(set(run_concurrently(self.spark, *jobs))) > 1:
            raise OSError(
                f"the files in {output_path} differ from the pages that they were made from"
            )


FORMATS = {"parquet": ReleaseStore, "sqlite": SqliteReleaseStore}


def _escape_path_segment(name: str) -> str:
    """Percent-encode ``name`` as a single path segment with no glob characters."""
    return quote(name, safe="")
