"""Read pages from plain or zipped SQLite files in parallel.

A small database is read in memory by a single task. A large one is unpacked once to a shared mount
and split into page id ranges that tasks read in parallel. SQLite cannot open files in object stores
or HDFS, so without a mount every database is read in memory, up to SQLite's allocation limit.
"""

from __future__ import annotations

import shutil
import sqlite3
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from itertools import pairwise
from pathlib import Path
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, right, substring_index

from wikilake.schemas import ARCHIVE_SCHEMA, ARCHIVE_COLUMNS, arrow_schema
from wikilake.session import get_shared_folder
from wikilake.sources.files import HadoopFolder, resolve_arrow_filesystem
from wikilake.sources.sqlite_writer import MANIFEST_SCHEMA, MANIFEST_FOLDER, TABLE_DDL

DEFAULT_PART_BYTES = 512 * 2**20

_PART_SCHEMA = "unpacked STRING, first_page_id BIGINT, last_page_id BIGINT"
_FULL_ID_RANGE = (-(2**63), 2**63 - 1)
_ROWS_PER_FETCH = 512
# SQLite's maximum allocation size, and the suffixes of an open database's sidecar files.
_MAX_IMAGE_BYTES = 2**31 - 2**10
_LOG_SUFFIX, _LOG_INDEX_SUFFIX = "-wal", "-shm"
# Errors caused by invalid file content. Storage and setup problems raise OSError and fail the task.
_READ_ERRORS = (
    sqlite3.Error,
    zipfile.BadZipFile,
    zlib.error,
    pa.ArrowTypeError,
    EOFError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each non-hidden file, excluding SQLite WAL and SHM files."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    is_sidecar = right("path", lit(len(_LOG_SUFFIX))).isin(
        _LOG_SUFFIX, _LOG_INDEX_SUFFIX
    )
    return files_df.select("path").filter(~is_sidecar)


def list_shard_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every shard in an export's manifest."""
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(
        f"{folder}/{MANIFEST_FOLDER}"
    )
    return manifest_df.select(
        concat(lit(f"{HadoopFolder(spark, folder).uri()}/"), "shard").alias("path")
    )


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's pages with their ``shard`` name. A corrupt shard fails the read."""
    pages = read_databases(list_shard_paths(spark, folder), strict=True)
    return pages.select(
        substring_index("path", "/", -1).alias("shard"), *ARCHIVE_COLUMNS
    )


def read_databases(
    files_df: DataFrame,
    strict: bool = False,
    password: str | None = None,
    part_bytes: int = DEFAULT_PART_BYTES,
    unpack_folder: str | None = None,
) -> DataFrame:
    """Read pages from the plain or zipped SQLite file at each ``path`` in ``files_df``.

    Unless ``strict`` is set, a file that cannot be fully read yields a row with the error in
    ``problem``, and the caller should discard that file's other rows. Databases larger than
    ``part_bytes`` are unpacked under ``unpack_folder`` (default: the shared folder) and kept until
    the application ends. A database with a non-empty write-ahead log is treated as unreadable,
    because the rows in the log would be missed.
    """
    spark = files_df.sparkSession
    scratch = HadoopFolder(
        spark,
        f"{unpack_folder or get_shared_folder(spark)}/unpacked-{uuid.uuid4().hex}",
    )
    scratch.make_temporary()
    plan_fn = partial(
        _plan_parts, password=password, part_bytes=part_bytes, scratch=scratch.uri()
    )
    parts_df = _read_items(files_df.select("path"), plan_fn, _PART_SCHEMA, strict)
    # Each part is a tiny row that is expensive to process, so set the partition count explicitly.
    repartitioned_df = parts_df.repartition(spark.sparkContext.defaultParallelism)
    return _read_items(
        repartitioned_df,
        partial(_read_pages, password=password),
        ARCHIVE_SCHEMA,
        strict,
    )


def _read_items(
    items_df: DataFrame,
    read_fn: Callable[[dict], Iterator[list[tuple]]],
    ddl: str,
    strict: bool,
) -> DataFrame:
    """Apply ``read_fn`` to each item, prepending ``path`` and ``problem`` columns to its rows."""
    ddl = f"path STRING, problem STRING, {ddl}"
    schema = arrow_schema(ddl)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for item in (item for batch in batches for item in batch.to_pylist()):
            try:
                for rows in () if item.get("problem") else read_fn(item):
                    columns = (
                        [item["path"]] * len(rows),
                        [None] * len(rows),
                        *zip(*rows),
                    )
                    yield pa.record_batch(
                        list(map(pa.array, columns, schema.types)), schema
                    )
            except _READ_ERRORS as exc:
                if strict:
                    raise
                item["problem"] = f"{type(exc).__name__}: {exc}"
            if item.get("problem"):
                yield pa.RecordBatch.from_pylist([item], schema)

    return items_df.mapInArrow(read_partition, ddl)


def _plan_parts(
    file: dict, password: str | None, part_bytes: int, scratch: str
) -> Iterator[list[tuple]]:
    """Split a database into parts, each with its unpacked path (if any) and page id range."""
    fs, path = resolve_arrow_filesystem(file["path"])
    if fs.get_file_info(path + _LOG_SUFFIX).size:
        raise ValueError(
            f"{path} has a write-ahead log; run PRAGMA wal_checkpoint(TRUNCATE) on it"
        )
    with _open_database_stream(file["path"], password) as (stream, size):
        is_mounted = scratch.startswith("file:")
        if size <= _MAX_IMAGE_BYTES and (size <= part_bytes or not is_mounted):
            yield [(None, *_FULL_ID_RANGE)]
            return
        if not is_mounted:
            raise OSError(
                f"{path} has {size} bytes and needs a mounted folder to be unpacked in"
            )
        _require_shared_path(scratch.removeprefix("file:"))
        db_path = f"{scratch.removeprefix('file:')}/{uuid.uuid5(uuid.NAMESPACE_URL, file['path'])}"
        temp_path = Path(f"{db_path}.{uuid.uuid4().hex}")
        with temp_path.open("wb") as temp_file:
            shutil.copyfileobj(stream, temp_file)
        temp_path.replace(db_path)
    with closing(_open_unpacked(db_path)) as database:
        (page_count,) = database.execute("SELECT count(*) FROM pages").fetchone()
        numbered_sql = (
            "SELECT page_id, row_number() OVER (ORDER BY page_id) AS number FROM pages"
        )
        bounds_sql = f"SELECT page_id FROM ({numbered_sql}) WHERE number % ? = 0"
        bounds = [
            bound
            for (bound,) in database.execute(
                bounds_sql, (page_count * part_bytes // size + 2,)
            )
        ]
    min_id, max_id = _FULL_ID_RANGE
    yield [
        (db_path, start, stop - 1)
        for start, stop in pairwise([min_id, *bounds, max_id + 1])
    ]


def _read_pages(part: dict, password: str | None) -> Iterator[list[tuple]]:
    db_path = part["unpacked"]
    connection = (
        _open_unpacked(db_path) if db_path else _open_in_memory(part["path"], password)
    )
    with closing(connection) as database:
        range_sql = (
            "SELECT * FROM pages WHERE page_id BETWEEN :first_page_id AND :last_page_id"
        )
        cursor = database.execute(range_sql, part)
        while rows := cursor.fetchmany(_ROWS_PER_FETCH):
            yield rows


@contextmanager
def _open_database_stream(
    uri: str, password: str | None
) -> Iterator[tuple[BinaryIO, int]]:
    """Yield a binary stream of the database, unzipped if necessary, and its size in bytes."""
    fs, path = resolve_arrow_filesystem(uri)
    with fs.open_input_file(path) as stream:
        if not path.lower().endswith(".zip") and stream.read_at(2, 0) != b"PK":
            stream.seek(0)
            yield stream, stream.size()
            return
        zip_file = zipfile.ZipFile(stream)
        members = [member for member in zip_file.infolist() if not member.is_dir()]
        if len(members) != 1:
            raise ValueError(f"expected one file in the zip, found {len(members)}")
        with zip_file.open(
            members[0], pwd=password.encode() if password else None
        ) as db_stream:
            yield db_stream, members[0].file_size


def _require_shared_path(path: str) -> None:
    if not Path(path).exists():
        raise OSError(
            f"{path} is not on this executor; unpack in a folder that all of them mount"
        )


def _open_unpacked(path: str) -> sqlite3.Connection:
    _require_shared_path(path)
    return _validate_database(
        sqlite3.connect(f"{Path(path).as_uri()}?immutable=1", uri=True)
    )


def _open_in_memory(uri: str, password: str | None) -> sqlite3.Connection:
    with _open_database_stream(uri, password) as (stream, _):
        image = bytearray(stream.read())
    if not image.startswith(b"SQLite format 3\0"):
        raise ValueError("not a SQLite database")
    # Disable WAL mode in the header, since a standalone copy of the file has no write-ahead log.
    image[18:20] = b"\1\1"
    database = sqlite3.connect(":memory:")
    database.deserialize(image)
    return _validate_database(database)


def _validate_database(database: sqlite3.Connection) -> sqlite3.Connection:
    """Check that ``pages`` has the expected schema and only numeric ids, and return the database."""
    schema_sql = "SELECT name, upper(type) FROM pragma_table_info('pages')"
    actual_columns = database.execute(schema_sql).fetchall()
    with closing(sqlite3.connect(":memory:")) as reference_db:
        reference_db.execute(TABLE_DDL)
        if actual_columns != reference_db.execute(schema_sql).fetchall():
            raise ValueError(f"the table pages has other columns: {actual_columns}")
    # SQLite sorts text and blobs after all numbers, so >= '' matches non-numeric ids.
    if database.execute(
        "SELECT 1 FROM pages WHERE page_id IS NULL OR page_id >= ''"
    ).fetchone():
        raise ValueError("the table pages has rows without a numeric page_id")
    return database
