"""Write the archive as plain or zipped SQLite shards in parallel.

Each task builds one database at a time in memory, then writes the complete file to shared storage.
"""

from __future__ import annotations

import io
import sqlite3
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from wikilake.schemas import ARCHIVE_COLUMNS, arrow_schema
from wikilake.session import write_table
from wikilake.sources.files import HadoopFolder, resolve_arrow_filesystem

# Existing consumers of these files depend on this table schema and index.
TABLE_DDL = """
CREATE TABLE pages (
    page_id INTEGER PRIMARY KEY,
    namespace INTEGER NOT NULL,
    title TEXT NOT NULL,
    text TEXT NOT NULL,
    rev_id INTEGER,
    parent_id INTEGER,
    rev_timestamp TEXT,
    rev_sha1 TEXT,
    rev_size INTEGER,
    content_model TEXT,
    content_format TEXT,
    retrieved_at TEXT NOT NULL
)"""
INDEX_DDL = "CREATE INDEX idx_pages_namespace_title ON pages(namespace, title)"

MANIFEST_SCHEMA = "shard STRING, first_page_id BIGINT, last_page_id BIGINT, pages BIGINT, bytes BIGINT"
MANIFEST_FOLDER = "_manifest"
DEFAULT_SHARD_BYTES = 128 * 2**20

_ROW_OVERHEAD_BYTES = 160


def write_sqlite_shards(
    pages: DataFrame,
    folder: str,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
    zipped: bool = False,
    sole_name: str | None = None,
) -> DataFrame:
    """Write ``pages`` to a new folder as shards of about ``shard_bytes`` and return the manifest.

    Shards cover disjoint page id ranges. Each is named after its range and renamed into place only
    when complete, so task retries are idempotent. The manifest is committed last. If a single shard
    holds all pages, it is named ``sole_name`` when provided.
    """
    output_dir = HadoopFolder(pages.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(f"{folder} is not empty")
    output_uri = output_dir.uri()
    manifest_schema = arrow_schema(MANIFEST_SCHEMA)
    names_by_page_count = {pages.count(): sole_name} if sole_name else {}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(
            _assign_shard_numbers(batches, shard_bytes), lambda pair: pair[0]
        ):
            entry = _write_shard(
                (row for _, row in rows), output_uri, zipped, names_by_page_count
            )
            yield pa.RecordBatch.from_pylist([entry], manifest_schema)

    row_size = octet_length("text") + 2 * octet_length("title") + _ROW_OVERHEAD_BYTES
    sorted_df = pages.repartitionByRange("page_id").sortWithinPartitions("page_id")
    manifest_df = sorted_df.select(
        *ARCHIVE_COLUMNS, row_size.alias("weight")
    ).mapInArrow(write_partition, MANIFEST_SCHEMA)
    return write_table(manifest_df, f"{folder}/{MANIFEST_FOLDER}")


def _assign_shard_numbers(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, tuple]]:
    cumulative_bytes = 0
    for batch in batches:
        *columns, row_sizes = (column.to_pylist() for column in batch.columns)
        for row, row_size in zip(zip(*columns), row_sizes):
            yield cumulative_bytes // shard_bytes, row
            cumulative_bytes += row_size


def _write_shard(
    rows: Iterable[tuple],
    folder: str,
    zipped: bool,
    names_by_page_count: dict[int, str],
) -> dict:
    with closing(sqlite3.connect(":memory:")) as database:
        database.execute(TABLE_DDL)
        placeholders = ", ".join("?" for _ in ARCHIVE_COLUMNS)
        database.executemany(f"INSERT INTO pages VALUES ({placeholders})", rows)
        database.execute(INDEX_DDL)
        database.commit()
        cursor = database.execute(
            "SELECT min(page_id), max(page_id), count(*) FROM pages"
        )
        min_id, max_id, page_count = cursor.fetchone()
        content = database.serialize()

    name = f"pages_{min_id:012d}_{max_id:012d}.db"
    if zipped:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
            zip_file.writestr(name, content)
        name, content = f"{name}.zip", buffer.getvalue()
    name = names_by_page_count.get(page_count, name)

    fs, path = resolve_arrow_filesystem(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{name}")
    return dict(
        shard=name,
        first_page_id=min_id,
        last_page_id=max_id,
        pages=page_count,
        bytes=len(content),
    )
