"""Test SQLite export and import for the archive. The corrupt files are synthetic test data."""

from __future__ import annotations

import sqlite3
import zipfile
import zlib
from contextlib import closing
from itertools import pairwise

import pytest
from pyspark.errors import PythonException

from tests.support import assert_same_rows, frame, page, rows, run_sql
from wikilake.plans.importing import IMPORTED_PAGES, import_archive, import_releases
from wikilake.plans.queries import sqlite_release_publish, sqlite_shard_export
from wikilake.schemas import ARCHIVE_COLUMNS
from wikilake.sources import sqlite_reader
from wikilake.sources.archive import Archive
from wikilake.sources.releases import SqliteReleaseStore
from wikilake.sources.sqlite_reader import list_files, read_databases, read_shards
from wikilake.sources.sqlite_writer import TABLE_DDL, write_sqlite_shards
from wikilake.sources.store import Store
from wikilake.sources.tables import TableCatalog
from wikilake.specs import load_sql_spec

EDGE_CASE_PAGES = [
    page(
        -5,
        "007",
        "nul \0 and \r\n and 𠮟",
        rev_id=None,
        rev_sha1=None,
        content_model=None,
    ),
    page(0, "", "", rev_id=0, rev_sha1="", content_model=""),
    page(2**63 - 1, "1e3", "long " * 50_000),
]


def as_rows(pages):
    return [tuple(row.values()) for row in pages]


def write_database(path, pages, ddl=TABLE_DDL):
    """Write pages to a SQLite database in WAL mode, as a single-machine crawler would."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with closing(sqlite3.connect(path)) as conn:
        conn.execute("PRAGMA journal_mode = WAL")
        conn.execute(ddl)
        conn.executemany(
            f"INSERT INTO pages VALUES ({', '.join('?' * 12)})", as_rows(pages)
        )
        conn.commit()
    return path


def write_zip(path, db_path):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zip_file:
        zip_file.write(db_path, db_path.name)


def write_encrypted_zip(path, content, password):
    """Write a zip file with legacy ZipCrypto encryption, which Python can read but not write."""
    mask = 2**32 - 1
    keys = [0x12345678, 0x23456789, 0x34567890]

    def encrypt(byte):
        keystream_byte = (keys[2] | 2) * (keys[2] ^ 1 | 2) >> 8 & 255
        keys[0] = zlib.crc32(bytes([byte]), keys[0] ^ mask) ^ mask
        keys[1] = ((keys[1] + (keys[0] & 255)) * 134775813 + 1) & mask
        keys[2] = zlib.crc32(bytes([keys[1] >> 24]), keys[2] ^ mask) ^ mask
        return byte ^ keystream_byte

    checksum = zlib.crc32(content)
    plaintext = password + checksum.to_bytes(4, "little") * 3 + content
    with zipfile.ZipFile(path, "w") as zip_file:
        zip_file.writestr("wiki.db", bytes(map(encrypt, plaintext))[len(password) :])
        member = zip_file.getinfo("wiki.db")
        member.flag_bits, member.CRC, member.file_size = 1, checksum, len(content)


@pytest.mark.parametrize("zipped", [False, True])
def test_round_trip_preserves_edge_case_values(spark, tmp_path, zipped):
    folder = str(tmp_path / "my export")
    write_sqlite_shards(
        frame(spark, "archive_pages", EDGE_CASE_PAGES), folder, zipped=zipped
    )
    assert rows(read_shards(spark, folder).drop("shard")) == as_rows(EDGE_CASE_PAGES)


def test_round_trip_preserves_sample_archive(spark, data_root):
    folder = str(data_root / "sf0.01")
    exported_df = sqlite_shard_export(spark, folder)
    assert rows(exported_df.drop("shard")) == rows(
        TableCatalog(spark, folder)["archive_pages"]
    )


def test_shards_are_valid_databases_with_disjoint_page_id_ranges(spark, tmp_path):
    pages = [page(page_id, f"Page {page_id}", "x" * 1000) for page_id in range(100)]
    pages_df = frame(spark, "archive_pages", pages)
    manifest_df = write_sqlite_shards(pages_df, str(tmp_path), shard_bytes=20_000)
    shards = rows(manifest_df, "first_page_id", "last_page_id", "pages", "shard")

    assert len(shards) >= 5 and sum(shard[2] for shard in shards) == 100
    assert all(lower[1] < upper[0] for lower, upper in pairwise(shards))
    assert {path.name for path in tmp_path.iterdir()} == {
        "_manifest",
        *(row[3] for row in shards),
    }
    for *expected_stats, name in shards:
        with closing(sqlite3.connect(tmp_path / name)) as conn:
            execute = conn.execute
            stats = execute(
                "SELECT min(page_id), max(page_id), count(*) FROM pages"
            ).fetchone()
            assert list(stats) == expected_stats
            assert (
                tuple(column[1] for column in execute("PRAGMA table_info(pages)"))
                == ARCHIVE_COLUMNS
            )
            plan = execute(
                "EXPLAIN QUERY PLAN SELECT * FROM pages WHERE namespace = 0 AND title = 'A'"
            )
            assert "USING INDEX" in plan.fetchone()[-1]


def test_export_rejects_overwrite_and_read_rejects_corrupt_shard(spark, tmp_path):
    pages_df = frame(spark, "archive_pages", [page(1, "A")])
    write_sqlite_shards(pages_df, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_sqlite_shards(pages_df, str(tmp_path))
    next(tmp_path.glob("*.db")).write_text("damaged")
    with pytest.raises(PythonException, match="not a SQLite database"):
        read_shards(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("in_memory", [True, False])
def test_release_import_is_atomic_per_file_idempotent_and_reports_errors(
    spark, tmp_path, in_memory
):
    folder = tmp_path / "old releases"
    store = Store(spark, tmp_path / "store")
    options = {} if in_memory else {"part_bytes": 20_000}
    valid_db = write_database(tmp_path / "sound.db", EDGE_CASE_PAGES)
    pages_with_bad_last_row = [
        *(page(i, "A") for i in range(2000)),
        page(2000, "B", rev_id="x"),
    ]
    mismatched_ddl = TABLE_DDL.replace("rev_sha1", "checksum")
    write_zip(folder / "snapshot-1/wiki 1.zip", valid_db)
    write_zip(
        folder / "snapshot-2/fault.zip",
        write_database(tmp_path / "fault.db", pages_with_bad_last_row),
    )
    write_zip(
        folder / "snapshot-2/other.zip",
        write_database(tmp_path / "other.db", [], mismatched_ddl),
    )
    write_zip(folder / "unnamed.zip", valid_db)
    (folder / "snapshot-2/cut.zip").write_text("no zip")

    report_df = import_releases(store, str(folder), **options)
    assert rows(report_df.selectExpr("file", "pages", "problem IS NULL")) == [
        ("snapshot-1/wiki 1.zip", 3, True),
        ("snapshot-2/cut.zip", 0, False),
        ("snapshot-2/fault.zip", 0, False),
        ("snapshot-2/other.zip", 0, False),
        ("unnamed.zip", 0, False),
    ]
    assert rows(store.read(IMPORTED_PAGES)) == [
        (1, *row) for row in as_rows(EDGE_CASE_PAGES)
    ]

    write_zip(folder / "snapshot-2/cut.zip", valid_db)
    import_releases(store, str(folder), **options)
    assert rows(store.read(IMPORTED_PAGES).groupBy("snapshot_id").count()) == [
        (1, 3),
        (2, 3),
    ]


def test_large_database_is_read_in_parallel(spark, tmp_path):
    pages = [page(i**5, "A", "x" * 1000) for i in range(400)]
    write_zip(tmp_path / "files/wiki.zip", write_database(tmp_path / "wiki.db", pages))
    result_df = read_databases(
        list_files(spark, str(tmp_path / "files")), part_bytes=50_000
    )
    assert rows(result_df, *ARCHIVE_COLUMNS) == as_rows(pages)
    num_partitions = result_df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions >= min(spark.sparkContext.defaultParallelism, 8)


def test_encrypted_zip_requires_correct_password(spark, tmp_path):
    # These are dummy passwords used only in this test.
    content = write_database(tmp_path / "wiki.db", [page(1, "A")]).read_bytes()
    write_encrypted_zip(tmp_path / "wiki.zip", content, b"sesame")
    files = list_files(spark, str(tmp_path / "wiki.zip"))
    assert rows(read_databases(files, password="sesame"), "title", "problem") == [
        ("A", None)
    ]
    for bad_password in (None, "barley"):
        ((title, error),) = rows(
            read_databases(files, password=bad_password), "title", "problem"
        )
        assert title is None and "password" in error


def test_import_archive_loads_crawler_database(spark, tmp_path):
    archive = Archive(spark, tmp_path / "archive")
    import_archive(archive, str(write_database(tmp_path / "wiki.db", EDGE_CASE_PAGES)))
    assert rows(archive.pages()) == as_rows(EDGE_CASE_PAGES)


def test_release_import_deduplicates_same_release_across_paths(spark, tmp_path):
    store = Store(spark, tmp_path / "store")
    db_path = write_database(tmp_path / "a.db", EDGE_CASE_PAGES)
    for name in (
        "2024/snapshot-1/a.zip",
        "2024/snapshot-1/again.zip",
        "copy/snapshot-1/a.zip",
    ):
        write_zip(tmp_path / "releases" / name, db_path)
    for folder in ("releases/2024", "releases"):
        import_releases(store, str(tmp_path / folder))
        assert rows(store.read(IMPORTED_PAGES)) == [
            (1, *row) for row in as_rows(EDGE_CASE_PAGES)
        ]


def test_large_database_without_mount_is_read_in_memory_or_fails_over_size_limit(
    spark, tmp_path, monkeypatch
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./work", tmp_path.as_uri()
    )
    files = list_files(
        spark, str(write_database(tmp_path / "wiki.db", EDGE_CASE_PAGES))
    )
    options = {"part_bytes": 20_000, "unpack_folder": "viewfs://far/work"}
    assert rows(read_databases(files, **options), *ARCHIVE_COLUMNS) == as_rows(
        EDGE_CASE_PAGES
    )
    monkeypatch.setattr(sqlite_reader, "_MAX_IMAGE_BYTES", 30_000)
    with pytest.raises(PythonException, match="needs a mounted folder"):
        read_databases(files, **options).collect()


def test_import_archive_rejects_database_until_wal_is_checkpointed(spark, tmp_path):
    archive = Archive(spark, tmp_path / "archive")
    path = tmp_path / "live/wiki.db"
    with closing(sqlite3.connect(write_database(path, [page(1, "A")]))) as crawler_conn:
        crawler_conn.execute("UPDATE pages SET title = 'B'")
        crawler_conn.commit()
        with pytest.raises(PythonException, match="has a write-ahead log"):
            import_archive(archive, str(path))
        crawler_conn.execute("PRAGMA wal_checkpoint(TRUNCATE)")
        import_archive(archive, str(path.parent))
    assert rows(archive.pages(), "title") == [("B",)]


def test_asset_overwrite_removes_old_rows_and_files_and_preserves_other_assets(
    spark, tmp_path
):
    releases = SqliteReleaseStore(spark, tmp_path, shard_bytes=100)
    for asset in ("a b.zip", "other.zip"):
        releases.publish(
            frame(spark, "archive_pages", EDGE_CASE_PAGES), "2024.10", asset
        )
    releases.publish(
        frame(spark, "archive_pages", [page(7, "New")]), "2024.10", "a b.zip", True
    )
    assert rows(releases.read("2024.10", "other.zip"), *ARCHIVE_COLUMNS) == as_rows(
        EDGE_CASE_PAGES
    )
    assert rows(releases.read("2024.10", "a b.zip"), "file", "title") == [
        ("a%20b.zip", "New")
    ]
    files_on_disk = sorted((path.name,) for path in tmp_path.rglob("snapshot-*/*.zip"))
    assert files_on_disk == rows(releases.read_all(), "file")


def test_sqlite_release_publish_matches_sql_spec_on_sample_crawls(spark, data_root):
    published_df = sqlite_release_publish(spark, str(data_root / "sf0.001")).drop(
        "file"
    )
    expected = run_sql(data_root / "sf0.001", load_sql_spec("archive_and_publish"))
    assert_same_rows(published_df.toArrow(), expected)
