"""Test commits, upserts and failure handling for the table store, archive and releases."""

from __future__ import annotations

from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import frame, page, rows
from wikilake.plans.publishing import publish_archive
from wikilake.session import create_local_df
from wikilake.sources import store as store_module
from wikilake.sources.archive import PAGES, Archive, ArchiveNotFoundError
from wikilake.sources.releases import (
    AssetExistsError,
    ReleaseStore,
    resolve_release_name,
)
from wikilake.sources.store import Store, Table

VALUES_TABLE = Table("values", "id INT, value INT", key=("id",))


def values(spark, values_by_id):
    """Build an upsert DataFrame in which a value of None marks its id as deleted."""
    records = (
        {"id": k, "value": v, "deleted": v is None} for k, v in values_by_id.items()
    )
    return create_local_df(
        spark, records, f"{VALUES_TABLE.ddl}, deleted BOOLEAN"
    ).coalesce(1)


def pages(spark, *records):
    return frame(spark, "archive_pages", records)


def inject_write_failure(df):
    return df.repartition(2).withColumn("text", raise_error("disk full").cast("string"))


@pytest.mark.parametrize("base_rows", [0, 50_000])
def test_upserts_match_dict_updates_with_bounded_segment_count(
    spark, tmp_path, monkeypatch, base_rows
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SEGMENTS", 3)
    rng, store = Random(1), Store(spark, tmp_path)
    expected = {key: rng.randrange(10**9) for key in range(base_rows)}
    with store.transaction() as txn:
        txn.replace(VALUES_TABLE, values(spark, expected))
    for i in range(9):
        changes = {key: rng.choice([None, i]) for key in rng.sample(range(12), 5)}
        expected |= changes
        with store.transaction() as txn:
            txn.upsert(VALUES_TABLE, values(spark, changes))
        assert len(txn.segments[VALUES_TABLE.changes]) <= 3
    assert rows(store.read(VALUES_TABLE)) == sorted(
        row for row in expected.items() if None not in row
    )


def test_appends_preserve_all_rows_with_bounded_segment_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_APPENDED_SEGMENTS", 3)
    store = Store(spark, tmp_path)
    log_table = Table("log", VALUES_TABLE.ddl, partition_by=("value",))
    for i in range(6):
        with store.transaction() as txn:
            assert rows(txn.append(log_table, values(spark, {i: 1}))) == [(i, 1)]
        assert len(txn.segments[log_table.base]) <= 3
    assert rows(store.read(log_table)) == [(i, 1) for i in range(6)]


def test_uncommitted_writes_are_visible_only_within_their_transaction(spark, tmp_path):
    store = Store(spark, tmp_path)
    with store.transaction() as txn:
        txn.upsert(VALUES_TABLE, values(spark, {1: 1}))
        txn.upsert(VALUES_TABLE, values(spark, {1: 2}))
        assert (rows(txn.read(VALUES_TABLE)), rows(store.read(VALUES_TABLE))) == (
            [(1, 2)],
            [],
        )
    assert rows(store.read(VALUES_TABLE)) == [(1, 2)]


def test_concurrent_transaction_that_commits_second_fails(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(FileExistsError), store.transaction() as slow_txn:
        slow_txn.upsert(VALUES_TABLE, values(spark, {1: 1}))
        with store.transaction() as fast_txn:
            fast_txn.upsert(VALUES_TABLE, values(spark, {2: 2}))
    assert rows(store.read(VALUES_TABLE)) == [(2, 2)]


def test_create_does_not_overwrite_existing_archive(spark, tmp_path):
    assert rows(Archive(spark, tmp_path).create().pages()) == []
    Archive(spark, tmp_path).upsert(pages(spark, page(1, "A")))
    archive = Archive(spark, tmp_path).create(pages(spark, page(2, "B")))
    assert rows(archive.pages()) == [tuple(page(1, "A").values())]


def test_failed_write_leaves_previous_archive_readable(spark, tmp_path):
    archive = Archive(spark, tmp_path).create(pages(spark, page(1, "A", "safe")))
    with pytest.raises(PySparkException, match="disk full"):
        archive.upsert(inject_write_failure(pages(spark, page(1, "A"))))
    assert rows(archive.pages(), "text") == [("safe",)]


def test_lookups_and_time_travel_work_after_page_move_and_compaction(spark, tmp_path):
    initial_df = pages(
        spark, page(1, "5% off"), page(2, "50"), page(3, "5% on", namespace=4)
    )
    archive = Archive(spark, tmp_path).create(initial_df)
    archive.upsert(pages(spark, page(1, "5% moved", namespace=4)))
    archive.compact(PAGES)
    assert rows(archive.lookup(0, "5% off")) == []
    assert rows(archive.lookup(0, "50"), "page_id") == [(2,)]
    assert rows(archive.lookup(4, "5%", by_prefix=True), "page_id") == [(1,), (3,)]
    assert rows(archive.pages(version=1)) == rows(initial_df)


def test_empty_release_names_default_to_current_date():
    today = date(2024, 3, 9)
    assert resolve_release_name("", None, today) == (
        "2024.03.09",
        "archive-2024.03.09.zip",
    )
    assert resolve_release_name("v1", "", today) == ("v1", "archive-v1.zip")


def test_publish_raises_when_archive_is_missing(spark, tmp_path):
    releases = ReleaseStore(spark, tmp_path / "releases")
    with pytest.raises(ArchiveNotFoundError):
        publish_archive(Archive(spark, tmp_path / "absent"), releases)
    assert releases.names() == []


def test_replacing_asset_requires_overwrite_and_preserves_other_assets(spark, tmp_path):
    releases = ReleaseStore(spark, tmp_path)
    for asset in ("a.zip", "b.zip"):
        releases.publish(pages(spark, page(1, "Old")), "v1", asset)
    mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.glob("*/asset=b.zip/**/*")
    }

    with pytest.raises(AssetExistsError):
        releases.publish(pages(spark, page(2, "Refused")), "v1", "a.zip")
    assert rows(releases.read("v1", "a.zip"), "title") == [("Old",)]
    releases.publish(pages(spark, page(3, "New")), "v1", "a.zip", overwrite=True)

    assert rows(releases.read_all(), "asset", "title") == [
        ("a.zip", "New"),
        ("b.zip", "Old"),
    ]
    assert mtimes and mtimes == {path: path.stat().st_mtime_ns for path in mtimes}


def test_snapshot_is_compressed_and_published_atomically(spark, tmp_path):
    releases = ReleaseStore(spark, tmp_path)
    with pytest.raises(PySparkException, match="disk full"):
        releases.publish(
            inject_write_failure(pages(spark, page(1, "A"))), "v1", "a.zip"
        )
    assert releases.names() == []

    releases.publish(pages(spark, page(1, "A")).coalesce(1), "v1", "a.zip")
    (parquet_path,) = tmp_path.glob("*/*/pages/base/*/*.parquet")
    assert pq.read_metadata(parquet_path).row_group(0).column(3).compression == "ZSTD"


def test_release_names_support_arbitrary_strings(spark, tmp_path):
    names = sorted(
        [("007", "1.50"), ("../a=b", "[x]*?.zip"), ("%41 百科", "_hidden:1")]
    )
    releases = ReleaseStore(spark, tmp_path)
    for name in names:
        releases.publish(pages(spark, page(1, "A")), *name)
    assert rows(releases.read_all(), "tag", "asset") == names
