"""Tests for settings and CLI commands. The crawl command is covered in test_live_crawl.py."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    batch,
    frame,
    page,
    make_page_body,
    make_response,
    rows,
    write_file,
)
from wikilake import cli
from wikilake.crawl.runs import UNLIMITED, CrawlRun
from wikilake.settings import load_settings
from wikilake.sources.archive import Archive

API_URL = "https://wiki.example/api.php"
REQUIRED_ENV = {"WIKILAKE_API_URL": API_URL, "WIKILAKE_OUTPUT_PATH": "/wiki"}


def run(*args):
    return cli.main([str(arg) for arg in args])


def test_default_settings_crawl_100_articles_without_publishing():
    today = date(2024, 3, 10)
    expected = CrawlRun(7, (0,), 100, API_URL, started_on=today)
    assert load_settings(environment=REQUIRED_ENV).run(7, today) == expected


def test_env_vars_override_config_file(tmp_path):
    pytest.importorskip("yaml")
    path = tmp_path / "wiki.yaml"
    path.write_text(
        "namespaces: [0, 4]\nlimit: 0\nuser_agent: me\nrelease_upload: true\n"
    )
    from_file = load_settings(str(path), REQUIRED_ENV | {"WIKILAKE_USER_AGENT": ""})
    assert (from_file.namespaces, from_file.limit, from_file.user_agent) == (
        (0, 4),
        0,
        "me",
    )
    assert from_file.release_upload

    overrides = {"NAMESPACES": " 10, ,14", "LIMIT": "all", "RELEASE_UPLOAD": "false"}
    environment = REQUIRED_ENV | {
        f"WIKILAKE_{name}": value for name, value in overrides.items()
    }
    overridden = load_settings(str(path), environment)
    assert (overridden.namespaces, overridden.limit) == ((10, 14), UNLIMITED)
    assert not overridden.release_upload

    path.write_text("limt: 5\n")
    with pytest.raises(ValueError, match="unknown settings .*: limt"):
        load_settings(str(path), REQUIRED_ENV)


def test_error_message_names_invalid_or_missing_settings():
    with pytest.raises(ValueError, match="namespaces cannot be '0,talk'"):
        load_settings(environment=REQUIRED_ENV | {"WIKILAKE_NAMESPACES": "0,talk"})
    with pytest.raises(ValueError, match="missing settings: api_url, output_path"):
        load_settings(environment={})


def test_publish_export_import_and_compact_archive(spark, tmp_path):
    pages_df = frame(spark, "archive_pages", [page(1, "A", "one"), page(2, "B", "two")])
    archive_dir = Archive(spark, tmp_path / "archive").create(pages_df).root
    export_dir = tmp_path / "files"
    import_dir = tmp_path / "copy"

    publish_args = "publish", archive_dir, tmp_path / "releases", "--tag", "v1"
    assert [
        run(*publish_args),
        run(*publish_args),
        run(*publish_args, "--overwrite"),
    ] == [0, 1, 0]
    assert run("export-sqlite", archive_dir, export_dir / "snapshot-1", "--zip") == 0
    assert run("import-releases", export_dir, tmp_path / "snapshots") == 0
    assert run("import-sqlite", export_dir, import_dir) == 0
    assert run("compact", import_dir) == 0
    assert rows(Archive(spark, import_dir).pages()) == rows(pages_df)


def test_apply_landed_crawl_then_refresh_archive_from_stream(spark, tmp_path):
    tables = tmp_path / "tables"
    landing = tmp_path / "landing"
    archive = tmp_path / "archive"
    records_by_table = {
        "crawl_runs": [{"run_id": 1}],
        "listing_responses": [batch(0, "AB")],
        "page_responses": [make_response(1, "A", make_page_body(1, "A"))],
    }
    for table, records in records_by_table.items():
        write_file(tables / f"{table}.parquet", table, records)
    retry_responses = [make_response(2, "B", make_page_body(2, "B"))]
    write_file(
        landing / "page_responses/retried.parquet", "page_responses", retry_responses
    )

    assert run("apply", tables, archive) == cli.SUCCESS
    assert run("stream", "refresh-archive", landing, archive) == cli.MISUSE
    assert (
        run("stream", "refresh-archive", landing, archive, "--tables", tables)
        == cli.SUCCESS
    )
    assert run("stream", "land-responses", landing, tmp_path / "raw") == cli.SUCCESS
    assert rows(Archive(spark, archive).pages(), "page_id", "title") == [
        (1, "A"),
        (2, "B"),
    ]


def test_missing_archive_is_reported_without_traceback(spark, tmp_path, capsys):
    assert run("publish", tmp_path / "absent", tmp_path / "releases") == cli.MISUSE
    assert "no archive at" in capsys.readouterr().err


def test_query_command_writes_parquet_output(spark, data_root, tmp_path):
    output = tmp_path / "summary"
    assert (
        run("query", "namespace_summary", data_root / "sf0.001", "--output", output)
        == 0
    )
    assert spark.read.parquet(str(output)).filter("level = 'all'").count() == 1
