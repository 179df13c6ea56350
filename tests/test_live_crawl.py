"""Tests for crawling over HTTP, using stubbed responses instead of the network."""

from __future__ import annotations

import gzip
import io
import json
import os
from dataclasses import replace
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, quote_plus, urlsplit
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext

from tests.support import frame, make_listing_body, page, make_page_body, rows
from wikilake import cli
from wikilake.crawl import fetching
from wikilake.crawl.listings import get_listed_titles
from wikilake.crawl.runs import UNLIMITED, CrawlRun, build_runs_df
from wikilake.plans.crawling import crawl_and_archive
from wikilake.plans.importing import IMPORTED_PAGES
from wikilake.sources.archive import Archive
from wikilake.sources.http import HttpResponse, HttpClient
from wikilake.sources.releases import ReleaseStore
from wikilake.sources.store import Store
from wikilake.sources.tables import TableCatalog
from wikilake.sources.wiki import LiveWikiClient

API = "https://wiki.example/api.php"
RUN = CrawlRun(1, api_url=API, user_agent="tester")
TITLES = ["A & b", "é*~", "Gone", "Down", "E", "F"]


def build_listing_url(namespace, cursor=""):
    base_url = f"{API}?action=query&format=json&list=allpages&apnamespace={namespace}&aplimit=max"
    return base_url + (cursor and f"&continue=-%7C%7C&apcontinue={quote_plus(cursor)}")


def build_page_url(title):
    revision_params = (
        "prop=revisions&rvlimit=1&rvprop=content|ids|timestamp|size|sha1&rvslots=*"
    )
    return (
        f"{API}?action=query&format=json&titles={quote_plus(title)}&{revision_params}"
    )


class FakeWiki:
    """Serves canned responses by URL and logs every request to a file shared by all Spark tasks."""

    def __init__(self, log_path):
        self.log = log_path
        log_path.touch()
        bodies = {
            build_page_url(title): make_page_body(page_id, title)
            for page_id, title in enumerate(TITLES)
        }
        del bodies[build_page_url("Down")]
        bodies |= {
            build_page_url("Gone"): '{"query":{"pages":{"-1":{"missing":""}}}}',
            build_listing_url(0): make_listing_body(TITLES[:2], "G 1"),
            build_listing_url(0, "G 1"): make_listing_body(TITLES[2:4], "E|2"),
            build_listing_url(0, "E|2"): make_listing_body(TITLES[4:]),
            build_listing_url(2): make_listing_body("E", "again"),
            build_listing_url(2, "again"): make_listing_body("F", "again"),
        }

        def send(url, user_agent):
            with log_path.open("a") as log_file:
                log_file.write(f"{url} {user_agent}\n")
            return (
                HttpResponse(200, bodies[url])
                if url in bodies
                else HttpResponse(error="timed out")
            )

        self.send = send

    def requests(self):
        return sorted(self.log.read_text().splitlines())


@pytest.fixture
def wiki(tmp_path):
    return FakeWiki(tmp_path / "requests.log")


def test_crawl_fetches_each_selected_title_once_and_is_idempotent(
    spark, tmp_path, wiki
):
    archive = Archive(spark, tmp_path / "archive")
    landing = Store(spark, tmp_path / "landing")
    runs = [replace(RUN, namespaces=[0, 0], page_limit=3)]
    client = LiveWikiClient(wiki.send, max_in_flight=3)

    (report,) = crawl_and_archive(client, runs, landing, archive)
    assert crawl_and_archive(client, runs, landing, archive) == []

    assert (report.failed, report.entries, report.rejected, report.inserted) == (
        False,
        6,
        2,
        2,
    )
    assert rows(archive.pages(), "title") == [("A & b",), ("é*~",)]
    urls = [build_listing_url(0), build_listing_url(0, "G 1")] * 2 + [
        build_page_url(title) for title in TITLES[:3]
    ]
    assert wiki.requests() == sorted(f"{url} tester" for url in urls)


def test_pagination_stops_on_last_batch_cursor_loop_failure_or_limit(
    spark, tmp_path, wiki
):
    runs = [replace(RUN, namespaces=[0, 2, 4]), replace(RUN, run_id=2, page_limit=0)]
    requests_df = fetching.build_listing_requests(build_runs_df(spark, runs))
    landed_df = fetching.land_listings(
        requests_df, LiveWikiClient(wiki.send), Store(spark, tmp_path / "raw")
    )
    last_steps_df = fetching.build_scan_report(landed_df).filter(
        "stop_reason IS NOT NULL"
    )
    assert rows(last_steps_df, "run_id", "namespace", "step", "stop_reason") == [
        (1, 0, 2, "end"),
        (1, 2, 1, "loop"),
        (1, 4, 0, "bad"),
        (2, 0, 0, "unanswered"),
    ]


def test_splitting_listing_into_ranges_preserves_all_titles(spark, tmp_path):
    names = sorted(f"{i}{separator}x" for i in range(30) for separator in "_A")

    def send(url, _user_agent):
        params = dict(parse_qsl(urlsplit(url).query))
        lower_bound = params.get("apfrom", "")
        upper_bound = params.get("apto", "~")
        names_in_range = (name for name in names if lower_bound <= name <= upper_bound)
        entries = [
            {"title": f"Help:{name.replace('_', ' ')}"} for name in names_in_range
        ]
        return HttpResponse(200, json.dumps({"query": {"allpages": entries}}))

    archived_pages = (
        page(page_id, f"Help:{page_id} x", namespace=12) for page_id in range(10, 50)
    )
    runs = [replace(RUN, namespaces=[12], page_limit=UNLIMITED), replace(RUN, run_id=2)]
    requests_df = fetching.build_listing_requests(build_runs_df(spark, runs))
    ranges_df = fetching.split_listings(
        requests_df, frame(spark, "archive_pages", archived_pages), 5
    )
    landed_df = fetching.land_listings(
        ranges_df, LiveWikiClient(send, 4), Store(spark, tmp_path)
    )

    listing_counts = dict(rows(landed_df.groupBy("run_id").count()))
    assert listing_counts[1] > 3 and listing_counts[2] == 1
    titles = rows(get_listed_titles(landed_df.filter("run_id = 1")), "title")
    assert (
        len(set(titles)) == len(names) and len(titles) < len(names) + listing_counts[1]
    )


def test_task_retry_lands_each_response_exactly_once(spark, tmp_path):
    def send(url, _user_agent):
        if "titles=99&" in url and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return HttpResponse(200, "{}")

    requests_df = spark.range(200).selectExpr(
        "1L AS run_id",
        "string(id) AS title",
        "1L AS listed",
        "'' AS api_url",
        "'' AS user_agent",
    )
    landed_df = fetching.land_pages(
        requests_df, LiveWikiClient(send), Store(spark, tmp_path)
    )
    assert rows(landed_df, "title") == rows(requests_df, "title")


def test_interrupted_fetch_resumes_with_remaining_titles(spark, tmp_path, wiki):
    class InterruptingWikiClient(LiveWikiClient):
        def fetch_pages(self, requests, wave_id):
            if wave_id > 1:
                raise KeyboardInterrupt
            return super().fetch_pages(requests, wave_id)

    ddl = (
        "run_id BIGINT, title STRING, listed BIGINT, api_url STRING, user_agent STRING"
    )
    requests_df = spark.createDataFrame(
        [(1, title, 1, API, None) for title in TITLES], ddl
    )
    landing = Store(spark, tmp_path / "landing")
    with pytest.raises(KeyboardInterrupt):
        fetching.land_pages(
            requests_df, InterruptingWikiClient(wiki.send, wave_size=3), landing
        )
    assert 0 < len(wiki.requests()) < len(TITLES)

    landed_df = fetching.land_pages(
        requests_df, LiveWikiClient(wiki.send, max_in_flight=2), landing
    )
    assert wiki.requests() == sorted(
        f"{build_page_url(title)} None" for title in TITLES
    )
    assert landed_df.select("response_id").distinct().count() == len(TITLES)
    assert rows(landed_df.filter("error IS NOT NULL"), "title", "error") == [
        ("Down", "timed out")
    ]


def test_max_in_flight_limits_fetch_partitions(spark, wiki):
    requests_df = spark.range(50, numPartitions=10).selectExpr(
        "string(id) AS title", f"'{API}' AS api_url", "'tester' AS user_agent"
    )
    responses_df = LiveWikiClient(wiki.send, max_in_flight=2).fetch_pages(
        requests_df, wave_id=1
    )
    assert responses_df.selectExpr("spark_partition_id()").distinct().count() == 2


def test_crawl_command_archives_and_publishes_across_consecutive_runs(
    spark, tmp_path, wiki, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "HttpClient", lambda pause: wiki.send)
    settings = {
        "API_URL": API,
        "OUTPUT_PATH": tmp_path,
        "RELEASE_UPLOAD": 1,
        "RELEASE_TAG": "v1",
    }
    for name, value in settings.items():
        monkeypatch.setitem(os.environ, f"WIKILAKE_{name}", str(value))

    assert cli.main(["crawl"]) == cli.SUCCESS
    monkeypatch.setitem(os.environ, "WIKILAKE_NAMESPACES", "2, 4")
    assert cli.main(["crawl"]) == cli.INCOMPLETE

    first, second = map(json.loads, capsys.readouterr().out.splitlines())
    assert (first["run_id"], first["inserted"], first["publication"]) == (
        1,
        4,
        "published",
    )
    assert (second["run_id"], second["updated"], second["failed"]) == (2, 2, True)
    assert ReleaseStore(spark, tmp_path / "releases").names() == [
        ("v1", "archive-v1.zip")
    ]


def test_crawl_output_supports_queries_and_release_import(
    spark, tmp_path, wiki, monkeypatch
):
    send = wiki.send
    overrides = {
        build_page_url("E"): HttpResponse(200, make_page_body(4, "E", "[[F]] [[Gone]]"))
    }

    def send_with_overrides(url, user_agent):
        return overrides.get(url) or send(url, user_agent)

    def run_query(name, *columns):
        assert (
            cli.main(["query", name, str(root), "--output", str(tmp_path / name)]) == 0
        )
        return rows(spark.read.parquet(str(tmp_path / name)), *columns)

    root = tmp_path / "wiki"
    monkeypatch.setattr(cli, "HttpClient", lambda pause: send_with_overrides)
    settings = dict(
        API_URL=API, OUTPUT_PATH=root, RELEASE_UPLOAD=1, RELEASE_FORMAT="sqlite"
    )
    for name, value in settings.items():
        monkeypatch.setitem(os.environ, f"WIKILAKE_{name}", str(value))

    assert cli.main(["crawl"]) == cli.SUCCESS
    assert run_query("page_links", "target", "target_page_id") == [
        ("F", 5),
        ("Gone", None),
    ]
    assert run_query("error_quarantine", "title") == [("Down",), ("Gone",)]
    assert run_query("listing_validate", "ending", "entries") == [("complete", 6)]
    assert run_query("snapshot_page_history", "page_id") == [(0,), (1,), (4,), (5,)]
    assert (
        cli.main(["import-releases", str(root / "releases"), str(tmp_path / "copy")])
        == 0
    )
    imported_df = Store(spark, tmp_path / "copy").read(IMPORTED_PAGES)
    assert rows(imported_df.drop("snapshot_id")) == rows(
        TableCatalog(spark, root)["archive_pages"]
    )
    assert (
        imported_df.join(
            TableCatalog(spark, root)["release_assets"], "snapshot_id"
        ).count()
        == 4
    )


def simulate_request(responses, user_agent=None, **options):
    """Run a client against stubbed ``responses``; return its result, sent requests and delays."""
    responses, sent_requests, delays = iter(responses), [], []

    def open_url(request, timeout):
        sent_requests.append(request)
        if isinstance(response := next(responses), Exception):
            raise response
        return response

    client = HttpClient(open_url=open_url, sleep=delays.append, **options)
    return client(API, user_agent), sent_requests, delays


def make_http_response(content, headers=None):
    return addinfourl(io.BytesIO(content), headers or {}, API, 200)


def make_http_error(status, headers=None):
    return HTTPError(API, status, "refused", headers or {}, io.BytesIO(b"no"))


def test_user_agent_is_sent_only_if_set():
    for user_agent in ("tester", "", None):
        _, (request,), _ = simulate_request([make_http_response(b"{}")], user_agent)
        assert request.get_header("User-agent") == (user_agent or None)


def test_decompresses_gzip_body_and_replaces_invalid_utf8():
    response = make_http_response(
        gzip.compress("é".encode() + b"\xff"), {"Content-Encoding": "gzip"}
    )
    assert simulate_request([response])[0] == HttpResponse(200, "é�")


def test_retries_transient_errors_with_backoff_or_retry_after():
    responses = [
        URLError("reset"),
        make_http_error(503),
        make_http_error(429, {"Retry-After": "30"}),
        make_http_response(b"{}"),
    ]
    result, _, delays = simulate_request(responses, attempts=4, pause=0.5)
    assert (result, delays) == (HttpResponse(200, "{}"), [0.5, 1, 2, 30])


def test_persistent_error_returns_response_instead_of_raising():
    assert simulate_request([make_http_error(404)])[0] == HttpResponse(404, "no")
    result, sent_requests, _ = simulate_request([TimeoutError("slow")] * 3)
    assert (result, len(sent_requests)) == (HttpResponse(error="TimeoutError: slow"), 3)
