"""Synthetic wiki data with every data quality issue that the input tables allow.

Ids, titles and timestamps have low cardinality, so ties, duplicates, cycles and collisions are
common. Malformed response bodies and texts are intentional.
"""

from __future__ import annotations

import json
from datetime import datetime
from random import Random
from typing import Any

from tests.support import at, batch, edit, page, make_response, sha1

ARTICLES = [
    "A",
    "a",
    "A b",
    "A_b",
    "Ab",
    "B",
    "C",
    "D",
    "E é",
    "百科",
    "𠮟",
    "Ａ",
    "",
    "5% *~+&",
]
TEMPLATES = [f"Template:{name}" for name in "TUVW"]
CATEGORIES = [f"Category:{name}" for name in ("Contents", "X", "Y", "Z")]
TITLES = [*ARTICLES, *TEMPLATES, *CATEGORIES, "Talk:A"]
NAMESPACES = [0, 0, 0, 0, 1, 10, 14, 99]
PAGE_IDS = range(1, 41)
RUN_IDS = range(1, 9)

MARKUP = [
    *(f"[[{title}]]" for title in TITLES),
    *(f"[[{category}|key]]" for category in CATEGORIES),
    *(
        "[[ a__b #part|x]]",
        "[[:Category:X]]",
        "[[_category:Y]]",
        "[[Missing]]",
        "[[#top]]",
    ),
    *(
        "{{T}}",
        "{{u|x=[[B|b]]}}",
        "{{ V\n|{{W}}|k=v}}",
        "{{Gone}}",
        "{{{1|}}}",
        "{{#if:a|b}}",
    ),
    *(
        "http://One.example.",
        "HTTPS://two.example:80/x",
        "https://",
        "http://one.example/é",
    ),
    *(
        "River",
        "tower",
        "winter2",
        "WINTER",
        "{{",
        "}}",
        "[[",
        "]]",
        "|",
        "=",
        "\r",
        "\t",
    ),
]
TIMESTAMPS = [
    *(f"2024-02-0{day}T00:00:00Z" for day in (1, 1, 2, 3)),
    *("2024-02-30T00:00:00Z", "2024-02-01 00:00:00", "2024-02-01T24:00:00Z", ""),
]
INVALID_BODIES = [
    *(
        None,
        "",
        " \n",
        "<html>",
        '{"query":{',
        "[]",
        "7",
        "{'query':{}}",
        '{"query":[]}',
    ),
    *('{"query":""}', "null", "{}", '{"query":null}', '{"error":{"code":"maxlag"}}'),
    *('{"error":{"code":5}}', '{"error":"busy"}'),
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    snapshots = (3, 5, 6, 9)
    return {
        "crawl_runs": [_generate_run(rng, run_id) for run_id in [*RUN_IDS[:-1], 20]],
        "listing_responses": rng.with_repeats(
            [
                row
                for run in RUN_IDS
                for ns_ord in (0, 5, 7)
                for row in _generate_listing(rng, run, ns_ord)
            ]
        ),
        "page_responses": rng.with_repeats(
            [_generate_response(rng, i) for i in range(300)]
        ),
        "archive_pages": [
            _generate_page(rng, page_id) for page_id in rng.sample(PAGE_IDS, 34)
        ],
        "page_records": rng.with_repeats(
            [_generate_record(rng, i) for i in range(120)]
        ),
        "snapshot_pages": [
            _generate_page(
                _RandomDataGenerator(page_id * 2 + rng.pick(0, 0, 1)), page_id
            )
            | {"snapshot_id": snapshot}
            for snapshot in snapshots
            for page_id in rng.sample(PAGE_IDS, 30)
        ],
        "release_assets": [
            {
                "snapshot_id": snapshot,
                "tag": rng.pick("2024.01", "007", "a/b=c %41*"),
                "asset": f"part {snapshot}.zip",
                "published_at": at(days=rng.pick(0, 40, 40, 100)),
            }
            for snapshot in rng.sample([*snapshots, 7], 4)
        ],
        "page_revisions": rng.with_repeats(_generate_edits(rng, 250)),
        "title_requests": [
            {
                "request_id": request_id,
                "namespace": rng.pick(None, *NAMESPACES),
                "title": rng.pick(None, "Templ", "A ", "%", "ab", *TITLES),
                "by_prefix": rng.pick(True, False),
            }
            for request_id in range(120)
        ],
        "wiki_namespaces": [
            {"namespace": namespace, "prefix": prefix}
            for namespace, prefix in {
                0: "",
                1: "Talk",
                10: "Template",
                14: "Category",
            }.items()
        ],
    }


class _RandomDataGenerator(Random):
    def pick(self, *options: Any) -> Any:
        return self.choice(options)

    def mostly(self, default: Any, *alternatives: Any, chance: float = 0.15) -> Any:
        return self.choice(alternatives) if self.random() < chance else default

    def time(self) -> datetime:
        hours = self.pick(0, 0, 0, 0, 6, 6, 20, 24 * 40, 24 * 100)
        return at(
            hours=hours,
            minutes=10 * self.randrange(12),
            microseconds=self.mostly(0, 1, -1),
        )

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def sparse(self, fields: dict) -> dict:
        """Return a copy of ``fields`` with a few entries randomly nulled or omitted."""
        retained_names = (name for name in fields if self.random() > 0.03)
        return {
            name: self.mostly(fields[name], None, chance=0.03)
            for name in retained_names
        }


def _generate_run(rng: _RandomDataGenerator, run_id: int) -> dict:
    return {
        "run_id": run_id,
        "started_at": rng.time(),
        "api_url": "https://wiki.example/api.php",
        "user_agent": rng.pick(None, "", "tester"),
        "namespaces": rng.mostly([0, 10, 0], None, [], [10], [None, 0]),
        "page_limit": rng.pick(None, -1, 0, 4, 9, 1000, 1000),
        "release_upload": rng.pick(None, "", "0", "1", "1"),
        "release_tag": rng.pick(None, "", "rolling"),
        "release_asset": rng.pick(None, "", "wiki.zip"),
        "release_overwrite": rng.pick(None, "", "0"),
    }


def _generate_listing(
    rng: _RandomDataGenerator, run_id: int, ns_ord: int
) -> list[dict]:
    namespace = rng.pick(0, 0, 10, 14)
    n_batches = rng.randint(1, 9)
    fault_rate = rng.pick(0, 0, 0.12)
    batches = []
    for batch_no in range(n_batches):
        entries = [
            rng.mostly(
                rng.sparse({"pageid": rng.choice(PAGE_IDS), "ns": 0, "title": title}),
                None,
                chance=0.05,
            )
            for title in rng.choices(TITLES, k=rng.randrange(5))
        ]
        payload = {"query": {"allpages": entries}}
        if rng.mostly(batch_no + 1 < n_batches, True, False, chance=fault_rate):
            payload["continue"] = {
                "continue": rng.mostly("-||", "", chance=fault_rate),
                "apcontinue": rng.mostly(
                    str(batch_no + 1), "1", "7", None, chance=fault_rate
                ),
            }
        quoted_id_body = '{"query":{"allpages":[{"title":"A"},{"pageid":"1"}]}}'
        row = batch(batch_no, [], run_id=run_id, ns_ord=ns_ord) | {
            "namespace": rng.mostly(namespace, 1, chance=fault_rate),
            "status": rng.mostly(200, None, 503, chance=fault_rate / 2),
            "body": rng.mostly(
                json.dumps(payload), quoted_id_body, *INVALID_BODIES, chance=fault_rate
            ),
            "error": rng.mostly(None, "", "timeout", chance=fault_rate / 2),
            "fetched_at": rng.time(),
            "landed_at": rng.time(),
        }
        batches += rng.mostly(
            [row], [], [row, row | {"batch_no": batch_no + 20}], chance=fault_rate
        )
    return batches


def _generate_response(rng: _RandomDataGenerator, response_id: int) -> dict:
    title = rng.mostly(rng.choice(TITLES), "A", chance=0.3)
    keys = rng.sample(["-1", "10", "9", "a.b"], rng.pick(1, 1, 1, 2))
    payload = {
        "query": {"pages": {key: _generate_api_page(rng, title) for key in keys}}
    }
    payload |= rng.mostly(
        {}, {"warnings": [[{"*": 1.5}], True]}, {"error": {"code": "odd"}}
    )
    body = json.dumps(payload, ensure_ascii=rng.pick(True, False))
    body = rng.mostly(body, f"\n {body}", f"{body} trailing", body[:-2])
    return make_response(response_id, title, rng.mostly(body, *INVALID_BODIES)) | {
        "run_id": rng.choice(RUN_IDS),
        "status": rng.pick(200, 200, None, 429, 503),
        "error": rng.mostly(None, "", "reset", chance=0.08),
        "fetched_at": rng.time(),
        "landed_at": rng.time(),
    }


def _generate_api_page(rng: _RandomDataGenerator, title: str) -> dict | None:
    def generate_revision() -> dict:
        slot = rng.sparse(
            {
                "*": _generate_wikitext(rng),
                "contentmodel": "wikitext",
                "contentformat": "f",
            }
        )
        fields = {
            "revid": rng.randrange(4),
            "parentid": 1,
            "timestamp": "t",
            "sha1": "s",
        }
        size = rng.mostly(3, "3", 3.5, chance=0.04)
        return rng.sparse(
            fields | {"size": size, "slots": {"main": slot, "other": [1]}}
        )

    fields = {
        "pageid": rng.randrange(30, 50),
        "ns": rng.choice(NAMESPACES),
        "title": rng.mostly(title, *TITLES),
        "revisions": rng.mostly(
            [generate_revision()],
            [],
            [None],
            {},
            [generate_revision(), generate_revision()],
        ),
    }
    return rng.mostly(rng.sparse(fields), None, chance=0.03)


def _generate_wikitext(rng: _RandomDataGenerator) -> str:
    redirect = (
        f"{rng.pick('#REDIRECT ', '#redirect', ' #REDIRECT')}[[{rng.choice(TITLES)}]]"
    )
    fragments = rng.choices(MARKUP, k=rng.pick(0, 3, 9, 14))
    return rng.mostly("", redirect, chance=0.3) + rng.pick(" ", "\n").join(fragments)


def _generate_page(rng: _RandomDataGenerator, page_id: int) -> dict:
    text = _generate_wikitext(rng)
    return page(page_id, rng.choice(TITLES), text) | {
        "namespace": rng.choice(NAMESPACES),
        "rev_id": rng.pick(None, 0, 1, 2, page_id, page_id + 40, page_id + 80),
        "parent_id": rng.pick(None, 0),
        "rev_timestamp": rng.pick(None, *TIMESTAMPS),
        "rev_sha1": rng.mostly(
            sha1(text), None, "", "0" * 40, sha1(text).upper(), chance=0.5
        ),
        "rev_size": rng.mostly(len(text.encode()), None, 0, len(text)),
        "content_model": rng.mostly("wikitext", None, "", "css"),
        "retrieved_at": rng.choice(TIMESTAMPS),
    }


def _generate_record(rng: _RandomDataGenerator, record_id: int) -> dict:
    row = _generate_page(rng, rng.mostly(rng.randrange(1, 50), 1, chance=0.3))
    null_defaults = {
        name: type(value)() for name, value in page(0, "").items() if row[name] is None
    }
    title = rng.mostly(f"Moved {rng.randrange(60)}", row["title"])
    return (
        row
        | null_defaults
        | {"record_id": record_id, "title": title, "fetched_at": rng.time()}
    )


def _generate_edits(rng: _RandomDataGenerator, count: int) -> list[dict]:
    edits, latest_rev_ids = [], {}
    for rev_id in range(count):
        page_id = rng.mostly(rev_id % 40, 1, chance=0.35)
        fields = {
            "parent_id": rng.mostly(
                latest_rev_ids.get(page_id, 0), None, 1, rev_id, rev_id + 1
            ),
            "rev_time": rng.time(),
            "rev_size": rng.mostly(rng.randrange(99), None),
            "rev_sha1": rng.pick(None, "", "x", "x", "X", "y", "z"),
            "landed_at": rng.time(),
        }
        edits.append(edit(rev_id, page_id) | fields)
        latest_rev_ids[page_id] = rev_id
    return edits
