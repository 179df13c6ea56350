"""Check wikitext parsing, PageRank and search against brute-force and hand-computed results."""

from __future__ import annotations

import re
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import frame, page, rows
from wikilake.content.graph import compute_page_rank
from wikilake.content.parameters import extract_template_parameters, split_calls
from wikilake.content.search import SearchIndex
from wikilake.functions import wikitext


def wiki(spark, text_by_title, *extra_pages):
    pages = [
        page(page_id, title, text, namespace=10 if title.startswith("Template:") else 0)
        for page_id, (title, text) in enumerate(text_by_title.items())
    ]
    return frame(spark, "archive_pages", [*pages, *extra_pages])


def test_extracts_and_normalizes_link_category_and_template_targets(spark):
    text = lit(
        "[[ big__river #Course|it]] [[:category:Seen]] [[category:Filed|key]] [[#top]] [[é]] "
        "[[File:A|see [[inner]]]] [[two\nlines]] {{ info_box\n|{{cite}}}} {{{1}}} {{#if:a|b}} {{ }}"
    )
    extractors = (
        wikitext.link_targets,
        wikitext.category_targets,
        wikitext.template_targets,
    )
    assert tuple(
        spark.range(1).select(*(extract(text) for extract in extractors)).first()
    ) == (
        ["Big river", "Category:Seen", "é", "File:A", "Inner"],
        ["Category:Filed"],
        ["Template:Info box", "Template:Cite"],
    )


def parse_parameters_reference(text, position):
    """Parse a template call's parameters character by character; return [] if it is unclosed."""
    depth, parameters = 0, []
    while position < len(text):
        lookahead = text[position : position + 2]
        token = lookahead if lookahead in ("{{", "[[", "}}", "]]") else lookahead[0]
        position += len(token)
        if token == "}}" and not depth:
            return [
                [None, *(part.strip(" \t\r\n") for part in parts)][-2:]
                for parts in parameters
            ]
        if token == "|" and not depth:
            parameters.append([""])
        elif token == "=" and not depth and len(parameters[-1]) == 1:
            parameters[-1].append("")
        else:
            parameters[-1][-1] += token
            depth = max(0, depth + (token in ("{{", "[[")) - (token in ("}}", "]]")))
    return []


MARKUP_FRAGMENTS = st.sampled_from(
    ["{{t|", "{{", "}}", "}}", "[[", "]]", *"{}[]|= x\n"]
)


@settings(max_examples=1000, derandomize=True, database=None, deadline=None)
@given(st.lists(MARKUP_FRAGMENTS, max_size=30))
def test_split_calls_matches_reference_parser(fragments):
    text = "".join(fragments)
    expected = [
        parse_parameters_reference(text, call.end())
        for call in re.finditer(wikitext.TEMPLATE_CALL_PATTERN, text)
    ]
    actual = [
        list(map(list, zip(names, values))) for _, names, values in split_calls(text)
    ]
    assert actual == expected


def test_extracts_parameters_only_from_closed_calls_in_current_articles(spark):
    texts = {
        "A": "{{ |x}}{{open|a {{box| k = [[B|b]] |{{in|1=2=3}}|k=}}",
        "Redirect": "#REDIRECT [[A]] {{box|x}}",
        "Template:Box": "{{box|x}}",
    }
    superseded = page(9, "A", "{{box|old}}", retrieved_at="2020")
    assert rows(extract_template_parameters(wiki(spark, texts, superseded))) == [
        (0, 2, 1, "Template:Box", "k", "[[B|b]]"),
        (0, 2, 2, "Template:Box", None, "{{in|1=2=3}}"),
        (0, 2, 3, "Template:Box", "k", ""),
        (0, 3, 1, "Template:In", "1", "2=3"),
    ]


def test_page_rank_matches_reference_power_iteration(spark):
    rng, num_nodes = Random(1), 40
    links = {
        node: rng.choices(range(num_nodes + 5), k=rng.randrange(5))
        for node in range(num_nodes)
    }
    texts = {
        f"P{node}": "".join(f"[[p{target}]]" for target in links[node])
        for node in links
    }
    edges = {node: set(links[node]) & set(links) - {node} for node in links}
    sources = {
        node: [source for source in edges if node in edges[source]] for node in edges
    }
    scores = dict.fromkeys(edges, 1 / num_nodes)
    for _ in range(20):
        dangling = sum(scores[node] for node in edges if not edges[node]) / num_nodes
        contributions = {
            node: scores[node] / len(edges[node]) for node in edges if edges[node]
        }
        scores = {
            node: 0.15 / num_nodes
            + 0.85 * (dangling + sum(map(contributions.get, sources[node])))
            for node in edges
        }

    actual = rows(compute_page_rank(wiki(spark, texts)), "page_id", "links_in", "score")
    assert actual == [
        (node, len(sources[node]), pytest.approx(scores[node], rel=1e-10))
        for node in edges
    ]


def test_persisted_search_index_serves_multiple_queries(spark, tmp_path):
    texts = {
        "A": "Mill by the mill-pond",
        "B": "The old mill is far away",
        "C": "Été 42",
        "D": "",
    }
    SearchIndex(spark, tmp_path).build(wiki(spark, texts | {"Template:T": "mill"}))
    index = SearchIndex(spark, tmp_path)
    assert [title for _, title in rows(index.search("MILL"), "score", "title")] == [
        "B",
        "A",
    ]
    assert rows(index.search("Été, 42 pond"), "title", "matched") == [
        ("A", 1),
        ("C", 2),
    ]
    assert rows(index.search("été")) == rows(index.search("")) == []
