"""Tests for main text extraction from web pages. All sites are synthetic."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.support import generate_prose
from tests.support import rows
from wikilake.llm.html_lines import parse_page
from wikilake.llm.main_text import longest_common_subsequence, extract_main_text
from wikilake.llm.queries import page_texts
from wikilake.llm.tables import TABLES, read_table
from wikilake.session import create_local_df

SHARED_SENTENCE = "Every article here ends with this sentence."
TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav><a href="/">{noise}</a></nav><main><article>
        <header><h1>{title}</h1></header>{body}<div class="shareBar">{noise}</div>
        <form><label>Mail</label></form></article>
        <section id="comments"><article><p>{long_noise}</p></article></section></main>
        <aside><article><p>{noise}</p></article></aside><footer>{noise}</footer>""",
    "named": """<form><div class="page with-sidebar"><div class="cookie-notice">{noise}</div>
        <div class="post"><h1>{title}</h1><div class="text">{body}</div></div>
        <div class="sidebar">{long_noise}</div></div></form>""",
    "nameless": """<div class="a"><div class="b">Welcome to our site</div>
        <div class="c"><a href="/x">{noise}</a></div><div class="k">{noise}</div>
        <div class="d"><h1>{title}</h1>{body}<div class="e">Tell a friend</div></div>
        <div class="f"><div class="g"><p>{long_noise}</p></div></div>
        <div class="h">We use cookies.</div></div>""",
    "boxes in the article": """<title>{title} | Site</title><h1>Site</h1><div class="a">
        <div class="t"><h2>{title}</h2></div><div class="b">{noise}</div>{body}
        <p><span class="ad">{noise}</span></p><div class="c"><h3>What readers say</h3>
        <div class="d"><p>{noise}</p></div><div class="d"><p>{long_noise}</p></div></div></div>""",
    "head apart": """<div class="a"><div class="entry-header"><h1>{title}</h1></div>
        <div class="b">{body}</div></div><div class="c">{noise}</div>""",
    "outweighed": """<div class="a"><h1>{title}</h1>{body}</div>
        <div class="b">"""
    + "<p>{long_noise}" * 8,
    "table": """<table><tr><td>Home<td>About us<tr><td>{noise}<td><h2>{title}</h2>{body}
        <tr><td>All rights reserved</table>""",
    "flat": "<p>Welcome to our site</p><p>Home | About</p><p>{title}</p>{body}<p>We use cookies.",
}


def pages(spark, raw_pages):
    records = (
        {"page_id": n, "url": url, "html": page}
        for n, (url, page) in enumerate(raw_pages)
    )
    return create_local_df(spark, records, TABLES["pages"])


def generate_site_pages(template, count):
    """Yield ``((url, html), expected_article)`` for each page of a synthetic site."""
    for i in range(count):
        lines = [
            f"Story {i}",
            *(generate_prose(10 * i + line, 40) for line in range(3)),
        ]
        lines.insert(2 if template == "flat" else 4, SHARED_SENTENCE)
        page = TEMPLATES[template].format(
            title=lines[0],
            body="".join(f"<p>{line}</p>" for line in lines[1:]),
            noise=generate_prose(1000 + i, 6),
            long_noise=generate_prose(2000 + i, 90),
        )
        yield (f"https://{template}.example/news/{i}", page), "\n".join(lines)


@pytest.mark.parametrize("template", TEMPLATES)
def test_removes_boilerplate_and_preserves_full_article(spark, template):
    raw_pages, articles = zip(*generate_site_pages(template, 30))
    assert rows(extract_main_text(pages(spark, raw_pages)), "page_id", "text") == list(
        enumerate(articles)
    )


def test_pairs_page_with_nearest_path_on_same_host_excluding_duplicates(spark):
    urls = [
        "http://a.example/blog/1",
        "https://A.example/blog/2#top",
        "http://a.example/shop/1",
        "http://a.example/shop/2?page=1",
        "http://a.example/shop/2?page=1&copy",
        "http://b.example/shop/2",
        None,
        "/shop/3",
    ]
    raw_pages = [(url, f"<p>Menu<p>Text {n - (n == 4)}") for n, url in enumerate(urls)]
    assert rows(
        extract_main_text(pages(spark, raw_pages)), "page_id", "neighbour_id", "text"
    ) == [
        (0, 1, "Text 0"),
        (1, 0, "Text 1"),
        (2, 3, "Text 2"),
        (3, 2, "Text 3"),
        (4, 2, "Text 3"),
        *((page_id, None, f"Menu\nText {page_id}") for page_id in (5, 6, 7)),
    ]


def test_duplicates_spanning_range_partitions_pair_with_nearest_distinct_page(spark):
    raw_pages = [
        ("http://a.example/blog/1", "<p>Menu<p>Text 0"),
        ("http://a.example/shop/4", "<p>Menu<p>Text 1"),
        *(
            (f"http://a.example/shop/3?utm={n}", "<p>Menu<p>Text 3")
            for n in range(1200)
        ),
        *((f"http://b.example/?utm={n}", "<p>Menu<p>Alone") for n in range(3)),
    ]
    assert rows(
        extract_main_text(pages(spark, raw_pages)), "page_id", "neighbour_id", "text"
    ) == [
        (0, 2, "Text 0"),
        (1, 1001, "Text 1"),
        *((page_id, 1, "Text 3") for page_id in range(2, 1202)),
        *((page_id, None, "Menu\nAlone") for page_id in range(1202, 1205)),
    ]


def test_removes_boilerplate_from_duplicated_recrawls_with_different_ads(strained):
    (other, other_article), ((url, page), article) = generate_site_pages(
        "boxes in the article", 2
    )
    recrawls = [
        (url, page.replace(generate_prose(1001, 6), generate_prose(3000 + n, 6)))
        for n in range(12)
    ]
    df = pages(strained, [other, *recrawls])
    expected = [
        (0, 1, other_article),
        *((page_id, 0, article) for page_id in range(1, 13)),
    ]
    result = extract_main_text(df.union(df).union(df))
    assert rows(result, "page_id", "neighbour_id", "text") == sorted(expected * 3)


def test_neighbour_search_skips_blank_and_superset_pages(spark):
    supersets = [f"<p>Menu<p>Story<p>Remark {n}" for n in range(6)]
    texts = [
        None,
        "<p>Menu<p>Story",
        "<div></div>",
        *supersets,
        "<p>Menu<p>Other",
        "<p>Menu",
    ]
    raw_pages = [(f"http://a.example/{n:02d}", text) for n, text in enumerate(texts)]
    result = rows(
        extract_main_text(pages(spark, raw_pages)), "page_id", "neighbour_id", "text"
    )
    assert result[:4] == [
        (0, None, ""),
        (1, 9, "Story"),
        (2, None, ""),
        (3, 4, "Remark 0"),
    ]
    assert result[-2:] == [(9, 8, "Other"), (10, None, "Menu")]


def test_handles_edge_case_markup_duplicates_and_column_name_collisions(spark):
    cases = {
        None: "",
        "": "",
        "just  text": "just text",
        "<p>a &amp;lt; b&#33; caf&eacute;\n\t<b>bo</b>ld<br>next": "a &lt; b! café bold\nnext",
        '<script>x="</p><p>no"</script><!-- <p>no --><style>p{}</style><p>yes': "yes",
        '<p hidden>no</p><p>a<span style="display: none">no</p><p>b</b></div>': "a\nb",
        "<![oops]><p>a < b &#" + "9" * 5000 + ";": "a < b \N{REPLACEMENT CHARACTER}",
        "<div>" * 20_000 + "deep": "deep",
        "<article>" + "<p>line" * 50_000: "\n".join(["line"] * 50_000),
    }
    df = pages(spark, ((f"http://h{n}.example/", page) for n, page in enumerate(cases)))
    df = df.withColumns({name: lit(1) for name in ("text", "host", "range", "side")})
    result = rows(extract_main_text(df.union(df)), "page_id", "text")
    assert result == sorted([*enumerate(cases.values())] * 2)


@pytest.mark.parametrize(
    "left_open", ["<button>Menu", "<svg><path>", "<select><option>English"]
)
def test_unclosed_control_does_not_drop_subsequent_text(left_open):
    page = parse_page(f"<div>{left_open}</div><p>The story</p>")
    assert [line.text for line in page.lines] == ["The story"]


def test_blocks_nested_in_ad_do_not_close_ad_or_parent_block():
    page = parse_page(
        '<div><p>One</p><a class="ad"><div>Buy</div> now</a><p>Two</p></div>'
    )
    assert [line.text for line in page.lines] == ["One", "Two"]
    assert (page.blocks[1].first, page.blocks[1].end) == (0, 2)


@settings(max_examples=500, derandomize=True, database=None, deadline=None)
@given(*[st.lists(st.integers(0, 5), max_size=20)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    lcs_lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            skip_length = max(lcs_lengths[i][j + 1], lcs_lengths[i + 1][j])
            lcs_lengths[i + 1][j + 1] = max(
                lcs_lengths[i][j] + (left_item == right_item), skip_length
            )
    positions = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_lengths[-1][-1]
    assert all(left[position] in right_iter for position in positions)


@settings(max_examples=500, derandomize=True, database=None, deadline=None)
@given(
    st.lists(
        st.sampled_from([*"<>/!-[]&#;=\"' x", "<p>", "</div>", "<li", "<svg", "CDATA["])
    )
)
def test_parses_arbitrary_text(fragments):
    page = parse_page("".join(fragments))
    assert all(block.first <= block.end <= len(page.lines) for block in page.blocks)


def test_sample_main_text_matches_article_elements(spark, sample):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    input_pages = rows(read_table(spark, sample, "pages"), "page_id", "html")
    expected = [(page_id, extract_article(page)) for page_id, page in input_pages]
    assert rows(page_texts(spark, sample), "page_id", "text") == expected
