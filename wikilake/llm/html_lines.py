"""Parse HTML into visible text lines, each linked to its enclosing block element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from xxhash import xxh3_64_intdigest

# Tags grouped by their role in text extraction: prose, boilerplate, other blocks and non-text.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    """p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th figure
    figcaption section hgroup""".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BLOCK_TAGS = (
    PROSE_TAGS
    | _BOILERPLATE_TAGS
    | frozenset("body main article div center address details summary fieldset".split())
)
# Opaque elements are ignored elements that only their own end tag can close.
_OPAQUE_TAGS = frozenset(
    "title script style noscript template iframe object textarea noframes".split()
)
_IGNORED_TAGS = _OPAQUE_TAGS | frozenset(
    "svg canvas audio video button select datalist".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}
# Keywords in a class, id or role attribute that indicate ads or other boilerplate.
_ADVERT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES | frozenset(
    """alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies dialog disqus foot footer gdpr header masthead menu menubar modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply search
    share sharing sidebar signup social sponsor subscribe toolbar topbar widget""".split()
)
# False positives for those keywords: modifiers such as "has-sidebar", and the article's own header.
_ALLOWED_NAME_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)-\S+|(?:article|entry|post)[-_]+header"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS_PATTERN = re.compile(r"\d+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references this long are not valid code points and break the parser's int conversion.
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True)
class Block:
    """A block element spanning the page's lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: int
    # Hash of the tags and classes on the DOM path from the root to this element.
    path: int
    first: int
    end: int = 0
    has_class: bool = False
    is_main: bool = False
    is_furniture: bool = False


@dataclass(slots=True)
class Line:
    text: str
    block: int
    is_link: bool


@dataclass(slots=True)
class Page:
    """A parsed page with its blocks and lines in document order. The first block is the root."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    lines: list[Line] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse any string as HTML, decoding character references and collapsing whitespace per line."""
    parser = _PageParser()
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.page


def _has_name(names: str, keywords: frozenset[str]) -> bool:
    words = (
        _NAME_WORD_PATTERN.findall(_ALLOWED_NAME_PATTERN.sub("", names))
        if names
        else ()
    )
    return not keywords.isdisjoint(map(str.lower, words))


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page(blocks=[Block("", parent=0, path=0, first=0)])
        self._open, self._open_tags = [0], Counter()
        self._pieces: list[str] = []
        self._in_link = self._has_own_words = False
        # The element being skipped, if any, and the open tag counts for it and its descendants.
        self._silent_tag = ""
        self._skipped_tags = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent_tag:
            self._skipped_tags[tag] += 1
            return
        attributes = {name: value or "" for name, value in attrs}
        is_hidden = bool(attributes) and bool(
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        if tag in _BLOCK_TAGS:
            self._open_block(tag, attributes, is_hidden)
        elif tag in ("br", "hr"):
            self._end_line()
        elif tag in _VOID_TAGS:
            return
        elif (
            tag in _IGNORED_TAGS
            or is_hidden
            or _has_name(attributes.get("class", ""), _ADVERT_NAMES)
        ):
            self._silent_tag, self._skipped_tags = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._silent_tag:
            if self._skipped_tags[tag]:
                self._skipped_tags[tag] -= 1
                if not self._skipped_tags[self._silent_tag]:
                    self._silent_tag = ""
                return
            # An unclosed element is implicitly closed with its enclosing block, unless it is opaque.
            if self._silent_tag in _OPAQUE_TAGS or not self._open_tags[tag]:
                return
            self._silent_tag = ""
        if tag == "a":
            self._in_link = False
        elif tag in _BLOCK_TAGS:
            self._end_line()
            if self._open_tags[tag]:
                while self._close_block() != tag:
                    pass

    def handle_data(self, data: str) -> None:
        if not self._silent_tag:
            self._pieces.append(data)
            if not self._in_link and not self._has_own_words:
                self._has_own_words = any(map(str.isalnum, data))
        elif self._silent_tag == "title":
            self.page.title += data

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a bogus comment, as browsers do. The base class can raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        while self._open:
            self._close_block()

    def _open_block(
        self, tag: str, attributes: dict[str, str], is_hidden: bool
    ) -> None:
        self._end_line()
        blocks = self.page.blocks
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            current_tag := blocks[self._open[-1]].tag
        ) == "p" or current_tag in tags_to_close:
            self._close_block()
        parent, path_segment = self._open[-1], tag
        block = Block(tag, parent, 0, len(self.page.lines))
        block.is_main, block.is_furniture = (
            tag in ("main", "article"),
            tag in _BOILERPLATE_TAGS,
        )
        if attributes:
            classes = attributes.get("class", "")
            role = attributes.get("role", "")
            path_segment = f"{tag} {_DIGITS_PATTERN.sub('', classes)}"
            # Ignore heading ids, which are usually slugs of the heading text.
            names = f"{classes} {role} {'' if tag in HEADING_TAGS else attributes.get('id', '')}"
            block.has_class = bool(classes)
            block.is_main |= (
                role in ("main", "article")
                or attributes.get("itemprop") == "articleBody"
            )
            block.is_furniture |= is_hidden or _has_name(names, _BOILERPLATE_NAMES)
        block.path = xxh3_64_intdigest(path_segment.encode(), blocks[parent].path)
        self._open.append(len(blocks))
        self._open_tags[tag] += 1
        blocks.append(block)

    def _close_block(self) -> str:
        block = self.page.blocks[self._open.pop()]
        block.end = len(self.page.lines)
        self._open_tags[block.tag] -= 1
        return block.tag

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                is_link = not self._has_own_words and any(map(str.isalnum, text))
                self.page.lines.append(Line(text, self._open[-1], is_link))
            self._pieces, self._has_own_words = [], False
