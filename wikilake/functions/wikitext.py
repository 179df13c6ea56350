"""Extract links, category tags, template calls, citations and words from wikitext.

The patterns use possessive quantifiers, so each runs in time linear in the length of the text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    left,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    when,
)

CATEGORY_PREFIX = "Category:"
TEMPLATE_PREFIX = "Template:"

TEMPLATE_CALL_PATTERN = r"\{\{(?<!\{\{\{)([^\[\]{}|<>#:]*+)(?=\||\}\})"

_LINK_TARGET_PATTERN = r"([^\[\]{}|<>\n]*+)(?=\||\]\])"
# A category link adds the page to that category, unless a leading colon makes it an ordinary link.
_CATEGORY_PREFIX_PATTERN = r"[ _]*+[Cc]ategory:"
_PAGE_LINK_PATTERN = rf"\[\[(?!{_CATEGORY_PREFIX_PATTERN}){_LINK_TARGET_PATTERN}"
_CATEGORY_TAG_PATTERN = rf"\[\[(?={_CATEGORY_PREFIX_PATTERN}){_LINK_TARGET_PATTERN}"
_FULL_CATEGORY_TAG_PATTERN = rf"{_CATEGORY_TAG_PATTERN}(?:[^\[\]\n]*+\]\])?"
_REDIRECT_PATTERN = rf"\A#(?i:REDIRECT) *+\[\[{_LINK_TARGET_PATTERN}"
# Match the host in a lookahead, because it may contain the start of the next citation.
_CITATION_PATTERN = r"(?i)h(?=ttp(s?://[a-z0-9.\-]*+))"
_WORD_PATTERN = r"[\p{L}0-9]++"


def wikitext(text: Column, content_model: Column) -> Column:
    """Return the text if it is wikitext, or '' for other content models, which have no markup."""
    return when(content_model == "wikitext", text).otherwise("")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def clean_name(name: Column) -> Column:
    """Normalize a name to a page title: drop the section anchor, collapse spaces and capitalize."""
    collapsed = regexp_replace(substring_index(name, "#", 1), r"[ _\n]++", " ")
    trimmed = rtrim(ltrim(collapsed, lit(" :")))
    return transform(array(trimmed), _capitalize)[0]


def _capitalize(name: Column) -> Column:
    initial = translate(left(name, lit(1)), ascii_lowercase, ascii_uppercase)
    return concat(initial, substr(name, lit(2)))


def redirect_target(text: Column) -> Column:
    """Return the target title of a redirect, or null if the text is not a redirect."""
    target = clean_name(regexp_extract(text, _REDIRECT_PATTERN, 1))
    return when(text.startswith("#"), nullif(target, lit("")))


def link_targets(text: Column) -> Column:
    """Extract the targets of all page links, including duplicates."""
    names = regexp_extract_all(text, lit(_PAGE_LINK_PATTERN), 1)
    return array_remove(transform(names, clean_name), "")


def category_targets(text: Column) -> Column:
    """Extract the targets of all category tags, including duplicates."""
    return transform(
        regexp_extract_all(text, lit(_CATEGORY_TAG_PATTERN), 1), clean_name
    )


def template_targets(text: Column) -> Column:
    """Extract the targets of all template calls, including nested calls and duplicates."""
    names = regexp_extract_all(text, lit(TEMPLATE_CALL_PATTERN), 1)
    return array_remove(transform(names, template_title), TEMPLATE_PREFIX)


def template_title(name: Column) -> Column:
    return concat(lit(TEMPLATE_PREFIX), clean_name(name))


def strip_category_tags(text: Column) -> Column:
    return regexp_replace(text, _FULL_CATEGORY_TAG_PATTERN, " ")


def citations(text: Column) -> Column:
    """Extract ``(host, secure)`` for every HTTP(S) URL. The host is lowercased and may be empty."""
    return transform(
        regexp_extract_all(text, lit(_CITATION_PATTERN), 1),
        lambda url_suffix: struct(
            rtrim(ascii_lower(substring_index(url_suffix, "/", -1)), lit(".")).alias(
                "host"
            ),
            (~url_suffix.startswith(":")).alias("secure"),
        ),
    )


def words(text: Column) -> Column:
    """Tokenize the text into runs of letters and ASCII digits, in order, lowercasing only A-Z."""
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)
