"""URL builders for the listing and page requests that a crawl sends to a wiki's API."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    url_encode,
    when,
)

# URL templates: list a namespace, paginate a listing, and fetch a title's latest revision.
LISTING_URL = "%s?action=query&format=json&list=allpages&apnamespace=%s&aplimit=max"
CURSOR_SUFFIX = "&continue=%s&apcontinue=%s"
PAGE_URL = (
    "%s?action=query&format=json&titles=%s"
    "&prop=revisions&rvlimit=1&rvprop=content|ids|timestamp|size|sha1&rvslots=*"
)


def form_urlencode(text: Column | str) -> Column:
    """Percent-encode everything except ASCII letters, digits and ``-_.~``. Spaces become ``+``."""
    # Spark's encoder follows an older standard, which keeps "*" and escapes "~".
    escaped = replace(url_encode(text), lit("*"), lit("%2A"))
    return replace(escaped, lit("%7E"), lit("~"))


def build_listing_url(
    api_url: Column, namespace: Column, token: Column, apcontinue: Column
) -> Column:
    """Build the URL for one listing batch. The continuation ``token`` is null for the first."""
    encoded_apcontinue = form_urlencode(coalesce(apcontinue, lit("")))
    cursor_suffix = format_string(
        CURSOR_SUFFIX, form_urlencode(token), encoded_apcontinue
    )
    base_url = format_string(LISTING_URL, api_url, namespace)
    return concat(base_url, when(token.isNull(), "").otherwise(cursor_suffix))


def build_range_suffix(from_title: Column | str, to_title: Column | str) -> Column:
    """Build the query parameters that limit a listing to a title range. Null means unbounded."""
    bounds = {"&apfrom=": from_title, "&apto=": to_title}
    return concat_ws(
        "", *(concat(lit(key), form_urlencode(bounds[key])) for key in bounds)
    )


def build_page_url(api_url: Column | str, title: Column | str) -> Column:
    return format_string(PAGE_URL, api_url, form_urlencode(title))
