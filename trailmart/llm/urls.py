"""Column expressions for parsing and normalizing URLs, and for extracting URL aliases from HTML."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    translate,
    trim,
    when,
)

# Tracking query parameters, and host prefixes that only select a variant of the same site.
_TRACKING_PARAM_PATTERN = r"^(utm_\w*|gclid|fbclid|msclkid|ref)(=|\z)|^\z"
_HOST_PREFIX_PATTERN = r"^(www|m)\.(?=.*\.)"

_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to the next ``/``, ``?`` or ``#``; empty if absent."""
    return translate(
        _extract_or_empty(url, "://([^/?#]*)"),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment; empty if absent."""
    return _extract_or_empty(url, "://[^/?#]*([^?#]*)")


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs compare equal; return null if it has no host.

    Resolves dot segments and removes the scheme, credentials, default port, ``www`` or ``m`` prefix, empty segments,
    index filename, tracking parameters and fragment. The remaining query parameters are sorted.
    """

    def resolve_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(0)))
        return when(segment == "..", parent).otherwise(array_append(segments, segment))

    host = regexp_replace(
        regexp_replace(extract_host(url), r"^.*@|\.?(:(80|443))?\z", ""),
        _HOST_PREFIX_PATTERN,
        "",
    )
    segments = split(
        regexp_replace(extract_path(url), r"/index\.(html?|php)\z", ""), "/"
    )
    path = aggregate(
        F.filter(segments, lambda segment: ~segment.isin("", ".")),
        array().cast("array<string>"),
        resolve_segment,
    )
    query = sort_array(
        F.filter(
            split(_extract_or_empty(url, r"^[^?#]*\?([^#]*)"), "&"),
            lambda param: ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    normalized = concat(
        host, lit("/"), array_join(path, "/"), lit("?"), array_join(query, "&")
    )
    return when(extract_host(url) != "", normalized)


def extract_aliases(url: Column, html: Column) -> Column:
    """Extract the absolute URLs of canonical links and meta refresh redirects, ignoring comments and scripts."""

    def extract_target(tag: Column) -> Column:
        is_canonical = tag.rlike(r"(?i)^link") & _extract_attribute(tag, "rel").rlike(
            r"(?i)(^|\s)canonical(\s|$)"
        )
        is_refresh = tag.rlike(r"(?i)^meta") & (
            lower(_extract_attribute(tag, "http-equiv")) == "refresh"
        )
        refresh_url = _extract_or_empty(
            _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*['"]?([^'"]*)"""
        )
        raw_target = when(is_canonical, _extract_attribute(tag, "href")).when(
            is_refresh, refresh_url
        )
        return replace(trim(raw_target), lit("&amp;"), lit("&"))

    tags = array_remove(regexp_extract_all(html, lit(_HTML_TAG_PATTERN), 1), "")
    return transform(
        F.filter(transform(tags, extract_target), lambda target: target != ""),
        lambda target: _resolve_url(url, target),
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    origin = _extract_or_empty(base, "^([^:]*://[^/?#]*)")
    prefix = (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), "")
        .when(reference.startswith("//"), _extract_or_empty(base, "^([^:]*:)"))
        .when(reference.startswith("/"), origin)
        .when(reference.startswith("?"), _extract_or_empty(base, "^([^?#]*)"))
        .when(reference.startswith("#"), _extract_or_empty(base, "^([^#]*)"))
        .otherwise(
            concat(origin, _extract_or_empty(extract_path(base), "^(.*)/"), lit("/"))
        )
    )
    return concat(prefix, reference)


def _extract_attribute(tag: Column, name: str) -> Column:
    value = _extract_or_empty(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s"']+)""")
    return regexp_replace(value, """^["']""", "")


def _extract_or_empty(text: Column, pattern: str) -> Column:
    return coalesce(regexp_extract(text, pattern, 1), lit(""))
