"""Column expressions for parsing, normalizing and resolving URLs."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    translate,
    when,
)

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
# Query parameters that track the traffic source and do not affect page content.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w*|fbclid|gclid|ref)=[^&]*&?"


def extract_host(url: Column) -> Column:
    """Extract the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Both host and path are empty if the URL is null or has no ``://``.
    """
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize URL variants that servers commonly redirect to each other.

    Strips the scheme, ``www.``, a default port, a trailing slash, tracking parameters and the
    fragment. Returns null if the URL has no host.
    """
    host = regexp_replace(extract_host(url), r"^www\.|\.?(?::80|:443)?\z", "")
    path = regexp_replace(extract_path(url), r"/\z", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return concat(nullif(host, lit("")), path, query)


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against the URL ``base``, returning null if it is not a web address."""
    origin = regexp_extract(base, "^.*?://[^/?#]*", 0)
    base_dir = regexp_extract(extract_path(base), "^(.*)/", 1)
    link_path = regexp_extract(link, "^[^?#]*", 0)
    path = (
        when(link_path == "", extract_path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, lit("/"), link_path))
    )
    suffix = regexp_extract(link, "(?s)[?#].*", 0)
    suffix = when(
        link.startswith("#") | (link == ""), _extract_url_part(base, 3)
    ).otherwise(suffix)
    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:") | (origin == ""), None)
        .when(link.startswith("//"), concat(substring_index(base, "//", 1), link))
        .otherwise(concat(origin, _remove_dot_segments(path), suffix))
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_extract(acc, "^(.*)/", 1))
            .otherwise(concat(acc, lit("/"), segment))
        )

    segments = regexp_extract_all(
        regexp_replace(path, r"/\.\.?\z", "$0/"), lit("/([^/]*)"), 1
    )
    return aggregate(segments, lit(""), apply_segment)
