"""Catalog keys, listing URLs and relative URL resolution."""

import re

from shelfmill.functions.sql import literal
from shelfmill.functions.text import remove, strip

_SCHEME = r"[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?#]*+)?+"
_ORIGIN_PATH_REST = rf"(?s)\A({_ORIGIN})([^?#]*+)(.*)"
_HAS_DOT_SEGMENT = rf"\A{_ORIGIN}(?:[^?#]*/)?\.\.?(?:[/?#]|\z)"


def book_key(url: str, base_url: str) -> str:
    """Derive a book's key by trimming its URL and removing the shop's base URL."""
    return remove(strip(url), base_url)


def fetch_url(key: str, base_url: str) -> str:
    """Build the URL to fetch for a book key."""
    return f"concat({literal(base_url)}, {key})"


def extract_listing_and_page(
    url: str, base_url: str, listing_pattern: str
) -> tuple[str, str]:
    """Extract ``L`` and ``N`` from a URL starting with ``<base>/L/page-N/``; otherwise nulls."""
    pattern = rf"\A{re.escape(base_url)}/({listing_pattern})/page-([0-9]+)/"
    return (
        f"nullif({_extract_group(url, pattern, 1)}, '')",
        f"try_cast({_extract_group(url, pattern, 2)} AS bigint)",
    )


def strip_url_whitespace(url: str) -> str:
    """Remove the surrounding whitespace, tabs and line breaks that browsers ignore in a URL."""
    whitespace_pattern = literal(r"[\t\n\r]")
    return f"regexp_replace({strip(url)}, {whitespace_pattern}, '')"


def join_url(base: str, href: str) -> str:
    """Resolve ``href`` against ``base`` (RFC 3986, 5.2.2 and 5.2.3).

    Apply :func:`remove_dot_segments` to the result to finish resolving it.
    """

    def extract_base_prefix(pattern: str) -> str:
        return _extract_group(base, rf"\A{pattern}", 0)

    scheme_pattern = literal(rf"\A{_SCHEME}")
    empty_path_pattern = literal(rf"\A(?:{_SCHEME})?//[^/?#]*+(?!/)")
    prefix = f"""CASE
        WHEN {href} RLIKE {scheme_pattern} THEN ''
        WHEN startswith({href}, '//') THEN {extract_base_prefix(_SCHEME)}
        WHEN startswith({href}, '/') THEN {extract_base_prefix(_ORIGIN)}
        WHEN startswith({href}, '?') THEN {extract_base_prefix("[^?#]*")}
        WHEN startswith({href}, '#') OR {href} = '' THEN {extract_base_prefix("[^#]*")}
        WHEN {base} RLIKE {empty_path_pattern} THEN concat({extract_base_prefix(_ORIGIN)}, '/')
        ELSE {extract_base_prefix(_ORIGIN + "(?:[^?#]*/)?")}
    END"""
    return f"concat({prefix}, {href})"


def remove_dot_segments(url: str) -> str:
    """Resolve the ``.`` and ``..`` segments in a URL's path (RFC 3986, 5.2.4)."""
    origin, path, query_and_fragment = (
        _extract_group(url, _ORIGIN_PATH_REST, group) for group in (1, 2, 3)
    )
    trailing_dots_pattern = literal(r"(?:\A|/)\.\.?\z")
    segments = f"split(regexp_replace({path}, {trailing_dots_pattern}, '$0/'), '/')"
    resolved_segments = f"""aggregate({segments}, CAST(array() AS array<string>), (kept, segment) -> CASE
        WHEN segment NOT IN ('.', '..') THEN concat(kept, array(segment))
        WHEN segment = '.' OR size(kept) = 0 OR kept = array('') THEN kept
        ELSE slice(kept, 1, size(kept) - 1)
    END)"""
    normalized_url = (
        f"concat({origin}, array_join({resolved_segments}, '/'), {query_and_fragment})"
    )
    return f"if({url} RLIKE {literal(_HAS_DOT_SEGMENT)}, {normalized_url}, {url})"


def _extract_group(text: str, pattern: str, group: int) -> str:
    return f"regexp_extract({text}, {literal(pattern)}, {group})"
