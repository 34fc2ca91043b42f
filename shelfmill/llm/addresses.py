"""Extract the URL components used to group pages. Missing components are null."""

from shelfmill.functions.sql import literal

_AUTHORITY = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?"

# Second-level labels used under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL = "ac|co|com|edu|gov|net|org"


def host(url: str) -> str:
    """Extract the lowercase hostname, without user info, port or trailing dot."""
    return _extract_group(f"lower({url})", _AUTHORITY + r"([^/?#:\s]*[^/?#:\s.])")


def domain(host_name: str) -> str:
    """Extract the registered domain from a hostname."""
    return _extract_group(
        host_name, rf"(?:^|\.)([^.]+\.(?:(?:{_SECOND_LEVEL})\.[a-z]{{2}}|[^.]+))$"
    )


def suffix(host_name: str) -> str:
    """Extract the top-level domain from a hostname; null for an IP address."""
    return _extract_group(host_name, r"\.([a-z][^.]*)$")


def section(url: str) -> str:
    """Extract the first directory in the URL path."""
    return _extract_group(url, _AUTHORITY + r"[^/?#]*/([^/?#]+)/")


def _extract_group(text: str, pattern: str) -> str:
    return f"nullif(regexp_extract({text}, {literal(pattern)}, 1), '')"
