"""String trimming and strict numeric parsing."""

from shelfmill.functions.sql import literal

# The code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace. ``trim`` alone removes only U+0020."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def remove(text: str, phrase: str) -> str:
    """Remove every occurrence of ``phrase``, in one pass."""
    return f"replace({text}, {literal(phrase)}, '')"


def drop_last(text: str, count: int) -> str:
    """Drop the last ``count`` characters, returning an empty string if none remain."""
    return f"reverse(substring(reverse({text}), {count + 1}))"


def to_int(text: str) -> str:
    """Parse an optional sign and ASCII digits as a 32-bit integer; anything else is null."""
    return f"try_cast({_extract_full_match(text, _INTEGER)} AS int)"


def to_decimal(text: str) -> str:
    """Parse an optional sign and ASCII digits with at most one decimal point as a double.

    Anything else is null. A plain cast would also accept ``1e3``, ``NaN`` and ``12d``.
    """
    return f"try_cast({_extract_full_match(text, _DECIMAL)} AS double)"


def _extract_full_match(text: str, pattern: str) -> str:
    """Return the full match of ``pattern``, ignoring surrounding whitespace; otherwise null."""
    anchored_pattern = literal(rf"(?U)\A\s*+({pattern})\s*+\z")
    return f"get(regexp_extract_all({text}, {anchored_pattern}, 1), 0)"
