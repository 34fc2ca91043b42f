"""Cleaners that parse text from shop pages into typed values.

Each returns null for null or unparseable input and never raises. Several rely on the shop's fixed
wording to slice by position and do not validate the result; their docstrings note the edge cases.
"""

from shelfmill.functions.sql import literal
from shelfmill.functions.text import drop_last, remove, strip, to_decimal, to_int

NO_BREAK_SPACE = "\xa0"

# Wording on the shop's pages: the markers around a page count, the abbreviation for "year"
# with whatever character follows it, and the caption of the button that ends a list.
PAGE_COUNT_PATTERN = r"Объем:([^\n]+?)стр"
YEAR_MARK_PATTERN = r"г[^\n]"
EDIT_CAPTION = "Редактировать"


def comma_decimal(text: str) -> str:
    """Parse a number with a decimal comma or point: ``4,7`` becomes 4.7."""
    return to_decimal(f"replace({text}, ',', '.')")


def price(text: str, phrase: str) -> str:
    """Parse the price from button text such as ``<phrase> 1 299,50 ₽``.

    The last two characters are assumed to be a space and the currency symbol, so
    ``349₽`` becomes 34.
    """
    amount = drop_last(strip(remove(text, phrase)), 2)
    return comma_decimal(remove(amount, " "))


def subscription_price(text: str, phrase: str) -> str:
    """Parse like :func:`price`, but return 0 ("included") for text shorter than ``phrase``."""
    return f"if(length({text}) < {len(phrase)}, 0D, {price(text, phrase)})"


def grouped_count(text: str) -> str:
    """Parse an integer that may use regular spaces as thousands separators: ``12 345``."""
    return to_int(remove(text, " "))


def extract_page_count_text(text: str) -> str:
    """Extract the text between the page count markers, or null if they are missing."""
    return f"nullif(regexp_extract({text}, {literal(PAGE_COUNT_PATTERN)}, 1), '')"


def age_limit(text: str) -> str:
    """Parse an age rating: ``16+`` becomes 16."""
    return to_int(remove(text, "+"))


def trailing_year(text: str) -> str:
    """Parse the year at the end of a date: ``14 марта 2020`` becomes 2020."""
    return to_int(f"substring({text}, -4)")


def file_size(text: str) -> str:
    """Parse the number before a space and a two-letter unit: ``12 MB`` becomes 12.

    Units are not converted.
    """
    return to_int(drop_last(text, 3))


def parse_fuzzy_year(text: str) -> str:
    """Parse the last year from a free-form date or range.

    A value of six or seven characters is treated as an abbreviated range and uses the start
    year's century: ``1863-69`` becomes 1869, and therefore ``1999-01`` becomes 1901.
    """
    cleaned = strip(f"regexp_replace({text}, {literal(YEAR_MARK_PATTERN)}, '')")
    short_range_pattern = literal(r"(?s)\A(..).{2,3}(..)\z")
    return trailing_year(f"regexp_replace({cleaned}, {short_range_pattern}, '$1$2')")


def prose(text: str, boilerplate: str | None = None) -> str:
    """Replace non-breaking spaces with regular spaces and remove ``boilerplate``, if given."""
    normalized = f"replace({text}, {literal(NO_BREAK_SPACE)}, ' ')"
    return remove(normalized, boilerplate) if boilerplate else normalized


def comma_list(text: str) -> str:
    """Split on commas, strip each item, then remove the edit button caption from the last."""
    parts = f"split({text}, ',')"
    leading = (
        f"transform(slice({parts}, 1, size({parts}) - 1), piece -> {strip('piece')})"
    )
    last = remove(strip(f"substring_index({text}, ',', -1)"), EDIT_CAPTION)
    return f"concat({leading}, array({last}))"


def strip_label(item: str, label: str) -> str:
    """Return the stripped value of a ``Label: value`` item."""
    return strip(remove(item, f"{label}:"))


def filter_by_label(items: str, label: str) -> str:
    """Filter an array to the items that start with ``label``, preserving order."""
    return f"filter({items}, item -> startswith(item, {literal(label)}))"


def extract_labelled_value(items: str, label: str) -> str:
    """Return the value of the last item that starts with ``label``, or null if there is none."""
    return strip_label(f"try_element_at({filter_by_label(items, label)}, -1)", label)


def last_readable_year(items: str, label: str) -> str:
    """Return the last non-null :func:`parse_fuzzy_year` of items from :func:`filter_by_label`."""
    years = (
        f"transform({items}, item -> {parse_fuzzy_year(strip_label('item', label))})"
    )
    return f"try_element_at(array_compact({years}), -1)"
