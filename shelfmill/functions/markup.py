"""Regex patterns for HTML markup, and a class token check that runs in the JVM.

The patterns behave the same in Java and Python when DOTALL is enabled, so the page filter and
the field extractor agree on element boundaries. Possessive quantifiers keep matching linear on
malformed pages.
"""

import re

from shelfmill.functions.sql import literal

SPACE = r" \t\n\r\f"
TAG_NAME = rf"[A-Za-z][^{SPACE}/>]*+"
ATTRIBUTE_NAME = rf"[^{SPACE}/>=]++"
EQUALS = rf"[{SPACE}]*+=[{SPACE}]*+"
ATTRIBUTE_VALUE = rf"""(?:"[^"]*+"?+|'[^']*+'?+|[^{SPACE}>]*+)"""

# Everything in a tag after its name. A ">" inside a quoted value does not close the tag.
ATTRIBUTES = rf"[^>=]*+(?:{EQUALS}{ATTRIBUTE_VALUE}[^>=]*+)*+"

_PAGE_END = r"(?!.)"
_RAW_TEXT = "|".join(
    rf"(?i:{tag})(?=[{SPACE}/>]){ATTRIBUTES}>.*?(?=</(?i:{tag})[{SPACE}/>]|{_PAGE_END})"
    for tag in ("script", "style")
)
_TAG = rf"/?{TAG_NAME}{ATTRIBUTES}>?+"
_COMMENT = rf"!--(?:-?>|.*?(?:--!?>|{_PAGE_END}))"
_DECLARATION = r"[!?/][^>]*+>?+"

# One markup token, possibly truncated at the end of the page. A script or style start tag is
# matched together with its content, which is never treated as markup.
MARKUP = rf"<(?>{_RAW_TEXT}|{_TAG}|{_COMMENT}|{_DECLARATION})"


def has_class(html: str, token: str) -> str:
    """Check whether any element on the page has the class token. False for a null page.

    Occurrences in text, comments, scripts, styles or other attributes are ignored. Only pages
    that contain the token as a substring are scanned tag by tag.
    """
    escaped_token = re.escape(token)
    separator = rf"[{SPACE}/]*+"
    class_value = "|".join(
        [
            rf"{q}(?:[^{q}]*[{SPACE}])?{escaped_token}(?:[{SPACE}][^{q}]*+)?{q}"
            for q in "\"'"
        ]
        + [rf"{escaped_token}(?=[{SPACE}>])"]
    )
    other_attr = rf"{separator}(?!(?i:class)[{SPACE}/>=]){ATTRIBUTE_NAME}(?:{EQUALS}{ATTRIBUTE_VALUE})?+"
    target_tag = rf"<{TAG_NAME}(?:{other_attr})*+{separator}(?i:class){EQUALS}(?>{class_value}){ATTRIBUTES}>"
    pattern = rf"(?s)\A[^<]*+(?:(?!{target_tag})(?>{MARKUP}|<)[^<]*+)*+{target_tag}"
    has_match = (
        f"contains({html}, {literal(token)}) AND {html} RLIKE {literal(pattern)}"
    )
    return f"({html} IS NOT NULL AND {has_match})"
