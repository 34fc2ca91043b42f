"""Derive content hints from an HTML element's tag, ARIA role, class and id."""

import re
from collections.abc import Mapping

HIDDEN = "hidden"
COMMENTS = "comments"
BOILERPLATE = "furniture"
ARTICLE = "article"
MAIN = "main"

# HTML tags and ARIA roles, grouped by content hint.
_TAGS = {
    HIDDEN: "audio button canvas datalist head iframe noscript object script select style svg "
    "template textarea title video",
    BOILERPLATE: "aside dialog footer form header menu nav",
    ARTICLE: "article",
    MAIN: "main",
}
_ROLES = {
    BOILERPLATE: "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search toolbar",
    ARTICLE: "article",
    MAIN: "main",
}
# Keywords commonly found in the classes and ids of comment sections and boilerplate.
_WORDS = {
    COMMENTS: "comment commentlist comments discussion disqus replies reply respond responses",
    BOILERPLATE: "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "consent cookie cookies copyright foot footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo recommended related share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget",
}
_BY_TAG, _BY_ROLE, _BY_WORD = (
    {name: hint for hint, names in table.items() for name in names.split()}
    for table in (_TAGS, _ROLES, _WORDS)
)

_INVISIBLE_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
# State and taxonomy classes such as "has-sidebar" or "tag-cookies" do not describe the element.
_STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes and ids on these tags describe the whole page or repeat the heading text.
_NAME_HINT_EXEMPT_TAGS = frozenset("html body main h1 h2 h3 h4 h5 h6".split())


def classify_element(tag: str, attributes: Mapping[str, str | None]) -> str | None:
    """Return the element's content hint (one of the five constants above), or None."""
    tag_hint = _BY_TAG.get(tag)
    if not attributes or tag_hint == HIDDEN or tag in ("html", "body"):
        return tag_hint
    if "hidden" in attributes or _INVISIBLE_STYLE.search(attributes.get("style") or ""):
        return HIDDEN
    hints = {tag_hint, _BY_ROLE.get(attributes.get("role"))}
    if attributes.get("itemprop") == "articleBody":
        hints.add(ARTICLE)
    if tag not in _NAME_HINT_EXEMPT_TAGS:
        class_and_id = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        words = _WORD.findall(_STATE_CLASS_PATTERN.sub("", class_and_id))
        hints.update(_BY_WORD.get(word.lower()) for word in words)
    return next(
        (hint for hint in (COMMENTS, BOILERPLATE, ARTICLE, MAIN) if hint in hints), None
    )
