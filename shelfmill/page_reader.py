"""HTML selectors and their evaluation, the only step that runs in Python.

Matching end tags to start tags requires a stack, which Spark expressions lack. This module only
returns raw strings; filtering, casting and link resolution stay in Spark.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache
from html import unescape
from typing import NamedTuple, Self

from shelfmill.functions import markup
from shelfmill.functions.markup import SPACE

_MARKUP = re.compile(f"({markup.MARKUP})", re.DOTALL)
_TAG = re.compile(rf"<(/?)({markup.TAG_NAME})({markup.ATTRIBUTES})>(.*)", re.DOTALL)
_ATTRIBUTE = re.compile(
    rf"({markup.ATTRIBUTE_NAME})(?:{markup.EQUALS}({markup.ATTRIBUTE_VALUE}))?"
)
# In an attribute, "&copy=1" is a query parameter and not an entity.
_ATTRIBUTE_ENTITY = re.compile(r"&#\w+;?|&\w+;|&amp(?![\w=])")
_CLASS_TOKEN = re.compile(rf"[^{SPACE}]+")

# HTML elements that never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)


class Match(NamedTuple):
    """An element predicate. One class name matches a token; several match the whole attribute."""

    tag: str | None
    classes: str | None
    attributes: tuple[tuple[str, str], ...]

    def accepts(self, tag: str, attribute_text: str) -> bool:
        if self.tag not in (None, tag) or (self.classes or "") not in attribute_text:
            return False
        if not self.classes and not self.attributes:
            return True
        parsed_attrs = _parse_attributes(attribute_text)
        class_attr = parsed_attrs.get("class", "")
        class_matches = self.classes in (
            None,
            class_attr,
            *_CLASS_TOKEN.findall(class_attr),
        )
        return class_matches and all(
            parsed_attrs.get(name) == value for name, value in self.attributes
        )


class Selector(NamedTuple):
    """An element path, built from ``PAGE``: ``PAGE.first("nav").every("a").value_of("href")``.

    Each step searches only the descendants of the previous step's matches. The result is an
    element's text, or a list if any step is :meth:`every`.
    """

    steps: tuple[tuple[Match, int | None], ...] = ()
    attribute: str | None = None

    def first(
        self, tag: str | None = None, classes: str | None = None, **attributes: str
    ) -> Self:
        """Select the first matching descendant."""
        return self.nth(1, tag, classes, **attributes)

    def every(
        self, tag: str | None = None, classes: str | None = None, **attributes: str
    ) -> Self:
        """Select all matching descendants, in document order."""
        return self.nth(None, tag, classes, **attributes)

    def nth(
        self,
        n: int | None,
        tag: str | None = None,
        classes: str | None = None,
        **attributes: str,
    ) -> Self:
        """Select the ``n``-th matching descendant (1-based)."""
        if n is not None and n < 1:
            raise ValueError(f"Matches are counted from 1, not {n}")
        required_attrs = tuple(
            (name.lower(), value) for name, value in attributes.items()
        )
        return self._replace(
            steps=(
                *self.steps,
                (Match(tag and tag.lower(), classes, required_attrs), n),
            )
        )

    def value_of(self, attribute: str) -> Self:
        """Extract this attribute instead of the text. Elements without it are skipped."""
        return self._replace(attribute=attribute.lower())

    @property
    def is_list(self) -> bool:
        return any(n is None for _, n in self.steps)


PAGE = Selector()


class PageReader:
    """Applies selectors to pages, scanning each page once.

    A page is tokenized into markup and the text segments around it. An element is identified by
    the 1-based position of its start tag, and its content is ``texts[pos:ends[pos]]``.
    """

    def __init__(self, selectors: Sequence[Selector]):
        self._matches = list(
            {match for selector in selectors for match, _ in selector.steps}
        )
        self._selectors = []
        for selector in selectors:
            steps = [(self._matches.index(match), n) for match, n in selector.steps]
            self._selectors.append((steps, selector.attribute, selector.is_list))
        # A site's pages share a template, so most tags are cache hits.
        self._describe = lru_cache(maxsize=2048)(self._describe_tag)

    def read(self, html: str | None) -> tuple[str | list[str] | None, ...]:
        tokens = _MARKUP.split(html or "")
        texts, tags = tokens[::2], tokens[1::2]
        match_positions, ends = self._scan(tags, texts)
        results = []
        for steps, attribute, is_list in self._selectors:
            positions = [0]
            for match_id, n in steps:
                scopes, positions, candidates = positions, [], match_positions[match_id]
                for scope in scopes:
                    low = bisect_right(candidates, scope)
                    high = bisect_left(candidates, ends[scope])
                    positions += (
                        candidates[low + n - 1 : min(low + n, high)]
                        if n
                        else candidates[low:high]
                    )
            if attribute:
                element_attrs = (
                    _parse_attributes(_TAG.match(tags[pos - 1])[3]) for pos in positions
                )
                values = [
                    attributes[attribute]
                    for attributes in element_attrs
                    if attribute in attributes
                ]
            else:
                values = [
                    "".join(map(unescape, texts[pos : ends[pos]])) for pos in positions
                ]
            results.append(values if is_list else values[0] if values else None)
        return tuple(results)

    def _scan(
        self, tags: list[str], texts: list[str]
    ) -> tuple[list[list[int]], list[int]]:
        """Return the matching positions for each predicate and the end position of each element.

        An end tag also closes any unclosed descendants, and is ignored if no element with that
        name is open.
        """
        match_positions = [[] for _ in self._matches]
        ends = [len(texts)] * len(texts)
        stack, n_open = [], defaultdict(int)
        for pos, (start_tag, end_tag, match_ids, script) in enumerate(
            map(self._describe, tags), 1
        ):
            if end_tag:
                popped_tag = None
                while popped_tag != end_tag and n_open[end_tag]:
                    popped_tag, start = stack.pop()
                    n_open[popped_tag] -= 1
                    ends[start] = pos
                continue
            for match_id in match_ids:
                match_positions[match_id].append(pos)
            if start_tag:
                stack.append((start_tag, pos))
                n_open[start_tag] += 1
            else:
                ends[pos] = pos
            if script:
                texts[pos] = script.replace("&", "&amp;")
        return match_positions, ends

    def _describe_tag(
        self, raw_tag: str
    ) -> tuple[str | None, str | None, list[int], str]:
        """Parse a tag into (name left open, name closed, matching predicate ids, script body)."""
        tag = _TAG.match(raw_tag)
        if not tag:
            return None, None, [], ""
        name, attributes = tag[2].lower(), tag[3]
        if tag[1]:
            return None, name, [], ""
        is_self_closing = attributes.endswith("/") and _ATTRIBUTE.sub(
            "", attributes
        ).endswith("/")
        match_ids = [
            i
            for i, match in enumerate(self._matches)
            if match.accepts(name, attributes)
        ]
        return (
            None if is_self_closing or name in _VOID_TAGS else name,
            None,
            match_ids,
            tag[4],
        )


def _parse_attributes(text: str) -> dict[str, str]:
    """Return decoded attribute values by lowercase name, keeping the first of any duplicates."""
    decoded = {}
    for name, raw_value in _ATTRIBUTE.findall(text):
        value = raw_value[1:-1] if raw_value.startswith(("'", '"')) else raw_value
        if "&" in value:
            value = _ATTRIBUTE_ENTITY.sub(lambda entity: unescape(entity[0]), value)
        decoded.setdefault(name.lower(), value)
    return decoded
