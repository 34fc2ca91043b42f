"""Convert events from the standard library's HTML parser into lines of text with tag counts.

Source line breaks are ignored because many pages have none. Instead, a page is split as if it were
pretty-printed: a line ends before each block opens and after it closes. No DOM tree is built. Each
block only tracks its parent, its line range, and the content hint derived from its markup.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

from shelfmill.functions.text import WHITE_SPACE
from shelfmill.llm.html_hints import HIDDEN, classify_element

# Tags by layout role. Containers group blocks; cells group blocks inside tables and lists.
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section".split()
)
CELL_TAGS = frozenset("li td th".split())
_BLOCK_TAGS = CONTAINER_TAGS.union(
    CELL_TAGS,
    "address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr legend "
    "ol p pre summary table tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_COLLAPSIBLE_WHITESPACE = re.compile(
    f"[{WHITE_SPACE}]{{2,}}|[{WHITE_SPACE.replace(' ', '')}]"
)
# Python rejects integers with thousands of digits. Eight digits already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Block:
    """A block element spanning lines ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    classes: str
    hint: str | None
    parent: "Block | None"
    start: int
    end: int = 0

    @property
    def lines(self) -> slice:
        return slice(self.start, self.end)


class Line(NamedTuple):
    """A block's direct ``text``, with its link character count (``n_linked``) and tag count.

    ``box`` is the innermost enclosing container; ``holder`` is the innermost container or cell.
    """

    text: str
    n_linked: int
    n_tags: int
    box: Block
    holder: Block


class _OpenElement(NamedTuple):
    """An open element and the context inherited by the text inside it."""

    tag: str
    block: Block
    box: Block
    holder: Block
    is_hidden: bool = False
    is_link: bool = False


def parse_lines(html: str, *, hints: bool = True) -> tuple[list[Line], list[Block]]:
    """Parse a page into lines and blocks in document order. The first block is the page root.

    Unclosed elements end with their parent, and unmatched end tags are only counted. If ``hints``
    is false, blocks get no hint, but text in hidden elements such as scripts is still dropped.
    """
    parser = _LineParser(hints)
    parser.feed(_LONG_REFERENCE.sub(r"&#\1", html))
    parser.close()
    return parser.lines, parser.blocks


class _LineParser(HTMLParser):
    def __init__(self, hints: bool):
        super().__init__(convert_charrefs=True)
        root = Block("", "", None, None, 0)
        self.lines = []
        self.blocks = [root]
        self._hints = hints
        self._open = [_OpenElement("", root, root, root)]
        self._n_open = Counter()
        self._texts = []
        self._n_linked = 0
        self._n_tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block and tag != "br":
            self._end_implied(tag)
        if is_block and not self._open[-1].is_hidden:
            self._end_line()
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return
        attributes = dict(attrs)
        hint = classify_element(tag, attributes)
        _, block, container, container_or_cell, is_hidden, is_link = self._open[-1]
        is_hidden |= hint == HIDDEN
        if is_block:
            classes = attributes.get("class") or ""
            block = Block(
                tag, classes, hint if self._hints else None, block, len(self.lines)
            )
            self.blocks.append(block)
            container = block if tag in CONTAINER_TAGS else container
            container_or_cell = (
                block
                if tag in CONTAINER_TAGS or tag in CELL_TAGS
                else container_or_cell
            )
        is_link |= tag == "a" and "href" in attributes
        self._open.append(
            _OpenElement(tag, block, container, container_or_cell, is_hidden, is_link)
        )
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += tag not in _VOID_TAGS
        if self._n_open[tag]:
            self._close(tag)
        elif tag == "p" and not self._open[-1].is_hidden:
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_hidden:
            self._texts.append(data)
            self._n_linked += len(data.strip()) if self._open[-1].is_link else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Don't flush a truncated trailing tag or comment, which would be emitted as text.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        self._end_line()
        for element in self._open:
            element.block.end = len(self.lines)

    def _end_implied(self, tag: str) -> None:
        if self._n_open["head"] and not self._n_open["noscript"]:
            self._close("head")
        while (
            innermost := self._open[-1].block.tag
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
            self._close(innermost)

    def _close(self, tag: str) -> None:
        depth = next(
            i for i in reversed(range(len(self._open))) if self._open[i].tag == tag
        )
        closed = self._open[depth:]
        parent = self._open[depth - 1]
        if any(
            element.block is not parent.block and not element.is_hidden
            for element in closed
        ):
            self._end_line()
        del self._open[depth:]
        for element in closed:
            self._n_open[element.tag] -= 1
            if element.block is not parent.block:
                element.block.end = len(self.lines)

    def _end_line(self) -> None:
        text = _COLLAPSIBLE_WHITESPACE.sub(" ", "".join(self._texts)).strip(" ")
        if text or self._n_tags:
            element = self._open[-1]
            n_linked = min(self._n_linked, len(text))
            self.lines.append(
                Line(text, n_linked, self._n_tags, element.box, element.holder)
            )
        self._texts, self._n_linked, self._n_tags = [], 0, 0
