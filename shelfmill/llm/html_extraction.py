"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article lines have consistently high text-to-tag ratios, while boilerplate lines have low ones. The
ratios are smoothed with a Gaussian kernel, which boosts headings next to paragraphs and suppresses
isolated text. Lines are then clustered into dense and sparse, and the dense lines of one element
form a *region*. The highest-scoring region is the core of the article. It is expanded to include
the headline and similar blocks. Short lines in between are kept, because the ratio cannot
distinguish a sentence like "Yes." from a menu item.

Markup hints are also used when available: text in links, or in elements marked as menus, ads or
comments, does not count toward the ratio.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from shelfmill.llm.html_hints import ARTICLE, COMMENTS, BOILERPLATE, MAIN
from shelfmill.llm.html_lines import Block, parse_lines
from shelfmill.llm.texts import map_texts
from shelfmill.operators.relational import project

# Kernel standard deviation, in lines. A region can span a gap of one line without text, not two.
SIGMA = 1.0

# Score multiplier for the region directly after the headline.
_HEADLINE_BONUS = 20
# Without a headline or hint, a shorter region is rejected unless it exceeds the page's link text.
_MIN_UNHINTED_CHARS = 80
# Minimum tag count for link lines to be treated as a menu; a byline has fewer.
_MIN_MENU_TAGS = 7


def extract_main_text(
    pages: DataFrame, sigma: float = SIGMA, *, hints: bool = True
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each full ``html``, without a shuffle.

    The text has one line per block or ``<br>``, in document order. Character references are decoded
    and Unicode whitespace is collapsed to single spaces. Pages that are null, empty or have no
    article yield an empty string; malformed or truncated markup is parsed on a best-effort basis.
    Ties between regions go to the first. Rows are processed independently, including duplicates
    and rows with a null id.

    If ``hints`` is false, element and class names are ignored and only the ratios are used.
    """

    def extract(html: str) -> tuple[str]:
        return (main_text(html, sigma, hints=hints),)

    markup = project(
        pages, "page_id", "url", text="make_valid_utf8(coalesce(html, ''))"
    )
    return map_texts(markup, lambda: extract, {"text": "string"})


def main_text(html: str, sigma: float = SIGMA, *, hints: bool = True) -> str:
    """Extract the main text of a single page."""
    page = _Page(html, hints)
    if not page.prose.any():
        return ""
    # Use a log scale so that one very long paragraph does not make all the others look sparse.
    ratios = gaussian_smooth(np.log1p(page.prose / np.maximum(page.n_tags, 1)), sigma)
    line_indices = page.article_lines(ratios >= kmeans_threshold(ratios))
    return "\n".join(page.lines[index].text for index in line_indices)


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``ratios`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def kmeans_threshold(ratios: np.ndarray) -> float:
    """Return the threshold between two k-means clusters, with the lower centroid fixed at zero."""
    threshold = ratios.max() / 2
    while (next_threshold := ratios[ratios >= threshold].mean() / 2) < threshold:
        threshold = next_threshold
    return threshold


class _Page:
    """A page parsed into lines. ``prose`` counts the candidate article characters in each line."""

    def __init__(self, html: str, hints: bool):
        self.lines, blocks = parse_lines(html, hints=hints)
        counts = np.array(
            [(len(line.text), line.n_linked, line.n_tags) for line in self.lines], int
        )
        n_chars, self._n_linked, self.n_tags = counts.reshape(-1, 3).T
        n_unlinked = n_chars - self._n_linked
        titles = list(
            filter(_PrefixSums(n_unlinked).of, (b for b in blocks if b.tag == "h1"))
        )
        self._is_eligible = (n_chars > 0) & ~_boilerplate_mask(
            blocks, titles, n_unlinked
        )
        self._announced = _announced(blocks, titles, n_unlinked * self._is_eligible)
        if self._announced:
            self._is_eligible[: self._announced.start] = False
            self._is_eligible[self._announced.end :] = False
        self.prose = n_unlinked * self._is_eligible
        self._is_links = self._is_eligible & (self._n_linked > n_unlinked)
        self._link_tags = _PrefixSums(self.n_tags * self._is_links)
        self._headline, self._opening = self._headline_and_opening(titles)

    def article_lines(self, is_dense: np.ndarray) -> list[int]:
        """Return the article's line indices. Link-heavy lines are kept only in the dense core."""
        region_scores = Counter()
        for index in np.flatnonzero(is_dense & (self.prose > 0)):
            region_scores[self.lines[index].holder] += self.prose[index]
        if self._opening in region_scores:
            region_scores[self._opening] *= _HEADLINE_BONUS
        core = max(region_scores, key=region_scores.get, default=None)
        is_hinted = self._announced or core is self._opening
        min_score = (
            1 if is_hinted else min(_MIN_UNHINTED_CHARS, self._n_linked.sum() + 1)
        )
        if region_scores[core] < min_score:
            return []
        in_dense_core = is_dense & [line.holder is core for line in self.lines]
        is_content = self._is_eligible & (in_dense_core | ~self._is_links)
        return [index for index in self._widened(core) if is_content[index]]

    def _widened(self, core: Block) -> range:
        """Expand ``core`` to its enclosing article, or else to the line range of related blocks."""
        ancestors = list(_self_and_ancestors(core))
        if articles := [block for block in ancestors if block.hint == ARTICLE]:
            return range(articles[-1].start, articles[-1].end)
        related, title = {core}, self._headline
        if (
            title
            and title.start < core.end
            and not self._has_menu(title.end, core.start)
        ):
            common = next(
                i for i, block in enumerate(ancestors) if block.start <= title.start
            )
            related.update(ancestors[: common + 1], [self.lines[title.start].holder])
        line_indices = [
            index
            for index in np.flatnonzero(self._is_eligible & ~self._is_links)
            for line in [self.lines[index]]
            if line.holder in related
            or line.box is core
            or _are_similar_blocks(line.holder, core)
        ]
        return (
            range(line_indices[0], line_indices[-1] + 1) if line_indices else range(0)
        )

    def _headline_and_opening(
        self, titles: list[Block]
    ) -> tuple[Block | None, Block | None]:
        """Return the first title followed by prose, and the block containing that prose.

        Titles followed by a menu are skipped, since they are typically the site name.
        """
        prose_indices = np.flatnonzero(self._is_eligible & ~self._is_links)
        for title in filter(_PrefixSums(self.prose).of, titles):
            following = prose_indices[prose_indices.searchsorted(title.end) :]
            if len(following) and not self._has_menu(title.end, following[0]):
                return title, self.lines[following[0]].holder
        return None, None

    def _has_menu(self, start: int, end: int) -> bool:
        return self._link_tags.between(start, end) >= _MIN_MENU_TAGS


class _PrefixSums:
    """Constant-time range sums over per-line values, regardless of block nesting depth."""

    def __init__(self, values: np.ndarray):
        self._before = [0, *values.cumsum().tolist()]
        self.total = self._before[-1]

    def between(self, start: int, end: int) -> int:
        return self._before[end] - self._before[start]

    def of(self, block: Block) -> int:
        return self.between(block.start, block.end)


def _boilerplate_mask(
    blocks: list[Block], titles: list[Block], prose: np.ndarray
) -> np.ndarray:
    """Flag the lines hinted as boilerplate, except for the headline in an article's own header."""
    is_boilerplate = np.zeros(len(prose), bool)
    is_title = _coverage_mask(titles, len(prose))
    chars = _PrefixSums(prose)
    title_lines = _PrefixSums(is_title)
    boilerplate_end = content_end = 0
    for block in blocks:
        if not block.hint or block.start < boilerplate_end:
            continue
        # Some pages are wrapped entirely in a form, or in a layout named after its sidebar.
        is_wrapper = title_lines.of(block) and 2 * chars.of(block) > chars.total
        if block.hint in (ARTICLE, MAIN):
            content_end = max(content_end, block.end)
        elif block.hint == COMMENTS or not is_wrapper:
            keep_title = block.hint == BOILERPLATE and block.start < content_end
            is_boilerplate[block.lines] = ~is_title[block.lines] if keep_title else True
            boilerplate_end = block.end
    return is_boilerplate


def _announced(
    blocks: list[Block], titles: list[Block], prose: np.ndarray
) -> Block | None:
    """Return the block that the markup identifies as the main content, if any.

    An article hint alone is a weak signal, because teasers are also marked up as articles.
    """
    chars = _PrefixSums(prose)
    title_chars = _PrefixSums(prose * _coverage_mask(titles, len(prose)))
    articles = [block for block in blocks if block.hint == ARTICLE and chars.of(block)]
    mains = [block for block in blocks if block.hint == MAIN and chars.of(block)]
    fallback = [
        b for b in articles if len(articles) == 1 and 10 * chars.of(b) > chars.total
    ]
    return max(
        list(filter(title_chars.of, articles)) or mains or fallback,
        key=chars.of,
        default=None,
    )


def _coverage_mask(blocks: list[Block], n_lines: int) -> np.ndarray:
    start_counts, end_counts = (np.zeros(n_lines + 1, int) for _ in range(2))
    for block in blocks:
        start_counts[block.start] += 1
        end_counts[block.end] += 1
    return (start_counts - end_counts).cumsum()[:-1] > 0


def _self_and_ancestors(block: Block | None) -> Iterator[Block]:
    while block:
        yield block
        block = block.parent


def _are_similar_blocks(left: Block, right: Block) -> bool:
    """Check whether two blocks are matching siblings that belong to the same text.

    Generic containers with no class match only if both are single paragraphs.
    """
    if (left.tag, left.classes, left.parent) != (
        right.tag,
        right.classes,
        right.parent,
    ):
        return False
    are_paragraphs = left.end - left.start == right.end - right.start == 1
    return bool(left.classes) or left.tag in ("section", "li") or are_paragraphs
