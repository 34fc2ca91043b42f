"""Filter fetched pages, identify their listings and extract their book links.

A page table has ``seq``, ``url``, ``html`` and ``fetched_at``. Rows with the same ``seq`` are
duplicate deliveries of one fetch. HTML is by far the widest column, so rows are deduplicated only
after it has been reduced to flags or links.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfmill.functions import urls
from shelfmill.functions.markup import has_class
from shelfmill.functions.sql import all_of, literal, evaluate_once, quoted
from shelfmill.operators.extraction import extract_fields
from shelfmill.operators.relational import extend, project
from shelfmill.runtime import repartition_small_input
from shelfmill.shop import DEFAULT_SHOP, Shop


@dataclass(frozen=True)
class PageRange:
    """A range of listing pages from ``start`` (inclusive, at least 1) to ``end`` (exclusive)."""

    listing: str
    start: int = 1
    end: int | None = None

    @property
    def condition(self) -> str:
        predicates = [
            f"listing = {literal(self.listing)}",
            f"page_number >= {max(self.start, 1)}",
        ]
        if self.end is not None:
            predicates.append(f"page_number < {self.end}")
        return all_of(predicates)


def is_blocked(shop: Shop = DEFAULT_SHOP) -> str:
    """Return a SQL predicate that matches captcha challenge pages."""
    return has_class("html", shop.captcha_class)


def usable_page_predicate(shop: Shop = DEFAULT_SHOP) -> str:
    """Return a SQL predicate that excludes failed and blocked fetches. Error pages are usable."""
    return f"(html IS NOT NULL AND NOT {is_blocked(shop)})"


def with_fetch_status(pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Replace ``html`` with the flags ``is_failed`` and ``is_blocked``. Supports streaming."""
    return extend(pages, is_failed="html IS NULL", is_blocked=is_blocked(shop)).drop(
        "html"
    )


def filter_usable_book_pages(pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return ``book_key``, ``page_seq`` and ``html`` for every usable delivery."""
    usable_df = pages.where(usable_page_predicate(shop))
    key = urls.book_key("url", shop.base_url)
    return project(usable_df, book_key=key, page_seq="seq", html="html")


def with_listing(pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Add ``listing`` and ``page_number``. Both are null for non-listing URLs."""
    listing, page_number = urls.extract_listing_and_page(
        "url", shop.base_url, shop.listing_pattern
    )
    return extend(pages, listing=listing, page_number=page_number)


def filter_page_ranges(
    pages: DataFrame, *ranges: PageRange, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Return the deliveries in any of ``ranges``, with their ``listing`` and ``page_number``."""
    predicate = " OR ".join(f"({page_range.condition})" for page_range in ranges)
    return with_listing(pages, shop).where(predicate or "false")


def extract_listing_links(pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return one row per link in each usable listing fetch.

    Adds a zero-based ``link_no`` and the absolute ``link``. Keeps all page columns except ``html``.
    """
    usable_df = repartition_small_input(pages.where(usable_page_predicate(shop)))
    return explode_links(
        extract_fields(usable_df, {"_hrefs": shop.card_links}).distinct()
    )


def parse_listing_pages(pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Replace the ``html`` of listing pages with ``is_blocked`` and, if usable, ``_hrefs``."""
    passthrough_columns = [name for name in pages.columns if name != "html"]
    flagged_df = extend(pages, is_blocked=evaluate_once(is_blocked(shop)))
    masked_df = project(
        flagged_df,
        *passthrough_columns,
        "is_blocked",
        html="if(is_blocked, NULL, html)",
    )
    return extract_fields(masked_df, {"_hrefs": shop.card_links})


def explode_links(pages: DataFrame, *, keep_pages: bool = False) -> DataFrame:
    """Explode each page's ``_hrefs`` into rows with ``link_no`` and ``link``. Supports streaming.

    With ``keep_pages``, a page without links produces one row in which both are null.
    """
    passthrough_columns = [name for name in pages.columns if name != "_hrefs"]
    explode_fn = "posexplode_outer" if keep_pages else "posexplode"
    exploded_df = extend(pages, _base=urls.strip_url_whitespace("url")).selectExpr(
        *map(quoted, passthrough_columns),
        "_base",
        f"{explode_fn}(_hrefs) AS (link_no, _written)",
    )
    cleaned_df = extend(exploded_df, _href=urls.strip_url_whitespace("_written"))
    resolved_df = extend(
        cleaned_df, _joined=evaluate_once(urls.join_url("_base", "_href"))
    )
    return project(
        resolved_df,
        *passthrough_columns,
        "link_no",
        link=evaluate_once(urls.remove_dot_segments("_joined")),
    )


def with_book_key(
    df: DataFrame, url_column: str, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Add the ``book_key`` derived from ``url_column``."""
    return extend(df, book_key=urls.book_key(quoted(url_column), shop.base_url))
