"""Derive the crawl backlog, missing pages and price changes from stored fetches."""

from pyspark.sql import DataFrame

from shelfmill.operators.extraction import extract_fields
from shelfmill.operators.pages import (
    with_fetch_status,
    usable_page_predicate,
    extract_listing_links,
    with_book_key,
    with_listing,
)
from shelfmill.operators.ranking import with_lag, with_running_offset
from shelfmill.operators.records import parse_fields
from shelfmill.operators.relational import (
    aggregate,
    extend,
    keep_present,
    project,
    union_by_name,
)
from shelfmill.runtime import materialize, repartition_small_input
from shelfmill.shop import DEFAULT_SHOP, Shop


def get_crawl_backlog(
    listing_pages: DataFrame,
    link_lines: DataFrame,
    book_pages: DataFrame,
    books: DataFrame,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Return linked books that have no stored record or usable fetch, with the reason.

    The four inputs are unioned and aggregated by key, which avoids join skew from heavily linked
    books such as promoted titles.
    """
    links = extract_listing_links(project(listing_pages, "seq", "url", "html"), shop)
    fetches = with_fetch_status(
        project(book_pages, "seq", "url", "html"), shop
    ).distinct()
    combined = union_by_name(
        project(with_book_key(links, "link", shop), "book_key", on_listing="true"),
        project(
            with_book_key(link_lines, "line_text", shop), "book_key", in_file="true"
        ),
        project(books, "book_key", is_done="true"),
        project(
            with_book_key(fetches, "url", shop),
            "book_key",
            "seq",
            "is_blocked",
            is_done="NOT (is_failed OR is_blocked)",
        ),
    )
    per_key = aggregate(
        combined.where("book_key != ''"),
        ["book_key"],
        n_listing_links="count(on_listing)",
        n_file_lines="count(in_file)",
        n_fetches="count(seq)",
        reason="""CASE max_by(is_blocked, seq)
            WHEN true THEN 'blocked' WHEN false THEN 'failed' ELSE 'never_fetched' END""",
        _done="count_if(is_done) > 0",
    )
    return per_key.where("NOT _done AND n_listing_links + n_file_lines > 0").drop(
        "_done"
    )


def find_missing_page_ranges(
    listing_pages: DataFrame, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Find each listing's page ranges with no usable fetch, up to its highest attempted page.

    ``start_page`` and ``end_page`` bound a half-open range; ``n_tried`` counts the pages in it that
    were attempted without success. Ranges are never enumerated, so an extreme page number adds no cost.
    """
    numbered = with_listing(listing_pages, shop).where("page_number >= 1")
    attempted = aggregate(
        numbered,
        ["listing", "page_number"],
        usable=f"max(int({usable_page_predicate(shop)}))",
    )
    with_offsets = with_running_offset(
        materialize(attempted),
        ["page_number"],
        "usable",
        "usable_before",
        by=["listing"],
    )
    # Gap k follows the k-th usable page, so a usable page closes one gap and opens the next.
    with_gap_ids = extend(
        with_offsets, gap="explode(sequence(usable_before, usable_before + usable))"
    )
    gaps = aggregate(
        with_gap_ids,
        ["listing", "gap"],
        start_page="max(if(gap > usable_before, page_number, 0)) + 1",
        end_page="max(page_number + 1 - usable)",
        n_tried="count_if(usable = 0)",
    )
    return gaps.where("start_page < end_page").drop("gap")


def detect_price_changes(book_pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return fetches whose purchase price differs from the book's previously observed price."""
    usable_fetches = with_book_key(book_pages, "url", shop).where(
        f"fetched_at IS NOT NULL AND {usable_page_predicate(shop)}"
    )
    raw_prices = extract_fields(
        repartition_small_input(usable_fetches),
        {"buy_price": shop.book_layout["buy_price"]},
    )
    prices = parse_fields(
        raw_prices, ["seq", "book_key", "fetched_at"], ["buy_price"], shop
    )
    observations = materialize(
        keep_present(prices, "buy_price").drop("parse_errors").distinct()
    )
    with_previous = with_lag(
        observations,
        ["book_key"],
        ["fetched_at", "seq"],
        {"previous_seq": "seq", "old_price": "buy_price"},
    )
    changed = with_previous.where("old_price != buy_price")
    return project(
        changed, "seq", "book_key", "previous_seq", "old_price", new_price="buy_price"
    )
