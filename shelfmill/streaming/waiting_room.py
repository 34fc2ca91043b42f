"""Stateful matching of listing links to book pages in Spark's state store.

Either side may stay unmatched indefinitely. A stream-stream join would keep all HTML in state and
pair every link to a promoted book with each of its pages. An aggregation combines them before the
shuffle and keeps one narrow row per key: whether it was linked, and the address of its first usable
page. A batch reads and writes state only for its own keys, however many others are pending.
"""

from pyspark.sql import DataFrame

from shelfmill.functions.sql import listed, evaluate_once
from shelfmill.operators.page_index import ADDRESS, with_page_address
from shelfmill.operators.pages import (
    is_blocked,
    parse_listing_pages,
    explode_links,
    with_book_key,
    with_listing,
)
from shelfmill.operators.relational import aggregate, extend, project, union_by_name
from shelfmill.shop import Shop

_FETCH_COLUMNS = ("seq", "url", "fetched_at")


def match(listing_pages: DataFrame, book_pages: DataFrame, shop: Shop) -> DataFrame:
    """Match links to pages by book key, returning a stream to run in update mode.

    Read its batches with :func:`get_ready_pages` and :func:`build_blocked_fetch_tables`.

    The ``book_pages`` files must not be moved or deleted, because pending pages are not copied.
    Blocked fetches pass through the aggregation as separate groups, so each page is read and
    checked only once.
    """
    links = explode_links(parse_listing_pages(listing_pages, shop), keep_pages=True)
    pages = with_page_address(book_pages)
    if not set(ADDRESS) <= set(pages.columns):
        raise ValueError("Book pages can wait only if they arrive as Parquet files")
    pages = extend(
        pages.where("html IS NOT NULL"), is_blocked=evaluate_once(is_blocked(shop))
    )
    events = union_by_name(
        _to_fetch_events(
            with_book_key(links, "link", shop), "listing", is_linked="true"
        ),
        _to_fetch_events(
            with_book_key(pages, "url", shop),
            "book",
            page=f"struct(seq AS page_seq, {listed(ADDRESS)})",
        ),
    )
    aggregations = {"is_linked": "bool_or(is_linked)", "page": "min(page)"}
    return aggregate(events, ["book_key", "blocked"], **aggregations)


def get_ready_pages(batch_df: DataFrame) -> DataFrame:
    """Return the first page's address for each linked and fetched key in a materialized batch."""
    return batch_df.where("is_linked AND page IS NOT NULL").selectExpr(
        "book_key", "page.*"
    )


def build_blocked_fetch_tables(batch_df: DataFrame, shop: Shop) -> dict[str, DataFrame]:
    """Build audit tables from the blocked fetches in a materialized batch."""
    listings, pages = (
        batch_df.where(f"blocked.kind = '{page_type}'")
        .selectExpr("blocked.*")
        .drop("kind")
        for page_type in ("listing", "book")
    )
    return {
        "blocked_listing_pages": with_listing(listings, shop),
        "blocked_book_pages": pages,
    }


def _to_fetch_events(
    fetches: DataFrame, page_type: str, **extra_cols: str
) -> DataFrame:
    return project(
        fetches.where("is_blocked OR book_key IS NOT NULL"),
        book_key="if(is_blocked, NULL, book_key)",
        blocked=f"if(is_blocked, struct('{page_type}' AS kind, {listed(_FETCH_COLUMNS)}), NULL)",
        **extra_cols,
    )
