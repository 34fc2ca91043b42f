"""Ingest stored pages: all of them, those linked from a listing, or those named in link files.

Parsing is the expensive step, so it runs last: only the first usable page of each book not yet in
the catalog is re-read and parsed. Every load returns its write result.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfmill.functions.sql import listed, literal, matching_condition_names
from shelfmill.functions.text import to_int
from shelfmill.operators.dedup import select_distinct_keys, first_per_key, last_per_key
from shelfmill.operators.joins import lookup, apply_bloom_filter
from shelfmill.operators.page_index import (
    ADDRESS,
    PageIndex,
    PageSource,
    read_selected_pages,
)
from shelfmill.operators.pages import (
    PageRange,
    extract_listing_links,
    parse_listing_pages,
    explode_links,
    filter_page_ranges,
    with_book_key,
)
from shelfmill.operators.records import parse_pages
from shelfmill.operators.relational import (
    aggregate,
    keep_present,
    project,
    union_by_name,
)
from shelfmill.plans.load import Load
from shelfmill.runtime import materialize, repartition_small_input
from shelfmill.schema import VALUE_FIELDS
from shelfmill.shop import DEFAULT_SHOP, Shop
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.link_lists import LINK_LIST_TYPE, build_start_offset_expr
from shelfmill.sources.loaded_table import Written
from shelfmill.sources.text import write_lines

NEW_BOOKS = PageRange("new")
FREE_BOOKS = PageRange("free")

# Passing a PageIndex lets several loads share a single scan of the same pages.
BookPages = DataFrame | PageIndex

_LISTING_ORDER = ("page_number", "listing_seq", "link_no")
_FILE_ORDER = ("file_id", "line_no")


def ingest_pages(book_pages: BookPages, load: Load) -> Written:
    """Load every book that has a usable page, in the order the pages were fetched."""
    index = PageIndex.of(book_pages, load.shop)
    audit_tables = {"blocked_book_pages": index.blocked()}
    return store_pages(
        index.first_pages(), ["page_seq"], index.open_files, load, audit_tables
    )


def store_pages(
    candidates: DataFrame,
    arrival: Sequence[str],
    source: PageSource,
    load: Load,
    audit_tables: Mapping[str, DataFrame],
) -> Written:
    """Parse and store the new books in ``candidates``, which must have one page address per key."""
    load = load.begin()
    parse = partial(parse_pages, shop=load.shop, strict=load.strict)
    selected_pages = load.admitted(candidates, arrival)
    return load.commit(
        read_selected_pages(selected_pages, source, load.shop, parse), audit_tables
    )


def collect_listing(
    listing_pages: DataFrame,
    book_pages: BookPages,
    load: Load,
    pages: PageRange = NEW_BOOKS,
) -> Written:
    """Load the books linked from a range of listing pages, in order of first appearance."""
    selected_pages = repartition_small_input(
        filter_page_ranges(listing_pages, pages, shop=load.shop)
    )
    listings = materialize(parse_listing_pages(selected_pages, load.shop))
    links = explode_links(
        project(listings, "page_number", "url", "_hrefs", listing_seq="seq")
    )
    link_keys = project(
        with_book_key(links, "link", load.shop), "book_key", *_LISTING_ORDER
    )
    blocked_pages = listings.where("is_blocked").drop("is_blocked", "_hrefs").distinct()
    return _ingest_books(
        link_keys,
        _LISTING_ORDER,
        book_pages,
        load,
        {"blocked_listing_pages": blocked_pages},
    )


def export_listing_links(
    listing_pages: DataFrame,
    path: str,
    pages: PageRange = FREE_BOOKS,
    shop: Shop = DEFAULT_SHOP,
) -> None:
    """Write a listing's distinct links as a link list, in order of first appearance."""
    links = _extract_links(filter_page_ranges(listing_pages, pages, shop=shop), shop)
    write_lines(
        first_per_key(links, ["link"], _LISTING_ORDER), _LISTING_ORDER, "link", path
    )


def ingest_link_lines(
    link_lines: DataFrame, book_pages: BookPages, load: Load
) -> Written:
    """Load the books referenced in ``link_lines``, in file and line order."""
    return _ingest_books(
        _extract_link_keys(link_lines, load.shop), _FILE_ORDER, book_pages, load, {}
    )


def ingest_link_files(
    link_files: DataFrame, link_lines: DataFrame, book_pages: BookPages, load: Load
) -> Written:
    """Load the books referenced in uploads, reading each file from its start index or checkpoint.

    Uploads that are not plain text are rejected entirely and recorded in the audit output.
    """
    is_text = f"mime_type <=> {literal(LINK_LIST_TYPE)}"
    start_expr = build_start_offset_expr("start_index", to_int("checkpoint_text"))
    offsets = project(link_files.where(is_text), "file_id", start=start_expr)
    lines = lookup(link_lines, offsets, ["file_id"], spread_by=["line_no"])
    link_keys = _extract_link_keys(lines.where("line_no >= start"), load.shop)
    audit_tables = {"rejected_uploads": link_files.where(f"NOT {is_text}")}
    return _ingest_books(link_keys, _FILE_ORDER, book_pages, load, audit_tables)


def refresh_catalog(
    book_pages: BookPages,
    catalog: Catalog,
    shop: Shop = DEFAULT_SHOP,
    audit: OutputFolder | None = None,
    *,
    only_newer: bool = False,
    strict: bool = False,
) -> Written:
    """Upsert the :func:`fresh_records` of ``book_pages`` and publish blocked pages to ``audit``.

    With ``only_newer``, a page is used only if its ``seq`` is greater than that of the stored
    book's source page, so all crawls must share one sequence. Refreshing from a growing archive is
    then incremental: only newly fetched pages are parsed and written, and a late-arriving page
    never overwrites a newer one. A book with no source page is treated as older than any page.
    """
    index = PageIndex.of(book_pages, shop)
    catalog = catalog.pinned()
    updates = fresh_records(
        filter_newer_pages(index, catalog) if only_newer else index, shop, strict=strict
    )
    if audit:
        audit.publish({"blocked_book_pages": index.blocked()})
    return catalog.upsert(updates, ["page_seq"])


def preview_refresh(
    book_pages: BookPages, books: DataFrame, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Dry-run a refresh, listing the fields it would fill, change and set to null for each book.

    Missing values never fall back to stored ones, so a field that becomes null in most books
    indicates a page layout change. Each page is compared with the first of its key's ``n_stored``
    rows, and all non-null fields of a new book count as filled. Nothing is written.
    """

    def matching_fields_expr(condition: str) -> str:
        return matching_condition_names(
            {name: condition.format(name) for name in sorted(VALUE_FIELDS)}
        )

    updates = fresh_records(PageIndex.of(book_pages, shop), shop)
    catalog_df = project(
        books, "book_key", "seq", _stored=f"struct({listed(VALUE_FIELDS)})"
    )
    stored_df = first_per_key(
        apply_bloom_filter(catalog_df, updates),
        ["book_key"],
        ["seq"],
        count_as="n_stored",
    )
    return project(
        updates.join(stored_df, "book_key", "left"),
        *("book_key", "page_seq"),
        n_stored="coalesce(n_stored, 0)",
        filled_fields=matching_fields_expr("_stored.{0} IS NULL AND {0} IS NOT NULL"),
        changed_fields=matching_fields_expr("_stored.{0} != {0}"),
        emptied_fields=matching_fields_expr("_stored.{0} IS NOT NULL AND {0} IS NULL"),
    )


def count_effects_by_field(preview_df: DataFrame) -> DataFrame:
    """Count the books with each effect for every ``field`` in a :func:`preview_refresh` result."""
    effects = {
        f"{name}_fields": f"n_{name}" for name in ("filled", "changed", "emptied")
    }
    unpivoted_df = preview_df.unpivot([], list(effects), "effect", "fields")
    count_exprs = {
        alias: f"count_if(effect = '{effect}')" for effect, alias in effects.items()
    }
    return aggregate(
        project(unpivoted_df, "effect", field="explode(fields)"),
        ["field"],
        **count_exprs,
    )


def filter_newer_pages(index: PageIndex, catalog: Catalog) -> PageIndex:
    """Keep pages fetched after their book's stored source page, or all if the book has none."""
    stored_df = catalog.table.holders(select_distinct_keys(index.usable()), "page_seq")
    return index.after(aggregate(stored_df, ["book_key"], page_seq="max(page_seq)"))


def fresh_records(
    index: PageIndex, shop: Shop = DEFAULT_SHOP, *, strict: bool = False
) -> DataFrame:
    """Return each book's record from its latest usable page with a title (error pages have none).

    One page per book is parsed, falling back to older pages only if it has no title. With
    ``strict``, an unparseable number on any parsed page fails the job.
    """

    def read_and_parse(pages: DataFrame) -> DataFrame:
        parse = partial(parse_pages, shop=shop, strict=strict)
        records = read_selected_pages(materialize(pages), index.open_files, shop, parse)
        return materialize(records.drop(*ADDRESS))

    latest_df = read_and_parse(last_per_key(index.usable(), ["book_key"], ["page_seq"]))
    valid_df = keep_present(latest_df, "book_name")
    untitled_df = project(
        latest_df.where("book_name IS NULL"), "book_key", last_seq="page_seq"
    )
    if untitled_df.isEmpty():
        return valid_df
    candidates = lookup(index.usable(), untitled_df, ["book_key"], spread_by=ADDRESS)
    fallback_df = keep_present(
        read_and_parse(candidates.where("page_seq < last_seq").drop("last_seq")),
        "book_name",
    )
    return union_by_name(
        valid_df, materialize(last_per_key(fallback_df, ["book_key"], ["page_seq"]))
    )


def _extract_links(selected_pages: DataFrame, shop: Shop) -> DataFrame:
    pages = project(selected_pages, "page_number", "url", "html", listing_seq="seq")
    return project(extract_listing_links(pages, shop), *_LISTING_ORDER, "link")


def _extract_link_keys(lines: DataFrame, shop: Shop) -> DataFrame:
    link_keys = project(
        with_book_key(lines, "line_text", shop), "book_key", *_FILE_ORDER
    )
    return link_keys.where("book_key != ''")


def _ingest_books(
    link_keys: DataFrame,
    order: Sequence[str],
    book_pages: BookPages,
    load: Load,
    audit_tables: Mapping[str, DataFrame],
) -> Written:
    """Load each book in ``link_keys`` that has a usable page, in order of first appearance."""
    index = PageIndex.of(book_pages, load.shop)
    candidates = first_per_key(link_keys, ["book_key"], order).join(
        index.first_pages(), "book_key"
    )
    audit_tables = {**audit_tables, "blocked_book_pages": index.blocked()}
    return store_pages(candidates, order, index.open_files, load, audit_tables)
