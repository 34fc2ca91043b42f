"""Queries over fetched pages."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import crawl, pages, records
from shelfmill.operators.dedup import first_per_key
from shelfmill.operators.extraction import extract_fields
from shelfmill.operators.pages import PageRange
from shelfmill.operators.relational import extend, project, union_by_name
from shelfmill.page_reader import PAGE, Selector
from shelfmill.plans.collect import export_listing_links
from shelfmill.runtime import (
    new_temp_dir,
    materialize,
    get_results_dir,
    repartition_small_input,
)
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.tables import read_table, read_tables
from shelfmill.sources.text import read_lines

ARTICLE_SELECTORS = {
    "heading": PAGE.first("h1"),
    "ad_text": PAGE.first("div", "ad"),
    "second_nav_item": PAGE.first("nav").nth(2, "li"),
    "nav_hrefs": PAGE.first("nav").every("li").first("a").value_of("href"),
}


def select_listing_pages(
    spark: SparkSession,
    data_dir: str,
    ranges: Sequence[PageRange] = (PageRange("new", 0), PageRange("free", 2, 12)),
) -> DataFrame:
    """Filter listing fetches by page range (default: all of "new" and pages 2 to 11 of "free")."""
    selected = pages.filter_page_ranges(
        read_table(spark, data_dir, "listing_pages"), *ranges
    )
    return project(selected, "seq", "listing", "page_number").distinct()


def flag_blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fetches that returned a captcha challenge, and publish those pages for refetching."""
    book_pages, listing_pages = read_tables(
        spark, data_dir, "book_pages", "listing_pages"
    )
    all_pages = union_by_name(
        extend(book_pages, page_kind="'book'"),
        extend(listing_pages, page_kind="'listing'"),
    )
    flags = project(
        pages.with_fetch_status(all_pages), "page_kind", "seq", "url", "is_blocked"
    )
    flags = materialize(flags.distinct())
    quarantine = OutputFolder(spark, get_results_dir(spark, "quarantine"))
    quarantine.publish({"blocked_pages": flags.where("is_blocked").drop("is_blocked")})
    return flags


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract absolute book links from every usable listing fetch, in page order."""
    listing_pages = project(
        read_table(spark, data_dir, "listing_pages"), "seq", "url", "html"
    )
    return pages.extract_listing_links(listing_pages).drop("url")


def export_free_book_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the links in the free-books listing as a link list and return its lines."""
    path = new_temp_dir(spark, "free_book_links")
    export_listing_links(read_table(spark, data_dir, "listing_pages"), path)
    return project(read_lines(spark, path), "line_no", link="line_text")


def extract_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw text of every field from each usable book fetch."""
    raw_fields = records.extract_raw_fields(
        project(_read_usable_pages(spark, data_dir), "seq", "html")
    )
    return first_per_key(raw_fields, ["seq"], ["seq"])


def parse_book_records(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse usable book fetches into typed records. List unparseable fields, or fail if strict."""
    parsed = records.parse_pages(_read_usable_pages(spark, data_dir), strict=strict)
    return first_per_key(parsed, ["seq"], ["seq"])


def extract_with_custom_selectors(
    spark: SparkSession,
    data_dir: str,
    selectors: Mapping[str, Selector] = ARTICLE_SELECTORS,
) -> DataFrame:
    """Extract fields from other sites' pages using caller-supplied selectors."""
    web_pages = project(read_table(spark, data_dir, "pages"), "page_id", "html")
    return extract_fields(repartition_small_input(web_pages), selectors)


def crawl_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linked books that the next crawl still has to fetch."""
    tables = read_tables(
        spark, data_dir, "listing_pages", "link_lines", "book_pages", "books"
    )
    return crawl.get_crawl_backlog(*tables)


def listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page ranges of each listing that still need fetching."""
    return crawl.find_missing_page_ranges(read_table(spark, data_dir, "listing_pages"))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's price changes between fetches of its page."""
    return crawl.detect_price_changes(read_table(spark, data_dir, "book_pages"))


def _read_usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    usable_pages = pages.filter_usable_book_pages(
        repartition_small_input(read_table(spark, data_dir, "book_pages"))
    )
    return usable_pages.withColumnRenamed("page_seq", "seq")
