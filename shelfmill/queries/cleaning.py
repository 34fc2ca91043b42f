"""Queries that parse scraped text into typed values and derive book keys from links."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.urls import fetch_url
from shelfmill.operators.pages import with_book_key
from shelfmill.operators.profiling import profile_parse_errors
from shelfmill.operators.records import (
    SCRAPED_COLUMNS,
    field_rules,
    scraped_to_raw_fields,
    parse_fields,
)
from shelfmill.operators.relational import project
from shelfmill.shop import DEFAULT_SHOP
from shelfmill.sources.tables import read_table

_RATING_FIELDS = ("average_rating_shop", "average_rating_club")
_COUNT_FIELDS = ("votes_count_shop", "votes_count_club", "reviews_count", "citations")


def url_to_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link line's catalog key and the URL to fetch for that key."""
    keyed_lines = with_book_key(read_table(spark, data_dir, "link_lines"), "line_text")
    url_expr = fetch_url("book_key", DEFAULT_SHOP.base_url)
    return project(keyed_lines, "file_id", "line_no", "book_key", fetch_url=url_expr)


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both ratings, listing unparseable fields in ``parse_errors``."""
    return _parse_scraped_fields(spark, data_dir, *_RATING_FIELDS)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four prices, listing unparseable fields in ``parse_errors``."""
    return _parse_scraped_fields(
        spark, data_dir, "buy_price", "audio_price", "paper_price", "subscr_price"
    )


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vote, review and citation counts, listing unparseable fields in ``parse_errors``."""
    return _parse_scraped_fields(spark, data_dir, *_COUNT_FIELDS)


def clean_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the page count and add its ``status``: ok, unreadable or absent."""
    status_expr = """CASE WHEN volume IS NOT NULL THEN 'ok'
        WHEN size(parse_errors) > 0 THEN 'unreadable' ELSE 'absent' END"""
    return project(
        _parse_scraped_fields(spark, data_dir, "volume"),
        "seq",
        "volume",
        status=status_expr,
    )


def clean_detail_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the age limit, release year and file size."""
    return _values(spark, data_dir, "age", "date_release", "weight")


def clean_fuzzy_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the years in which each book was written and translated."""
    return _values(spark, data_dir, "date_writing", "date_translation")


def clean_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize spaces in the annotation and description, and remove the shop's heading."""
    return _values(spark, data_dir, "annotation", "description")


def extract_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text detail items into columns, removing their labels."""
    return _values(spark, data_dir, "translator", "isbn", "rights", "page_size")


def split_genre_and_tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the genre and tag strings into arrays."""
    return _values(spark, data_dir, "genres_all", "tags_all")


def parse_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the rating and count parse errors that would abort a strict load.

    The result includes each field's error count and most frequent invalid value.
    """
    rules = field_rules()
    source_columns = {
        field: SCRAPED_COLUMNS[field] for field in (*_RATING_FIELDS, *_COUNT_FIELDS)
    }
    parse_exprs = {
        column: rules[field].reader(column) for field, column in source_columns.items()
    }
    return profile_parse_errors(
        read_table(spark, data_dir, "scraped_fields"), parse_exprs
    )


def _parse_scraped_fields(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    raw_df = scraped_to_raw_fields(read_table(spark, data_dir, "scraped_fields"))
    return parse_fields(raw_df, ["seq"], fields)


def _values(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return _parse_scraped_fields(spark, data_dir, *fields).drop("parse_errors")
