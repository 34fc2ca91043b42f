"""Standalone queries for the catalog scans, projections and filters used by loads and reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import dedup
from shelfmill.operators.pages import with_book_key
from shelfmill.operators.relational import keep_nonzero, keep_present, project
from shelfmill.sources.tables import read_table, read_tables


def scan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog record with all its fields."""
    return read_table(spark, data_dir, "books")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ``seq`` and both ratings for every record. No other column is read."""
    books = read_table(spark, data_dir, "books")
    return project(books, "seq", "average_rating_shop", "average_rating_club")


def drop_field(spark: SparkSession, data_dir: str, field: str = "seq") -> DataFrame:
    """Drop one field (the storage ID by default) from every record. A missing field is ignored."""
    return read_table(spark, data_dir, "books").drop(field)


def filter_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose release year and year of writing are both non-null, even if zero."""
    year_cols = ("date_release", "date_writing")
    return project(
        keep_present(read_table(spark, data_dir, "books"), *year_cols),
        "seq",
        *year_cols
    )


def filter_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose vote and review counts are both nonzero."""
    count_cols = ("votes_count_shop", "reviews_count")
    return project(
        keep_nonzero(read_table(spark, data_dir, "books"), *count_cols),
        "seq",
        *count_cols
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct keys already in the catalog, which a load would skip."""
    return dedup.select_distinct_keys(read_table(spark, data_dir, "books"))


def new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first link line for each non-empty key that is not in the catalog."""
    lines, books = read_tables(spark, data_dir, "link_lines", "books")
    keyed_lines = (
        with_book_key(lines, "line_text").where("book_key != ''").drop("line_text")
    )
    return dedup.filter_new_records(
        dedup.first_per_key(keyed_lines, ["book_key"], ["file_id", "line_no"]), books
    )
