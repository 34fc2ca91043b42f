"""Load pages into a copy of the catalog. Results are read back from each load's written output."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.counting import leaderboard
from shelfmill.operators.dumps import decode, filter_valid_records
from shelfmill.operators.joins import lookup
from shelfmill.operators.page_index import union_crawls_by_priority
from shelfmill.operators.pages import PageRange
from shelfmill.operators.relational import aggregate, keep_present, project
from shelfmill.operators.taxonomy import with_category
from shelfmill.plans import collect
from shelfmill.plans.load import Load
from shelfmill.plans.update import SourceTables, update_and_publish
from shelfmill.queries.workspace import prepare_catalog_copy_load
from shelfmill.runtime import new_temp_dir
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.dump_files import read_dumps
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.tables import read_table, read_tables


def collect_from_listings(
    spark: SparkSession, data_dir: str, page_range: PageRange = collect.NEW_BOOKS
) -> DataFrame:
    """Ingest the book pages linked from the new-books listing and return the inserted books."""
    load = prepare_catalog_copy_load(spark, data_dir)
    inputs = read_tables(spark, data_dir, "listing_pages", "book_pages")
    collect.collect_listing(*inputs, load, page_range)
    inserted = keep_present(load.catalog.read(), "page_seq")
    return project(
        inserted, "book_key", "page_number", "page_seq", "author", "book_name", "genre"
    )


def collect_from_link_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the books referenced in uploaded link files and return the inserted books."""
    load = prepare_catalog_copy_load(spark, data_dir)
    inputs = read_tables(spark, data_dir, "link_files", "link_lines", "book_pages")
    collect.ingest_link_files(*inputs, load)
    inserted = keep_present(load.catalog.read(), "page_seq")
    return project(
        inserted,
        "book_key",
        "file_id",
        "line_no",
        "page_seq",
        "author",
        "reviews_count",
    )


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all book pages into the catalog and return all resulting rows."""
    return _merge_pages_into_catalog(spark, data_dir).selectExpr(
        "book_key",
        "coalesce(page_seq, seq) AS source_seq",
        "page_seq IS NOT NULL AS is_new",
        "author",
        "genre",
        "average_rating_shop",
        "votes_count_shop",
    )


def ingest_then_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all book pages into the catalog and return the top categories with insert counts."""
    genre_counts = aggregate(
        _merge_pages_into_catalog(spark, data_dir),
        ["genre"],
        n_books="count(*)",
        n_added="count(page_seq)",
    )
    genre_groups = read_table(spark, data_dir, "genre_groups")
    category_counts = aggregate(
        with_category(genre_counts, genre_groups, spread_by=["genre"]),
        ["category"],
        n_books="sum(n_books)",
        n_added="sum(n_added)",
    )
    return leaderboard(category_counts, "category").drop("top_total", "title")


def rebuild_catalog_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the catalog with one record per book that has a valid page."""
    load = prepare_catalog_copy_load(spark, data_dir, clear=True)
    collect.ingest_pages(read_table(spark, data_dir, "book_pages"), load)
    output_columns = (
        "book_key",
        "page_seq",
        "book_name",
        "buy_price",
        "isbn",
        "date_release",
    )
    return project(load.catalog.read(), *output_columns)


def refresh_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each book's latest page into the catalog and return the action taken for each row."""
    catalog = prepare_catalog_copy_load(spark, data_dir).catalog
    first_new_seq = catalog.table.next_seq()
    collect.refresh_catalog(read_table(spark, data_dir, "book_pages"), catalog)
    return catalog.read().selectExpr(
        "book_key",
        "coalesce(page_seq, seq) AS source_seq",
        f"""CASE WHEN page_seq IS NULL THEN 'kept'
            WHEN seq < {first_new_seq} THEN 'updated' ELSE 'inserted' END AS action""",
        "book_name",
        "average_rating_shop",
        "votes_count_shop",
    )


def preview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh and report which fields of each book it would populate, update or clear."""
    return collect.preview_refresh(*read_tables(spark, data_dir, "book_pages", "books"))


def load_all_sources_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update a catalog from dumps, link files and the listing; publish its reports and a backup.

    All output is written under ``output_dir``, by default a new temporary directory. If the catalog
    does not exist, it is initialized from ``books``. Returns one row per backup record, with the
    source it was loaded from. Pages in ``full_pages`` take precedence over ``book_pages``.
    """
    output_dir = output_dir or new_temp_dir(spark, "update")
    load = Load(
        Catalog.at(spark, f"{output_dir}/catalog"),
        OutputFolder(spark, f"{output_dir}/audit"),
    )
    if not load.catalog.table.exists():
        load.catalog.adopt(read_table(spark, data_dir, "books"))
    sources = SourceTables(
        *read_tables(
            spark, data_dir, "dump_lines", "link_files", "link_lines", "listing_pages"
        ),
        union_crawls_by_priority(
            *read_tables(spark, data_dir, "full_pages", "book_pages")
        ),
        read_table(spark, data_dir, "genre_groups"),
    )
    backup = decode(
        filter_valid_records(
            read_dumps(spark, update_and_publish(sources, load, output_dir))
        )
    )
    source_expr = """CASE WHEN dump_id IS NOT NULL THEN 'dump' WHEN file_id IS NOT NULL THEN 'link_file'
        WHEN page_number IS NOT NULL THEN 'listing' END"""
    inserted = keep_present(
        project(load.catalog.read(), "book_key", source=source_expr), "source"
    )
    records = project(backup, "line_no", "book_key", "author", "genre", "reviews_count")
    return lookup(
        records, inserted, ["book_key"], "left", spread_by=["line_no"]
    ).selectExpr(
        "line_no - 1 AS record_no",
        "book_key",
        "coalesce(source, 'stored') AS source",
        "author",
        "genre",
        "reviews_count",
    )


def _merge_pages_into_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    load = prepare_catalog_copy_load(spark, data_dir)
    collect.ingest_pages(read_table(spark, data_dir, "book_pages"), load)
    return load.catalog.read()
