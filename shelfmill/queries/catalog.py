"""Catalog-wide profiling and maintenance queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.dedup import first_per_key
from shelfmill.operators.editions import cluster_editions
from shelfmill.operators.profiling import profile_completeness
from shelfmill.operators.relational import aggregate, project
from shelfmill.runtime import new_temp_dir, materialize
from shelfmill.schema import BOOK_FIELDS
from shelfmill.sources.document_store import json_catalog
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.tables import read_table


def catalog_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and distinct keys in the catalog."""
    books = read_table(spark, data_dir, "books")
    return aggregate(books, n_books="count(*)", n_keys="count(DISTINCT book_key)")


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values of each book field, and how many of them are zero or empty."""
    return profile_completeness(read_table(spark, data_dir, "books"))


def dedup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog deduplicated to the first record per key, and report each key's record count."""
    books = read_table(spark, data_dir, "books")
    path = new_temp_dir(spark, "compacted")
    output_dir = OutputFolder(spark, path)
    output_dir.publish(
        {"books": first_per_key(books, ["book_key"], ["seq"], count_as="n_copies")}
    )
    output_columns = (
        "book_key",
        "seq",
        "author",
        "votes_count_shop",
        "buy_price",
        "tags_all",
        "n_copies",
    )
    return project(output_dir.read("books"), *output_columns)


def edition_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that are editions of the same work."""
    return cluster_editions(read_table(spark, data_dir, "books"))


def document_store_read_write(
    spark: SparkSession, data_dir: str, n_loads: int = 3
) -> DataFrame:
    """Populate a JSON document store in several incremental loads, then read it back.

    Each load takes all books up to its arrival cutoff, scans the store for their keys, and
    appends only the first record of each new key.
    """
    store = json_catalog(spark, new_temp_dir(spark, "documents"))
    books = read_table(spark, data_dir, "books").withColumnRenamed("seq", "arrival")
    percentiles = ", ".join(f"{n} / {n_loads}" for n in range(1, n_loads + 1))
    cutoffs = (
        aggregate(books, at=f"approx_percentile(arrival, array({percentiles}))")
        .collect()[0]
        .at
    )
    for cutoff in [*(cutoffs or [])[:-1], None]:
        candidates = books if cutoff is None else books.where(f"arrival <= {cutoff}")
        new_keys = store.unknown(
            aggregate(candidates, ["book_key"], arrival="min(arrival)")
        )
        numbered = materialize(
            store.numbered(project(new_keys, "arrival"), ["arrival"])
        )
        store.store(candidates.join(numbered, "arrival"))
    return project(store.read(), *BOOK_FIELDS)
