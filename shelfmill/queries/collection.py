"""Queries over a document collection populated by another application. Only copies are modified."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions import json_text
from shelfmill.functions.sql import literal, quoted
from shelfmill.operators.dumps import filter_valid_records
from shelfmill.operators.relational import (
    align_to_schema,
    extend,
    project,
    union_by_name,
)
from shelfmill.plans import migration, reports
from shelfmill.plans.collect import refresh_catalog
from shelfmill.plans.restore import restore_dumps
from shelfmill.queries.workspace import prepare_new_catalog_load
from shelfmill.runtime import (
    new_temp_dir,
    get_results_dir,
    repartition_small_input,
    stored,
    run_concurrently,
)
from shelfmill.shop import DEFAULT_SHOP, Shop
from shelfmill.sources.collection import LEGACY_FIELD_MAPPING, Collection
from shelfmill.sources.document_store import collection_catalog
from shelfmill.sources.dump_files import read_dumps, write_dump
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.tables import read_table

QUESTION_TASKS = dict(
    zip(
        ["authors", "genres", "release_years", "ratings", "years", "votes_reviews"],
        reports.TASKS,
    )
)

# Target types for JSON members affected by schema drift.
SCHEMA_DRIFT_OVERRIDES = {
    "volume": "bigint",
    "date_writing": "bigint",
    "crawl.page": "bigint",
    "buy_price": "double",
    "reviews_count": "double",
    "date_site": "string",
}

NESTED_OVERRIDES = {"crawl.page": "bigint", "buy_price": "double"}

_REPORT_SCHEMA = {
    "question": "string",
    "rank": "int",
    "value": "string",
    "n_books": "bigint",
    "spearman": "double",
    "slope": "double",
    "intercept": "double",
}


def report_from_collection(
    spark: SparkSession,
    data_dir: str,
    table: str = "catalog_documents",
    field_mapping: Mapping[str, str] = LEGACY_FIELD_MAPPING,
    order_col: str = "storage_id",
    output_dir: str | None = None,
) -> DataFrame:
    """Run the six standard reports on JSON documents and publish their tables.

    The result has the leaderboard of each counting report and one row with rank 0 per correlation.
    """
    field_pairs = (reports.RATINGS, reports.YEARS, reports.VOTES_AND_REVIEWS)
    required_columns = [
        "seq",
        "author",
        "genre",
        *(name for pair in field_pairs for name in (pair.x, pair.y)),
    ]
    books = _collection(spark, data_dir, table, field_mapping, order_col).books()
    published = reports.publish_tasks(
        list(reports.TASKS),
        stored(project(books, *required_columns), "books"),
        output_dir or get_results_dir(spark, "collection_reports"),
        read_table(spark, data_dir, "genre_groups"),
    )
    results = []
    for question, task in QUESTION_TASKS.items():
        report = reports.TASKS[task]
        tables = published[task]
        if isinstance(report, reports.CountingReport):
            result = extend(tables["leaderboard"], value=quoted(report.column))
        else:
            result = extend(tables["summary"], rank="0", n_books="n_pairs")
        results.append(
            align_to_schema(extend(result, question=literal(question)), _REPORT_SCHEMA)
        )
    return union_by_name(*results)


def migrate_collection(
    spark: SparkSession,
    data_dir: str,
    table: str = "catalog_documents",
    overrides: Mapping[str, str] = SCHEMA_DRIFT_OVERRIDES,
    output_dir: str | None = None,
) -> DataFrame:
    """Migrate JSON documents to a typed table and report what was preserved for each member path."""
    target_dir = OutputFolder(
        spark, output_dir or get_results_dir(spark, "migrated_collection")
    )
    collection = _collection(spark, data_dir, table, LEGACY_FIELD_MAPPING, "storage_id")
    migration.migrate(collection, overrides, target_dir)
    return migration.build_migration_report(target_dir)


def scan_nested_collection(
    spark: SparkSession,
    data_dir: str,
    table: str = "catalog_documents",
    overrides: Mapping[str, str] = NESTED_OVERRIDES,
) -> DataFrame:
    """Read JSON documents with their full nested schema and return every scalar value.

    Use ``Collection.nested`` to get the nested table itself.
    """
    collection = _collection(spark, data_dir, table, LEGACY_FIELD_MAPPING, "storage_id")
    return collection.nested(overrides).scalars()


def refresh_collection_in_place(
    spark: SparkSession,
    data_dir: str,
    table: str = "catalog_documents",
    field_mapping: Mapping[str, str] = LEGACY_FIELD_MAPPING,
) -> DataFrame:
    """Upsert refetched books into a copy of a collection and return the action taken per document.

    ``source_id`` is the page's ``seq`` for inserted documents and the document ID otherwise.
    """
    temp_dir = new_temp_dir(spark, "collection")
    source_df = _read_documents(spark, data_dir, table)
    catalog = collection_catalog(
        spark, f"{temp_dir}/documents", members=field_mapping, begin_with=source_df
    )
    first_new_id = catalog.table.next_seq()
    audit = OutputFolder(spark, f"{temp_dir}/audit")
    refresh_catalog(read_table(spark, data_dir, "book_pages"), catalog, audit=audit)

    documents = extend(
        repartition_small_input(catalog.table.collection().rows), text="document"
    )
    refreshed = Collection(documents, field_mapping, carried=["text", "page_seq"])
    action_expr = f"""CASE WHEN page_seq IS NULL THEN 'kept'
        WHEN seq < {first_new_id} THEN 'updated' ELSE 'inserted' END"""
    books = extend(
        refreshed.books(),
        member_names="sort_array(array_distinct(json_object_keys(text)))",
    )
    non_book_documents = project(refreshed.strays(), seq="storage_id", text="document")
    return extend(
        union_by_name(books, non_book_documents), action=action_expr
    ).selectExpr(
        "action",
        "if(action = 'inserted', page_seq, seq) AS source_id",
        *("book_key", "book_name", "votes_count_shop", "member_names"),
        "if(action = 'kept', text, NULL) AS kept_text",
        "if(action = 'kept', NULL, text) AS new_text",
    )


def restore_and_export_whole_records(
    spark: SparkSession,
    data_dir: str,
    table: str = "catalog_documents",
    field_mapping: Mapping[str, str] = LEGACY_FIELD_MAPPING,
) -> DataFrame:
    """Restore the dumps and a collection backup into separate catalogs, then export both again.

    The result has every leaf value of every exported record, to verify the round trip is lossless.
    """
    collection = _collection(spark, data_dir, table, field_mapping, "storage_id")
    legacy_shop = Shop(dump_members=field_mapping)
    backup_dir = OutputFolder(spark, get_results_dir(spark, "collection_backup"))

    def round_trip_collection() -> DataFrame:
        with backup_dir.new_version() as version:
            collection.strays().write.parquet(f"{version}/strays")
            write_dump(
                stored(collection.books(), "books"), f"{version}/dump", legacy_shop
            )
        return _round_trip_leaves(
            "collection", read_dumps(spark, f"{version}/dump"), legacy_shop
        )

    uploads = repartition_small_input(read_table(spark, data_dir, "dump_lines"))
    return union_by_name(
        *run_concurrently(
            spark,
            partial(_round_trip_leaves, "uploads", uploads, DEFAULT_SHOP),
            round_trip_collection,
        )
    )


def _round_trip_leaves(source: str, dump_lines: DataFrame, shop: Shop) -> DataFrame:
    spark = dump_lines.sparkSession
    load = replace(prepare_new_catalog_load(spark), shop=shop)
    export_dir = new_temp_dir(spark, "dump")
    restore_dumps(dump_lines, load)
    write_dump(load.catalog.read(), export_dir, shop)
    records = filter_valid_records(
        repartition_small_input(read_dumps(spark, export_dir)), shop
    )
    nodes = records.selectExpr("*", f"inline({json_text.flatten_nodes('line_text')})")
    return nodes.where(
        "kind NOT IN ('object', 'array') OR text IN ('{}', '[]')"
    ).selectExpr(
        f"{literal(source)} AS source",
        "line_no - 1 AS record_no",
        "book_key",
        "pointer",
        "CASE kind WHEN 'bigint' THEN 'integer' WHEN 'double' THEN 'float' ELSE kind END AS kind",
        "if(kind IN ('string', 'boolean', 'bigint'), text, NULL) AS text_value",
        "double(if(kind = 'double', text, NULL)) AS float_value",
    )


def _read_documents(
    spark: SparkSession, data_dir: str, table: str, order_col: str = "storage_id"
) -> DataFrame:
    reader = spark.read.schema(f"{quoted(order_col)} bigint, document string")
    return reader.parquet(f"{data_dir}/{table}.parquet")


def _collection(
    spark: SparkSession,
    data_dir: str,
    table: str,
    field_mapping: Mapping[str, str],
    order_col: str,
) -> Collection:
    return Collection(
        repartition_small_input(_read_documents(spark, data_dir, table, order_col)),
        field_mapping,
        order_col,
    )
