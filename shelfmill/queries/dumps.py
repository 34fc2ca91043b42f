"""Validate, read, restore and export dumps."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators import correlation, documents, dumps
from shelfmill.operators.relational import aggregate, extend, keep_present, project
from shelfmill.plans.reports import RATINGS
from shelfmill.plans.restore import restore_dumps
from shelfmill.queries.workspace import (
    prepare_catalog_copy_load,
    prepare_new_catalog_load,
)
from shelfmill.runtime import new_temp_dir, get_results_dir, repartition_small_input
from shelfmill.schema import VALUE_FIELDS
from shelfmill.sources.dump_files import read_dumps, write_dump
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.tables import read_table, read_tables

TYPE_OVERRIDES = {
    "votes_count_shop": "double",
    "date_release": "string",
    "crawl.page": "string",
}


def validate_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each dump's structure and count header, and count its valid records."""
    return dumps.validate(_read_dump_lines(spark, data_dir))


def read_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record line's status and selected fields, and quarantine bad lines for repair."""
    lines = _read_dump_lines(spark, data_dir)
    quarantine = OutputFolder(spark, get_results_dir(spark, "dump_quarantine"))
    quarantine.publish({"bad_records": dumps.bad_records(lines)})
    decoded = dumps.decode(keep_present(dumps.classify_lines(lines), "status"))
    fields = ("book_key", "book_name", "subscr_price", "volume", "genres_all")
    return project(decoded, "dump_id", "line_no", "status", *fields)


def preview_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that a merge would insert or skip for each well-formed dump."""
    return dumps.preview_merge(*read_tables(spark, data_dir, "dump_lines", "books"))


def dump_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dump records that a merge would skip although they differ from the stored book."""
    return dumps.find_conflicts(*read_tables(spark, data_dir, "dump_lines", "books"))


def restore_dump_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the dumps into a copy of the catalog and return all resulting rows."""
    return _restore_catalog(spark, data_dir).selectExpr(
        "book_key",
        "coalesce(dump_id, seq) AS source_id",
        "dump_id IS NOT NULL AS is_new",
        "line_no",
        "author",
        "buy_price",
        "date_writing",
        "tags_all",
    )


def restore_dump_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the catalog with the dumps and return the restored records."""
    restored = keep_present(_restore_catalog(spark, data_dir, clear=True), "dump_id")
    return project(restored, "book_key", "dump_id", "line_no", *VALUE_FIELDS)


def restore_then_correlate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating correlation before and after merging the dumps into a catalog copy."""
    merged = _restore_catalog(spark, data_dir)
    row_counts = aggregate(merged, before="count_if(dump_id IS NULL)", after="count(*)")
    stage_expr = (
        "explode(if(dump_id IS NULL, array('before', 'after'), array('after')))"
    )
    pairs = correlation.select_pairs(
        extend(merged, stage=stage_expr), RATINGS, ["stage"]
    )
    return (
        row_counts.unpivot([], ["before", "after"], "stage", "n_books")
        .join(correlation.spearman(pairs, ["stage"]), "stage", "left")
        .fillna({"n_pairs": 0})
    )


def export_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as a dump and return each written line with its metadata."""
    lines = extend(_export_and_read_lines(spark, data_dir), kind=dumps.LINE_KIND_EXPR)
    record_expr = "if(kind = 'record', line_text, NULL)"
    return project(
        lines,
        "line_no",
        "kind",
        book_key=f"get_json_object({record_expr}, '$.book_key')",
        n_members=f"array_size(json_object_keys({record_expr}))",
        has_comma="endswith(line_text, ',')",
        line_text="line_text",
    )


def dump_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog as dump files, restore them into a new catalog and return its records.

    The restore is strict, so an invalid structure or count header fails instead of losing books.
    """
    load = replace(prepare_new_catalog_load(spark), strict=True)
    restore_dumps(_export_and_read_lines(spark, data_dir), load)
    return load.catalog.read().selectExpr(
        "book_key", "line_no - 1 AS record_no", *VALUE_FIELDS
    )


def infer_document_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field paths and types from the dump records."""
    return documents.describe_paths(_read_documents(spark, data_dir))


def scan_with_schema_override(
    spark: SparkSession, data_dir: str, overrides: Mapping[str, str] = TYPE_OVERRIDES
) -> DataFrame:
    """Read the dump records using the inferred schema with type overrides applied."""
    paths = [
        "votes_count_shop",
        "date_release",
        "crawl.page",
        "crawl.headless",
        "reviews_count",
    ]
    records = _read_documents(spark, data_dir).drop("book_key")
    schema = documents.infer_schema(records, ["book_key", *paths])
    schema |= {"crawl.headless": "boolean", "reviews_count": "bigint", **overrides}
    typed_records = documents.read_documents(records, schema).drop("document")
    return typed_records.withColumnsRenamed(
        {path: path.replace(".", "_") for path in schema}
    )


def _read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "dump_lines"))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.filter_valid_records(
        _read_dump_lines(spark, data_dir)
    ).withColumnRenamed("line_text", "document")


def _restore_catalog(
    spark: SparkSession, data_dir: str, *, clear: bool = False
) -> DataFrame:
    load = prepare_catalog_copy_load(spark, data_dir, clear=clear)
    restore_dumps(read_table(spark, data_dir, "dump_lines"), load)
    return load.catalog.read()


def _export_and_read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_temp_dir(spark, "dump")
    write_dump(read_table(spark, data_dir, "books"), path)
    return read_dumps(spark, path)
