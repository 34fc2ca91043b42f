"""Catalogs backed by JSON documents, stored as JSON Lines or as Parquet rows of ID and JSON text.

Both formats are exposed as a regular :class:`Catalog`, so all loads and reports work unchanged.
Both accept ``members``, which maps fields to JSON keys, and ``overrides``, which changes the types
that fields are read as. A load appends documents, and a refresh rewrites those with matching keys
by ID. All other documents, including invalid ones, keep their exact text.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions import json_text
from shelfmill.functions.sql import listed
from shelfmill.operators.dedup import filter_new_records
from shelfmill.operators.dumps import encode
from shelfmill.operators.joins import lookup, apply_bloom_filter
from shelfmill.operators.relational import (
    align_to_schema,
    extend,
    project,
    union_by_name,
)
from shelfmill.schema import CATALOG_SCHEMA, PROVENANCE_COLUMNS, Columns, to_ddl
from shelfmill.shop import Shop
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.collection import Collection
from shelfmill.sources.loaded_table import LoadedTable, Written


@dataclass(frozen=True)
class DocumentTable:
    """A catalog table backed by the documents in ``files``, using ``seq`` as the document ID."""

    files: LoadedTable
    members: Mapping[str, str]
    overrides: Columns

    def collection(self) -> Collection:
        """Return the current snapshot of the stored documents."""
        return self._collection(self.files.read())

    def pinned(self) -> "DocumentTable":
        return replace(self, files=self.files.pinned())

    def read(self) -> DataFrame:
        return self.collection().books(self.overrides)

    def next_seq(self) -> int:
        return self.files.next_seq()

    def unknown(self, candidates: DataFrame) -> DataFrame:
        return filter_new_records(candidates, self.collection().documents())

    def holders(self, keys: DataFrame, extra_col: str) -> DataFrame:
        """Look up all documents for ``keys``, as none is ever deleted. Only matches are decoded."""
        collection = self.collection()
        keys = project(keys, "book_key")
        candidates = apply_bloom_filter(collection.documents(), keys)
        matched = collection.decoded(
            lookup(candidates, keys, ["book_key"], spread_by=["seq"])
        )
        return project(matched, "book_key", "seq", extra_col)

    def append(self, rows: DataFrame) -> Written:
        return self._as_books(self.files.append(self._encoded(rows)))

    def revise(self, rows: DataFrame) -> Written:
        return self._as_books(self.files.revise(self._encoded(rows)))

    def replace(self, rows: DataFrame) -> Written:
        return self._as_books(self.files.replace(self._encoded(rows)))

    def rewrite(self, ids_to_keep: DataFrame | None = None) -> None:
        """Rewrite the files, copying the JSON verbatim and always retaining invalid documents."""
        if ids_to_keep is not None:
            invalid_doc_ids = project(self.collection().strays(), self.files.order)
            ids_to_keep = union_by_name(
                ids_to_keep.toDF(self.files.order), invalid_doc_ids
            )
        self.files.rewrite(ids_to_keep)

    def _collection(self, rows: DataFrame) -> Collection:
        ignored = (
            ("seq", *PROVENANCE_COLUMNS) if isinstance(self.files, _JsonLines) else ()
        )
        return Collection(
            rows, self.members, self.files.order, tuple(PROVENANCE_COLUMNS), ignored
        )

    def _encoded(self, rows: DataFrame) -> DataFrame:
        books = align_to_schema(
            rows,
            {
                name: self.overrides.get(name, CATALOG_SCHEMA[name])
                for name in CATALOG_SCHEMA
            },
        )
        document = encode(books.columns, Shop(dump_members=self.members))
        return project(
            books, *PROVENANCE_COLUMNS, **{self.files.order: "seq"}, document=document
        )

    def _as_books(self, result: Written) -> Written:
        return replace(result, rows=self._collection(result.rows).books(self.overrides))


class _JsonLines(LoadedTable):
    """A table with one document per line and its other columns appended as trailing JSON fields."""

    def _scan(self, *paths: str, **options: str) -> DataFrame:
        lines = self.spark.read.load(
            list(paths), "text", "value string, load int", **options
        )
        parsed = extend(
            lines, _own=json_text.parse("value", to_ddl(self._own_members()))
        )
        return parsed.selectExpr("_own.*", "value AS document", "load")

    def _save(self, rows: DataFrame, output_dir: str) -> None:
        metadata_json = json_text.to_json_without_nulls(
            f"struct({listed(self._own_members())})"
        )
        line = f"concat(left(document, length(document) - 1), ',', substr({metadata_json}, 2))"
        project(rows, value=line).write.option(
            "maxRecordsPerFile", self.rows_per_file
        ).text(output_dir)

    def _own_members(self) -> Columns:
        return {
            name: data_type
            for name, data_type in self.columns.items()
            if name != "document"
        }


def collection_catalog(
    spark: SparkSession,
    path: str,
    *,
    members: Mapping[str, str] | None = None,
    overrides: Columns | None = None,
    order: str = "storage_id",
    begin_with: DataFrame | None = None,
) -> Catalog:
    """Open a Parquet catalog with an ID column, named by ``order``, and a JSON ``document`` column.

    A new catalog is seeded with an exact copy of ``begin_with``, if given. Provenance is stored in
    separate columns, so the documents contain only book data.
    """
    columns = {order: "bigint", "document": "string", **PROVENANCE_COLUMNS}
    table = LoadedTable(spark, path, columns, key=order, order=order)
    if begin_with is not None and not (snapshot := table.pinned()).exists():
        snapshot.replace(project(begin_with, order, "document"))
    return Catalog(DocumentTable(table, members or {}, overrides or {}))


def json_catalog(
    spark: SparkSession,
    path: str,
    batch_size: int = 100_000,
    *,
    members: Mapping[str, str] | None = None,
    overrides: Columns | None = None,
) -> Catalog:
    """Open a JSON Lines catalog with at most ``batch_size`` sparse documents per file.

    ``seq`` and the provenance column names are reserved JSON keys.
    """
    columns = {"seq": "bigint", **PROVENANCE_COLUMNS, "document": "string"}
    table = _JsonLines(spark, path, columns, key="seq", rows_per_file=batch_size)
    return Catalog(DocumentTable(table, members or {}, overrides or {}))
