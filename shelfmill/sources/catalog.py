"""The persistent book catalog and its storage interface."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.dedup import select_distinct_keys
from shelfmill.operators.joins import lookup
from shelfmill.operators.relational import aggregate, extend, project, union_by_name
from shelfmill.runtime import materialize
from shelfmill.schema import CATALOG_SCHEMA
from shelfmill.sources.keyed_table import KeyedTable
from shelfmill.sources.loaded_table import Written


class Table(Protocol):
    """Storage backend for a catalog. See :class:`KeyedTable` for details of each method."""

    def pinned(self) -> "Table": ...

    def read(self) -> DataFrame: ...

    def next_seq(self) -> int: ...

    def unknown(self, candidates: DataFrame) -> DataFrame: ...

    def holders(self, keys: DataFrame, extra_col: str) -> DataFrame: ...

    def append(self, rows: DataFrame) -> Written: ...

    def revise(self, rows: DataFrame) -> Written: ...

    def replace(self, rows: DataFrame) -> Written: ...

    def rewrite(self, ids_to_keep: DataFrame | None = None) -> None: ...


@dataclass(frozen=True)
class Catalog:
    """Book records with their arrival order ``seq`` and their provenance."""

    table: Table

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Catalog":
        """Open the Parquet catalog at ``path``. The first load creates it."""
        return cls(KeyedTable(spark, path, CATALOG_SCHEMA))

    def pinned(self) -> "Catalog":
        """Pin the current snapshot for one job. Writes fail if another job has written since."""
        return Catalog(self.table.pinned())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads are not visible in the result."""
        return self.table.read()

    def adopt(self, books: DataFrame) -> "Catalog":
        """Overwrite the catalog with ``books``, preserving ``seq`` values and duplicate keys."""
        self.table.replace(books)
        return self

    def unknown(self, candidates: DataFrame) -> DataFrame:
        """Return ``candidates`` not in the catalog. Expects narrow rows, one per ``book_key``."""
        return self.table.unknown(candidates)

    def numbered(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Assign ``seq`` values greater than all existing ones, in ``order_by`` order.

        Spark's monotonically increasing IDs follow the sort order and need no counting pass. Call
        this on keys before fetching the full records to avoid sorting wide rows.
        """
        seq_expr = f"{self.table.next_seq()}L + monotonically_increasing_id()"
        return extend(rows.orderBy(*order_by), seq=seq_expr)

    def store(self, records: DataFrame, *, clear: bool = False) -> Written:
        """Append :meth:`numbered` records, or overwrite the catalog if ``clear`` is set.

        All records are computed before any become visible.
        """
        return self.table.replace(records) if clear else self.table.append(records)

    def upsert(self, records: DataFrame, order_by: Sequence[str]) -> Written:
        """Upsert ``records``, which must be materialized and unique by key.

        No other rows are written. An updated row keeps its existing ``seq`` and ``other_members``,
        so the operation is idempotent.
        """
        catalog = self.pinned()
        existing = materialize(catalog.table.holders(records, "other_members"))
        new_records = records.join(
            select_distinct_keys(existing), "book_key", "anti"
        ).drop("seq")
        new_keys = materialize(
            project(catalog.numbered(new_records, order_by), "book_key", "seq")
        )
        target_keys = union_by_name(existing, new_keys)
        return catalog.table.revise(
            lookup(
                target_keys,
                records.drop("seq", "other_members"),
                ["book_key"],
                spread_by=["seq"],
            )
        )

    def compact(self) -> None:
        """Deduplicate the catalog, keeping the earliest row for each key."""
        table = self.table.pinned()
        table.rewrite(
            project(aggregate(table.read(), ["book_key"], seq="min(seq)"), "seq")
        )

    def merge_files(self) -> None:
        """Merge small files from loads and updates into a few large ones, without changing rows."""
        self.table.pinned().rewrite()
