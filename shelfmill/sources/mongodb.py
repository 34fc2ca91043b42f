"""A MongoDB-backed catalog that executors read and write in parallel via the Spark connector.

Document fields are read with an explicit schema and only renamed, so a report's column pruning and
filters are pushed down through the connector to the database.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmill.operators.dedup import filter_new_records
from shelfmill.operators.joins import lookup
from shelfmill.operators.ranking import with_row_number
from shelfmill.operators.relational import (
    aggregate,
    align_to_schema,
    extend,
    project,
    union_by_name,
)
from shelfmill.runtime import materialize
from shelfmill.schema import CATALOG_SCHEMA, Columns, to_ddl
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.loaded_table import Written

# Documents from another application are numbered from here, so they sort before all later loads.
_FIRST_FOREIGN_SEQ = -(2**62)
_IS_FOREIGN = f"seq < {_FIRST_FOREIGN_SEQ // 2}"
_HAS_NUMERIC_ID = "try_cast(seq AS bigint) IS NOT NULL"

# Spark reads an ObjectId as a hex string, which must be written back as Extended JSON to match.
_STORED_ID_EXPR = (
    r"""regexp_replace(foreign_id, '^[0-9a-f]{24}$', '{"\\$oid": "$0"}')"""
)


@dataclass(frozen=True)
class MongoTable:
    """A catalog table whose ``columns`` map to document fields by name or through ``members``.

    With ``foreign_ids``, the field for ``seq`` may also hold non-numeric IDs that increase over
    time, such as ObjectIds. These documents are numbered in ID order on every read.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    columns: Columns
    members: Mapping[str, str]
    foreign_ids: bool

    def pinned(self) -> "MongoTable":
        return self

    def read(self) -> DataFrame:
        if not self.foreign_ids:
            return self._scan()
        dfs = self._scan().where(_HAS_NUMERIC_ID), self._foreign_documents()
        return union_by_name(*(align_to_schema(df, self.columns) for df in dfs))

    def next_seq(self) -> int:
        max_seq_expr = "max(try_cast(seq AS bigint))"
        return (
            aggregate(self._scan(), seq=f"coalesce({max_seq_expr} + 1, 0)")
            .collect()[0]
            .seq
        )

    def unknown(self, candidates: DataFrame) -> DataFrame:
        return filter_new_records(candidates, self._scan())

    def holders(self, keys: DataFrame, value_col: str) -> DataFrame:
        existing_df = project(self.read(), "book_key", "seq", value_col)
        return lookup(
            existing_df, project(keys, "book_key"), ["book_key"], spread_by=["seq"]
        )

    def append(self, rows: DataFrame) -> Written:
        return self._insert(rows, "append")

    def replace(self, rows: DataFrame) -> Written:
        return self._insert(rows, "overwrite")

    def rewrite(self, retained_seqs: DataFrame | None = None) -> None:
        if retained_seqs is None:
            return
        if self.foreign_ids:
            raise ValueError(
                "Another application's documents would lose their ids and own members"
            )
        self.replace(self.read().join(retained_seqs, "seq"))

    def revise(self, rows: DataFrame) -> Written:
        """Update the catalog fields of the rows' documents, leaving other fields unchanged."""
        materialized_df = materialize(align_to_schema(rows, self.columns))
        update_options = {"operationType": "update", "ignoreNullValues": "false"}
        updates = materialized_df.drop("other_members")
        self._save(updates.where(f"NOT {_IS_FOREIGN}"), "append", **update_options)
        if self.foreign_ids:
            id_mapping = project(self._foreign_documents(), "seq", "foreign_id")
            foreign_updates = materialize(
                updates.join(id_mapping, "seq").withColumn(
                    "seq", F.expr(_STORED_ID_EXPR)
                )
            )
            foreign_options = {
                "convertJson": "objectOrArrayOnly",
                "upsertDocument": "false",
            }
            self._save(
                foreign_updates.drop("foreign_id"),
                "append",
                **update_options,
                **foreign_options,
            )
        return Written(materialized_df, materialized_df.count())

    def _foreign_documents(self) -> DataFrame:
        rows = (
            self._scan()
            .where(f"NOT {_HAS_NUMERIC_ID}")
            .withColumnRenamed("seq", "foreign_id")
        )
        numbered_df = with_row_number(rows, ["foreign_id"], "_place")
        return extend(numbered_df, seq=f"{_FIRST_FOREIGN_SEQ} + _place")

    def _member(self, column: str) -> str:
        return "_id" if column == "seq" else self.members.get(column, column)

    def _scan(self) -> DataFrame:
        column_types = {
            **self.columns,
            "seq": "string" if self.foreign_ids else "bigint",
        }
        schema = to_ddl(
            {self._member(name): dtype for name, dtype in column_types.items()}
        )
        return self.spark.read.load(
            format="mongodb", schema=schema, **self.options
        ).toDF(*column_types)

    def _insert(self, rows: DataFrame, mode: str) -> Written:
        # The rows may derive from this table, which a retried task would find partially written.
        materialized_df = materialize(align_to_schema(rows, self.columns))
        self._save(
            materialized_df, mode, operationType="replace", ignoreNullValues="true"
        )
        return Written(materialized_df, materialized_df.count())

    def _save(self, rows: DataFrame, mode: str, **options: str) -> None:
        documents = rows.toDF(*map(self._member, rows.columns))
        documents.write.save(format="mongodb", mode=mode, **{**self.options, **options})


def open_mongodb_catalog(
    spark: SparkSession,
    uri: str,
    database: str,
    collection: str = "books",
    batch_size: int = 512,
    *,
    members: Mapping[str, str] | None = None,
    overrides: Columns | None = None,
    foreign_ids: bool = False,
) -> Catalog:
    """Open the catalog stored in a collection. Requires MongoDB Spark Connector 10 or later.

    ``members`` maps columns to document field names, and ``overrides`` changes the types they are
    read as. Set ``foreign_ids`` for a collection created by another application.

    ``seq`` is stored as ``_id`` and used as the key for batched upserts, so task retries are
    idempotent. A refresh updates only the documents for its keys, and sets fields missing from a
    page to null. In a document with a foreign ID, a string containing a JSON object or array is
    stored as that object or array. Clearing and compaction rewrite the collection and drop fields
    outside the catalog schema, so compaction is rejected with ``foreign_ids``. There is no
    protection against concurrent writers.
    """
    options = {
        "connection.uri": uri,
        "database": database,
        "collection": collection,
        "maxBatchSize": str(batch_size),
        "idFieldList": "_id",
    }
    columns = {**CATALOG_SCHEMA, **(overrides or {})}
    return Catalog(MongoTable(spark, options, columns, members or {}, foreign_ids))
