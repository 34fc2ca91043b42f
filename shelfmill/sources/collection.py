"""Reader for schemaless JSON documents written by another application, without a ``seq`` column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shelfmill.functions import json_text
from shelfmill.functions.sql import evaluate_once, quoted
from shelfmill.operators.documents import Schema, read_documents
from shelfmill.operators.dumps import decode_whole
from shelfmill.operators.nested import NestedTable, read_nested
from shelfmill.operators.relational import extend, project
from shelfmill.schema import BOOKS_SCHEMA, REMAINDER_COLUMNS
from shelfmill.shop import Shop

# Maps catalog fields to their names in the shop's legacy application, where the two differ.
LEGACY_FIELD_MAPPING = {
    "book_key": "key",
    "average_rating_shop": "average_rating_site",
    "votes_count_shop": "votes_count_site",
    "average_rating_club": "average_rating_readers",
    "votes_count_club": "votes_count_readers",
    "date_release": "date_site",
    "date_translation": "translate",
}


@dataclass(frozen=True)
class Collection:
    """A read-only view of a JSON document collection.

    ``rows`` has a JSON ``document`` column and a unique integer column, named by ``order``, that
    increases over time. ``members`` maps a field to its JSON key wherever the two differ.
    ``carried`` lists passthrough columns, and ``ignored`` lists JSON keys internal to the store.
    Use ``document_store.collection_catalog`` to write to a collection.
    """

    rows: DataFrame
    members: Mapping[str, str] = field(default_factory=dict)
    order: str = "storage_id"
    carried: Sequence[str] = ()
    ignored: Sequence[str] = ()

    def documents(self) -> DataFrame:
        """Return ``seq``, ``book_key`` and ``document`` for JSON objects with a string book key."""
        return self._keyed().where("book_key IS NOT NULL")

    def strays(self) -> DataFrame:
        """Return the order column and ``document`` for rows without a valid book key."""
        invalid_rows = self._keyed().where("book_key IS NULL")
        return project(invalid_rows, **{self.order: "seq"}, document="document")

    def books(self, overrides: Schema | None = None) -> DataFrame:
        """Parse the documents into ``seq``, the book fields and the remainder columns.

        Values that are missing, null or of the wrong type become null. ``overrides`` maps a field
        to another type, or a dotted path to the type of a new column.
        """
        shop, overrides = Shop(dump_members=self.members), overrides or {}
        documents = self.documents()
        if overrides:
            path_types = {
                shop.member(name): column_type
                for name, column_type in overrides.items()
            }
            aliases = [f"_override{i}" for i in range(len(overrides))]
            documents = read_documents(documents, path_types).toDF(
                *documents.columns, *aliases
            )
        override_exprs = {name: f"_override{i}" for i, name in enumerate(overrides)}
        base_exprs = {
            name: quoted(name)
            for name in (*BOOKS_SCHEMA, *REMAINDER_COLUMNS, *self.carried)
        }
        return project(self.decoded(documents), **base_exprs | override_exprs)

    def decoded(self, documents: DataFrame) -> DataFrame:
        """Replace the JSON in rows from :meth:`documents` with book and remainder columns."""
        records = documents.withColumnRenamed("document", "line_text")
        return decode_whole(records, Shop(dump_members=self.members), self.ignored)

    def nested(self, overrides: Schema | None = None) -> NestedTable:
        """Read the books with all their JSON fields, using the full inferred nested schema."""
        documents = project(self.documents(), "document", **{self.order: "seq"})
        return read_nested(documents, self.order, overrides)

    def _keyed(self) -> DataFrame:
        key_field = self.members.get("book_key", "book_key")
        rows = project(
            self.rows, "document", *self.carried, seq=f"bigint({quoted(self.order)})"
        )
        probed = extend(
            rows,
            _probe=evaluate_once(
                json_text.probe_element("document", key_field, with_comma=False)
            ),
        )
        return project(
            probed, "seq", *self.carried, book_key="_probe.text", document="document"
        )
