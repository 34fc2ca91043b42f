"""Tests for document-backed catalogs, using a file-based fake of the database and its connector."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    IsNotNull,
    WriterCommitMessage,
)

from shelfmill.plans import reports
from shelfmill.plans.collect import ingest_pages, refresh_catalog
from shelfmill.plans.migration import migrate
from shelfmill.runtime import setting
from shelfmill.sources.collection import LEGACY_FIELD_MAPPING, Collection
from shelfmill.sources.document_store import collection_catalog, json_catalog
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.mongodb import open_mongodb_catalog
from tests.support import make_book_page, exact_json, make_df, shelf, values

# The mistyped fields and the malformed document are synthetic test data.
SCHEMA_DRIFT_DOCUMENTS = [
    (3, '{"key": "/a/", "volume": 9, "date_site": "x", "series": {"no": 1.50}}'),
    (4, '{ "key":"/z/", "volume": "x", "author": true, "tags_all": [1], "series": 2 }'),
    (6, '{"key": "/a/"}'),
    (9, "a stray"),
]


@pytest.fixture
def connector(spark):
    spark.dataSource.register(make_fake_connector())
    with setting(spark, "spark.sql.python.filterPushdown.enabled", "true"):
        yield


def make_fake_connector():
    """Build a fake MongoDB data source from local classes, which executors receive by value."""

    class FakeCollection(DataSourceReader, DataSourceWriter):
        def __init__(self, options, schema):
            self.folder = Path(options["connection.uri"])
            self.required = []
            self.options, self.schema = options, schema

        def pushFilters(self, filters):
            self.required = [
                f.attribute[0] for f in filters if isinstance(f, IsNotNull)
            ]
            return [f for f in filters if not isinstance(f, IsNotNull)]

        def documents(self):
            return [
                json.loads(path.read_text())
                for path in sorted(self.folder.glob("*.json"))
            ]

        def read(self, partition):
            (self.folder / "required").write_text(" ".join(sorted(self.required)))
            id_type = str if self.schema["_id"].dataType.typeName() == "string" else int
            for document in self.documents():
                document["_id"] = id_type(document["_id"])
                if None not in map(document.get, self.required):
                    yield tuple(map(document.get, self.schema.names))

        def write(self, iterator):
            id_field = self.options["idFieldList"]
            is_update = self.options["operationType"] == "update"
            for row in (row.asDict() for row in iterator):
                if "convertJson" in self.options:
                    row[id_field] = json.loads(row[id_field])["$oid"]
                matches = [
                    doc
                    for doc in self.documents()
                    if is_update and doc[id_field] == row[id_field]
                ]
                document = (matches or [{}])[0] | row
                staging_path = self.folder / f"{document['_id']}.draft"
                staging_path.write_text(json.dumps(document))
                staging_path.replace(staging_path.with_suffix(".json"))
            return WriterCommitMessage()

    class FakeMongoDataSource(DataSource):
        @classmethod
        def name(cls):
            return "mongodb"

        def reader(self, schema):
            return FakeCollection(self.options, schema)

        def writer(self, schema, overwrite):
            collection = FakeCollection(self.options, schema)
            for path in collection.folder.glob("*.json") if overwrite else ():
                path.unlink()
            return collection

    return FakeMongoDataSource


def ingest_overlapping_pages(spark, load):
    for titles in ("ab", "bc"):
        pages = [
            make_book_page(seq, f"/{title}/", title) for seq, title in enumerate(titles)
        ]
        ingest_pages(make_df(spark, "book_pages", pages), load)
    assert shelf(load.catalog) == [("/a/", "a"), ("/b/", "b"), ("/c/", "c")]


def test_ingests_and_overwrites_through_connector(spark, tmp_path, load, connector):
    catalog = open_mongodb_catalog(spark, str(tmp_path), "shop")
    ingest_overlapping_pages(spark, replace(load, catalog=catalog))
    catalog.adopt(catalog.read().where("book_name != 'b'"))
    assert shelf(catalog) == [("/a/", "a"), ("/c/", "c")]


def test_external_collection_supports_reports_and_ingestion(
    spark, tmp_path, load, connector
):
    for id_suffix, key in [(0xB, "/b/"), (0xA, "/z/")]:
        document = {
            "_id": f"65e1{id_suffix:020x}",
            "key": key,
            "date_site": 2020,
            "volume": 1.5,
        }
        (tmp_path / f"{document['_id']}.json").write_text(json.dumps(document))
    options = {
        "members": LEGACY_FIELD_MAPPING,
        "overrides": {"volume": "double"},
        "foreign_ids": True,
    }
    catalog = open_mongodb_catalog(spark, str(tmp_path), "shop", **options)

    leaderboard_df = reports.TOP_YEARS.tables(catalog.read())["leaderboard"]
    assert values(leaderboard_df, "date_release", "n_books") == [(2020, 2)]
    pages = [
        make_book_page(seq, f"/{title}/", title) for seq, title in enumerate("cba")
    ]
    ingest_pages(make_df(spark, "book_pages", pages), replace(load, catalog=catalog))
    stored = [row[1:] for row in values(catalog.read(), "seq", "book_key", "volume")]
    assert stored == [("/z/", 1.5), ("/b/", 1.5), ("/c/", None), ("/a/", None)]
    assert all(
        "key" in json.loads(path.read_text()) for path in tmp_path.glob("*.json")
    )


def test_external_collection_rejects_compaction(spark, tmp_path, connector):
    document = json.dumps({"_id": "65e1" * 6, "book_key": "/a/", "series": 2})
    (tmp_path / "a.json").write_text(document)
    with pytest.raises(ValueError, match="lose their ids"):
        open_mongodb_catalog(spark, str(tmp_path), "shop", foreign_ids=True).compact()
    assert [path.read_text() for path in tmp_path.glob("*.json")] == [document]


def test_report_filter_is_pushed_down(spark, tmp_path, connector):
    for doc_id, author in enumerate(["a", None, "a"]):
        (tmp_path / f"{doc_id}.json").write_text(
            json.dumps({"_id": doc_id, "by": author})
        )
    books_df = open_mongodb_catalog(
        spark, str(tmp_path), "shop", members={"author": "by"}
    ).read()
    leaderboard_df = reports.TOP_AUTHORS.tables(books_df)["leaderboard"]
    assert values(leaderboard_df, "author", "n_books") == [("a", 2)]
    assert (tmp_path / "required").read_text() == "by"


def test_connector_refresh_writes_only_upserted_documents(spark, tmp_path, connector):
    for storage_id, (_, text) in zip(["65e1" * 6, 4, 6], SCHEMA_DRIFT_DOCUMENTS):
        json_with_id = f'{{"_id": {json.dumps(storage_id)}, {text[1:]}'
        (tmp_path / f"{storage_id}.json").write_text(json_with_id)
    original_json = (tmp_path / "4.json").read_text()
    stored_types = {
        "date_release": "string",
        "volume": "string",
        "tags_all": "array<int>",
    }
    options = {
        "members": LEGACY_FIELD_MAPPING,
        "overrides": stored_types,
        "foreign_ids": True,
    }
    catalog = open_mongodb_catalog(spark, str(tmp_path), "shop", **options)
    pages_df = make_df(
        spark,
        "book_pages",
        [make_book_page(1, "/a/", "a"), make_book_page(2, "/b/", "b")],
    )
    assert refresh_catalog(pages_df, catalog).n_rows == 3
    assert shelf(catalog) == [("/a/", "a"), ("/z/", None), ("/a/", "a"), ("/b/", "b")]
    assert (tmp_path / "4.json").read_text() == original_json
    updated = json.loads((tmp_path / f"{'65e1' * 6}.json").read_text())
    assert (updated["series"], updated["volume"]) == ({"no": 1.5}, None)


def test_collection_is_refreshed_and_loaded_in_place(spark, tmp_path, load):
    def read_stored_documents():
        return values(catalog.table.collection().rows, "storage_id", "document")

    options = {
        "members": LEGACY_FIELD_MAPPING,
        "begin_with": make_df(spark, "catalog_documents", SCHEMA_DRIFT_DOCUMENTS),
    }
    catalog = collection_catalog(spark, f"{tmp_path}/store", **options)
    pages_df = make_df(
        spark,
        "book_pages",
        [make_book_page(n, f"/{t}/", t) for n, t in enumerate("cabzd")],
    )
    assert refresh_catalog(pages_df.where("seq < 3"), catalog).n_rows == 4
    snapshot = read_stored_documents()
    assert (snapshot[1], snapshot[3], snapshot[2][0]) == (
        SCHEMA_DRIFT_DOCUMENTS[1],
        SCHEMA_DRIFT_DOCUMENTS[3],
        6,
    )
    assert exact_json(snapshot[0][1]) == {
        "key": "/a/",
        "book_name": "a",
        "series": {"no": b"1.50"},
    }
    assert [text for _, text in snapshot[4:]] == [
        f'{{"key":"/{t}/","book_name":"{t}"}}' for t in "cb"
    ]

    catalog = collection_catalog(spark, f"{tmp_path}/store", **options)
    refresh_catalog(pages_df.where("seq < 3"), catalog)
    assert ingest_pages(pages_df, replace(load, catalog=catalog)).n_rows == 1
    catalog.merge_files()
    assert read_stored_documents()[:-1] == snapshot
    catalog.compact()
    assert read_stored_documents()[:-1] == snapshot[:2] + snapshot[3:]


def test_json_lines_refresh_does_not_rewrite_or_coerce_other_books(spark, tmp_path):
    books_df = Collection(
        make_df(spark, "catalog_documents", SCHEMA_DRIFT_DOCUMENTS[:2]),
        LEGACY_FIELD_MAPPING,
    ).books()
    catalog = json_catalog(spark, str(tmp_path), members=LEGACY_FIELD_MAPPING).adopt(
        books_df
    )
    refresh_catalog(
        make_df(spark, "book_pages", [make_book_page(1, "/a/", "a")]), catalog
    )
    (updated_json,) = filter(
        None, (path.read_text() for path in tmp_path.glob("load=*1/part-*"))
    )
    assert exact_json(updated_json).items() >= {"seq": b"3", "book_name": "a"}.items()
    _, unchanged_json = values(catalog.table.collection().rows, "seq", "document")[1]
    assert exact_json(unchanged_json) == exact_json(SCHEMA_DRIFT_DOCUMENTS[1][1]) | {
        "seq": b"4"
    }
    assert values(catalog.read(), "seq", "author", "tags_all", "other_members") == [
        (3, None, None, '{"series":{"no":1.50}}'),
        (4, None, None, '{"series":2}'),
    ]


def test_json_parsing_applies_type_overrides_and_quarantines_invalid_documents(
    spark, tmp_path
):
    rows = [
        (
            7,
            '{"key": "/a/", "volume": 1.5, "date_site": 2020, "crawl": {"page": 3}, "age": "6"}',
        ),
        (8, '{"key": 8}'),
        (9, '{"key": "/b/"},'),
    ]
    documents_df = make_df(spark, {"id": "bigint", "document": "string"}, rows)
    collection = Collection(documents_df, LEGACY_FIELD_MAPPING, order="id")
    columns = ("seq", "book_key", "volume", "date_release", "age")
    assert values(collection.books(), *columns) == [(7, "/a/", None, 2020, None)]
    type_overrides = {"volume": "double", "date_release": "string", "crawl.page": "int"}
    overridden_df = collection.books(type_overrides)
    assert values(overridden_df, *columns, "`crawl.page`") == [
        (7, "/a/", 1.5, "2020", None, 3)
    ]

    output = OutputFolder(spark, str(tmp_path))
    migrate(collection, {"volume": "bigint", "absent": "double"}, output, max_columns=2)
    assert values(output.read("strays"), "id", "document") == rows[1:]
    (book,) = output.read("books").collect()
    assert (book.id, book.volume, book.age) == (7, None, "6")
    other_values = [
        (value.path, value.whole, value.text) for value in book.other_values
    ]
    assert other_values == [
        ("crawl.page", 3, None),
        ("date_site", 2020, None),
        ("key", None, "/a/"),
    ]


def test_json_documents_are_sparse_and_batched(spark, tmp_path, load):
    catalog = json_catalog(spark, f"{tmp_path}/store", batch_size=1)
    ingest_overlapping_pages(spark, replace(load, catalog=catalog))
    batches = [path.read_text() for path in tmp_path.glob("store/**/part-*")]
    field_names = [sorted(json.loads(batch)) for batch in batches if batch]
    assert (
        field_names
        == [["book_key", "book_name", "page_seq", "parse_errors", "seq"]] * 3
    )
