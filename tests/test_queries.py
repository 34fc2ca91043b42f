"""Tests comparing every named query with its SQL or brute-force reference on three datasets."""

import json

import pytest

from shelfmill.queries.index import discover_queries, get_reference_sql
from shelfmill.schema import BOOKS_SCHEMA
from tests import plain_queries
from tests.support import assert_same_rows, run_sql, read_table_rows

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: sql for name, query in QUERIES.items() if (sql := get_reference_sql(query))
}
REFERENCE_QUERY_NAMES = [name for name in QUERIES if hasattr(plain_queries, name)]


@pytest.fixture(scope="module", autouse=True)
def start_selected_queries(request, dataset):
    test_items = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = [item.callspec.params.get("name") for item in test_items]
    dataset.start(*(QUERIES[name] for name in query_names if name))


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(dataset, name):
    assert_same_rows(
        dataset.rows(QUERIES[name]), run_sql(dataset.folder, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", REFERENCE_QUERY_NAMES)
def test_query_matches_brute_force_reference(dataset, name):
    assert_same_rows(
        dataset.rows(QUERIES[name]), getattr(plain_queries, name)(dataset.folder)
    )


def test_parsed_records_match_reference_on_all_fields(dataset):
    parsed_rows = plain_queries.select_fields(
        dataset.rows(QUERIES["parse_book_records"]), *BOOKS_SCHEMA
    )
    assert_same_rows(parsed_rows, plain_queries.typed_page_fields(dataset.folder))


def test_document_refresh_updates_parsed_fields_and_preserves_others(dataset):
    rows = dataset.rows(QUERIES["refresh_collection_in_place"])
    decoded_rows = [
        row | {"new_text": json.loads(row["new_text"] or "null")} for row in rows
    ]
    assert_same_rows(
        decoded_rows, plain_queries.get_refreshed_documents(dataset.folder)
    )


def test_export_serializes_catalog_as_json(dataset):
    lines = sorted(
        dataset.rows(QUERIES["export_dump"]), key=lambda line: line["line_no"]
    )
    books = sorted(
        read_table_rows(dataset.folder, "books"), key=lambda book: book.pop("seq")
    )
    records = [
        {name: value for name, value in book.items() if value is not None}
        for book in books
    ]

    assert json.loads("\n".join(line.pop("line_text") for line in lines)) == [
        {"count": len(records)},
        *records,
    ]
    expected_metadata = [
        ("open", None, None, False),
        ("header", None, None, bool(records)),
        *(
            ("record", record["book_key"], len(record), record is not records[-1])
            for record in records
        ),
        ("close", None, None, False),
    ]
    assert_same_rows(
        lines, [(line_no, *line) for line_no, line in enumerate(expected_metadata)]
    )
