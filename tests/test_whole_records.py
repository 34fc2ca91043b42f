"""Tests that restores, exports and migrations preserve the source JSON at full precision.

The edge-case records are synthetic.
"""

import json
import random

from shelfmill.operators import dumps
from shelfmill.plans import collect, migration
from shelfmill.plans.restore import restore_records
from shelfmill.shop import Shop
from shelfmill.sources.collection import Collection
from shelfmill.sources.dump_files import write_dump
from shelfmill.sources.folders import OutputFolder
from tests.support import (
    make_book_page,
    exact_json,
    make_df,
    plan_of,
    random_json,
    collect_rows,
    values,
)

FIELD_NAMES = [
    "author",
    "volume",
    "buy_price",
    "tags_all",
    "Volume",
    "crawl",
    "",
    'a"${b}\\',
    "seq",
]


def generate_edge_case_records(n_records):
    rng = random.Random(1)
    for record_id in range(n_records):
        members = [
            f"{json.dumps(name)}: {random_json(rng)}"
            for name in rng.choices(FIELD_NAMES, k=4)
        ]
        yield f'{{"book_key": "{record_id}", {", ".join(members)}}}'


def test_decode_encode_round_trip_is_lossless(spark):
    records = list(generate_edge_case_records(1500))
    lines_df = make_df(
        spark, "dump_lines", [(1, n, text + ",") for n, text in enumerate(records)]
    )
    books_df = dumps.decode_whole(dumps.filter_valid_records(lines_df))
    encoded_df = books_df.selectExpr(
        "line_no", f"{dumps.encode(books_df.columns)} AS record"
    )
    assert [
        exact_json(text) for _, text in values(encoded_df, *encoded_df.columns)
    ] == list(map(exact_json, records))


def test_refresh_and_export_preserve_other_members_and_fields_are_stored_once(
    spark, tmp_path, load
):
    records = [
        '{"book_key": "/a/", "volume": "x", "buy_price": 5, "crawl": {"page": 1.50}}',
        '{"book_key": "/b/", "volume": "x", "buy_price": 5, "isbn": null, "series": [1, "1"]}',
        '{"book_key": "/c/", "volume": 7, "buy_price": 5.5, "tags_all": ["t", null]}',
    ]
    restore_records(
        make_df(spark, "dump_lines", [(1, *line) for line in enumerate(records)]), load
    )
    collect.refresh_catalog(
        make_df(spark, "book_pages", [make_book_page(1, "/a/", "a")]), load.catalog
    )
    books_df = load.catalog.read()
    restored_df = books_df.where("dump_id = 1")
    assert values(restored_df, "book_key", "volume", "buy_price", "other_members") == [
        ("/b/", None, 5.0, '{"series":[1,"1"]}'),
        ("/c/", 7, 5.5, None),
    ]
    assert values(books_df.dropna(subset="verbatim"), "book_key") == ["/b/"]

    write_dump(books_df, f"{tmp_path}/dump", Shop(dump_members={"buy_price": "cost"}))
    dump = exact_json(
        "".join(part.read_text() for part in sorted(tmp_path.glob("dump/part-*")))
    )
    records[0] = '{"book_key": "/a/", "book_name": "a", "crawl": {"page": 1.50}}'
    assert dump[2:] == [
        exact_json(text.replace("buy_price", "cost")) for text in records
    ]


def test_migration_preserves_mixed_type_values_without_shuffle(spark, tmp_path):
    mixed_values = [
        '"1"',
        "1",
        "true",
        "1e400",
        "0.12345678901234567890123",
        "[1.0]",
        "{}",
        str(10**40),
    ]
    arrays = ['[1,"1",true]', '["a",null]', '[{"n":1.10}]', "[]"] * 2
    records = [
        f'{{"book_key": "k", "m": {value}, "l": {items}}}'
        for value, items in zip(mixed_values, arrays)
    ]
    collection = Collection(
        make_df(spark, "catalog_documents", list(enumerate(records)))
    )
    for max_columns in (0, 9):
        output = OutputFolder(spark, f"{tmp_path}/{max_columns}")
        migration.migrate(collection, {}, output, max_columns)
        for row in collect_rows(output.read("books")):
            source_json = records[row.pop("storage_id")]
            for entry in row.pop("other_values"):
                scalar_value = entry["flag"] if entry["text"] is None else entry["text"]
                row[entry["path"]] = (
                    exact_json(entry["json"]) if entry["json"] else scalar_value
                )
            objects = dict.fromkeys(row.pop("object_paths"), {})
            assert row | objects == exact_json(source_json)
    typed_df = migration.to_typed_table(
        collection.documents(), {"l": "array"}, {"m": "bigint"}, "id"
    )
    assert "Exchange" not in plan_of(typed_df)
