"""Tests for dump lines, JSON documents and text files. The malformed JSON is synthetic."""

import json

import pytest

from shelfmill.operators import documents, dumps
from shelfmill.queries.dumps import scan_with_schema_override
from shelfmill.runtime import setting
from shelfmill.sources.dump_files import read_dumps, write_dump
from shelfmill.sources.link_lists import read_links
from shelfmill.sources.text import read_lines
from tests.support import make_df, collect_rows, values, write_tables

STATUS_BY_LINE = {
    '{"book_key": "/a/"},': "good",
    ' {"book_key": ""} ': "good",
    '{"book_key": 1, "book_key": "/a/"}': "good",
    '{"book\\u005fkey": "/a/", "x": {"y": 1, "y": 2}, "z": "}, \\""}': "good",
    '{"book_key": "17"},': "good",
    '{"book_key": "{}"}': "good",
    "{}": "keyless",
    '{"book_key": true}': "keyless",
    '{"book_key":{"a":1,"a":2}}': "keyless",
    '{"book_key": 7}': "keyless",
    '{"book_key": ["/a/"]}': "keyless",
    '{"BOOK_KEY": "/a/"}': "keyless",
    '{"count":3}': "keyless",
    '{"book_key": "/a/"': "broken",
    '{"book_key": "/a/"}}': "broken",
    '{"book_key": "/a/"},,': "broken",
    '{"book_key": "/a/"} {"book_key": "/b/"}': "broken",
    '{"book_key": "/a/"}, {"book_key": "/b/"}': "broken",
    '{"book_key": "/a/"}, "more": {"x": 1}': "broken",
    '{"book_key": "/a/", "x": tru}': "broken",
    '{"book_key": "/a/", "x": NaN}': "broken",
    '{"book_key": "/a/",}': "broken",
    '{"book_key":"a"},null],"x":[1': "broken",
    '{}],"items":[{},{"book_key":"a"}': "broken",
    "{'book_key': '/a/'}": "broken",
    '[{"book_key": "/a/"}]': "broken",
    '""': "broken",
    "null": "broken",
    ",": "broken",
    " ]": "broken",
} | dict.fromkeys(["", "[", "]", '{"count": 3}', '{"count": 03},'])


def lines(spark, *texts):
    return make_df(spark, "dump_lines", [(1, *line) for line in enumerate(texts)])


def test_classify_lines_assigns_expected_status(spark):
    assert (
        dict(
            values(
                dumps.classify_lines(lines(spark, *STATUS_BY_LINE)),
                "line_text",
                "status",
            )
        )
        == STATUS_BY_LINE
    )


def test_decode_nulls_only_mistyped_fields(spark):
    invalid_fields = {
        "author": 5,
        "volume": "320",
        "age": 1.5,
        "weight": 2**31,
        "buy_price": "NaN",
    }
    invalid_fields |= {
        "genres_all": ["a", 1],
        "isbn": {"a": [1]},
        "citations": [1],
        "paper_price": True,
    }
    valid_fields = {
        "book_key": "/a/",
        "subscr_price": 0,
        "tags_all": ["", None],
        "rights": "ж\n",
        "genre": "",
    }
    (row,) = collect_rows(
        dumps.decode(
            dumps.filter_valid_records(
                lines(spark, json.dumps(invalid_fields | valid_fields))
            )
        )
    )
    non_null_fields = {name: value for name, value in row.items() if value is not None}
    assert non_null_fields == valid_fields | {"dump_id": 1, "line_no": 0}


def test_overrides_replace_nested_types_and_preserve_other_types(spark):
    texts = [
        '{"a": {"b": 1, "c": true}, "d.e": 1, "f": [1], "g": 1}',
        '{"a": {"b": "x"}, "f": [0.5]}',
    ]
    documents_df = make_df(
        spark,
        {"document": "string"},
        zip([*texts, '{"g": {"h": 1}, "f": [], "i": null}']),
    )
    schema = documents.infer_schema(documents_df, ["a.b", "a.c", "d.e", "f", "g"])
    assert schema == {
        "a.b": "string",
        "a.c": "boolean",
        "d.e": "bigint",
        "f": "array",
        "g": "string",
    }
    overridden_schema = schema | {
        "a.b": "double",
        "f": "array<double>",
        "new.deep": "int",
    }
    assert values(
        documents.read_documents(documents_df, overridden_schema),
        "`a.b`",
        "f",
        "g",
        "`new.deep`",
    ) == [
        (None, [], '{"h":1}', None),
        (None, [0.5], None, None),
        (1.0, [1.0], "1", None),
    ]


def test_schema_override_validates_values_independently_with_many_paths(
    spark, tmp_path
):
    edge_cases = [
        {"reviews_count": 17.9, "crawl": {"headless": "no"}, "votes_count_shop": "1"},
        {"reviews_count": "17", "crawl": {"headless": 1, "page": 12}},
        {"Reviews_Count": 5, "crawl.headless": True, "votes_count_shop": 3},
        {"reviews_count": 2**63, "crawl": {"Headless": True, "page": "07"}},
        {"reviews_count": 17, "crawl": {"headless": False}},
    ]
    records = [*edge_cases, *({"stock": {f"shop {n}": n}} for n in range(20_000))]
    rows = [
        (1, n, json.dumps({"book_key": "k", **record}))
        for n, record in enumerate(records)
    ]
    result_df = scan_with_schema_override(
        spark, write_tables(tmp_path, dump_lines=rows)
    )
    columns = (
        "line_no",
        "reviews_count",
        "crawl_headless",
        "crawl_page",
        "votes_count_shop",
    )
    actual = values(result_df, *columns)
    assert len(actual) == len(records)
    assert actual[:5] == [
        (0, None, None, None, None),
        (1, None, None, "12", None),
        (2, None, None, None, 3.0),
        (3, None, None, "07", None),
        (4, 17, False, None, None),
    ]


def test_infers_numeric_types_from_literals_and_counts_documents_once_per_path(spark):
    texts = [
        f'{{"long": {10**40}, "round": {10**19}.0, "power": 1e2, "a.b": 1, "a": {{"b": 2}}}}',
        '{"a": 5, "quoted": "a \\" 1", "only": {"objects": {}}}',
    ]
    paths_df = documents.describe_paths(
        make_df(spark, {"document": "string"}, zip(texts))
    )
    assert values(paths_df, "path", "n_present", "inferred_type") == [
        ("a", 2, "string"),
        ("a.b", 1, "bigint"),
        ("long", 1, "bigint"),
        ("power", 1, "double"),
        ("quoted", 1, "string"),
        ("round", 1, "double"),
    ]


def test_duplicate_json_key_counts_once_and_uses_last_value(spark):
    text = '{"a": "x", "a": 1.0, "b": 12345678901234567890, "c": {"d": 1, "d": true}}'
    paths_df = documents.describe_paths(
        make_df(spark, {"document": "string"}, [(text,)])
    )
    actual = values(paths_df, "path", "n_present", "inferred_type")
    assert actual == [("a", 1, "double"), ("b", 1, "bigint"), ("c.d", 1, "boolean")]


@pytest.mark.parametrize("n_books", [0, 1, 300])
def test_dump_files_concatenated_in_name_order_form_json_array(
    spark, tmp_path, n_books
):
    books_df = make_df(spark, "books", [(-n, f"/книга/{n}/") for n in range(n_books)])
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        assert write_dump(books_df, f"{tmp_path}/dump") == n_books
    text = "".join(
        part.read_text("utf-8") for part in sorted(tmp_path.glob("dump/part-*"))
    )

    records = [{"book_key": f"/книга/{n}/"} for n in reversed(range(n_books))]
    assert json.loads(text) == [{"count": n_books}, *records]
    assert "\\u" not in text
    validation_df = dumps.frames(read_dumps(spark, f"{tmp_path}/dump"))
    assert values(validation_df, "is_sound", "count_matches") == [(True, True)]


def test_line_numbers_are_correct_across_splits_part_files_and_inputs(spark, tmp_path):
    texts = [f"строка {n}" * (n % 7) for n in range(600)]
    (tmp_path / "parts").mkdir()
    (tmp_path / "parts/a").write_text("\n".join(texts[:50]) + "\n", "utf-8")
    (tmp_path / "parts/b").write_text("\r\n".join(texts[50:]), "utf-8")
    (tmp_path / "other").write_text("only", "utf-8")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2000"):
        lines_df = read_lines(spark, f"{tmp_path}/parts", f"{tmp_path}/other")
    expected = [*((0, *line) for line in enumerate(texts)), (1, 0, "only")]
    assert values(lines_df, "file_id", "line_no", "line_text") == expected


@pytest.mark.parametrize(
    ("start_index", "checkpoint", "first"),
    [
        (-1, " 2\n", 2),
        (0, "2", 0),
        (-1, None, 0),
        (-1, "line 2", 0),
        (-1, "-2", 0),
        (9, None, 9),
    ],
)
def test_read_links_starts_at_offset(spark, tmp_path, start_index, checkpoint, first):
    (tmp_path / "links.txt").write_text("/a/\n\n /b/\xa0\n/a/\n", "utf-8")
    links_df = read_links(spark, f"{tmp_path}/links.txt", start_index, checkpoint)
    assert (
        values(links_df, "line_index", "link")
        == list(enumerate(["/a/", "", "/b/", "/a/"]))[first:]
    )
