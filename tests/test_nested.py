"""Tests comparing nested tables with a plain Python traversal of synthetic JSON documents."""

import json
import random

import pytest

from shelfmill.operators.nested import read_nested
from tests.plain_queries import extract_nested_scalars
from tests.support import (
    assert_same_rows,
    make_df,
    plan_of,
    random_json,
    collect_rows,
    values,
)


def nested(spark, json_docs, *options):
    documents_df = make_df(spark, "catalog_documents", list(enumerate(json_docs)))
    return read_nested(documents_df, "storage_id", *options)


def test_infers_structs_and_typed_arrays_and_preserves_mixed_types(spark, tmp_path):
    json_docs = [
        '{"crawl": {"page": 3, "ok": true}, "items": [1, "1", true], "parts": [{"n": 1}], "n": 1}',
        ' {"crawl": {"page": "4"}, "parts": [{"n": 0.5}, null], "n": 2, "N": "x", "storage_id": 9}',
    ]
    nested_df = nested(
        spark, json_docs, {"crawl.page": "bigint", "absent.path": "double"}
    ).table
    assert dict(nested_df.dtypes) == {
        "storage_id": "bigint",
        "crawl": "struct<page:bigint,ok:boolean>",
        "items": "array<variant>",
        "parts": "array<struct<n:double>>",
        "n": "bigint",
        "N_2": "string",
        "storage_id_2": "bigint",
    }
    assert "Exchange" not in plan_of(nested_df)
    nested_df.write.parquet(f"{tmp_path}/table")
    written_df = spark.read.parquet(f"{tmp_path}/table").selectExpr(
        "*", "to_json(items) AS listed"
    )
    assert values(
        written_df, "storage_id", "crawl.page", "parts.n", "listed", "N_2"
    ) == [
        (0, 3, [1.0], '[1,"1",true]', None),
        (1, None, [0.5, None], None, "x"),
    ]


def test_objects_with_dynamic_keys_become_typed_maps(spark):
    json_docs = [
        json.dumps({"stock": {f"shop {n}": {"left": n}}, "n": 1.50})
        for n in range(5000)
    ]
    nested_df = nested(spark, json_docs, {"n": "string"}).table
    assert nested_df.dtypes[1:] == [
        ("n", "string"),
        ("stock", "map<string,struct<left:bigint>>"),
    ]
    assert values(
        nested_df.where("stock['shop 432'].left = 432"), "storage_id", "n"
    ) == [(432, "1.5")]


@pytest.mark.parametrize("max_members", [200, 2])
def test_all_scalars_are_preserved_and_typed_by_path(spark, no_broadcasts, max_members):
    rng = random.Random(3)
    json_docs = [
        f'{{"p{rng.randrange(60)}": {random_json(rng)}, "any": {random_json(rng)}, '
        f'"o": {{"a": 0, "a": {random_json(rng)}, "b": {random_json(rng)}, "c": [{n}]}}}}'
        for n in range(150)
    ]
    json_docs = [doc.replace("1e400", "1e300") for doc in json_docs]
    type_overrides = {"o.a": "bigint", "o.b": "double", "any.a": "bigint"}
    expected = extract_nested_scalars(
        enumerate(map(json.loads, json_docs)), type_overrides
    )
    assert_same_rows(
        collect_rows(nested(spark, json_docs, type_overrides, max_members).scalars()),
        expected,
    )
