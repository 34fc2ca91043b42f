"""Schema inference for sparse, schemaless JSON documents.

The input is a DataFrame with a ``document`` column of JSON objects; a trailing comma is tolerated.
Inference scans every document without sampling. JSON keys may themselves contain data, so the
schema stays in a DataFrame and only the requested paths are collected to the driver.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfmill.functions import json_text
from shelfmill.functions.sql import let, literal, evaluate_once
from shelfmill.operators.relational import aggregate, extend, project

# The type of each dotted path: string, bigint, int, double, boolean or array.
Schema = Mapping[str, str]


def describe_paths(documents: DataFrame) -> DataFrame:
    """Return ``n_present`` and ``inferred_type`` for each dotted ``path`` with a non-object value.

    ``n_present`` counts the documents with a non-null value at the path. A mix of integers and
    floats widens to double; any other mix falls back to string. Names are compared exactly.
    """
    # Each document emits one row per value, plus one row with a null kind per distinct path.
    kind_rows = "transform(found, v -> named_struct('path', v.path, 'kind', v.kind))"
    presence_rows = "transform(array_distinct(found.path), p -> named_struct('path', p, 'kind', NULL))"
    rows = let(
        "found",
        json_text.flatten_values("document"),
        f"concat({kind_rows}, {presence_rows})",
    )
    path_stats = aggregate(
        documents.selectExpr(f"inline({rows})"),
        ["path"],
        n_present="count_if(kind IS NULL)",
        inferred_type="""CASE
            WHEN every(kind = 'bigint') THEN 'bigint'
            WHEN every(kind IN ('bigint', 'double')) THEN 'double'
            WHEN every(kind = 'boolean') THEN 'boolean'
            WHEN every(kind = 'array') THEN 'array'
            WHEN NOT every(kind = 'object') THEN 'string'
        END""",
    )
    return path_stats.where("inferred_type IS NOT NULL")


def infer_schema(documents: DataFrame, paths: Sequence[str]) -> dict[str, str]:
    """Infer the type of each path, defaulting to string if it has no non-object values."""
    path_stats = describe_paths(documents)
    rows = path_stats.where(path_stats["path"].isin(list(paths))).collect()
    return dict.fromkeys(paths, "string") | {
        row.path: row.inferred_type for row in rows
    }


def read_documents(documents: DataFrame, schema: Schema) -> DataFrame:
    """Add a column for each path in ``schema``; all other members stay in ``document``.

    Dots in a path address nested objects. Each value is type-checked independently: a value with
    an incompatible JSON type becomes null and is never coerced.
    """
    columns = {
        path: let(
            "one",
            value_at_path("_values", path),
            json_text.cast_value("one", column_type),
        )
        for path, column_type in schema.items()
    }
    parsed = extend(
        documents, _values=evaluate_once(json_text.flatten_values("document"))
    )
    return project(parsed, *documents.columns, **columns)


def value_at_path(values: str, path: str) -> str:
    """Build an expression for the ``json_text.flatten_values`` entry at ``path``, or null if absent."""
    matches_path = f"v.path = {literal(path)} AND v.depth = {path.count('.')}"
    return f"get(filter({values}, v -> {matches_path}), 0)"
