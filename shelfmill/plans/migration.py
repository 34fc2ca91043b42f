"""Migrate a schemaless collection to a typed table and report the values retained per path.

The table has a column for each overridden path and for the most frequent other paths. Values of
all remaining paths go to ``other_values``, each with its path and its original JSON type. So does
any value that its column cannot represent exactly, such as a number in a string column or a
mixed-type array. ``object_paths`` lists the objects, whose members have their own paths.
Each document is flattened independently, without a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions import json_text
from shelfmill.functions.sql import literal, evaluate_once, options, quoted
from shelfmill.operators.documents import Schema, describe_paths
from shelfmill.operators.relational import aggregate, extend, project
from shelfmill.runtime import materialize
from shelfmill.sources.collection import Collection
from shelfmill.sources.folders import OutputFolder

MAX_COLUMNS = 64

_SUPPORTED_TYPES = ("bigint", "double", "boolean", "string", "array")
_STRING_ARRAY_PATTERN = literal(r'\A\[(?:(?:"(?:[^"\\]++|\\.)*+"|null),?)*+\]\z')

# The fields of an ``other_values`` entry. ``json`` is the source text of a number or an array.
_ENTRY_EXPRS = {
    "path": "v.path",
    "whole": json_text.cast_value("v", "bigint"),
    "number": json_text.cast_value("v", "double"),
    "flag": json_text.cast_value("v", "boolean"),
    "text": "if(v.kind = 'string', v.text, NULL)",
    "json": "if(v.kind IN ('string', 'boolean'), NULL, v.text)",
}


def migrate(
    collection: Collection,
    overrides: Schema,
    output: OutputFolder,
    max_columns: int = MAX_COLUMNS,
) -> None:
    """Publish the ``books`` (one typed row per stored book), ``paths`` and ``strays`` tables.

    Each path is written as its inferred type unless ``overrides`` specifies another. Values with
    an incompatible JSON type are dropped; every value is compatible with string.
    """
    if not set(overrides.values()) <= set(_SUPPORTED_TYPES):
        raise ValueError(f"A path is written as one of {list(_SUPPORTED_TYPES)}")
    documents = collection.documents()
    written_type = f"coalesce({_type_lookup_expr('path', overrides)}, inferred_type)"
    paths = materialize(extend(describe_paths(documents), written_type=written_type))
    columns = _select_column_paths(paths, overrides, max_columns, collection.order)
    books = to_typed_table(documents, columns, overrides, collection.order)
    paths = paths.withColumn("is_column", paths["path"].isin(list(columns)))
    output.publish({"books": books, "paths": paths, "strays": collection.strays()})


def to_typed_table(
    documents: DataFrame, columns: Mapping[str, str], overrides: Schema, id_column: str
) -> DataFrame:
    """Flatten documents into ``id_column``, the typed ``columns`` and the overflow columns."""
    target_type = _type_lookup_expr("v.path", {**columns, **overrides})
    column_type = _type_lookup_expr("v.path", columns)
    type_checks = (
        f"WHEN '{data_type}' THEN {json_text.cast_value('v', data_type)} IS NOT NULL"
        for data_type in _SUPPORTED_TYPES
    )
    all_values = json_text.flatten_values("document")
    valid_values = f"sort_array(filter({all_values}, v -> CASE {target_type} {' '.join(type_checks)} ELSE true END))"
    values_df = extend(
        project(documents, "seq", _kept=evaluate_once(valid_values)),
        _paths="_kept.path",
    )

    def column_expr(path: str) -> str:
        value = f"get(_kept, int(array_position(_paths, {literal(path)})) - 1)"
        cast_expr = json_text.cast_value(value, columns[path])
        is_array = columns[path] == "array"
        return (
            f"if({value}.text RLIKE {_STRING_ARRAY_PATTERN}, {cast_expr}, NULL)"
            if is_array
            else cast_expr
        )

    is_lossless = f"""CASE {column_type}
        WHEN 'string' THEN v.kind = 'string' WHEN 'array' THEN v.text RLIKE {_STRING_ARRAY_PATTERN}
        ELSE {column_type} IS NOT NULL END"""
    overflow = (
        f"filter(_kept, (v, i) -> NOT {is_lossless} OR v.path <=> get(_paths, i - 1))"
    )
    entry_fields = ", ".join(
        f"{value} AS {name}" for name, value in _ENTRY_EXPRS.items()
    )
    other_values = f"transform(filter({overflow}, v -> v.kind != 'object'), v -> struct({entry_fields}))"
    object_paths = "filter(_kept, v -> v.kind = 'object').path"
    typed_df = values_df.selectExpr(
        "seq", *map(column_expr, columns), other_values, object_paths
    )
    return typed_df.toDF(id_column, *columns, "other_values", "object_paths")


def build_migration_report(output: OutputFolder) -> DataFrame:
    """Report each path's types, source ``n_present``, and ``n_kept`` and min/max as written."""
    books = output.read("books")
    paths = output.read("paths")
    entries = ["CAST(NULL AS struct<path: string, is_other: boolean, number: double>)"]
    for path, data_type in project(
        paths.where("is_column"), "path", "written_type"
    ).collect():
        number = (
            f"double({quoted(path) if data_type in ('bigint', 'double') else 'NULL'})"
        )
        is_other = data_type != "bigint"
        entry = f"struct({literal(path)} AS path, {is_other} AS is_other, {number} AS number)"
        entries.append(f"if({quoted(path)} IS NULL, NULL, {entry})")
    overflow_entry = (
        "struct(v.path AS path, v.whole IS NULL AS is_other, v.number AS number)"
    )
    object_entries = "transform(object_paths, p -> struct(p AS path, true AS is_other, NULL AS number))"
    all_entries = f"concat(array({', '.join(entries)}), transform(other_values, v -> {overflow_entry}), {object_entries})"
    # Count a duplicate path once per document; integers that fit in 64 bits sort first.
    is_first = "NOT v.path <=> get(found, i - 1).path AS is_first"
    flagged_entries = (
        f"transform(found, (v, i) -> struct(v.path, v.is_other, v.number, {is_first}))"
    )
    values_df = project(books, found=f"sort_array(array_compact({all_entries}))")
    aggregates = {
        "n": "count_if(is_first)",
        "low": "min(number)",
        "high": "max(number)",
    }
    stats_df = aggregate(
        values_df.selectExpr(f"inline({flagged_entries})"),
        ["path", "is_other"],
        **aggregates,
    )

    type_filter = "FILTER (WHERE written_type != 'bigint' OR NOT is_other)"
    if_numeric = "if(written_type IN ('bigint', 'double'), {}, NULL)".format
    return aggregate(
        paths.join(stats_df, "path", "left"),
        ["path", "inferred_type", "written_type", "n_present"],
        n_kept=f"coalesce(sum(n) {type_filter}, 0)",
        min_number=if_numeric(f"min(low) {type_filter}"),
        max_number=if_numeric(f"max(high) {type_filter}"),
    )


def _type_lookup_expr(path: str, types: Mapping[str, str]) -> str:
    return f"try_element_at(CAST({options(types)} AS map<string, string>), {path})"


def _select_column_paths(
    paths: DataFrame, overrides: Schema, limit: int, id_column: str
) -> dict[str, str]:
    """Select the paths that become columns. Names must be unique, ignoring case."""
    ranked_df = paths.orderBy(
        paths["path"].isin(list(overrides)).desc(), F.desc("n_present"), "path"
    )
    columns = {}
    used_names = {id_column.lower(), "other_values", "object_paths", ""}
    for row in ranked_df.limit(max(limit, len(overrides))).collect():
        if row.path.lower() not in used_names and "$" not in row.path:
            used_names.add(row.path.lower())
            columns[row.path] = row.written_type
    return columns
