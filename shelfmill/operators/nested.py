"""Infer the full nested schema of schemaless JSON documents and read them as one table.

A *path* (the ``place`` column) identifies an object key or all elements of an array. Its type is
inferred from its values across all documents. Objects become structs, arrays get an element type,
and a path with mixed JSON types becomes a variant, which preserves each value as is.

Object keys may themselves be data, such as one key per warehouse. Paths are therefore kept in a
DataFrame, and only a bounded number become fields. An object with too many keys becomes a map.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from shelfmill.functions import json_text
from shelfmill.functions.json_text import ANY_INDEX
from shelfmill.functions.sql import let, literal, evaluate_once
from shelfmill.operators.joins import NUMERIC_ROW_BYTES, lookup
from shelfmill.operators.relational import aggregate, extend, project
from shelfmill.runtime import materialize

MAX_MEMBERS = 200
MAX_FIELDS = 2000

_SCALAR_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
}
# Path segment that matches every key of a map. It cannot collide with an escaped key.
_MEMBER_WILDCARD = "~?"


@dataclass(frozen=True)
class NestedTable:
    """A typed ``table`` and its inferred schema.

    ``places`` lists each path with its ``type`` and the ``types`` along it. Paths use JSON Pointer
    syntax, with ``~*`` for any array index. ``document_type`` is the schema with the original key
    names.
    """

    table: DataFrame
    places: DataFrame
    document_type: DataType

    def scalars(self) -> DataFrame:
        """Return a row per non-null scalar: id, ``pointer``, ``types`` and one of three values.

        A number that overflows a double becomes infinity, which a mixed-type path reports as text.
        """
        member_columns = [f"member{i}" for i in range(len(self.table.columns) - 1)]
        renamed_df = self.table.toDF("id", *member_columns)
        is_struct = isinstance(self.document_type, StructType)
        document = (
            F.struct(*member_columns) if is_struct else F.col(member_columns[0])
        ).cast(self.document_type)
        json_df = renamed_df.select(
            "id", F.explode(F.array(F.to_json(document))).alias("document")
        )
        nodes = json_df.selectExpr(
            "id", f"inline({json_text.flatten_nodes('document')})"
        )
        size_expr = (
            f"coalesce(sum(octet_length(place) + {NUMERIC_ROW_BYTES} * size(types)), 0)"
        )
        typed_df = lookup(
            nodes.where(F.col("kind").isin(*_SCALAR_TYPES)),
            project(self.places, "place", "type", "types"),
            ["place"],
            spread_by=["id", "pointer"],
            table_bytes=aggregate(self.places, size=size_expr).collect()[0].size,
        )
        return project(
            extend(
                typed_df, is_number="kind IN ('bigint', 'double') OR type = 'double'"
            ),
            **{self.table.columns[0]: "id"},
            pointer="pointer",
            types="types",
            text_value="if(kind = 'string' AND NOT is_number, text, NULL)",
            number_value="double(if(is_number, text, NULL))",
            boolean_value="if(kind = 'boolean', text = 'true', NULL)",
        )


def read_nested(
    documents: DataFrame,
    id_column: str,
    overrides: Mapping[str, str] | None = None,
    max_members: int = MAX_MEMBERS,
) -> NestedTable:
    """Infer a schema from all JSON objects in the ``document`` column and parse them with it.

    The table has ``id_column`` and a column per top-level key, or a single ``members`` map if there
    are more than ``max_members`` keys. Duplicate keys keep their last value. Among keys that differ
    only in case, all but the most frequent get a suffix such as ``_2``.

    ``overrides`` maps a dotted path to string, boolean, bigint or double. Incompatible values
    become null; any value can be read as a string. Overrides for paths that are missing or nested
    under a mixed-type path are ignored.
    """
    overrides = {
        _encode_pointer(path.split(".")): type_name
        for path, type_name in (overrides or {}).items()
    }
    if not set(overrides.values()) <= set(_SCALAR_TYPES):
        raise ValueError(f"A path is read as one of {list(_SCALAR_TYPES)}")
    paths = materialize(
        _with_ancestor_types(materialize(infer_path_types(documents)), overrides)
    )
    applied_overrides = paths.where("is_overridden").collect()
    document_type = _build_data_type(
        _collect_child_types(paths.where("is_typed"), max_members)
    )

    tagged_df = project(
        documents,
        id_column,
        "document",
        _text=evaluate_once(json_text.tag_scalars("document")),
    )
    tagged_df = tagged_df.withColumn(
        "_text", _deduplicate_json_keys("document", "_text")
    )
    for row in applied_overrides:
        tagged_df = tagged_df.withColumn(
            "_text",
            F.expr(_coerce_at_path("_text", _decode_pointer(row.place), row.type)),
        )
    untagged_json = F.expr(let("whole", "_text", json_text.untag_json("whole")))
    table_type = _with_distinct_names(document_type, [id_column])
    members = F.from_json(untagged_json, document_type).cast(table_type)
    typed_df = tagged_df.select(id_column, members.alias("members"))
    if isinstance(table_type, StructType):
        typed_df = typed_df.select(id_column, F.inline(F.array("members")))
    return NestedTable(
        typed_df, project(paths, "place", "type", "types", "n_values"), document_type
    )


def infer_path_types(documents: DataFrame) -> DataFrame:
    """Return ``n_values`` and ``type`` for each path (``place``) that has a non-null value.

    Integers that fit in 64 bits are bigint and other numbers are double. A path with both widens to
    double; any other combination of types is mixed.
    """
    nodes = documents.selectExpr(f"inline({json_text.flatten_nodes('document')})")
    type_expr = (
        "if(kind = 'bigint' AND try_cast(text AS bigint) IS NULL, 'double', kind)"
    )
    node_types = project(nodes.where("kind != 'null'"), "place", kind=type_expr)
    merged_type = """CASE WHEN count(*) = 1 THEN min(kind)
        WHEN every(kind IN ('bigint', 'double')) THEN 'double' ELSE 'mixed' END"""
    type_counts = aggregate(node_types, ["place", "kind"], n="count(*)")
    return aggregate(type_counts, ["place"], n_values="sum(n)", type=merged_type)


def _with_ancestor_types(
    path_types: DataFrame, overrides: Mapping[str, str]
) -> DataFrame:
    """Apply overrides and add the ``types`` along each path, up to the first mixed or overridden."""
    cases = "".join(
        f"WHEN {literal(path)} THEN '{type_name}' "
        for path, type_name in overrides.items()
    )
    override = f"CASE place {cases}END" if cases else "string(NULL)"
    ancestor_types = project(
        path_types, ancestor="place", its_type="type", override=override
    )
    segments = "split(place, '/')"
    prefixes = f"transform(sequence(2, size({segments})), n -> array_join(slice({segments}, 1, n), '/'))"
    ancestors = path_types.selectExpr(
        "*", f"posexplode({prefixes}) AS (depth, ancestor)"
    )
    chain_entry = "struct(depth, coalesce(override, its_type) AS type, override IS NOT NULL AS is_given)"
    type_chains = aggregate(
        lookup(ancestors, ancestor_types, ["ancestor"], spread_by=["place"]),
        ["place", "type", "n_values"],
        chain=f"sort_array(collect_list({chain_entry}))",
        last="coalesce(min(depth) FILTER (WHERE its_type = 'mixed' OR override IS NOT NULL), "
        "max(depth))",
    )
    flagged_df = extend(
        type_chains,
        is_typed="last = size(chain) - 1",
        is_overridden="chain[last].is_given",
    )
    return project(
        flagged_df.where("is_typed OR NOT is_overridden"),
        *("place", "n_values", "is_typed", "is_overridden"),
        type="if(is_overridden, chain[last].type, type)",
        types="slice(chain.type, 1, last + 1)",
    )


def _collect_child_types(
    paths: DataFrame, max_members: int
) -> dict[str, dict[str, str]]:
    """Return the child types of each path, most frequent first. Map keys collapse to one wildcard.

    Traverses level by level, collapsing wide objects before collecting each level to the driver.
    """
    child_types, n_fields = defaultdict(dict), 0
    for depth in count(1):
        parent = f"substring_index(place, '/', {depth})"
        segment = f"split_part(place, '/', {depth + 1})"
        at_depth = f"size(split(place, '/')) = {depth + 1}"
        level_df = project(paths.where(at_depth), parent=parent, step=segment)
        key_counts = aggregate(
            level_df, ["parent"], n=f"count(DISTINCT nullif(step, '{ANY_INDEX}'))"
        )
        key_counts = sorted(key_counts.collect(), key=lambda row: (row.n, row.parent))
        map_paths = []
        if not key_counts:
            return child_types
        for row in key_counts:
            if row.n > min(max_members, MAX_FIELDS - n_fields):
                map_paths.append(row.parent)
            else:
                n_fields += row.n
        prefix_pattern = rf"\A((?:/[^/]*){{{depth - 1}}})/[^/]*"
        wildcard_path = F.regexp_replace(
            "place", prefix_pattern, f"$1/{_MEMBER_WILDCARD}"
        )
        path = F.when(F.expr(parent).isin(map_paths), wildcard_path).otherwise(
            F.col("place")
        )
        paths = materialize(paths.withColumn("place", path)) if map_paths else paths
        common_type = "if(min(type) = max(type), min(type), 'mixed')"
        level_types = aggregate(
            paths.where(at_depth), ["place"], type=common_type, n="sum(n_values)"
        )
        level_types = sorted(level_types.collect(), key=lambda row: (-row.n, row.place))
        for row in level_types:
            parent_path, _, name = row.place.rpartition("/")
            child_types[parent_path][name] = row.type
        container_paths = [
            row.place for row in level_types if row.type in ("object", "array")
        ]
        paths = paths.where(
            F.substring_index("place", "/", depth + 1).isin(container_paths)
        )


def _build_data_type(
    child_types: Mapping[str, dict], path: str = "", type_name: str = "object"
) -> DataType:
    if type_name not in ("object", "array"):
        return _SCALAR_TYPES.get(type_name, VariantType())
    children = {
        segment: _build_data_type(child_types, f"{path}/{segment}", child_type)
        for segment, child_type in child_types[path].items()
    }
    if type_name == "array":
        return ArrayType(children.get(ANY_INDEX, StringType()))
    if not children or _MEMBER_WILDCARD in children:
        return MapType(StringType(), children.get(_MEMBER_WILDCARD, StringType()))
    return StructType(
        [
            StructField(_decode_pointer(f"/{segment}")[0], children[segment])
            for segment in children
        ]
    )


def _with_distinct_names(data_type: DataType, reserved: Sequence[str] = ()) -> DataType:
    """Make field names unique. Spark cannot select or store fields that differ only in case."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_with_distinct_names(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(data_type.keyType, _with_distinct_names(data_type.valueType))
    if not isinstance(data_type, StructType):
        return data_type
    renamed = StructType()
    used_names = {"", *map(str.lower, reserved)}
    for field in data_type:
        candidates = (field.name if n == 1 else f"{field.name}_{n}" for n in count(1))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        renamed.add(name, _with_distinct_names(field.dataType))
    return renamed


def _coerce_at_path(value: str, keys: Sequence[str], target_type: str) -> str:
    """Return SQL that coerces the tagged JSON at path ``keys`` to ``target_type``, or else null."""
    if not keys:
        coercions = {
            "string": f"concat(':', {json_text.text_of(value)})",
            "boolean": f"if({json_text.json_type_of(value)} = 'boolean', {value}, NULL)",
            "double": f"if({json_text.json_type_of(value)} IN ('bigint', 'double'), {value}, NULL)",
            "bigint": f"concat(try_cast(regexp_extract({value}, '^(-?[0-9]+):') AS bigint), ':')",
        }
        return f"if({json_text.json_type_of(value)} = 'null', NULL, {coercions[target_type]})"
    member = f"member{len(keys)}"
    coerced_child = _coerce_at_path(f"{member}.value", keys[1:], target_type)
    new_value = (
        f"if({member}.key = {literal(keys[0])}, {coerced_child}, {member}.value)"
    )
    serialized = let(
        "new", new_value, json_text.format_tagged_member(f"{member}.key", "new")
    )
    members = f"array_join(transform({json_text.object_entries(value)}, {member} -> {serialized}), ',')"
    return f"if(startswith({value}, '{{'), concat('{{', {members}, '}}'), {value})"


def _deduplicate_json_keys(document_column: str, tagged_column: str) -> Column:
    """Drop duplicate keys, which variants reject. Only the few affected documents go to Python."""

    @F.arrow_udf("string")
    def keep_last(json_strings: pa.Array) -> pa.Array:
        deduplicated = [
            text and json.dumps(json.loads(text)) for text in json_strings.to_pylist()
        ]
        return pa.array(deduplicated, pa.string())

    rejected_json = F.when(
        F.try_parse_json(document_column).isNull(), F.col(tagged_column)
    )
    return F.coalesce(
        keep_last(rejected_json), F.expr(f"btrim({tagged_column}, ' \\t\\n\\r')")
    )


def _encode_pointer(keys: Sequence[str]) -> str:
    return "".join("/" + key.replace("~", "~0").replace("/", "~1") for key in keys)


def _decode_pointer(pointer: str) -> list[str]:
    return [
        segment.replace("~1", "/").replace("~0", "~")
        for segment in pointer.split("/")[1:]
    ]
