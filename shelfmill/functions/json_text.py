"""Strict parsing of JSON objects stored as strings.

``from_json`` alone is too permissive for a restore: it ignores anything after the first value
and coerces numbers to fit string fields. Members read as ``variant`` keep their JSON type.

Variants still reformat numbers. Where every digit matters, apply :func:`tag_scalars` first. It
encodes all scalars as strings, which ``from_json`` returns unchanged at any depth.
"""

from shelfmill.functions.sql import let, literal, options, quoted
from shelfmill.schema import Columns, to_ddl

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_CONTENT = r'((?:[^"\\]++|\\.)*+)'
_SCALAR = literal(rf'"{_STRING_CONTENT}"|([-+.0-9A-Za-z]++)')
_TAGGED_SCALAR = literal(rf'"(?::{_STRING_CONTENT}(")|([^":]*+):")')
_MAYBE_NON_STRING = literal(r'\A(?:[-0-9"{\[]|true\z|false\z)')

# Wildcard for array indices in a ``place`` path. It cannot collide with an escaped member name.
ANY_INDEX = "~*"

# Variant types accepted for each column type that ``from_json`` would otherwise coerce to.
_COMPATIBLE_VARIANT_TYPES = {
    "string": ("STRING",),
    "array<string>": ("ARRAY<STRING>", "ARRAY<VOID>"),
}


def parse(text: str, schema: str) -> str:
    """Apply ``from_json`` without the non-standard JSON extensions Spark allows by default."""
    return f"from_json({text}, {literal(schema)}, {options(_STRICT_JSON_OPTIONS)})"


def probe_element(element: str, member: str, *, with_comma: bool = True) -> str:
    """Validate ``element``, returning a struct of ``is_object`` and its string ``member`` as ``text``.

    The element must be exactly one JSON object, and may end in a comma if ``with_comma``. It is
    parsed as the middle item of an array, between two sentinels derived from its own hash. It cannot
    contain those itself, so the parser finds three items and both sentinels only for a single value.
    """
    comma = f"if(endswith({element}, ','), '', ',')" if with_comma else "','"
    sentinel = """'{"sealed with":', seal, '}'"""
    envelope = f"""concat('{{"items":[', {sentinel}, ',', {element}, {comma}, {sentinel}, ']}}')"""
    schema = f"items array<struct<{quoted(member)}: string, `sealed with`: string>>, damage string"
    json_options = options(
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"}
    )
    sentinels_match = " AND ".join(
        f"get(found.items, {i}).`sealed with` = seal" for i in (0, 2)
    )
    is_valid = (
        f"found.damage IS NULL AND array_size(found.items) = 3 AND {sentinels_match}"
    )
    is_object = f"({is_valid} AND get(found.items, 1) IS NOT NULL) IS TRUE"
    # Non-string values come back as JSON text, so reparse ambiguous values to check their type.
    text = f"get(found.items, 1).{quoted(member)}"
    typed_member = get_typed_member(
        members(element, {member: "string"}), member, "string"
    )
    text = f"if({is_object}, if({text} RLIKE {_MAYBE_NON_STRING}, {typed_member}, {text}), NULL)"
    parsed = f"from_json({envelope}, {literal(schema)}, {json_options})"
    result = f"named_struct('is_object', {is_object}, 'text', {text})"
    return let("seal", f"string(xxhash64({element}))", let("found", parsed, result))


def members(text: str, columns: Columns) -> str:
    """Decode the named members of the object that starts ``text``, for :func:`get_typed_member`."""
    read_types = {
        name: "variant" if data_type in _COMPATIBLE_VARIANT_TYPES else data_type
        for name, data_type in columns.items()
    }
    return parse(text, to_ddl(read_types))


def get_typed_member(decoded: str, name: str, data_type: str) -> str:
    """Return a decoded member as ``data_type``; null if missing, null or of another JSON type."""
    member = f"{decoded}.{quoted(name)}"
    if data_type not in _COMPATIBLE_VARIANT_TYPES:
        return member
    compatible_types = ", ".join(map(literal, _COMPATIBLE_VARIANT_TYPES[data_type]))
    return f"if(schema_of_variant({member}) IN ({compatible_types}), try_cast({member} AS {data_type}), NULL)"


def to_json_without_nulls(struct: str) -> str:
    """Serialize a struct as a JSON object, omitting null fields."""
    return f"to_json({struct}, {options({'ignoreNullFields': 'true'})})"


def tag_scalars(text: str) -> str:
    """Tag valid JSON: a string or key ``"s"`` becomes ``":s"``, any other scalar ``7`` ``"7:"``."""
    return f"""regexp_replace({text}, {_SCALAR}, {literal('"$2:$1"')})"""


def object_entries(tagged_object: str) -> str:
    """Return each member's ``key`` and tagged ``value``, keeping the last of any duplicate keys."""
    entries = f"map_entries({parse(tagged_object, 'map<string, string>')})"
    is_last = (
        "NOT exists(slice(listed, i + 2, size(listed)), later -> later.key = one.key)"
    )
    has_unique_keys = "size(array_distinct(listed.key)) = size(listed)"
    deduplicated = (
        f"if({has_unique_keys}, listed, filter(listed, (one, i) -> {is_last}))"
    )
    entry = "named_struct('key', substr(one.key, 2), 'value', one.value)"
    return f"transform({let('listed', entries, deduplicated)}, one -> {entry})"


def format_tagged_member(key: str, value: str) -> str:
    """Serialize an :func:`object_entries` entry as a tagged JSON member; null for a null value."""
    is_scalar = f"startswith({value}, ':') OR endswith({value}, ':')"
    tagged_key = to_json_string(f"concat(':', {key})")
    return (
        f"concat({tagged_key}, ':', if({is_scalar}, {to_json_string(value)}, {value}))"
    )


def json_type_of(value: str) -> str:
    """Return the JSON type of a tagged value.

    Numbers are double if they have a decimal point or exponent, and bigint otherwise.
    """
    return f"""CASE char(ascii({value}))
        WHEN ':' THEN 'string' WHEN '{{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null'
        ELSE if({value} RLIKE '[.eE]', 'double', 'bigint')
    END"""


def text_of(value: str) -> str:
    """Return a tagged string's content, or any other value's JSON with its numbers unchanged."""
    return f"""CASE WHEN startswith({value}, ':') THEN substr({value}, 2)
        WHEN endswith({value}, ':') THEN btrim({value}, ':')
        ELSE regexp_replace({value}, {_TAGGED_SCALAR}, {literal("$2$1$2$3")})
    END"""


def untag_json(value: str) -> str:
    """Convert a tagged value back to plain JSON."""
    return f"if(startswith({value}, ':'), {to_json_string(f'substr({value}, 2)')}, {text_of(value)})"


def to_json_string(text: str) -> str:
    """Quote and escape text as a JSON string."""
    return f"btrim(to_json(array({text})), '[]')"


def flatten_values(document: str) -> str:
    """Recursively flatten an object's non-null members into (path, depth, kind, text) structs.

    Paths are dot-separated, and arrays are not traversed. See :func:`json_type_of` and
    :func:`text_of`.
    """
    path = "concat_ws('.', parent.path, member.key)"
    member = f"named_struct('path', {path}, 'depth', parent.depth + 1, 'value', member.value)"
    children = f"transform({object_entries('parent.value')}, member -> {member})"
    nodes = _traverse_descendants(
        document, {"path": "string(NULL)", "depth": "-1"}, children, "{"
    )
    return f"filter({nodes}, node -> node.kind != 'null')"


def flatten_nodes(document: str) -> str:
    """Flatten all descendants of an object into (pointer, place, kind, text) structs.

    ``pointer`` is the JSON Pointer (RFC 6901), and ``place`` is the same path with each array
    index replaced by ``ANY_INDEX``. See :func:`json_type_of` and :func:`text_of`.
    """

    def build_node(segment: str, place_segment: str, value: str) -> str:
        return f"""named_struct('pointer', concat(parent.pointer, '/', {segment}),
            'place', concat(parent.place, '/', {place_segment}), 'value', {value})"""

    escaped_key = "replace(replace(member.key, '~', '~0'), '/', '~1')"
    member_nodes = f"transform({object_entries('parent.value')}, member -> {build_node(escaped_key, escaped_key, 'member.value')})"
    item_node = build_node("string(i)", literal(ANY_INDEX), "item")
    item_nodes = (
        f"transform({parse('parent.value', 'array<string>')}, (item, i) -> {item_node})"
    )
    children = f"if(startswith(parent.value, '['), {item_nodes}, {member_nodes})"
    return _traverse_descendants(
        document, {"pointer": "''", "place": "''"}, children, "{["
    )


def cast_value(value: str, column_type: str) -> str:
    """Cast an entry from :func:`flatten_values` to ``column_type``; null if incompatible.

    Any value can be cast to string.
    """
    compatible_types = {
        "int": "'bigint'",
        "bigint": "'bigint'",
        "double": "'bigint', 'double'",
        "boolean": "'boolean'",
    }
    if column_type == "string":
        return f"{value}.text"
    if column_type.startswith("array"):
        items = parse(
            f"{value}.text", "array<string>" if column_type == "array" else column_type
        )
        return f"if({value}.kind = 'array', {items}, NULL)"
    if column_type not in compatible_types:
        raise ValueError(
            f"A member is read as string, array or one of {list(compatible_types)}"
        )
    is_compatible = f"{value}.kind IN ({compatible_types[column_type]})"
    return f"if({is_compatible}, try_cast({value}.text AS {column_type}), NULL)"


def _traverse_descendants(
    document: str, root: dict[str, str], children: str, open_brackets: str
) -> str:
    """Traverse a document breadth-first, expanding values that start with one of ``open_brackets``.

    Each node has the fields of ``root`` and a tagged ``value``. ``children`` is an expression for
    the child nodes of ``parent``.
    """
    root_fields = "".join(
        f"'{name}', {initial_value}, " for name, initial_value in root.items()
    )
    root_level = f"array(named_struct({root_fields}'value', {tag_scalars(document)}))"
    should_expand = " OR ".join(
        f"startswith(node.value, '{bracket}')" for bracket in open_brackets
    )
    next_level = f"filter(deeper, node -> {should_expand})"
    next_state = let(
        "deeper",
        f"flatten(transform(walk.level, parent -> {children}))",
        f"named_struct('seen', concat(walk.seen, deeper), 'level', {next_level})",
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    levels = f"sequence(1, regexp_count({document}, {literal(r'[{\[]')}))"
    initial_state = let(
        "top", root_level, "named_struct('seen', slice(top, 1, 0), 'level', top)"
    )
    merge_fn = f"(walk, unused) -> if(size(walk.level) = 0, walk, {next_state})"
    node_fields = "".join(f"node.{name} AS {name}, " for name in root)
    output_struct = f"struct({node_fields}{json_type_of('node.value')} AS kind, {text_of('node.value')} AS text)"
    return f"transform(aggregate({levels}, {initial_state}, {merge_fn}).seen, node -> {output_struct})"
