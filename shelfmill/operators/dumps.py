"""Validate and decode catalog dumps from rows of ``dump_id``, ``line_no`` and ``line_text``.

A dump is a JSON array with one element per line: ``[``, a ``{"count": N}`` header, the records
and ``]``. Lines are independent, so even a single large dump is processed in parallel.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmill.functions import json_text
from shelfmill.functions.sql import (
    let,
    listed,
    literal,
    named,
    matching_condition_names,
    evaluate_once,
    options,
)
from shelfmill.operators.dedup import select_distinct_keys, first_per_key
from shelfmill.operators.joins import NUMERIC_ROW_BYTES, lookup, apply_bloom_filter
from shelfmill.operators.relational import aggregate, extend, project
from shelfmill.runtime import materialize
from shelfmill.schema import BOOK_FIELDS, REMAINDER_COLUMNS, VALUE_FIELDS
from shelfmill.shop import DEFAULT_SHOP, Shop

_HEADER_PATTERN = literal(r'\A\{"count": ([0-9]+)\},?\z')

LINE_KIND_EXPR = f"""CASE
    WHEN line_text = '[' THEN 'open'
    WHEN line_text = ']' THEN 'close'
    WHEN line_text = '' THEN 'blank'
    WHEN startswith(line_text, '{{"count"') AND line_text RLIKE {_HEADER_PATTERN} THEN 'header'
    ELSE 'record'
END"""


def classify_lines(lines: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Add ``status`` and ``book_key`` to every line, without decoding the other members.

    A record line is ``broken`` if it is not one complete JSON object, ``keyless`` if it has no
    string key, and ``good`` otherwise. Non-record lines have a null status.
    """
    probe = json_text.probe_element("line_text", shop.member("book_key"))
    probed = extend(
        lines, _probe=evaluate_once(f"if({LINE_KIND_EXPR} = 'record', {probe}, NULL)")
    )
    status = """CASE
        WHEN _probe IS NULL THEN NULL
        WHEN _probe.text IS NOT NULL THEN 'good'
        WHEN _probe.is_object THEN 'keyless'
        ELSE 'broken'
    END"""
    return project(probed, *lines.columns, status=status, book_key="_probe.text")


def filter_valid_records(lines: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return the valid record lines with their ``book_key``."""
    return classify_lines(lines, shop).where("book_key IS NOT NULL").drop("status")


def bad_records(lines: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return the ``broken`` and ``keyless`` lines unchanged, with their positions and ``status``."""
    return classify_lines(lines, shop).where("status != 'good'").drop("book_key")


def decode(records: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Replace the ``line_text`` of classified lines with typed columns for the non-key fields.

    A member that is missing, null or of an incompatible JSON type decodes to null without
    affecting the others. All fields are null for lines that are not valid records.
    """
    member_types = {shop.member(name): BOOK_FIELDS[name] for name in VALUE_FIELDS}
    record_json = "if(book_key IS NULL, NULL, line_text)"
    typed_columns = {
        name: json_text.get_typed_member(
            "_members", shop.member(name), BOOK_FIELDS[name]
        )
        for name in VALUE_FIELDS
    }
    passthrough = [name for name in records.columns if name != "line_text"]
    return project(
        extend(
            records,
            _members=evaluate_once(json_text.members(record_json, member_types)),
        ),
        *passthrough,
        **typed_columns,
    )


def decode_whole(
    records: DataFrame, shop: Shop = DEFAULT_SHOP, ignored: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`decode` and add the ``REMAINDER_COLUMNS`` needed to round-trip via :func:`encode`.

    Every member not in ``ignored`` keeps its name, JSON type and exact digits. Member order is not
    preserved.
    """
    decoded = decode(extend(records, _record="line_text"), shop)
    known_members = [*map(shop.member, VALUE_FIELDS), shop.member("book_key"), *ignored]
    # A member decoded losslessly if its tagged value matches these forms. For arrays, checking the
    # opening bracket is enough.
    tag_templates = {
        "string": "concat(':', {})",
        "array<string>": "nvl2({}, '[', NULL)",
    }
    number_template = "concat(string({}), ':')"
    tagged_fields = [
        tag_templates.get(BOOK_FIELDS[name], number_template).format(name)
        for name in VALUE_FIELDS
    ]
    member_index = f"int(array_position(array({', '.join(map(literal, known_members))}), entry.key)) - 1"
    indexed_member = (
        f"struct(entry.key AS name, entry.value AS value, {member_index} AS place)"
    )
    members = f"transform({json_text.object_entries(json_text.tag_scalars('_record'))}, entry -> {indexed_member})"
    is_lossless = (
        "get(spellings, m.place) <=> if(startswith(m.value, '['), '[', m.value)"
    )
    is_remainder = f"m.place < {len(VALUE_FIELDS)} AND NOT {is_lossless}"
    remainder = let(
        "spellings",
        f"array({', '.join(tagged_fields)})",
        f"filter({members}, m -> {is_remainder})",
    )

    value_json = json_text.untag_json("m.value")
    key_json = json_text.to_json_string("m.name")
    other_members = f"transform(filter(_lost, m -> m.place < 0), m -> concat({key_json}, ':', {value_json}))"
    field_name = f"get(array({', '.join(map(literal, VALUE_FIELDS))}), m.place)"
    verbatim_entry = f"struct({field_name} AS field, {value_json} AS json)"
    verbatim = f"transform(filter(_lost, m -> m.place >= 0), m -> {verbatim_entry})"
    other_members_json = f"concat('{{', array_join({other_members}, ','), '}}')"
    return extend(
        extend(decoded, _lost=remainder),
        other_members=f"if(array_min(_lost.place) < 0, {other_members_json}, NULL)",
        verbatim=f"if(array_max(_lost.place) >= 0, {verbatim}, NULL)",
    ).drop("_record", "_lost")


def encode(columns: Sequence[str], shop: Shop = DEFAULT_SHOP) -> str:
    """Build an expression serializing a book's non-null fields and any ``REMAINDER_COLUMNS`` to JSON."""
    has_remainder = set(REMAINDER_COLUMNS) <= set(columns)
    null_if_verbatim = "if(array_contains(verbatim.field, '{0}'), NULL, {0})"
    value_expr = null_if_verbatim.format if has_remainder else str
    members = ", ".join(
        named({shop.member(name): value_expr(name) for name in BOOK_FIELDS})
    )
    fields_json = json_text.to_json_without_nulls(f"struct({members})")
    if not has_remainder:
        return fields_json
    json_keys = options(
        {
            field: json.dumps(shop.member(field), ensure_ascii=False)
            for field in VALUE_FIELDS
        }
    )
    verbatim = (
        f"transform(verbatim, one -> concat({json_keys}[one.field], ':', one.json))"
    )
    other_members = "nullif(substr(other_members, 2, length(other_members) - 2), '')"
    # Write the fields last so they take precedence if this shop's name for one collides with
    # another member.
    return f"concat('{{', concat_ws(',', {other_members}, {verbatim}, substr({fields_json}, 2)))"


def frames(lines: DataFrame, **extra_aggregates: str) -> DataFrame:
    """Check the framing (brackets and header) and record count without parsing JSON; one row per dump."""
    last_line = "max(if(kind = 'blank', NULL, line_no))"
    header_count = (
        f"try_cast(regexp_extract(line_text, {_HEADER_PATTERN}, 1) AS bigint)"
    )
    per_dump = aggregate(
        extend(lines, kind=LINE_KIND_EXPR),
        ["dump_id"],
        has_open="bool_or(line_no = 0 AND kind = 'open')",
        has_header="bool_or(line_no = 1 AND kind = 'header')",
        has_close=f"(max(if(kind = 'close', line_no, NULL)) = {last_line}) IS TRUE",
        declared_count=f"max(if(line_no = 1 AND kind = 'header', {header_count}, NULL))",
        n_records="count_if(kind = 'record')",
        **extra_aggregates,
    )
    return per_dump.selectExpr(
        "dump_id",
        "has_open",
        "has_header",
        "has_close",
        "has_open AND has_header AND has_close AS is_sound",
        "declared_count",
        "n_records",
        *extra_aggregates,
        "declared_count = n_records AS count_matches",
    )


def validate(lines: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Return :func:`frames` plus ``n_good``, the number of restorable records."""
    return frames(classify_lines(lines, shop), n_good="count(book_key)")


class ValidatedDumps:
    """Dumps with their framing validated once, for reuse by downstream steps."""

    def __init__(self, lines: DataFrame):
        self.frames = materialize(frames(lines))
        valid_dump_ids = project(self.frames.where("is_sound"), "dump_id")
        self.n_sound = valid_dump_ids.count()
        self.sound_lines = lookup(
            lines,
            valid_dump_ids,
            ["dump_id"],
            spread_by=["line_no"],
            table_bytes=self.n_sound * NUMERIC_ROW_BYTES,
        )


def preview_merge(
    lines: DataFrame, books: DataFrame, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Count valid records per well-formed dump that a merge would insert or skip as existing or duplicate."""
    # Keep lines with a null key so that a dump with no valid records still appears in the output.
    classified = classify_lines(ValidatedDumps(lines).sound_lines, shop)
    key_counts = materialize(
        aggregate(classified, ["book_key", "dump_id"], n="count(book_key)")
    )
    stored_keys = select_distinct_keys(
        apply_bloom_filter(project(books, "book_key"), key_counts)
    )
    key_status = aggregate(key_counts, ["book_key"], first_dump="min(dump_id)").join(
        extend(stored_keys, is_known="true"), "book_key", "left"
    )
    n_known = "sum(if(is_known, n, 0))"
    n_new = "count_if(is_known IS NULL AND dump_id = first_dump)"
    return aggregate(
        lookup(key_counts, key_status, ["book_key"], "left", spread_by=["dump_id"]),
        ["dump_id"],
        n_known=n_known,
        n_new=n_new,
        n_repeated=f"sum(n) - {n_known} - {n_new}",
    )


def find_conflicts(
    lines: DataFrame, books: DataFrame, shop: Shop = DEFAULT_SHOP
) -> DataFrame:
    """Find valid records in well-formed dumps that differ from the first stored book with their key."""
    position_columns = ["dump_id", "line_no"]
    records = materialize(filter_valid_records(ValidatedDumps(lines).sound_lines, shop))
    stored = project(
        first_per_key(apply_bloom_filter(books, records), ["book_key"], ["seq"]),
        "book_key",
        stored_seq="seq",
        _stored=f"struct({listed(VALUE_FIELDS)})",
    )
    matched = decode(
        lookup(records, stored, ["book_key"], spread_by=position_columns), shop
    )
    change_conditions = {
        name: f"NOT {name} <=> _stored.{name}" for name in sorted(VALUE_FIELDS)
    }
    changed_fields = evaluate_once(matching_condition_names(change_conditions))
    compared = project(
        matched,
        *position_columns,
        "book_key",
        "stored_seq",
        changed_fields=changed_fields,
    )
    return compared.where("size(changed_fields) > 0")
