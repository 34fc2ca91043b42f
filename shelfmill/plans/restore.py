"""Restore from dumps. The first record per key is kept in full, including members not in the schema.

Each line is classified once, and deduplication uses only its key and position. The text of the
selected records is then read at the scan and decoded, so that of existing books is never shuffled.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from shelfmill.operators.dedup import first_per_key
from shelfmill.operators.dumps import ValidatedDumps, classify_lines, decode_whole
from shelfmill.operators.joins import apply_bloom_filter
from shelfmill.operators.relational import project
from shelfmill.plans.load import Load
from shelfmill.runtime import materialize
from shelfmill.sources.loaded_table import Written

_DUMP_ORDER = ("dump_id", "line_no")


def restore_dumps(lines: DataFrame, load: Load) -> Written:
    """Load the valid records of all well-formed dumps and return those that were written.

    Framing and record counts are validated before anything is written. Malformed dumps are rejected
    entirely, and if no dump is well-formed the catalog is left unchanged even when ``load.clear`` is
    set. A count mismatch is reported, but the dump is still loaded. A strict load fails on malformed
    dumps, bad records and count mismatches; a mismatch is the only sign of a missing part file.
    """
    dumps = ValidatedDumps(lines)
    reports = {
        "rejected_dumps": dumps.frames.where("NOT is_sound"),
        "wrong_counts": dumps.frames.where("is_sound AND count_matches IS NOT TRUE"),
    }
    if load.strict and (rejected_dump := reports["rejected_dumps"].first()):
        raise ValueError(f"Dump {rejected_dump.dump_id} is not a complete dump")
    if load.strict and (mismatch := reports["wrong_counts"].first()):
        detail = (
            f"declares {mismatch.declared_count} records but has {mismatch.n_records}"
        )
        raise ValueError(f"Dump {mismatch.dump_id} {detail}")
    if dumps.n_sound == 0:
        load = replace(load, clear=False)
    return restore_records(dumps.sound_lines, load, reports)


def restore_records(
    lines: DataFrame, load: Load, reports: Mapping[str, DataFrame] | None = None
) -> Written:
    """Load valid records without checking dump framing; quarantine malformed and keyless lines."""
    load = load.begin()
    classified = classify_lines(lines, load.shop).where("status IS NOT NULL")
    bad_text_expr = "if(status = 'good', NULL, line_text)"
    statuses = materialize(
        project(classified, *_DUMP_ORDER, "status", "book_key", line_text=bad_text_expr)
    )
    bad_records = project(
        statuses.where("status != 'good'"), *_DUMP_ORDER, "line_text", "status"
    )
    if load.strict and (bad_record := bad_records.first()):
        raise ValueError(
            f"Line {bad_record.line_no} of dump {bad_record.dump_id} is {bad_record.status}"
        )
    valid_keys = project(statuses.where("status = 'good'"), "book_key", *_DUMP_ORDER)
    keys_to_load = load.admitted(
        first_per_key(valid_keys, ["book_key"], _DUMP_ORDER), _DUMP_ORDER
    )
    records = apply_bloom_filter(lines, keys_to_load, *_DUMP_ORDER).join(
        keys_to_load, list(_DUMP_ORDER)
    )
    audit_tables = {**(reports or {}), "bad_records": bad_records}
    return load.commit(decode_whole(records, load.shop), audit_tables)
