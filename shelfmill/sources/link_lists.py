"""Resumable reads of plain-text lists of book links, one link per line.

An offset alone is not safe, since a new list is often uploaded to the same path as the last one. A
*checkpoint* therefore also stores a digest of the lines before its offset. A list that still starts
with those lines is resumed, and any other is read from the start in a new *pass*. The digest
combines the hashes of each line and its line number, so it can be updated incrementally and does
not depend on how the list is split into parts or on its line endings.
"""

from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.sql import literal
from shelfmill.functions.text import strip, to_int
from shelfmill.operators.joins import lookup
from shelfmill.operators.relational import (
    aggregate,
    align_to_schema,
    extend,
    project,
    union_by_name,
)
from shelfmill.runtime import qualify_path, materialize
from shelfmill.sources.text import IndexedTexts

LINK_LIST_TYPE = "text/plain"

CHECKPOINT_SCHEMA = {
    "file_id": "bigint",
    "pass_no": "int",
    "next_line": "bigint",
    "digest": "bigint",
}
LINE_DIGEST_EXPR = "xxhash64(bigint(line_no), line_text)"

# Splits that match on these keys have the same lines and line numbers, and thus the same digest.
_SPLIT_JOIN_KEYS = ["file_id", "lines_before", "n_lines", "content"]
SPLIT_INDEX_SCHEMA = dict.fromkeys([*_SPLIT_JOIN_KEYS, "digest"], "bigint")


class IncrementalRead(NamedTuple):
    """A run's input. ``lines`` includes every line from each checkpoint in ``bookmarks`` onward.

    ``splits`` is the index that lets the next run skip the splits this run completes.
    """

    lines: DataFrame
    bookmarks: DataFrame
    splits: DataFrame


def build_start_offset_expr(start_index: str, saved_offset: str) -> str:
    """Build a SQL expression for the offset of the first line to read.

    A non-negative start index overrides the saved offset. A null or negative saved offset means 0.
    """
    return f"if({start_index} >= 0, {start_index}, greatest({saved_offset}, 0))"


def read_links(
    spark: SparkSession,
    path: str,
    start_index: int = -1,
    checkpoint_text: str | None = None,
) -> DataFrame:
    """Read ``line_index`` and the stripped ``link``, from :func:`build_start_offset_expr` on."""
    offset = build_start_offset_expr(
        literal(start_index), to_int(f"string({literal(checkpoint_text)})")
    )
    text = IndexedTexts(spark, {0: path})
    lines = text.lines(text.splits.where(f"lines_before + n_lines > {offset}"))
    remaining = lines.where(f"line_no >= {offset}")
    return project(remaining, line_index="line_no", link=strip("line_text"))


def read_incremental(
    saved_checkpoints: DataFrame, known_splits: DataFrame, *paths: str
) -> IncrementalRead:
    """Read link lists from their saved checkpoints, using the split index of an earlier run.

    Every list is hashed once, since neither size nor modification time proves it is unchanged.
    Completed splits with unchanged content are not copied, numbered or shuffled again.

    A list's ``file_id`` is derived from its full path, so it does not depend on the other paths or
    their order. Its lines carry ``file_no``, the list's position in ``paths``.
    """
    spark = saved_checkpoints.sparkSession
    paths_by_id = {_compute_file_id(spark, path): path for path in paths}
    ids_expr = f"array({', '.join(f'{file_id}L' for file_id in paths_by_id)})"
    texts = IndexedTexts(spark, paths_by_id)
    offsets = project(saved_checkpoints, "file_id", "next_line")
    completed_splits = known_splits.join(offsets, "file_id").where(
        "lines_before + n_lines <= next_line"
    )
    splits = materialize(
        texts.splits.join(completed_splits.drop("next_line"), _SPLIT_JOIN_KEYS, "left")
    )
    lines = texts.lines(splits.where("digest IS NULL"))
    skipped_splits = splits.where("digest IS NOT NULL")
    split_index = union_by_name(
        skipped_splits,
        aggregate(lines, _SPLIT_JOIN_KEYS, digest=f"bit_xor({LINE_DIGEST_EXPR})"),
    )

    # An empty list has no splits, but must still replace the previous list at its path.
    zero_digests = spark.sql(f"SELECT explode({ids_expr}) AS file_id, 0L AS digest")
    checkpoints = materialize(
        validate_checkpoints(saved_checkpoints, lines, skipped_splits, zero_digests)
    )
    splits_to_reread = skipped_splits.join(
        checkpoints.where("next_line = 0"), "file_id", "semi"
    )
    if not splits_to_reread.isEmpty():
        lines = union_by_name(lines, texts.lines(splits_to_reread))
    file_no = f"array_position({ids_expr}, file_id)"
    lines = project(lines, "file_id", "line_no", "line_text", file_no=file_no)
    other_file_splits = known_splits.where(f"NOT array_contains({ids_expr}, file_id)")
    return IncrementalRead(
        lines,
        checkpoints,
        union_by_name(
            align_to_schema(split_index, SPLIT_INDEX_SCHEMA), other_file_splits
        ),
    )


def validate_checkpoints(
    saved_checkpoints: DataFrame, lines: DataFrame, *skipped_digests: DataFrame
) -> DataFrame:
    """Return each file's saved checkpoint if its digest still matches, or else start a new pass.

    ``skipped_digests`` are DataFrames with the ``digest`` of line ranges missing from ``lines``.
    """
    offsets = project(saved_checkpoints, "file_id", "next_line")
    joined_df = lookup(lines, offsets, ["file_id"], "left", spread_by=["line_no"])
    digests = union_by_name(
        project(
            joined_df,
            "file_id",
            digest=f"if(line_no < next_line, {LINE_DIGEST_EXPR}, 0)",
        ),
        *(project(df, "file_id", "digest") for df in skipped_digests),
    )
    file_digests = aggregate(digests, ["file_id"], found="bit_xor(digest)").join(
        saved_checkpoints, "file_id", "left"
    )
    return project(
        extend(file_digests, fits="found <=> digest"),
        "file_id",
        pass_no="if(fits, pass_no, coalesce(pass_no, 0) + 1)",
        next_line="if(fits, next_line, 0)",
        digest="if(fits, digest, 0)",
    )


def reset_checkpoints(
    saved_checkpoints: DataFrame, lines: DataFrame, start_index: int
) -> DataFrame:
    """Return a checkpoint for each file in ``lines`` that starts a new pass at ``start_index``."""
    prefix_digest = f"bit_xor(if(line_no < {start_index}, {LINE_DIGEST_EXPR}, 0))"
    checkpoints = aggregate(
        lines, ["file_id"], next_line=f"{start_index}L", digest=prefix_digest
    )
    joined_df = checkpoints.join(
        project(saved_checkpoints, "file_id", last_pass="pass_no"), "file_id", "left"
    )
    return align_to_schema(
        extend(joined_df, pass_no="coalesce(last_pass, 0) + 1"), CHECKPOINT_SCHEMA
    )


def _compute_file_id(spark: SparkSession, path: str) -> int:
    return int.from_bytes(sha256(qualify_path(spark, path).encode()).digest()[:8]) >> 1
