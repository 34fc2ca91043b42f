"""Parallel reads and writes of UTF-8 text that preserve line order.

A *text source* is a single file, or a directory of files concatenated in name order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.sql import literal
from shelfmill.operators.joins import lookup
from shelfmill.operators.ranking import with_running_offset
from shelfmill.operators.relational import aggregate, project, union_by_name
from shelfmill.runtime import materialize, clone_session, get_shuffle_partitions, stored

# Spark pads part file numbers to five digits; beyond that, name order differs from numeric order.
_MAX_PART_FILES = 100_000

_MAX_SPLIT_BYTES = 32 * 2**20
_SPLIT_KEYS = ["file_id", "part", "split_start"]
_SPLIT_AGGREGATIONS = {
    "n_lines": "count(*)",
    "content": "bit_xor(xxhash64(place, line_text))",
}


def write_lines(
    df: DataFrame, order_by: Sequence[str], line_expr: str, path: str
) -> None:
    """Write ``line_expr`` for each row, sorted by ``order_by``, to the new directory ``path``."""
    if get_shuffle_partitions(df.sparkSession) > _MAX_PART_FILES:
        sorted_df = df.repartitionByRange(
            _MAX_PART_FILES, *order_by
        ).sortWithinPartitions(*order_by)
    else:
        sorted_df = df.orderBy(*order_by)
    project(sorted_df, value=line_expr).write.text(path)


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text sources as ``line_text`` with a zero-based ``file_id`` and ``line_no``.

    A line number is the line's position in its file split plus the line count of all earlier
    splits, so only one row per split is sorted. A second scan could be split differently, e.g.
    after executors are added or removed, so the first scan is persisted. It is stored in a
    compressed columnar format so that counting lines does not read the text.
    """
    scans = (
        project(
            spark.read.text(path),
            file_id=f"{file_id}L",
            part="_metadata.file_path",
            split_start="_metadata.file_block_start",
            row_id="monotonically_increasing_id()",
            line_text="value",
        )
        for file_id, path in enumerate(paths)
    )
    lines = stored(union_by_name(*scans), "lines")
    split_keys = ["file_id", "part", "split_start"]
    splits = materialize(
        aggregate(lines, split_keys, n_lines="count(*)", first_id="min(row_id)")
    )
    split_offsets = with_running_offset(
        splits, split_keys[1:], "n_lines", "lines_before", by=split_keys[:1]
    )
    joined_df = lookup(
        lines,
        split_offsets,
        split_keys,
        spread_by=["row_id"],
        table_bytes=_estimate_size_bytes(splits),
    )
    return project(
        joined_df,
        "file_id",
        line_no="lines_before + row_id - first_id",
        line_text="line_text",
    )


class IndexedTexts:
    """Text sources keyed by ``file_id``, with an index of their ``splits`` for selective reads.

    Each split records ``n_lines``, its line offset ``lines_before``, and a ``content`` hash.
    Splits start at multiples of a fixed size, regardless of cluster size or file length. Every scan
    therefore yields the same splits, and appending to a file preserves all but its last split.
    """

    def __init__(self, spark: SparkSession, paths: Mapping[int, str]):
        split_bytes = str(min(spark._jconf.filesMaxPartitionBytes(), _MAX_SPLIT_BYTES))
        # Setting the file open cost to the maximum partition size gives each task exactly one split.
        file_conf = {
            "maxPartitionBytes": split_bytes,
            "openCostInBytes": split_bytes,
            "maxPartitionNum": 2**31 - 1,
        }
        scan_session = clone_session(
            spark,
            {f"spark.sql.files.{name}": str(file_conf[name]) for name in file_conf},
        )
        self._spark = spark
        self._texts = {
            file_id: scan_session.read.text(path) for file_id, path in paths.items()
        }
        split_stats = materialize(
            aggregate(self._scan(), _SPLIT_KEYS, **_SPLIT_AGGREGATIONS)
        )
        split_offsets = with_running_offset(
            split_stats, _SPLIT_KEYS[1:], "n_lines", "lines_before", by=_SPLIT_KEYS[:1]
        )
        self.splits = materialize(split_offsets)

    def lines(self, splits: DataFrame) -> DataFrame:
        """Snapshot the lines in ``splits`` as ``line_no``, ``line_text`` and the split columns.

        The snapshot is validated against the index. Lines appended since indexing are excluded,
        and any other change to these splits raises ``OSError``.
        """
        splits = project(splits, *self.splits.columns)
        part_files = aggregate(
            splits, ["part"], size="sum(octet_length(part) + 64)"
        ).collect()
        in_list = ", ".join(literal(row.part) for row in part_files) or "NULL"
        scan = self._scan(f"_metadata.file_path IN ({in_list})")
        size_bytes = sum(r.size for r in part_files)
        joined_df = lookup(
            scan, splits, _SPLIT_KEYS, spread_by=["place"], table_bytes=size_bytes
        )
        snapshot = stored(joined_df.where("place < n_lines"), "lines")
        snapshot_stats = aggregate(snapshot, _SPLIT_KEYS, **_SPLIT_AGGREGATIONS)
        if changed_split := splits.join(
            snapshot_stats, snapshot_stats.columns, "anti"
        ).first():
            raise OSError(f"{changed_split.part} changed while it was read; run again")
        return project(
            snapshot, *splits.columns, "line_text", line_no="lines_before + place"
        )

    def _scan(self, predicate: str = "true") -> DataFrame:
        scans = (
            project(
                text_df.where(predicate),
                file_id=f"{file_id}L",
                part="_metadata.file_path",
                split_start="_metadata.file_block_start",
                place=f"monotonically_increasing_id() % {2**33}",
                line_text="value",
            )
            for file_id, text_df in self._texts.items()
        )
        # A union inherits the SparkSession of its first input.
        return union_by_name(self._spark.range(0).select().limit(0), *scans)


def _estimate_size_bytes(splits: DataFrame) -> int:
    return (
        aggregate(splits, size="coalesce(sum(octet_length(part) + 64), 0)")
        .collect()[0]
        .size
    )
