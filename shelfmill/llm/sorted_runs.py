"""Sort large numbers of short keys with counts, without creating a Spark row per key.

Shuffling and sorting a row costs more than counting a few words. Each task's sorted *run* is
therefore range-partitioned at sampled keys, and each partition is shuffled as one compressed row
to the task that merges its range. A range whose distinct keys do not fit in memory is split again,
at the cost of another shuffle. Each pass multiplies the number of ranges by up to about a thousand,
which bounds both memory use and the number of range bounds.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmill.llm.texts import slice_rows
from shelfmill.operators.ranges import MAX_RANGES, sample_range_bounds
from shelfmill.operators.relational import project, union_by_name
from shelfmill.runtime import materialize, get_shuffle_partitions, stored
from shelfmill.schema import Columns, to_ddl

KEYS_PER_RANGE = 2**19
BYTES_IN_MEMORY = 40 * 2**20
PARTS_OF_A_LARGE_RANGE = 1024

# Key and row sampling fractions used to choose the initial range bounds.
_SAMPLED_KEYS, _SAMPLED_ROWS = 1 / 64, 1 / 32

_BLOCK = {"range": "array<int>", "keys": "binary", "counts": "binary"}
_SEPARATOR = b"\n"

# Distinct, ascending binary ``key`` values without line feeds, each with its bigint count ``n``.
Run = pa.RecordBatch


def summarize_in_order(
    rows: DataFrame,
    build_runs: Callable[[Iterator[pa.RecordBatch]], Iterator[Run]],
    summarize: Callable[[Run], Iterator[pa.RecordBatch]],
    columns: Columns,
) -> DataFrame:
    """Merge the sorted runs from ``build_runs`` and store the ``columns`` that ``summarize`` yields.

    ``summarize`` is called once per sorted key range, with the counts of equal keys already summed.
    """
    bounds = _initial_range_bounds(rows, build_runs)
    spark_schema = StructType.fromDDL(to_ddl({**_BLOCK, **columns}))
    schema = to_arrow_schema(spark_schema)

    def align_to_schema(batch: pa.RecordBatch) -> pa.RecordBatch:
        nulls = {field.name: pa.nulls(len(batch), field.type) for field in schema}
        return pa.record_batch(
            nulls | dict(zip(batch.column_names, batch.columns)), schema=schema
        )

    def partition_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _partition_run(run, bounds, []) for run in filter(len, build_runs(batches))
        )

    def merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            row
            for batch in batches
            for chunk in slice_rows(batch, 16)
            for row in chunk.to_pylist()
        )
        for range_id, range_blocks in groupby(blocks, itemgetter("range")):
            yield from map(
                align_to_schema, _summarize_or_split(range_id, range_blocks, summarize)
            )

    blocks, summaries = rows.mapInArrow(partition_runs, to_ddl(_BLOCK)), []
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    partition_id = F.expr("aggregate(range, 0, (sum, part) -> sum + part)")
    while not summaries or not blocks.isEmpty():
        shuffled = blocks.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("range")
        merged = stored(shuffled.mapInArrow(merge_ranges, spark_schema), "merged_runs")
        summaries.append(project(merged.where("keys IS NULL"), *columns))
        blocks = project(merged.where("keys IS NOT NULL"), *_BLOCK)
    return union_by_name(*summaries)


def differs_from_previous(values: pa.Array) -> np.ndarray:
    """Return a boolean mask marking the start of each group of consecutive equal values."""
    return np.append(
        True, pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    )


def _initial_range_bounds(rows: DataFrame, build_runs: Callable) -> pa.Array:
    def sample_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in build_runs(batches):
            yield run.filter(
                np.random.default_rng(len(run)).random(len(run)) < _SAMPLED_KEYS
            )

    sample = rows.sample(_SAMPLED_ROWS, seed=0).mapInArrow(
        sample_keys, "key binary, n bigint"
    )
    sample = materialize(project(sample, key="hex(substr(key, 1, 128))"))
    estimated_ranges = int(
        sample.count() / _SAMPLED_KEYS / _SAMPLED_ROWS / KEYS_PER_RANGE
    )
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_ranges = min(
        max(2, n_partitions * (estimated_ranges // n_partitions + 1)), MAX_RANGES
    )
    (bounds,) = sample_range_bounds(sample, {"range": ["key"]}, n_ranges)
    return pa.array([bytes.fromhex(key) for (key,) in bounds.values], pa.binary())


def _summarize_or_split(
    name: list[int], blocks: Iterable[dict], summarize: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield the summary of one range, or the blocks of its subranges if it is too large."""
    run, bounds = _unpack_batch([], []), None
    for batch in _unpack_in_batches(blocks):
        run = _merge_runs(run, batch)
        if bounds is None and run["key"].nbytes > BYTES_IN_MEMORY // 2 and len(run) > 1:
            split_indices = np.linspace(
                1, len(run), PARTS_OF_A_LARGE_RANGE, endpoint=False, dtype=int
            )
            bounds = run["key"].take(np.unique(split_indices))
        if bounds is not None:
            yield _partition_run(run, bounds, name)
            run = _unpack_batch([], [])
    yield from summarize(run)


def _merge_runs(*runs: pa.RecordBatch) -> Run:
    merged = pa.concat_batches(runs)
    merged = merged.take(pc.array_sort_indices(merged["key"]))
    is_first = differs_from_previous(merged["key"])
    counts = np.add.reduceat(merged["n"].to_numpy(), np.flatnonzero(is_first))
    return pa.record_batch({"key": merged["key"].filter(is_first), "n": counts})


def _partition_run(
    run: Run, bounds: pa.Array, parent_range: list[int]
) -> pa.RecordBatch:
    """Split a run into compressed blocks at ``bounds``. A key equal to a bound goes to the upper range."""
    n_below = np.zeros(len(bounds), int)
    for step in (2**power for power in reversed(range(len(run).bit_length()))):
        candidates = np.minimum(n_below + step, len(run))
        n_below = np.where(
            pc.less(run["key"].take(candidates - 1), bounds), candidates, n_below
        )
    offsets = np.concatenate([[0], n_below, [len(run)]]).astype(np.int32)
    joined_keys = pc.binary_join(
        pa.ListArray.from_arrays(offsets, run["key"]), _SEPARATOR
    )
    counts = run["n"].to_numpy()
    compress = zstandard.ZstdCompressor(level=1).compress
    parts = np.flatnonzero(np.diff(offsets)).tolist()
    return pa.record_batch(
        {
            "range": pa.array(
                [[*parent_range, part] for part in parts], pa.list_(pa.int32())
            ),
            "keys": [compress(joined_keys[part].as_buffer()) for part in parts],
            "counts": [
                compress(counts[offsets[part] : offsets[part + 1]]) for part in parts
            ],
        }
    )


def _unpack_in_batches(blocks: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    key_buffers = []
    counts = []
    n_bytes = 0
    decompress = zstandard.ZstdDecompressor().decompress
    for block in blocks:
        if n_bytes > BYTES_IN_MEMORY // 2:
            yield _unpack_batch(key_buffers, counts)
            key_buffers, counts, n_bytes = [], [], 0
        key_buffers.append(decompress(block["keys"]))
        counts.append(decompress(block["counts"]))
        n_bytes += len(key_buffers[-1])
    yield _unpack_batch(key_buffers, counts)


def _unpack_batch(key_buffers: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
    keys = pc.split_pattern(pa.array(key_buffers, pa.binary()), _SEPARATOR).flatten()
    return pa.record_batch(
        {"key": keys, "n": np.frombuffer(b"".join(counts), np.int64)}
    )
