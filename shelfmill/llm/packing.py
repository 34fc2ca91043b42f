"""Bin-pack tokenized documents into fixed-length sequences, with optimality certificates.

Pieces are hashed into partitions of bounded size, each packed with best-fit decreasing. A partition
is certified optimal when its sequence count meets a lower bound from dual feasible functions
(Fekete and Schepers, 2001). Other partitions keep their full sequences, and their remaining pieces
are reshuffled and repacked. These exchange rounds first match pieces whose lengths sum to a full
sequence, because best-fit decreasing alone would waste the same space on a similar length
distribution. A new packing replaces the previous one only if it is no worse.
"""

from collections.abc import Callable, Sequence
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmill.functions.sql import quoted
from shelfmill.llm.pieces import SEQUENCE_LENGTH
from shelfmill.operators.ranking import with_row_number
from shelfmill.operators.relational import aggregate, extend, project, union_by_name
from shelfmill.runtime import materialize, stored

PIECES_PER_PARTITION = 10_000

# Packing groups pieces by length. Shuffle so that any contiguous range is a representative sample.
TRAINING_ORDER = "xxhash64(sequence_id)"

_FUNCTION_ORDERS = range(1, 21)

_PACKED_SCHEMA = (
    "piece_key bigint, length bigint, sequence_id bigint, offset bigint, room bigint, "
    "copy bigint, partition bigint, n_sequences bigint, lower_bound bigint"
)
_CERTIFICATE_COLUMNS = ("exchange", "partition", "n_sequences", "lower_bound")
_ADDED_COLUMNS = ("sequence_id", "offset", *_CERTIFICATE_COLUMNS)


class PackingResult(NamedTuple):
    """The packed ``pieces``, with ``sequence_id`` and ``offset``, and their ``certificates``.

    Each certificate covers one ``partition`` in one ``exchange`` round (0 is the initial packing)
    and records ``n_pieces``, ``n_sequences`` and the ``lower_bound`` on the sequence count. Each
    piece carries the certificate from its last round, or nulls if it fills a sequence by itself.
    """

    pieces: DataFrame
    certificates: DataFrame


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pieces_per_partition: int = PIECES_PER_PARTITION,
    apart: Sequence[str] = (),
) -> PackingResult:
    """Assign each row to a sequence by its ``length``, which must be between 1 and ``capacity``.

    Only lengths are shuffled during packing; other columns are persisted and joined back at the
    end. Columns that :class:`PackingResult` adds overwrite existing ones. Duplicate rows are packed
    separately, and rows with equal values in the ``apart`` columns never share a sequence. Length
    ties are broken by read order. Empty input produces no sequences. Exchange rounds stop when
    every partition is certified or a round fails to reduce the sequence count.
    """
    passthrough = pieces.drop(*_ADDED_COLUMNS)
    join_key = next(
        name for n in count() if (name := f"piece_key{n}") not in passthrough.columns
    )
    keyed_pieces = stored(
        extend(passthrough, **{join_key: "monotonically_increasing_id()"}), "pieces"
    )
    length_error = f"raise_error('A piece must have between 1 and {capacity} tokens')"
    length = f"bigint(if(length BETWEEN 1 AND {capacity}, length, {length_error}))"
    group_keys = {f"alike{i}": quoted(name) for i, name in enumerate(apart)}
    # A sequence's id is the key of its first piece. Each piece starts in its own sequence.
    singletons = project(
        keyed_pieces,
        piece_key=join_key,
        length=length,
        sequence_id=join_key,
        offset="0L",
        **group_keys,
    )
    finalized = [singletons.where(f"length = {capacity}")]
    pending = singletons.where(f"length < {capacity}")
    # Pack each copy number separately so that copies never share a sequence.
    if apart:
        pending = materialize(
            with_row_number(pending, ["piece_key"], "copy", by=list(group_keys))
        )
    else:
        pending = extend(pending, copy="1L")
    certificates = []
    for exchange in count():
        n_pieces, n_before = aggregate(
            pending, n="count(*)", m="count_if(offset = 0)"
        ).collect()[0]
        n_partitions = max(1, ceil(n_pieces / pieces_per_partition))
        hash_bucket = f"pmod(xxhash64(sequence_id, {exchange}), {n_partitions})"
        partition_id = f"(copy - 1) * {n_partitions} + {hash_bucket}"
        grouped = project(
            pending, *singletons.columns[:4], "copy", partition=partition_id
        ).groupBy("partition")
        packed = materialize(
            grouped.applyInArrow(_make_packer(capacity, exchange > 0), _PACKED_SCHEMA)
        )
        packed = extend(packed, exchange=str(exchange))
        certificates.append(
            aggregate(packed, _CERTIFICATE_COLUMNS, n_pieces="count(*)")
        )
        needs_repack = "n_sequences > lower_bound AND room > 0"
        finalized.append(packed.where(f"NOT ({needs_repack})"))
        pending = packed.where(needs_repack)
        stats = aggregate(
            packed, n="count_if(offset = 0)", m=f"count_if({needs_repack})"
        )
        n_after, n_pending = stats.collect()[0]
        if n_pending == 0 or (exchange and n_after == n_before):
            break
    assignments = project(
        union_by_name(*finalized, pending), *_ADDED_COLUMNS, **{join_key: "piece_key"}
    )
    return PackingResult(
        keyed_pieces.join(assignments, join_key).drop(join_key),
        union_by_name(*certificates),
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``.

    Sort the result by ``training_order`` for training.
    """
    parts = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return project(
        aggregate(packed, ["sequence_id"], parts=parts),
        "sequence_id",
        training_order=TRAINING_ORDER,
        ids="aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))",
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def complements_first(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pairs and triples that exactly fill a bin, then apply :func:`best_fit_decreasing`.

    Longer items are matched first. Triples use the most frequent pair of complementary lengths.
    """
    bins = np.full_like(lengths, -1)
    offsets = np.zeros_like(lengths)
    counts = np.bincount(lengths, minlength=capacity + 1)
    items_by_length = [[] for _ in range(capacity + 1)]
    for item, length in enumerate(lengths.tolist()):
        items_by_length[length].append(item)
    for length in np.flatnonzero(counts[:capacity])[::-1].tolist():
        residual = capacity - length
        while counts[length]:
            counts[length] -= 1
            n_pairs = counts[: residual + 1] * (
                counts[residual::-1] - (2 * np.arange(residual + 1) == residual)
            )
            complements = (
                [residual]
                if counts[residual]
                else [n_pairs.argmax(), residual - n_pairs.argmax()]
            )
            if not counts[residual] and not n_pairs.any():
                counts[length] += 1
                break
            np.subtract.at(counts, complements, 1)
            items = [items_by_length[size].pop() for size in (length, *complements)]
            bins[items], offsets[items] = items[0], np.cumsum(
                [0, length, *complements[:-1]]
            )
    unmatched = np.flatnonzero(bins < 0)
    first_indices, offsets[unmatched] = best_fit_decreasing(
        lengths[unmatched], capacity
    )
    bins[unmatched] = unmatched[first_indices]
    return bins, offsets


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin (the index of the bin's first item) and its offset in that bin."""
    bins = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    # Bit r of ``residual_mask`` is set while some bin has a residual capacity of exactly r.
    bins_by_residual = [[] for _ in range(capacity)]
    residual_mask = 0
    longest_first = np.argsort(-lengths, kind="stable")
    for item, length in zip(longest_first.tolist(), lengths[longest_first].tolist()):
        best_bin, residual = item, capacity
        if fit_mask := residual_mask >> length:
            residual = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        bins[item], offsets[item] = best_bin, capacity - residual
        bins_by_residual[residual - length].append(best_bin)
        residual_mask |= 1 << (residual - length)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return the tightest lower bound on the bin count from a family of dual feasible functions.

    A dual feasible function rescales items so that any set that fit in a bin still fits. The ones
    used here drop items smaller than a threshold, count a full bin for items that leave less than
    that threshold free, and either keep the remaining sizes or round them down to a multiple of
    1 / (k + 1), with each step weighted 1 / k.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = len(lengths) - counts.cumsum()[capacity - thresholds]
    size_mappings = [sizes]
    for k in _FUNCTION_ORDERS:
        steps, remainder = np.divmod((k + 1) * sizes, capacity)
        size_mappings.append(np.where(remainder == 0, k * sizes, steps * capacity))
    bounds = []
    for mapped_sizes in size_mappings:
        cumulative = (mapped_sizes * counts).cumsum()
        medium_total = cumulative[capacity - thresholds] - cumulative[thresholds - 1]
        bounds.append((n_large - (-medium_total // mapped_sizes[capacity])).max())
    return int(max(bounds))


def _make_packer(capacity: int, is_exchange: bool) -> Callable[[pa.Table], pa.Table]:
    def pack_partition(partition: pa.Table) -> pa.Table:
        sorted_pieces = partition.sort_by("piece_key")
        keys, lengths, sequence_ids, offsets, copy_numbers, partition_ids = (
            column.to_numpy() for column in sorted_pieces.columns
        )
        for packer in [complements_first] * is_exchange + [best_fit_decreasing]:
            first_indices, new_offsets = packer(lengths, capacity)
            if (new_offsets == 0).sum() <= (offsets == 0).sum():
                sequence_ids = keys[first_indices]
                offsets = new_offsets
        unique_ids, bin_indices = np.unique(sequence_ids, return_inverse=True)
        return pa.table(
            {
                "piece_key": keys,
                "length": lengths,
                "sequence_id": sequence_ids,
                "offset": offsets,
                "room": capacity
                - np.bincount(bin_indices, lengths).astype(np.int64)[bin_indices],
                "copy": copy_numbers,
                "partition": partition_ids,
                "n_sequences": np.full_like(keys, len(unique_ids)),
                "lower_bound": np.full_like(keys, lower_bound(lengths, capacity)),
            }
        )

    return pack_partition
