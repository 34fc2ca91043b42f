"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints within Hamming distance ``d`` match on at least one of any ``d + 1`` bit blocks, so
only those that share a block are compared (Manku, Jain and Das Sarma, 2007). Fingerprints that
share a block form a *bucket*. The same argument holds for the bits that vary within a bucket, so
oversized buckets are split recursively instead of being truncated. No matches are lost, blocking
keys grow automatically with the corpus, and each task holds a bounded number of fingerprints per
bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from shelfmill.llm.corpus import TEXT_BYTES, deduplicate_by_id, exclude_documents
from shelfmill.llm.texts import map_texts
from shelfmill.operators.components import find_component_roots
from shelfmill.operators.joins import lookup
from shelfmill.operators.relational import aggregate, extend, project, union_by_name
from shelfmill.runtime import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Buckets with up to this many fingerprints are compared directly; larger ones are split.
BUCKET_LIMIT = 1024

# Larger buckets may contain very many similar pairs, so they emit a spanning forest instead.
_PAIRWISE_BUCKET_LIMIT = 16
_SHINGLE_BATCH_SIZE = 50_000


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Return each document's ``doc_id``, bigint fingerprint (``bits``) and ``component_id``.

    ``component_id`` is the lowest id in the document's connected component, where edges join
    fingerprints within Hamming distance ``max_distance``. Texts are compared in full after ASCII
    lowercasing. A text shorter than a shingle is a single shingle; a null or blank text has
    fingerprint zero and is matched like any other. Rows with a null id are dropped, and the rest
    are deduplicated by id.
    """
    return _cluster_documents(
        deduplicate_by_id(docs, "text"), shingle_words, max_distance, bucket_limit
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id row of each :func:`find_near_duplicates` group, with all its columns."""
    unique_docs = deduplicate_by_id(
        docs, "text", *(c for c in docs.columns if c not in ("doc_id", "text"))
    )
    groups = _cluster_documents(unique_docs, shingle_words, max_distance, BUCKET_LIMIT)
    return project(
        exclude_documents(unique_docs, groups.where("doc_id != component_id")),
        *docs.columns,
    )


def build_similarity_edges(
    nodes: DataFrame, max_distance: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges (``node``, ``root``) with the same connectivity as the full similarity graph.

    ``nodes`` has one row per distinct fingerprint (``bits``), identified by ``node``.
    """
    # A bucket above this limit varies in more than max_distance bits, so every split shrinks it.
    bucket_limit = max(bucket_limit, 2**max_distance)
    block_bits = (
        range(block, 64, max_distance + 1) for block in range(max_distance + 1)
    )
    masks = ", ".join(
        " | ".join(f"shiftleft(1L, {bit})" for bit in bits) for bits in block_bits
    )
    oversized = extend(nodes, bucket="0L", blocks=f"array({masks})")
    edges = []
    while True:
        members = materialize(
            _split_oversized_buckets(oversized, max_distance, bucket_limit)
        )
        within_limit = members.where(f"size <= {bucket_limit}")
        edges.append(
            _find_similar_pairs(
                within_limit.where(f"size <= {_PAIRWISE_BUCKET_LIMIT}"), max_distance
            )
        )
        edges.append(
            _build_spanning_forests(
                within_limit.where(f"size > {_PAIRWISE_BUCKET_LIMIT}"), max_distance
            )
        )
        oversized = members.where(f"size > {bucket_limit}")
        if oversized.count() == 0:
            return union_by_name(*edges)


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int, bucket_limit: int
) -> DataFrame:
    texts = project(docs, "doc_id", text=TEXT_BYTES)
    hash_text = partial(_compute_simhash, shingle_words=shingle_words)
    fingerprints = materialize(map_texts(texts, lambda: hash_text, {"bits": "bigint"}))
    # Map-side aggregation collapses any number of exact duplicates before the shuffle.
    nodes = aggregate(fingerprints, ["bits"], node="min(doc_id)")
    with_roots = nodes.join(
        find_component_roots(build_similarity_edges(nodes, max_distance, bucket_limit)),
        "node",
        "left",
    )
    groups = project(with_roots, "bits", component_id="coalesce(root, node)")
    joined = lookup(fingerprints, groups, ["bits"], spread_by=["doc_id"])
    return project(joined, "doc_id", "bits", "component_id")


def _compute_simhash(text: bytes, shingle_words: int) -> tuple[int]:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return (int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0]),)


def _block_masks(varying_bits: str, max_distance: int) -> str:
    """Build SQL for masks that split ``varying_bits`` round-robin into ``max_distance + 1`` blocks."""
    bits = f"filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), b -> (b & {varying_bits}) != 0)"
    block_bits = f"filter({bits}, (b, place) -> place % {max_distance + 1} = block)"
    mask = f"aggregate({block_bits}, 0L, (mask, b) -> mask | b)"
    return f"transform(sequence(0, {max_distance}), block -> {mask})"


def _split_oversized_buckets(
    oversized: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Assign each fingerprint to one new bucket per block, and drop singleton buckets."""
    exploded = oversized.selectExpr(
        "node", "bits", "bucket", "explode(blocks) AS block"
    )
    members = project(
        exploded, "node", "bits", bucket="xxhash64(bucket, block, bits & block)"
    )
    bucket_stats = aggregate(
        members, ["bucket"], size="count(*)", varying="bit_or(bits) ^ bit_and(bits)"
    )
    blocks = f"if(size > {bucket_limit}, {_block_masks('varying', max_distance)}, NULL)"
    candidate_buckets = project(
        bucket_stats.where("size > 1"), "bucket", "size", blocks=blocks
    )
    return lookup(members, candidate_buckets, ["bucket"], spread_by=["node"])


def _find_similar_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    other_members = project(members, "bucket", root="node", other_bits="bits")
    pairs = project(members, "bucket", "node", "bits").join(other_members, "bucket")
    similar_pairs = pairs.where(
        f"node > root AND bit_count(bits ^ other_bits) <= {max_distance}"
    )
    return project(similar_pairs, "node", "root")


def _build_spanning_forests(members: DataFrame, max_distance: int) -> DataFrame:
    """Self-join each bucket within a task and emit a spanning forest (fewer edges than members)."""

    def emit_forest_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket in batch["members"]:
                nodes, bits = (column.to_numpy() for column in bucket.values.flatten())
                distances = np.bitwise_count((bits[:, None] ^ bits).view(np.uint64))
                left, right = np.nonzero(distances <= max_distance)
                parents = np.arange(len(nodes))
                while (parents[left] != parents[right]).any():
                    np.minimum.at(parents, left, parents[right])
                    parents = parents[parents]
                if (is_child := nodes != nodes[parents]).any():
                    yield pa.record_batch(
                        {"node": nodes[is_child], "root": nodes[parents][is_child]}
                    )

    buckets = aggregate(members, ["bucket"], members="collect_list(struct(node, bits))")
    return buckets.mapInArrow(emit_forest_edges, "node bigint, root bigint")
