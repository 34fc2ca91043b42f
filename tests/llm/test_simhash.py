"""Tests for SimHash clustering against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from shelfmill.llm import simhash
from tests.llm.samples import (
    documents,
    deduplicate_by_id,
    prose,
    with_conflicting_columns,
)
from tests.plain_queries import find_connected_components
from tests.support import make_df, values


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    majority_bits = "".join(
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    )
    return int(majority_bits or "0", 2)


def reference_clusters(fingerprints, max_distance=3):
    pairs = combinations(fingerprints.items(), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    return find_connected_components(edges)


def test_clusters_match_pairwise_reference(corpus):
    rows, docs = corpus
    fingerprints = {
        row[0]: reference_fingerprint(row[1]) for row in deduplicate_by_id(rows)
    }
    component_ids = reference_clusters(fingerprints)
    expected = [
        (i, to_signed_int64(bits), component_ids.get(i, i))
        for i, bits in fingerprints.items()
    ]
    assert (
        values(simhash.find_near_duplicates(docs), "doc_id", "bits", "component_id")
        == expected
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_limit"), [(3, 1024), (3, 150), (1, 40)]
)
def test_splitting_oversized_buckets_preserves_components(
    spark, max_distance, bucket_limit
):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) | 1 << 63, rng.getrandbits(63)]
    flip_masks = [1 << bit for bit in [*rng.sample(range(63), 17), 63]]
    variants = {
        centre ^ sum(rng.sample(flip_masks, rng.randrange(8)))
        for centre in centres * 600
    }
    fingerprints = dict(enumerate(variants))
    rows = [(node, to_signed_int64(bits)) for node, bits in fingerprints.items()]
    nodes_df = make_df(spark, {"node": "bigint", "bits": "bigint"}, rows)
    edges = values(
        simhash.build_similarity_edges(nodes_df, max_distance, bucket_limit),
        "node",
        "root",
    )
    assert find_connected_components(edges) == reference_clusters(
        fingerprints, max_distance
    )


def test_edge_count_is_bounded_for_fingerprint_clique(spark):
    rows = [(bit, to_signed_int64(1 << bit)) for bit in range(64)]
    nodes_df = make_df(spark, {"node": "bigint", "bits": "bigint"}, rows)
    assert simhash.build_similarity_edges(nodes_df, 3).count() < 4 * len(rows)


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    text = prose(1, 3000)
    rows = [prose(2, 99), text, text.upper(), text + " more", None, " ", (1, text)]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [0, 1, 4]
