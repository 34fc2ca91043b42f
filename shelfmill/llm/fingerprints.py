"""Spark SQL expressions for homomorphic fingerprints of a text's paragraphs.

Each paragraph hashes to a vector of 128 small odd integers. The fingerprint is their hex-encoded
sum modulo 2^24 (after Bellare and Micciancio, 1997). The sum is order-independent, so texts with
the same multiset of paragraphs have the same fingerprint, and paragraphs can be added or removed
incrementally. Because the values are small and zero-centred, the sum is also a random projection
of the paragraph counts, and the angle between two sums estimates their overlap.

Accidental collisions are negligible, but the hash is not cryptographically secure.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmill.functions.sql import let, literal
from shelfmill.llm.corpus import non_blank_lines
from shelfmill.operators.relational import aggregate, project

LANES = 128
LANE_BITS = 24

_MODULUS = 2**LANE_BITS
_LANE_DIGITS = LANE_BITS // 4
# A 64-bit hash supplies sixteen lanes with four bits each.
_HASHES_PER_PARAGRAPH = LANES // 16


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the :func:`fingerprint` of each row's full text, without a shuffle.

    Rows are processed independently, including duplicates and rows with a null id.
    """
    return project(docs, "doc_id", fingerprint=fingerprint("text"))


def fingerprint_groups(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute one ``fingerprint`` per group, or for the whole table if ``by`` is empty.

    The result does not depend on how paragraphs are distributed across rows, so it can verify that
    a copy, split or reordering preserved every paragraph. Sums are partially aggregated before the
    shuffle, so groups can be any size.
    """
    vectors = project(
        docs, *by, _lanes=f"explode(array({_sum_paragraph_vectors('text')}))"
    )
    sums = (f"coalesce(sum(pmod(_lanes[{i}], {_MODULUS})), 0)" for i in range(LANES))
    totals = aggregate(vectors, by, _lanes=f"array({', '.join(sums)})")
    return project(totals, *by, fingerprint=_written("_lanes"))


def fingerprint(text: str) -> str:
    """Build SQL that fingerprints the expression ``text``, with one paragraph per non-blank line.

    Null, empty or blank text yields all zeros.
    """
    return _written(_sum_paragraph_vectors(text))


def update_fingerprint(
    previous: str, inserted: str = "NULL", deleted: str = "NULL"
) -> str:
    """Build SQL that updates a fingerprint with the ``inserted`` and ``deleted`` paragraphs."""
    delta = f"zip_with({_sum_paragraph_vectors(inserted)}, {_sum_paragraph_vectors(deleted)}, (plus, minus) -> plus - minus)"
    return _written(
        f"zip_with({_read(previous)}, {delta}, (lane, change) -> lane + change)"
    )


def update_fingerprint_suffix(
    previous: str, text: str, prefix_chars: str, suffix: str
) -> str:
    """Build SQL that updates the ``previous`` fingerprint of ``text`` for a suffix replacement.

    Everything after the first ``prefix_chars`` code points is replaced with ``suffix``. Only the
    paragraph containing the split point and later ones are hashed, so appending to a long text
    rehashes only its last paragraph. A null ``text`` or ``suffix`` is treated as empty.
    """
    head = f"substring_index(left({text}, {prefix_chars}), '\\n', -1)"
    tail = f"substr({text}, ({prefix_chars}) + 1)"
    return update_fingerprint(
        previous, f"concat_ws('', {head}, {suffix})", f"concat({head}, {tail})"
    )


def likeness(left: str, right: str) -> str:
    """Build SQL that estimates the cosine similarity of paragraph counts from two fingerprints.

    The result is in [0, 1]. Equal fingerprints score 1. Texts with no paragraphs in common score 0,
    or rarely up to 0.3.
    """
    pairs = f"zip_with({_read(left)}, {_read(right)}, (a, b) -> named_struct('a', a, 'b', b))"

    def dot(left_field: str, right_field: str) -> str:
        return f"aggregate(pairs, 0D, (total, pair) -> total + pair.{left_field} * pair.{right_field})"

    cosine = f"try_divide({dot('a', 'b')}, sqrt({dot('a', 'a')} * {dot('b', 'b')}))"
    return f"if({left} = {right}, 1D, least(greatest({let('pairs', pairs, cosine)}, 0D), 1D))"


def _sum_paragraph_vectors(text: str) -> str:
    """Build SQL that sums the paragraph vectors, mapping each 4-bit hash value b to 2b - 15."""
    seeds = f"sequence(1, {_HASHES_PER_PARAGRAPH})"
    hashed = (
        f"transform({seeds}, seed -> transform(paragraphs, one -> xxhash64(seed, one)))"
    )
    total = (
        "aggregate(hashes, 0L, (total, hash) -> total + (shiftright(hash, shift) & 15))"
    )
    lanes = f"transform(sequence(0, 60, 4), shift -> 2 * {total} - 15L * size(hashes))"
    paragraphs = non_blank_lines(f"coalesce({text}, '')")
    return let(
        "paragraphs", paragraphs, f"flatten(transform({hashed}, hashes -> {lanes}))"
    )


def _written(vector: str) -> str:
    digits = f"substr(hex(pmod(lane, {_MODULUS}) + {_MODULUS}), 2)"
    return f"lower(array_join(transform({vector}, lane -> {digits}), ''))"


def _read(encoded: str) -> str:
    """Build SQL that decodes a hex fingerprint into signed (two's complement) lane values."""
    digits = f"regexp_extract_all({encoded}, {literal(f'.{{{_LANE_DIGITS}}}')}, 0)"
    sign_bit = _MODULUS // 2
    return f"transform({digits}, lane -> (bigint(conv(lane, 16, 10)) ^ {sign_bit}) - {sign_bit})"
