"""Test the algebraic properties of multiset fingerprints."""

import random
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from shelfmill.llm import fingerprints
from shelfmill.llm.fingerprints import fingerprint
from tests.llm.samples import documents, prose
from tests.support import assert_same_rows, make_df, plan_of, values

PARAGRAPHS = [" ".join(prose(seed, 12).split()) for seed in range(60)]


def reference_fingerprint(text):
    lanes = [0] * 128
    line_counts = Counter(
        line for line in (text or "").encode().split(b"\n") if line.split()
    )
    for line, count in line_counts.items():
        for seed in range(1, 9):
            line_hash = xxh64_intdigest(
                line, xxh64_intdigest(seed.to_bytes(4, "little"), 42)
            )
            for nibble_index in range(16):
                lanes[16 * (seed - 1) + nibble_index] += count * (
                    2 * (line_hash >> 4 * nibble_index & 15) - 15
                )
    return "".join(f"{lane % 2**24:06x}" for lane in lanes)


def evaluate_expression(spark, expression, **columns):
    row = [None if lines is None else "\n".join(lines) for lines in columns.values()]
    return (
        make_df(spark, dict.fromkeys(columns, "string"), [row])
        .selectExpr(expression)
        .first()[0]
    )


def test_fingerprints_are_sums_of_paragraph_vectors(corpus):
    rows, docs = corpus
    result = fingerprints.fingerprint_documents(docs)
    expected = [(row[0], reference_fingerprint(row[1])) for row in rows]
    assert_same_rows(values(result, "doc_id", "fingerprint"), expected)
    assert "Python" not in plan_of(result)


def test_fingerprint_ignores_order_and_blank_lines_but_counts_duplicates(spark):
    shuffled = random.Random(1).sample(PARAGRAPHS, len(PARAGRAPHS))
    texts = [
        "\n".join(PARAGRAPHS),
        "\n \n".join(shuffled),
        "\n".join(PARAGRAPHS + PARAGRAPHS[:1]),
    ]
    actual = sorted(
        fingerprints.fingerprint_documents(documents(spark, texts)).collect()
    )
    assert actual[0][1] == actual[1][1] != actual[2][1]


@pytest.mark.parametrize(("n_inserted", "n_deleted"), [(5, 3), (0, 30), (0, 0)])
def test_incremental_update_matches_full_recomputation(spark, n_inserted, n_deleted):
    old = PARAGRAPHS[:30]
    inserted = PARAGRAPHS[28 : 28 + n_inserted]
    update_expr = fingerprints.update_fingerprint(
        fingerprint("old"), "inserted", "deleted"
    )
    actual = evaluate_expression(
        spark, update_expr, old=old, inserted=inserted or None, deleted=old[:n_deleted]
    )
    assert actual == reference_fingerprint("\n".join(old[n_deleted:] + inserted))


def test_suffix_update_supports_any_code_point_offset(spark):
    texts = [None, "", "\n", "one", " \U0001f4d6 é\n\n \t\nsame\r\nsame\r\n end "]
    edits = [
        (text, offset, suffix)
        for text in texts
        for suffix in texts
        for offset in range(len(text or "") + 2)
    ]
    edits_df = make_df(
        spark, {"text": "string", "cut": "int", "ending": "string"}, edits
    )
    update_expr = fingerprints.update_fingerprint_suffix(
        fingerprint("text"), "text", "cut", "ending"
    )
    expected = [
        (
            text,
            offset,
            suffix,
            reference_fingerprint((text or "")[:offset] + (suffix or "")),
        )
        for text, offset, suffix in edits
    ]
    assert_same_rows(
        list(map(tuple, edits_df.selectExpr("*", update_expr).collect())), expected
    )


@pytest.mark.parametrize(
    ("one", "other", "likeness"),
    [
        (PARAGRAPHS, PARAGRAPHS[::-1], 1.0),
        (PARAGRAPHS[:30], PARAGRAPHS[10:40], pytest.approx(2 / 3, abs=0.15)),
        (PARAGRAPHS[:30], PARAGRAPHS[30:], pytest.approx(0.15, abs=0.15)),
        (PARAGRAPHS, None, 0.0),
        ([], None, 1.0),
    ],
)
def test_similarity_approximates_paragraph_overlap(spark, one, other, likeness):
    similarity_expr = fingerprints.likeness(fingerprint("one"), fingerprint("other"))
    assert evaluate_expression(spark, similarity_expr, one=one, other=other) == likeness


def test_group_fingerprint_matches_concatenated_texts(spark):
    docs = documents(
        spark, [(i, text, None, "ab"[i % 2]) for i, text in enumerate(PARAGRAPHS)]
    )
    by_source = values(
        fingerprints.fingerprint_groups(docs, ["source"]), "source", "fingerprint"
    )
    assert by_source == [
        ("ab"[i], reference_fingerprint("\n".join(PARAGRAPHS[i::2]))) for i in (0, 1)
    ]
    assert values(fingerprints.fingerprint_groups(docs.limit(0)), "fingerprint") == [
        "0" * 768
    ]
