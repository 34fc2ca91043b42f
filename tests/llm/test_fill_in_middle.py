"""Test fill-in-the-middle (FIM) and wavelet matrix rank/select against naive references."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmill.llm import queries, queries_sql
from shelfmill.llm.fill_in_middle import Sentinels, apply_fim, restore_text
from shelfmill.llm.wavelet_matrix import WaveletMatrix
from tests.llm.samples import run_corpus_sql, documents
from tests.support import assert_same_rows, plan_of, collect_rows, values

SPLIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s|\S+",
    "character": r"(?s).",
}
FRAGMENTS = [*"ab \t\n\n\r\x00é中\U0001f4d6<>PS", "\r\n", "<M", "\N{LINE SEPARATOR}"]


def reference_fim_example(doc_id, text, unit="line", seed=0, percent=100):
    text = text or ""
    hash_key = f"{seed}:{'' if doc_id is None else doc_id}"
    units = re.findall(SPLIT_PATTERNS[unit], text)
    digest = sha256(hash_key.encode()).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= percent:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    prompts = {"spm": f"<S>{suffix}<P>{prefix}<M>", "psm": f"<P>{prefix}<S>{suffix}<M>"}
    fim_format = "spm" if hash_values[3] % 100 < 50 else "psm"
    return (
        doc_id,
        len(units),
        fim_format,
        len(prefix),
        len(middle),
        prompts[fim_format] + middle,
        text,
    )


def test_line_splits_match_reference_and_round_trip(corpus):
    rows, docs = corpus
    actual = collect_rows(apply_fim(docs).selectExpr("*", restore_text()))
    assert_same_rows(actual, [reference_fim_example(*row[:2]) for row in rows])


@pytest.mark.parametrize("unit", SPLIT_PATTERNS)
def test_split_units_handle_multibyte_characters_and_partial_sentinels(spark, unit):
    rng = random.Random(unit)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(3000)]
    examples = apply_fim(documents(spark, texts), unit, seed=-3, percent=70)
    expected = [reference_fim_example(*row, unit, -3, 70) for row in enumerate(texts)]
    assert_same_rows(collect_rows(examples.selectExpr("*", restore_text())), expected)


def test_splits_multi_block_input_and_invalid_utf8(spark):
    text_expr = "if(id = 0, string(X'61FF0AC3'), repeat('é\\n', 1000000)) AS text"
    examples = apply_fim(spark.range(0, 7, 1, 1).selectExpr("id AS doc_id", text_expr))
    expected = [
        reference_fim_example(i, "é\n" * 10**6 if i else "a�\n�")[:5] for i in range(7)
    ]
    assert values(examples, *examples.columns[:5]) == expected


def test_accepts_custom_sentinels_and_rejects_ambiguous_ones(spark):
    custom_sentinels = Sentinels("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    examples = apply_fim(
        documents(spark, ["<P>\na\nb", "a <|fim_middle|>"]), sentinels=custom_sentinels
    )
    assert values(
        examples.selectExpr("*", f"{restore_text(custom_sentinels)} AS was"),
        "doc_id",
        "was",
    ) == [
        (0, "<P>\na\nb"),
        (1, "a <|fim_middle|>"),
    ]
    assert values(examples.where("form = 'plain'"), "doc_id") == [1]
    for ambiguous_tokens in [
        ("<a>", "<a>", "<b>"),
        ("", "<a>", "<b>"),
        ("##", "<a>", "<b>"),
    ]:
        with pytest.raises(ValueError, match="told apart"):
            Sentinels(*ambiguous_tokens)


@settings(deadline=None, max_examples=200, derandomize=True)
@given(st.lists(st.integers(0, 7), max_size=200), st.integers(0, 7), st.integers(0, 9))
def test_wavelet_matrix_count_and_select_match_reference(
    symbols, min_symbol, target_count
):
    matrix = WaveletMatrix(np.array(symbols, np.uint8), 3)
    starts, ends = np.triu_indices(len(symbols) + 1)
    prefix_counts = np.cumsum([0, *(symbol >= min_symbol for symbol in symbols)])
    assert (
        matrix.count(min_symbol, starts, ends)
        == prefix_counts[ends] - prefix_counts[starts]
    ).all()
    expected_positions = np.searchsorted(
        prefix_counts, prefix_counts[starts] + target_count
    ).clip(starts, ends)
    assert (
        matrix.select(min_symbol, starts, ends, target_count) == expected_positions
    ).all()


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    result = queries.infilling_examples(spark, sample_dir)
    assert_same_rows(
        collect_rows(result), run_corpus_sql(sample_dir, queries_sql.INFILLING_EXAMPLES)
    )
    assert "Exchange" not in plan_of(result)
