"""Test n-gram counts and collocation scores against a brute-force reference."""

import random
import re
from collections import Counter
from unittest.mock import patch

import pytest

from shelfmill.llm import collocations, phrase_counts, queries, queries_sql, sorted_runs
from shelfmill.runtime import setting
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    run_corpus_sql,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, plan_of, collect_rows, values

OUTPUT_COLUMNS = (
    "lang",
    "phrase",
    "n_phrase",
    "n_words",
    "score",
    "left_words",
    "n_left",
    "n_right",
)


def reference_ngram_counts(rows, max_words, min_count):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, *words[start:end]] += 1
    return {phrase: n for phrase, n in counts.items() if n >= min_count}


def reference_collocations(rows, max_words, min_count):
    counts = reference_ngram_counts(rows, max_words, min_count)
    subsumed = set()
    for (lang, *words), n in counts.items():
        subphrases = {
            (lang, *words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        }
        subsumed.update(
            ngram
            for ngram in subphrases - {(lang, *words)}
            if 100 * n >= 80 * counts[ngram]
        )
    for (lang, *words), n in counts.items():
        if len(words) > 1 and (lang, *words) not in subsumed:
            split_points = range(1, len(words))
            split_counts = {
                k: (counts[lang, *words[:k]], counts[lang, *words[k:]])
                for k in split_points
            }
            scored_splits = [
                (2_000_000 * n // sum(pair), k, *pair)
                for k, pair in split_counts.items()
            ]
            yield lang, " ".join(words), n, counts[lang,], *min(scored_splits)


def make_skewed_rows():
    """Build rows with one hot bigram and a few words that share prefixes or sort around a space."""
    rng = random.Random(5)
    words = [
        "a",
        "A",
        "ab",
        "a\x01",
        "a\xa0b",
        "É",
        "é",
        "\U0001f4d6",
        "￿",
        '"${x}\\',
        "of the",
    ]
    separators = [" "] * 12 + ["\t", "  ", ". ", "!", "\r\n", "\x0b"]

    def random_text():
        sampled_words = rng.choices(words, [1] * 10 + [8], k=rng.randrange(30))
        return "".join(
            word + rng.choice(separators) for word in sampled_words
        ) + rng.choice(["", ",x y z w v"])

    languages = ["en", "en", "e", "en a", "", None, "und"]
    return [(i, random_text(), rng.choice(languages)) for i in range(700)]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [], EDGE_CASE_ROWS[:3]], ids=["odd", "empty", "wordless"]
)
def test_edge_case_rows_match_reference(spark, no_broadcasts, rows):
    result = collocations.find_collocations(
        with_conflicting_columns(documents(spark, rows)), min_count=3
    )
    assert values(result, *OUTPUT_COLUMNS) == sorted(reference_collocations(rows, 4, 3))
    assert (
        collocations.top_collocations(result, 1).count()
        == result.select("lang").distinct().count()
    )


@pytest.mark.parametrize(("max_words", "min_count"), [(4, 4), (2, 1), (24, 2)])
def test_counts_phrases_across_block_batch_and_range_boundaries(
    spark, max_words, min_count
):
    rows = make_skewed_rows()
    with (
        patch.object(phrase_counts, "_WINDOWS_AT_A_TIME", 101),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "97"),
    ):
        result = collocations.find_collocations(
            documents(spark, rows), max_words, min_count
        )
    expected = sorted(reference_collocations(rows, max_words, min_count))
    assert values(result, *OUTPUT_COLUMNS) == expected
    assert not re.search("Hash|hashpartitioning", plan_of(result))

    expected_ranks = []
    for lang in sorted({row[0] for row in expected}):
        sort_keys = sorted(
            (-row[4], -row[2], row[1].encode()) for row in expected if row[0] == lang
        )
        expected_ranks += [
            (lang, rank, row[2].decode()) for rank, row in enumerate(sort_keys[:40], 1)
        ]
    assert (
        values(collocations.top_collocations(result, 40), "lang", "rank", "phrase")
        == expected_ranks
    )


def test_splits_oversized_ranges_until_they_fit_in_memory(spark):
    rows = [
        *make_skewed_rows(),
        *((None, "w" * 9000 + " of the", "en") for _ in range(9)),
    ]
    with (
        patch.multiple(sorted_runs, BYTES_IN_MEMORY=6000, PARTS_OF_A_LARGE_RANGE=40),
        patch.object(sorted_runs, "stored", wraps=sorted_runs.stored) as stored_spy,
    ):
        counts = phrase_counts.count_phrases(documents(spark, rows), 4, 3).collect()
    assert stored_spy.call_count > 2
    assert sorted(((row.lang, *row.words), row.n) for row in counts) == sorted(
        reference_ngram_counts(rows, 4, 3).items()
    )


def test_invalid_utf8_bytes_count_as_replacement_character(spark):
    docs = spark.sql("SELECT string(X'41FF2061FE') AS text, 'en' AS lang")
    counts = phrase_counts.count_phrases(docs, 2, 2)
    assert values(counts, "words", "n") == [([], 2), (["a\ufffd"], 2)]


def test_scores_are_exact_when_products_exceed_64_bits(spark):
    n_phrase = 3 * 10**18 - 1
    n_left = 5 * 10**18
    n_right = 7 * 10**18
    counts = {"": 9 * 10**18, "x": n_left, "y": n_right, "x y": n_phrase}
    rows = [("en", phrase.split(), n) for phrase, n in counts.items()]
    counts_df = spark.createDataFrame(
        rows, "lang string, words array<string>, n bigint"
    )
    assert values(collocations.score_phrases(counts_df), "phrase", "score") == [
        ("x y", 499_999)
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result = queries.strongest_collocations(spark, sample_dir)
    assert {
        dtype for name, dtype in result.dtypes if name not in ("lang", "phrase")
    } == {"bigint"}
    assert_same_rows(
        collect_rows(result),
        run_corpus_sql(sample_dir, queries_sql.STRONGEST_COLLOCATIONS),
    )
