"""Tests for seed-and-extend substring deduplication against a sliding-window reference."""

import random
import re
from itertools import groupby

import duckdb
import pyarrow.parquet as pq
import pytest

from shelfmill.llm.corpus import read_documents
from shelfmill.llm.queries import repeated_passages
from shelfmill.llm.queries_sql import REPEATED_PASSAGES
from shelfmill.llm.substring_dedup import deduplicate_substrings
from shelfmill.runtime import setting
from tests.llm.samples import documents, deduplicate_by_id, prose
from tests.support import assert_same_rows, plan_of, collect_rows


def reference_remove_repeats(rows, window_size=20):
    seen, results = set(), []
    for doc_id, text, *_ in deduplicate_by_id(rows):
        words, removed = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                removed.update(range(start, start + window_size))
            seen.add(window)
        runs = groupby(range(len(words)), removed.__contains__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        repeats = [{"start": run[0], "end": run[-1] + 1} for run in removed_runs]
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, len(words), len(removed), repeats, deduplicated_text))
    return results


def run_remove_repeats(docs, *sizes):
    return sorted(
        tuple(row.values())
        for row in collect_rows(deduplicate_substrings(docs, *sizes))
    )


def test_deduplication_matches_sliding_window_reference(corpus):
    rows, docs = corpus
    assert run_remove_repeats(docs) == reference_remove_repeats(rows)


def test_repeated_passages_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{sample_dir}/documents.parquet")
        )
        expected = connection.execute(REPEATED_PASSAGES).fetchall()
    assert_same_rows(collect_rows(repeated_passages(spark, sample_dir)), expected)


@pytest.mark.parametrize(
    ("window", "anchor", "batch"), [(20, 8, 7), (9, 2, 500), (5, 5, 40)]
)
def test_spliced_mutated_and_periodic_texts(
    spark, no_broadcasts, window, anchor, batch
):
    rng = random.Random(window)
    texts = [
        rng.choices("abcd", k=300),
        ["a"] * 90,
        list("abc") * 70,
        rng.choices("ab", k=400),
    ]
    for _ in range(250):
        spliced = []
        for source in rng.choices(texts, k=rng.randint(1, 4)):
            start = rng.randrange(len(source))
            spliced += [*source[start : start + rng.choice([15, 19, 20, 21, 150])], "e"]
        texts.append(
            [rng.choice("abcdefg") if rng.random() < 0.03 else w for w in spliced]
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch)):
        assert run_remove_repeats(
            documents(spark, rows), window, anchor
        ) == reference_remove_repeats(rows, window)


def test_frequent_passage_is_kept_only_in_first_document(spark):
    passage = prose(0, 55)
    actual = run_remove_repeats(
        documents(spark, [f"before{i} {passage} after{i}" for i in range(3000)])
    )
    assert [row[2] for row in actual] == [0] + [55] * 2999


def test_texts_are_shuffled_once(spark, sample_dir, no_broadcasts):
    result = deduplicate_substrings(read_documents(spark, sample_dir))
    result.collect()
    final_plan = plan_of(result).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[doc_id#\w+,text#", final_plan)) == 1
