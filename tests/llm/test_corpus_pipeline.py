"""The pipeline's stages and the named queries. The credential is made up for the test."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from shelfmill.llm import queries
from shelfmill.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, resolve_tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import QueryRunner, make_arrow_table, collect_rows

CLEAN_DOCS = {i: prose(i, 150) for i in range(60)}
JUNK_DOCS = {i: junk(i, 150) for i in range(100, 130)}
DUPLICATE_DOCS = {200 + i: CLEAN_DOCS[i].replace(" ", "  ", 1) for i in range(5)}
DOCS_WITH_SECRETS = {300: "password = abcdefgh " + prose(300, 150)}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | JUNK_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(i, t, "en", "ab"[i % 3 > 0], len(t)) for i, t in texts.items()],
        ),
        "labels": (
            LABELS_SCHEMA,
            [(i, int(i not in JUNK_DOCS)) for i in texts if i % 2],
        ),
        "pages": ("pages", [(1, "https://a.example/", f"<p>{CLEAN_DOCS[1]}")]),
    }
    for name, table in tables.items():
        pq.write_table(make_arrow_table(*table), folder / f"{name}.parquet")
    return str(folder)


def test_every_decision_shows_in_the_packed_tokens(spark, data_dir):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    pieces = collect_rows(corpus_pipeline.run(spark, data_dir))
    expected = CLEAN_DOCS | {
        300: DOCS_WITH_SECRETS[300].replace("abcdefgh", "[SECRET]")
    }
    cut_short = []
    for piece in pieces:
        *ids, end = np.frombuffer(piece["ids"], "<u4").tolist()
        assert expected[piece["doc_id"]].startswith(tokenizer.decode(ids)) and end == 0
        if tokenizer.decode(ids) != expected[piece["doc_id"]]:
            cut_short.append(piece["doc_id"] % 3 > 0)
        assert piece["ids_crc32"] == crc32(piece["ids"])
    assert len(cut_short) == len(set(cut_short))
    assert len({(piece["sequence_id"], piece["doc_id"]) for piece in pieces}) == len(
        pieces
    )
    order = {piece["sequence_id"]: piece["training_order"] for piece in pieces}
    assert len(set(order.values())) == len(order)
    times = Counter(piece["doc_id"] for piece in pieces)
    assert {times[i] for i in expected if i % 3 == 0} == {2, 3}
    assert {times[i] for i in expected if i % 3} == {0, 1}


def test_filters_keep_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    good = corpus_pipeline.keep_good_documents(spark, docs, data_dir)
    assert {row["doc_id"] for row in collect_rows(good)} == {
        *CLEAN_DOCS,
        *DUPLICATE_DOCS,
        *DOCS_WITH_SECRETS,
    }
    distinct = corpus_pipeline.keep_one_of_near_copies(spark, docs, data_dir)
    assert {row["doc_id"] for row in collect_rows(distinct)} == {
        *CLEAN_DOCS,
        *JUNK_DOCS,
        *DOCS_WITH_SECRETS,
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_takes_odd_rows_and_none(spark, data_dir, stage, rows):
    result = stage(spark, with_conflicting_columns(documents(spark, rows)), data_dir)
    found = Counter(
        row["doc_id"] for row in collect_rows(result) if row.get("piece", 0) == 0
    )
    given = Counter(row[0] for row in rows)
    if stage is not corpus_pipeline.pack_sequences:
        assert dict(result.dtypes) == DOCUMENTS_SCHEMA
    if stage in (corpus_pipeline.mask_secrets, corpus_pipeline.pack_sequences):
        assert found == given
    else:
        assert bool(found) == bool(rows) and set(found) <= set(given) - {None}
        assert max(found.values(), default=0) <= (
            3 if stage is corpus_pipeline.mix_sources else 1
        )


def test_named_queries_report_their_operators(spark, data_dir):
    def digest(text):
        return sha256(text.encode()).hexdigest()

    span = "assign:0:19"
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    ids = np.array(
        [*tokenizer.encode(CLEAN_DOCS[1], add_special_tokens=False).ids, 0], "<u4"
    )
    encoder = SentencePieceProcessor(
        resolve_tokenizer_path(queries.COUNTING_VOCABULARY)
    )
    expected = {
        queries.near_duplicate_groups: (201, {"component_id": 1}),
        queries.secret_spans: (
            300,
            {"n_assign": 1, "base_sha256": digest(span), "spans": span},
        ),
        queries.corpus_languages: (None, {"page_id": 1, "lang": "en"}),
        queries.document_fingerprints: (1, {}),
        queries.packed_pieces: (
            1,
            {"piece": 0, "start": 0, "ids_crc32": crc32(ids.tobytes())},
        ),
        queries.rule_verdicts: (
            102,
            {"n_symbols": 450, "base_failed": False, "kept": False},
        ),
        queries.quality_scores: (102, {"kept": False}),
        queries.unigram_token_counts: (
            1,
            {"n_encoded": len(encoder.encode(CLEAN_DOCS[1]))},
        ),
        queries.source_mix: (1, {"size": 150}),
        queries.repeated_passages: (201, {"n_removed": 150, "kept_sha256": digest("")}),
    }
    runs = QueryRunner(spark, data_dir)
    runs.start(*expected)
    for query, (doc_id, shown) in expected.items():
        rows = {row["doc_id"]: row for row in runs.rows(query)}
        assert set(rows) - {None} == {
            *CLEAN_DOCS,
            *JUNK_DOCS,
            *DUPLICATE_DOCS,
            *DOCS_WITH_SECRETS,
        }
        assert shown.items() <= rows[doc_id].items(), query.__name__
    runs.close()
