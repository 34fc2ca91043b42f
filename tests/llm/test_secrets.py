"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyspark
import pytest

from shelfmill.llm import queries, secrets
from tests.llm.samples import documents, prose
from tests.support import assert_same_rows, values

HEX = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"

NON_SECRETS = [
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "internationalization",
    "src/main/resources/application/settings",
    "how-to-bake-a-loaf-of-sourdough-bread",
    "MAXIMUM_NUMBER_OF_OPEN_CONNECTIONS",
    "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "00000000AB00000000AB00000000AB0000",
    "314159265358979323846264338",
    "-" * 60,
]


def reference_secret_spans(text):
    keyword = "(password|passwd|secret|token|api_?key)"
    keyword = re.sub(
        "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", keyword
    )
    rules = [
        ("assign", keyword + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def found(docs):
    rows = secrets.find_secrets(docs).collect()
    return [(row.doc_id, list(map(tuple, row.spans))) for row in rows]


def random_keys(encoding, length, count):
    rng = random.Random(encoding)
    return [
        "".join(rng.choices(secrets.ENCODINGS[encoding], k=length))
        for _ in range(count)
    ]


def test_detects_known_patterns_without_false_positives_in_prose(corpus):
    rows, docs = corpus
    assert_same_rows(
        found(docs), [(row[0], reference_secret_spans(row[1])) for row in rows]
    )


def test_spans_use_code_point_offsets_and_exclude_short_matches(spark):
    texts = [
        f'\U0001f4d6 ToKeN" : "{HEX}" AKIA0123456789AB',
        "password=short12 AKIA0123456789A ſecret=abcdefgh token\t=abcdefgh " + HEX[:31],
        "token=secret: abcdefghij",
    ]
    first_spans = [("assign", 12, 52), ("hex", 12, 52), ("access", 54, 70)]
    assert dict(found(documents(spark, texts))) == {
        0: first_spans,
        1: [("random", 65, 96)],
        2: [],
    }


def test_query_assignment_spans_cover_keyword_and_value(spark, tmp_path):
    # These are fake test credentials.
    spans_by_text = {
        "password = abcdefgh": "assign:0:19",
        f'\U0001f4d6 ToKeN" : "{HEX}" AKIA0123456789AB': "assign:2:52,hex:12:52,access:54:70",
        "my_api_key='AKIA0123456789AB' passwd:abcdefgh": "assign:3:28,access:12:28,assign:30:45",
        "token=secret: abcdefghij password=short12": "",
        "": "",
        None: "",
    }
    documents(spark, list(spans_by_text)).write.parquet(f"{tmp_path}/documents.parquet")
    kinds = ("assign", "access", "hex")
    expected = [
        (i, *map(spans.count, kinds), sha256(spans.encode()).hexdigest(), spans)
        for i, spans in enumerate(spans_by_text.values())
    ]
    columns = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert_same_rows(
        values(queries.secret_spans(spark, str(tmp_path)), *columns), expected
    )


def test_whole_matches_keeps_random_span_ending_in_assignment_keyword(spark):
    key = "25e1b93603490ab69eddea25487a3f1cc72c7Api_KEY"  # Fake test credential.
    scanned_df = secrets.find_secrets(
        documents(spark, [f"{key}=abcdefgh"]), whole_matches=True
    )
    assert values(scanned_df, "spans") == [
        [("hex", 0, 37), ("random", 0, 44), ("assign", 37, 53)]
    ]


def test_detects_random_keys_but_not_long_identifiers(spark):
    key_lengths = {
        "base62": 32,
        "base64": 44,
        "base64url": 43,
        "base32": 52,
        "upper hex": 64,
    }
    keys = [
        key
        for encoding, length in key_lengths.items()
        for key in random_keys(encoding, length, 60)
    ]
    tokens = [*keys, *NON_SECRETS]
    spans = dict(
        found(documents(spark, [f"é {token} {prose(1, 9)}" for token in tokens]))
    )
    is_detected = [
        spans[i] == [("random", 2, 2 + len(key))] for i, key in enumerate(keys)
    ]
    assert np.mean(is_detected) > 0.95
    assert [
        token for i, token in enumerate(tokens) if spans[i] and token in NON_SECRETS
    ] == []


def test_false_discovery_rate_is_bounded_on_real_source_identifiers(spark):
    sources = (
        path.read_bytes() for path in Path(pyspark.__file__).parent.rglob("*.py")
    )
    identifiers = {
        name.decode()
        for code in sources
        for name in re.findall(rb"\b[A-Za-z_]{20,}\b", code)
    }
    keys = [
        key
        for encoding in ("base36", "base62", "base64url")
        for key in random_keys(encoding, 40, 50)
    ]
    scanned_df = secrets.find_secrets(documents(spark, [*keys, *sorted(identifiers)]))
    is_key = [
        doc_id < len(keys)
        for doc_id in values(scanned_df.where("size(spans) > 0"), "doc_id")
    ]
    assert len(identifiers) > 10 * len(keys)
    assert 1 - np.mean(is_key) <= secrets.FALSE_DISCOVERY_RATE
    assert sum(is_key) >= 0.9 * len(keys)


def test_detects_key_after_path_prefix(spark):
    (key,) = random_keys("base62", 40, 1)
    text = "hooks/services/notifications/general/" + key
    assert found(documents(spark, [text])) == [
        (0, [("random", len(text) - 40, len(text))])
    ]


def test_thresholds_match_benjamini_hochberg_over_distinct_candidates(spark):
    keys = random_keys("lower case", 40, 80)
    words = [re.sub("[^a-z]", "", prose(seed, 30))[:40] for seed in range(300)]
    scores = [secrets.score_candidate(token) for token in {*keys, *words}]
    surprisals = sorted((score.surprise for score in scores), reverse=True)
    significant = [
        s
        for rank, s in enumerate(surprisals, 1)
        if 2 ** (-s / 8) <= rank / 20 / len(scores)
    ]
    mixed_thresholds = secrets.compute_fdr_thresholds(
        documents(spark, keys * 9 + words), 0.05
    )
    keys_only_thresholds = secrets.compute_fdr_thresholds(documents(spark, keys), 0.05)
    assert mixed_thresholds == {scores[0].stratum: min(significant)}
    assert keys_only_thresholds[scores[0].stratum] < min(significant)


@pytest.mark.parametrize("encoding", ["hex", "base64"])
def test_randomness_statistics_have_expected_moments_on_random_strings(encoding):
    alphabet = secrets.ENCODINGS[encoding]
    scores = np.array(
        [
            secrets.run_randomness_tests(key, alphabet)
            for key in random_keys(encoding, 48, 3000)
        ]
    )
    assert scores.mean(axis=0) == pytest.approx(
        [len(alphabet) - 1, 0, 0], rel=0.03, abs=0.07
    )
    assert scores.std(axis=0)[1:] == pytest.approx([1, 1], abs=0.05)


def test_redaction_replaces_exactly_the_detected_spans(corpus):
    def reference_redact(text):
        secret_offsets = {
            i
            for _, start, end in reference_secret_spans(text)
            for i in range(start, end)
        }
        return "".join(
            "[SECRET]" * (i - 1 not in secret_offsets) if i in secret_offsets else c
            for i, c in enumerate(text)
        )

    rows, docs = corpus
    redacted_df = secrets.redact_secrets(docs)
    assert redacted_df.columns == docs.columns
    expected = [(row[0], row[1] and reference_redact(row[1]), row[3]) for row in rows]
    assert_same_rows(values(redacted_df, "doc_id", "text", "source"), expected)


def test_detects_hyphenated_keys_but_not_hyphenated_words(spark):
    rng = random.Random(9)
    keys = ["-".join(rng.randbytes(4).hex() for _ in range(5)) for _ in range(300)]
    words = [
        "-".join(rng.sample("2024 release notes latest stable".split(), 5))
        for _ in keys
    ]
    actual = values(
        secrets.find_secrets(documents(spark, keys + words)), "doc_id", "spans"
    )
    assert sum(spans == [("random", 0, 44)] for _, spans in actual[:300]) >= 285
    assert not any(spans for _, spans in actual[300:])
