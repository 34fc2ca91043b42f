"""Detect credentials using regexes for known formats and randomness tests for unknown ones.

Every long run of key-like characters is a candidate. Its encoding is the smallest alphabet that
contains it, and three tests are run over that alphabet: a chi-squared test for uniformity, a runs
test around the alphabet's midpoint, and a serial correlation test.

Passing is weak evidence, since short words pass too. The combined statistic is therefore also
compared with a baseline for *ordinary* text of the same length, giving a p-value that is small only
for long, uniform strings. The Benjamini-Hochberg procedure then sets one threshold per stratum
(encoding and length bucket) from all distinct candidates in the corpus. The threshold is strict
where long words are common, and lenient where nearly all candidates are keys.
"""

import math
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from shelfmill.functions.sql import literal
from shelfmill.llm.corpus import VALID_TEXT
from shelfmill.llm.texts import map_texts
from shelfmill.operators.relational import aggregate, extend, project

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

# Alphabets used to encode keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "lower case": ascii_lowercase,
    "upper case": ascii_uppercase,
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "letters": ascii_letters,
    "base62": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "base64url": ascii_letters + digits + "-_",
}

FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"
MIN_CANDIDATE_LENGTH = 20

# Map every key character to "k" so candidates can be found with a plain substring search.
_CANDIDATE_BYTE_TABLE = bytes(
    b" k"[chr(byte) in f"{ascii_letters}{digits}+/_-"] for byte in range(256)
)
_ALPHANUMERIC_RUN = re.compile(f"[A-Za-z0-9]{{{MIN_CANDIDATE_LENGTH},}}")
# Hyphens between single-case alphanumeric groups are separators, not part of the encoding.
_HYPHENATED_KEY = re.compile(
    r"(?=.*[0-9])(?=[^a-z]*$|[^A-Z]*$)[^\W_]{4,12}(?:-[^\W_]{4,12}){3,}"
)
# Every pattern match either contains one of these keywords or is long enough to be in a candidate.
_SECRET_KEYWORDS = (b"passw", b"secret", b"token", b"api_key", b"apikey", b"akia")

# Significance level: the fraction of truly random strings that the tests may reject.
_RANDOMNESS_TEST_ALPHA = 0.001
# Lower bound on the probability that two characters of a word, name or path are equal.
_BASELINE_COINCIDENCE = 0.05
# Minimum chi-squared contribution per character of ordinary text, in any alphabet.
_BASELINE_SKEW = 0.75
# P-values are rounded up into log-scale bins so their histogram has a fixed size.
_STEPS_PER_BIT = 8
_MAX_SURPRISAL = 64 * _STEPS_PER_BIT

_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


class Span(NamedTuple):
    """A secret's location as code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


class CandidateScore(NamedTuple):
    """A candidate's stratum (encoding and length bucket) and surprisal (binned -log2 p-value)."""

    stratum: str
    surprise: int


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_matches: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans`` as (kind, start, end) structs.

    Spans are sorted by start, then in ``KINDS`` order. Every match of ``PATTERNS`` yields a span.
    A candidate flagged by the randomness tests yields a ``random`` span, unless it lies within a
    pattern match. Texts are scanned in full, and a null or empty text has no spans. Every row gets
    its own result, including duplicates and rows with a null id. Candidates are deduplicated
    before thresholds are computed, so repeats cannot affect them.

    By default an assignment's span covers only the value to redact. With ``whole_matches`` it
    starts at the name instead, covering all of ``token = value``. Other spans are unaffected.
    """
    thresholds = compute_fdr_thresholds(docs, false_discovery_rate)

    def scan_text(text: str) -> tuple[list[Span]]:
        return (_find_spans(text, thresholds, whole_matches),)

    return map_texts(
        project(docs, "doc_id", text=VALID_TEXT),
        lambda: scan_text,
        {"spans": _SPANS_TYPE},
    )


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace the spans of :func:`find_secrets` with ``placeholder``, keeping all rows and columns.

    Overlapping spans merge into one placeholder, and a null text stays null. No text is shuffled.
    """
    thresholds = compute_fdr_thresholds(docs, false_discovery_rate)

    def redact_text(text: str | None) -> tuple[str | None]:
        parts, cursor = [], 0
        for span in _find_spans(text or "", thresholds):
            if span.start >= cursor:
                parts += [text[cursor : span.start], placeholder]
            cursor = max(cursor, span.end)
        return ("".join([*parts, text[cursor:]]) if parts else text,)

    other_columns = [name for name in docs.columns if name != "text"]
    texts = project(docs, *other_columns, text="make_valid_utf8(text)")
    return project(
        map_texts(texts, lambda: redact_text, {"text": "string"}), *docs.columns
    )


def compute_fdr_thresholds(
    docs: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the Benjamini-Hochberg surprisal threshold for each stratum with a discovery."""

    def score_candidates(text: str) -> tuple[list[tuple]]:
        tokens = {text[start:end] for start, end in _find_candidates(text)}
        return (
            [
                (*score_candidate(token), xxh64_intdigest(token.encode()) >> 1)
                for token in tokens
            ],
        )

    scores_type = "array<struct<stratum: string, surprise: int, token: bigint>>"
    scores = map_texts(
        project(docs, text=VALID_TEXT),
        lambda: score_candidates,
        {"trials": scores_type},
    )
    unique_candidates = scores.selectExpr("inline(trials)").distinct()
    ranked = extend(
        aggregate(unique_candidates, ["stratum", "surprise"], n="count(*)"),
        rank="sum(n) OVER (PARTITION BY stratum ORDER BY surprise DESC)",
        n_tested="sum(n) OVER (PARTITION BY stratum)",
    )
    critical_value = f"{literal(float(false_discovery_rate))} * rank / n_tested"
    significant = ranked.where(
        f"pow(2, -surprise / {_STEPS_PER_BIT}) <= {critical_value}"
    )
    return dict(aggregate(significant, ["stratum"], least="min(surprise)").collect())


def score_candidate(token: str) -> CandidateScore:
    """Score ``token`` using the randomness tests.

    The surprisal is zero if the token fails a test, fits no known alphabet or is all digits.
    """
    if _HYPHENATED_KEY.fullmatch(token):
        token = token.replace("-", "")
    token_chars = set(token)
    encoding = next(
        (name for name, chars in ENCODINGS.items() if token_chars.issubset(chars)), None
    )
    stratum = f"{encoding} {int(2 * math.log2(len(token)))}"
    if encoding is None or token.isdigit():
        return CandidateScore(f"{stratum} untested", 0)
    alphabet_size = len(ENCODINGS[encoding])
    chi_squared, runs_z, serial_z = run_randomness_tests(token, ENCODINGS[encoding])
    p_values = [
        1 - _chi_squared_cdf(chi_squared, alphabet_size - 1),
        _two_sided_p_value(runs_z),
        _two_sided_p_value(serial_z),
    ]
    if min(p_values) < _RANDOMNESS_TEST_ALPHA / len(p_values):
        return CandidateScore(stratum, 0)
    skew = max(_BASELINE_SKEW, alphabet_size * _BASELINE_COINCIDENCE - 1)
    p_baseline = _chi_squared_cdf(
        chi_squared + runs_z**2 + serial_z**2, alphabet_size + 1, skew * len(token)
    )
    surprisal = -_STEPS_PER_BIT * math.log2(p_baseline) if p_baseline else math.inf
    return CandidateScore(stratum, int(min(surprisal, _MAX_SURPRISAL)))


def run_randomness_tests(token: str, alphabet: str) -> tuple[float, float, float]:
    """Return the chi-squared uniformity statistic and the runs and serial correlation z-scores."""
    n, alphabet_size = len(token), len(alphabet)
    chi_squared = (
        alphabet_size * sum(count**2 for count in Counter(token).values()) / n - n
    )
    centred = [alphabet.index(symbol) - (alphabet_size - 1) / 2 for symbol in token]
    products = [left * right for left, right in zip(centred, centred[1:])]
    runs_z = (2 * sum(product < 0 for product in products) - (n - 1)) / math.sqrt(n - 1)
    serial_z = sum(products) / ((alphabet_size**2 - 1) / 12) / math.sqrt(n - 1)
    return chi_squared, runs_z, serial_z


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_cdf(value: float, dof: int, noncentrality: float = 0.0) -> float:
    """Compute the chi-squared CDF using the Patnaik and Wilson-Hilferty approximations."""
    mean = dof + noncentrality
    variance = 2 * (mean + noncentrality) / (9 * mean**2)
    z = (math.cbrt(value / mean) - 1 + variance) / math.sqrt(variance)
    return math.erfc(-z / math.sqrt(2)) / 2


def _find_candidates(text: str) -> list[tuple[int, int]]:
    """Return the span of each long run of key characters, then of its long alphanumeric parts.

    The parts are included because a key often follows a prefix or a path.
    """
    mask, spans, end = (
        text.encode("ascii", "replace").translate(_CANDIDATE_BYTE_TABLE) + b" ",
        [],
        0,
    )
    while (start := mask.find(b"k" * MIN_CANDIDATE_LENGTH, end)) >= 0:
        end = mask.index(b" ", start)
        subspans = (
            match.span() for match in _ALPHANUMERIC_RUN.finditer(text, start, end)
        )
        spans += dict.fromkeys([(start, end), *subspans])
    return spans


def _find_spans(
    text: str, thresholds: dict[str, int], whole_matches: bool = False
) -> list[Span]:
    candidates = _find_candidates(text)
    lowercased = text.encode().lower()
    if not candidates and not any(
        keyword in lowercased for keyword in _SECRET_KEYWORDS
    ):
        return []
    spans, covered = [], bytearray(len(text))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.lastindex)
            if end - start >= min_length:
                spans.append(Span(kind, match.start() if whole_matches else start, end))
                covered[start:end] = b"\x01" * (end - start)
    for start, end in candidates:
        if 0 in covered[start:end]:
            stratum, surprisal = score_candidate(text[start:end])
            if surprisal >= thresholds.get(stratum, math.inf):
                spans.append(Span(RANDOM, start, end))
                covered[start:end] = b"\x01" * (end - start)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))
