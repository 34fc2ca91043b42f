"""Identify a page's language by combining its text with its metadata.

The posterior is the product of four terms: the likelihood of the text under a byte trigram model,
the likelihoods of the declared language and the domain suffix, and a host-level prior smoothed
toward the domain and the whole crawl. The last three are leave-one-out estimates aggregated from
the text model's predictions for all other pages. A declared language is therefore weighted by its
accuracy in this crawl. Long texts dominate the posterior, while short texts rely on the metadata.

An extra class represents all unseen languages. Its trigram distribution is a flattened mean of the
others, so it is predicted when no known language fits much better.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmill.functions.sql import let, literal, options
from shelfmill.llm import addresses
from shelfmill.llm.corpus import TEXT_BYTES
from shelfmill.llm.hierarchy import (
    double_array_literal,
    leave_out_posterior,
    smoothed_shares,
    sum_arrays,
    with_priors,
)
from shelfmill.llm.texts import map_texts, slice_rows
from shelfmill.operators.joins import NUMERIC_ROW_BYTES, lookup
from shelfmill.operators.relational import aggregate, extend, project
from shelfmill.runtime import materialize

UNDETERMINED = "und"

# Maximum number of languages in a model, and the minimum fraction of examples each one needs.
MAX_LANGUAGES = 128
MIN_SHARE = 0.001

# Two-fold split: each document is scored with counts from the other fold.
FOLD = "int(pmod(xxhash64(doc_id), 2))"

# Primary language of each country-code TLD. Only a prior, which crawl data can outweigh.
SUFFIX_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "no": "no",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_BUCKET_BITS = 16
_N_BUCKETS = 2**_BUCKET_BITS
_NGRAM_ORDER = 3
# Interpolation weight of the mean distribution over all languages, to cover names and quotations.
_BACKGROUND_WEIGHT = 0.05
# Exponent applied to the mean probabilities to build the unknown-language class.
_FLATTENING = 0.5
_BATCH_BYTES = 2**16

# Prior accuracy of a hint, and the strength of that prior as a pseudo-count of pages.
_HINT_TRUST = 0.8
_HINT_STRENGTH = 20.0

_PRIMARY_TAG = r"^\s*([a-z]{2,3})(?![a-z])"
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html(?=\s)[^<>]*?[\s:]lang\s*=\s*["']?([^"'<>]*)""",
    r"""(?i)<meta(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([^"'<>]*)""",
)
_BOILERPLATE_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)(?=[\s>]).*?(?:</\1\s*>|\z)"
    r"|</?[a-z!][^<>]*>|&#?\w{1,10};"
)


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed byte trigrams (rows) by language (columns).

    Holds three tables: fold 0 held out, fold 1 held out, and trained on all examples. The last
    language is ``UNDETERMINED``.
    """

    languages: list[str]
    log_probabilities: np.ndarray


def train_model(
    docs: DataFrame, max_languages: int = MAX_LANGUAGES, min_share: float = MIN_SHARE
) -> TrigramModel:
    """Train a trigram model on ``text``, labeled by the primary subtag of ``lang`` (e.g. "en").

    Rows without a valid tag or text are ignored. So are tags that cover less than ``min_share`` of
    the rows or fall outside the ``max_languages`` most frequent, as these are mostly noise. This
    bounds the model size, which is 768 KB per language.
    """
    examples = project(docs, lang=_primary_tag("lang"), fold=FOLD, text=TEXT_BYTES)
    tag_counts = aggregate(
        examples.where(f"lang != '{UNDETERMINED}'"), ["lang"], n="count(*)"
    )
    # Safe to collect: tags have two or three letters, so there are fewer than 20,000.
    tag_counts = sorted(tag_counts.collect(), key=lambda row: (-row.n, row.lang))
    min_count = min_share * sum(row.n for row in tag_counts)
    top_languages = [
        row.lang for row in tag_counts[:max_languages] if row.n >= min_count
    ]
    partial_counts = examples.where(examples["lang"].isin(top_languages)).mapInArrow(
        _count_trigrams, "lang string, fold bigint, bucket bigint, n bigint"
    )
    table = aggregate(partial_counts, ["lang", "fold", "bucket"], n="sum(n)").toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    counts = np.zeros((2, _N_BUCKETS, len(languages)))
    lang_indices = pc.index_in(
        table["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[table["fold"].to_numpy(), table["bucket"].to_numpy(), lang_indices] = table[
        "n"
    ].to_numpy()
    log_probs = [
        _log_probabilities(split)
        for split in (counts[1], counts[0], counts.sum(axis=0))
    ]
    return TrigramModel([*languages, UNDETERMINED], np.array(log_probs, "f4"))


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract the ``host``, ``declared`` language and ``text`` for each ``page_id``.

    The text excludes markup, scripts, menus and footers, which are often in another language.
    Fields derived from a null or malformed ``url`` or ``html`` are null. No rows are dropped.
    """
    matches = (
        f"nullif(regexp_extract(html, {literal(pattern)}, 1), '')"
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    return project(
        pages,
        "page_id",
        host=addresses.host("url"),
        declared=f"coalesce({', '.join(matches)})",
        text=f"regexp_replace(html, {literal(_BOILERPLATE_PATTERN)}, ' ')",
    )


def identify_languages(
    evidence: DataFrame, model: TrigramModel, *id_columns: str
) -> DataFrame:
    """Predict ``lang`` and its probability (``confidence``) from ``host``, ``declared``, ``text``.

    ``id_columns`` are passed through. The output also has ``declared_lang`` and ``text_lang``, the
    prediction from the full text alone. If the text is null or shorter than a trigram,
    ``text_lang`` is null and the row is classified by its metadata. A null declaration or suffix
    is ignored, and rows with a null host are grouped as one site. Ties are broken alphabetically.
    Duplicate rows are classified and counted separately.

    Text that matches no model language is ``UNDETERMINED``, unless its declaration and suffix
    agree on a language outside the model. Training rows should have their ``FOLD`` as ``fold``.
    """
    n_languages = len(model.languages)
    fold = "fold" if "fold" in evidence.columns else "NULL"
    broadcast_log_probs = evidence.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    features = project(
        evidence,
        "host",
        ids=f"struct({', '.join(id_columns)})",
        domain=f"coalesce({addresses.domain('host')}, host)",
        suffix=addresses.suffix("host"),
        declared=_primary_tag("declared"),
        text=f"struct({TEXT_BYTES} AS utf8, coalesce({fold}, 2) AS table_no)",
    )

    def score_text(text: dict) -> tuple[np.ndarray]:
        return (
            _log_likelihoods(text["utf8"], broadcast_log_probs.value[text["table_no"]]),
        )

    scored = map_texts(features, lambda: score_text, {"fit": "array<double>"})
    predictions = extend(
        scored, belief=_softmax("fit"), row_id="monotonically_increasing_id()"
    )
    predictions = materialize(predictions)
    global_prior = smoothed_shares(
        aggregate(predictions, mass=sum_arrays("belief", n_languages)).collect()[0].mass
    )
    enriched = with_priors(
        predictions, ["domain", "host"], n_languages, spread_by=["row_id"]
    )
    languages = f"array({', '.join(map(literal, model.languages))})"
    score = "zip_with(fit, priors[2], (own, prior) -> own + ln(prior))"
    suffix_lang = f"{options(SUFFIX_LANGUAGES)}[suffix]"
    for hint, hinted_lang in ("declared", "declared"), ("suffix", suffix_lang):
        enriched = _with_hint_counts(enriched, predictions, hint, n_languages)
        log_ratios = _hint_log_ratios(
            f"{hint}_seen", hinted_lang, languages, double_array_literal(global_prior)
        )
        score = f"zip_with({score}, {log_ratios}, (so_far, ratio) -> so_far + coalesce(ratio, 0))"

    def argmax_language(scores: str) -> str:
        return f"element_at({languages}, int(array_position({scores}, array_max({scores}))))"

    hints_agree_on_unseen = (
        f"declared = {suffix_lang} AND NOT array_contains({languages}, declared)"
    )
    is_undetermined = (
        f"{argmax_language('posterior')} = '{UNDETERMINED}' AND {n_languages > 1}"
    )
    classified = project(
        extend(enriched, posterior=_softmax(score)),
        "ids",
        lang=f"if({is_undetermined} AND {hints_agree_on_unseen}, declared, {argmax_language('posterior')})",
        confidence="array_max(posterior)",
        text_lang=f"if(array_min(fit) < 0, {argmax_language('fit')}, NULL)",
        declared_lang="declared",
    )
    return classified.selectExpr("ids.*", "* EXCEPT (ids)")


def _primary_tag(tag: str) -> str:
    return f"nullif(regexp_extract(lower({tag}), {literal(_PRIMARY_TAG)}, 1), '')"


def _hash_trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Yield trigram hash buckets in bounded batches, collapsing whitespace to a single space."""
    normalized = b" ".join(text.lower().split())
    for start in range(0, len(normalized), _BATCH_BYTES):
        chunk = np.frombuffer(
            normalized[start : start + _BATCH_BYTES + _NGRAM_ORDER - 1], np.uint8
        )
        chunk_u32 = chunk.astype(np.uint32)
        trigrams = chunk_u32[:-2] << 16 | chunk_u32[1:-1] << 8 | chunk_u32[2:]
        yield trigrams * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_N_BUCKETS, np.int64))
    for rows in (chunk for batch in batches for chunk in slice_rows(batch)):
        for language, fold, text in zip(
            rows["lang"].tolist(), rows["fold"].tolist(), rows["text"]
        ):
            for buckets in _hash_trigrams(text.as_py()):
                np.add.at(counts[language, fold], buckets, 1)
    for (language, fold), bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts)
        languages = pa.repeat(language, len(nonzero))
        folds = np.full_like(nonzero, fold)
        yield pa.record_batch(
            {
                "lang": languages,
                "fold": folds,
                "bucket": nonzero,
                "n": bucket_counts[nonzero],
            }
        )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=0), 1)
    background = (
        probs.sum(axis=1, keepdims=True) / max(counts.shape[1], 1)
        + _BACKGROUND_WEIGHT / _N_BUCKETS
    )
    unknown = background**_FLATTENING / (background**_FLATTENING).sum()
    return np.log(
        np.hstack(
            [
                (1 - _BACKGROUND_WEIGHT) * probs + _BACKGROUND_WEIGHT * background,
                unknown,
            ]
        )
    )


def _log_likelihoods(text: bytes, log_probabilities: np.ndarray) -> np.ndarray:
    """Return per-language log likelihoods, divided by three as each byte is in three trigrams."""
    total = np.zeros(log_probabilities.shape[1])
    for buckets in _hash_trigrams(text):
        total += np.ones(len(buckets), np.float32) @ log_probabilities.take(
            buckets, axis=0
        )
    return total / _NGRAM_ORDER


def _softmax(log_scores: str) -> str:
    weights = let(
        "top", "array_max(scores)", "transform(scores, score -> exp(score - top))"
    )
    total = "aggregate(weights, 0D, (so_far, weight) -> so_far + weight)"
    probs = let("total", total, "transform(weights, weight -> weight / total)")
    return let("scores", log_scores, let("weights", weights, probs))


def _with_hint_counts(
    df: DataFrame, predictions: DataFrame, hint: str, n_classes: int
) -> DataFrame:
    """Add ``<hint>_seen``: the row count and summed class probabilities for the row's hint."""
    stats = f"named_struct('n', count(*), 'mass', {sum_arrays('belief', n_classes)})"
    counts = aggregate(
        predictions.where(f"{hint} IS NOT NULL"), [hint], **{f"{hint}_seen": stats}
    )
    counts = materialize(counts)
    row_bytes = f"octet_length({hint}) + {NUMERIC_ROW_BYTES + 8 * n_classes}"
    table_bytes = (
        aggregate(counts, size=f"coalesce(sum({row_bytes}), 0)").collect()[0].size
    )
    return lookup(
        df, counts, [hint], "left", spread_by=["row_id"], table_bytes=table_bytes
    )


def _hint_log_ratios(
    hint_stats: str, hinted_lang: str, languages: str, global_prior: str
) -> str:
    """Build SQL for the log of P(language | hint) / P(language).

    By Bayes' rule, this ratio is proportional to P(hint | language).
    """
    hint_weight = (
        f"if(array_contains({languages}, {hinted_lang}), {literal(_HINT_TRUST)}, 0D)"
    )
    prior_prob = (
        f"(1 - {hint_weight}) * share + if(language = {hinted_lang}, {hint_weight}, 0D)"
    )
    hint_prior = (
        f"zip_with({languages}, {global_prior}, (language, share) -> {prior_prob})"
    )
    posterior = leave_out_posterior(
        hint_stats, "belief", "1", hint_prior, _HINT_STRENGTH
    )
    log_ratios = f"zip_with({posterior}, {global_prior}, (given, overall) -> ln(given / overall))"
    return f"coalesce({log_ratios}, CAST(array() AS array<double>))"
