"""Score document quality from text features and site-level priors.

A logistic classifier gives each text a likelihood ratio. Its predictions are summed per host and
per host section, and empirical Bayes shrinks those sums toward the parent level. The section's
posterior is the document's prior: it decides borderline cases, but strong text evidence
outweighs it.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from shelfmill.functions.sql import literal, quoted
from shelfmill.llm.corpus import MAX_TRAINING_ROWS, TEXT_BYTES, sample_training_rows
from shelfmill.llm.hierarchy import with_priors
from shelfmill.llm.texts import map_texts, slice_rows
from shelfmill.operators.relational import extend, project
from shelfmill.runtime import materialize

# Byte classes. The remaining ASCII symbols form one additional class.
_BYTE_CLASSES = (
    ascii_lowercase.encode() + bytes(range(128, 256)),
    ascii_uppercase.encode(),
    digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
)
_N_CLASSES = len(_BYTE_CLASSES) + 1
_CLASS_OF_BYTE = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES) if byte in members),
        _N_CLASSES - 1,
    )
    for byte in range(256)
)
_MAX_WORD_LENGTH = 15
_WORD_BUCKETS = 256
N_FEATURES = _N_CLASSES**2 + _MAX_WORD_LENGTH + 1 + _WORD_BUCKETS + 5

_L2_PENALTY = 0.02
_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class TextClassifier:
    """A linear model of the log-likelihood ratio, with the training set's base log odds of good."""

    weights: np.ndarray
    intercept: float
    base_log_odds: float

    def evidence(self, text: bytes) -> tuple[float]:
        """Return the log-likelihood ratio of ``text`` for good versus bad documents."""
        return (float(_features(text) @ self.weights) + self.intercept,)


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> TextClassifier:
    """Fit the classifier on at most ``max_training_rows`` documents that have a ``quality`` label.

    If either class is missing from the training set, return a model that keeps every document.
    """
    examples = sample_training_rows(
        project(docs, "doc_id", text=TEXT_BYTES), labels, max_training_rows
    )
    featurized = map_texts(examples, lambda: _feature_row, {"features": "array<float>"})
    table = featurized.toArrow()
    targets = table["good"].to_numpy().astype(float)
    if len(set(targets)) < 2:
        return TextClassifier(np.zeros(N_FEATURES), 0.0, 1.0)
    batches = (
        batch for chunk in table["features"].chunks for batch in slice_rows(chunk)
    )
    feature_blocks = [
        batch.flatten().to_numpy().reshape(-1, N_FEATURES) for batch in batches
    ]
    feature_means = sum(
        block.sum(axis=0, dtype=float) for block in feature_blocks
    ) / len(targets)
    coefficients = _fit_logistic_regression(feature_blocks, feature_means, targets)
    base_log_odds = float(np.log(targets.mean() / (1 - targets.mean())))
    intercept = (
        float(coefficients[-1] - feature_means @ coefficients[:-1]) - base_log_odds
    )
    return TextClassifier(coefficients[:-1], intercept, base_log_odds)


def classify(
    docs: DataFrame, model: TextClassifier, site_columns: Sequence[str]
) -> DataFrame:
    """Return each row's ``doc_id``, ``quality`` (probability of being good) and ``kept`` flag.

    ``site_columns`` names the host and section columns; ``addresses.host`` and
    ``addresses.section`` derive them from a URL. The output also includes ``text_quality``, the
    text-only probability, and ``host_prior`` and ``path_prior``, the host and section posteriors.

    Texts are scored in full, and null is treated as empty. A null host or section forms its own
    group. Every row is scored and counted separately, including duplicates and rows with a null
    id. A probability of exactly 0.5 is kept.
    """
    host, section = map(quoted, site_columns)
    texts = project(docs, "doc_id", host=host, section=section, text=TEXT_BYTES)
    scored = map_texts(texts, lambda: model.evidence, {"evidence": "double"})
    text_prob = _sigmoid(f"evidence + {literal(model.base_log_odds)}")
    predictions = extend(
        scored,
        belief=f"array({text_prob}, 1 - {text_prob})",
        row_id="monotonically_increasing_id()",
    )
    with_site_priors = with_priors(
        materialize(predictions), ["host", "section"], 2, spread_by=["row_id"]
    )
    log_odds = "evidence + ln(priors[2][0] / priors[2][1])"
    return project(
        with_site_priors,
        "doc_id",
        text_quality="belief[0]",
        host_prior="priors[1][0]",
        path_prior="priors[2][0]",
        quality=_sigmoid(log_odds),
        kept=f"{log_odds} >= 0",
    )


def _sigmoid(log_odds: str) -> str:
    return f"(1 / (1 + exp(-({log_odds}))))"


def _feature_row(text: bytes) -> tuple[np.ndarray]:
    return (_features(text).astype(np.float32),)


def _features(text: bytes) -> np.ndarray:
    """Build the feature vector for ``text``.

    It contains normalized histograms of byte-class bigrams, word lengths and hashed words,
    followed by length and repetition statistics.
    """
    classes = np.frombuffer(text.translate(_CLASS_OF_BYTE), np.uint8)
    words = text.lower().split()
    lines = [line for line in text.splitlines() if line]
    vocabulary = Counter(words)
    counts = np.fromiter(vocabulary.values(), float)
    lengths = np.minimum(np.fromiter(map(len, vocabulary), int), _MAX_WORD_LENGTH)
    buckets = np.fromiter(map(crc32, vocabulary), int) % _WORD_BUCKETS
    histograms = [
        np.bincount(classes[:-1] * _N_CLASSES + classes[1:], minlength=_N_CLASSES**2),
        np.bincount(lengths, counts, _MAX_WORD_LENGTH + 1),
        np.bincount(buckets, counts, _WORD_BUCKETS),
    ]
    summary = [
        np.log1p(len(words)) / 10,
        (1 + len(words)) ** -0.5,
        _duplicate_ratio(len(vocabulary), len(words)),
        _duplicate_ratio(len(set(zip(words, words[1:]))), len(words) - 1),
        _duplicate_ratio(len(set(lines)), len(lines)),
    ]
    return np.concatenate(
        [*(np.sqrt(hist / max(hist.sum(), 1)) for hist in histograms), summary]
    )


def _duplicate_ratio(n_distinct: int, n_total: int) -> float:
    return 1 - n_distinct / n_total if n_total > 0 else 0.0


def _fit_logistic_regression(
    feature_blocks: list[np.ndarray], feature_means: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with backtracking line search.

    Features are centred one block at a time to avoid copying the full training set.
    """
    target_blocks = np.split(
        targets, np.cumsum([len(block) for block in feature_blocks])[:-1]
    )

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        loss = _L2_PENALTY * weights @ weights / 2
        gradient = _L2_PENALTY * weights
        hessian = _L2_PENALTY * np.eye(len(weights))
        for block, block_targets in zip(feature_blocks, target_blocks):
            design = np.column_stack([block - feature_means, np.ones(len(block))])
            log_odds = design @ weights
            predicted = (1 + np.tanh(log_odds / 2)) / 2
            weighted_design = design * np.sqrt(predicted * (1 - predicted))[:, None]
            loss += np.logaddexp(0, (1 - 2 * block_targets) * log_odds).sum()
            gradient += design.T @ (predicted - block_targets)
            hessian += weighted_design.T @ weighted_design
        return loss, gradient, hessian

    weights = np.zeros(N_FEATURES + 1)
    loss, gradient, hessian = evaluate_objective(weights)
    for _ in range(_MAX_NEWTON_STEPS):
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-6:
            break
        while (trial := evaluate_objective(weights - step))[0] > loss:
            step /= 2
        weights, (loss, gradient, hessian) = weights - step, trial
    return weights
