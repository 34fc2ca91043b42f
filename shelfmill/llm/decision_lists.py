"""Learn human-readable, editable quality rules from labelled documents.

Uses sequential covering, as in Cohen's RIPPER (1995), to learn one rule at a time. Each rule is a
conjunction of thresholds, grown on two thirds of the examples until it covers only bad ones and
pruned on the remaining third. The examples it covers are then removed. The rules compile to one
ordered ``CASE`` expression, so the corpus is classified entirely in Spark SQL.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfmill.functions.sql import literal
from shelfmill.llm.corpus import MAX_TRAINING_ROWS, sample_training_rows
from shelfmill.llm.text_statistics import RATIOS
from shelfmill.operators.relational import extend, project

BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"
STATISTICS = ("n_words", *RATIOS)

# Minimum number and minimum fraction of bad examples among those a rule covers.
MIN_SUPPORT = 2
MIN_PRECISION = 0.8

Examples = Mapping[str, np.ndarray]


class Threshold(NamedTuple):
    """A predicate: ``statistic > limit`` if ``above``, otherwise ``statistic < limit``."""

    statistic: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<'} {self.limit!r}"


def learn_rules(
    statistics: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> list[str]:
    """Learn an ordered list of SQL predicates that reject bad rows missed by ``BASE_RULE``.

    Trains on at most ``max_training_rows`` rows of ``text_statistics`` that have a ``quality``
    label. Returns no rules unless both classes are present.
    """
    features = project(statistics.where(f"NOT ({BASE_RULE})"), "doc_id", *STATISTICS)
    rows = sorted(sample_training_rows(features, labels, max_training_rows).collect())
    examples = {
        name: np.array([row[name] for row in rows], float) for name in STATISTICS
    }
    rules = learn_covering_rules(
        examples, np.array([not row.good for row in rows], bool)
    )
    return [" AND ".join(map(str, rule)) for rule in rules]


def decision_list_expr(rules: Sequence[str]) -> str:
    """Build SQL for the first rule that rejects a row, or null. ``BASE_RULE`` is checked first."""
    cases = "".join(
        f"WHEN {rule} THEN {literal(rule)} " for rule in (BASE_RULE, *rules)
    )
    return f"CASE {cases}END"


def apply_rules(statistics: DataFrame, rules: Sequence[str]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by`` to the output of ``text_statistics``.

    Null or empty text fails the base rule, and a value equal to a threshold passes. Rows are
    evaluated independently, including duplicates and rows with a null id. Existing columns with
    any of the three names are replaced.
    """
    reason = decision_list_expr(rules)
    df = statistics.drop("base_failed", "kept", "rejected_by")
    return extend(
        df, base_failed=BASE_RULE, kept=f"{reason} IS NULL", rejected_by=reason
    )


def learn_covering_rules(
    examples: Examples, is_bad: np.ndarray
) -> list[list[Threshold]]:
    """Learn rules that predict ``is_bad``, fitting each on the examples not yet covered."""
    rules, remaining = [], np.ones(len(is_bad), bool)
    while is_bad[remaining].any():
        held_out = np.zeros(len(is_bad), bool)
        for class_mask in (is_bad, ~is_bad):
            held_out[np.flatnonzero(remaining & class_mask)[2::3]] = True
        rule = _prune_rule(
            _grow_rule(examples, is_bad, remaining & ~held_out),
            examples,
            is_bad,
            held_out,
        )
        covered = _coverage_mask(rule, examples, remaining)
        if not rule or is_bad[covered].sum() < max(
            MIN_SUPPORT, MIN_PRECISION * covered.sum()
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _coverage_mask(
    rule: Sequence[Threshold], examples: Examples, mask: np.ndarray
) -> np.ndarray:
    for statistic, above, limit in rule:
        mask = mask & (
            examples[statistic] > limit if above else examples[statistic] < limit
        )
    return mask


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    rule = []
    while 0 < is_bad[covered].sum() < covered.sum():
        candidates = [
            _best_threshold(name, values[covered], is_bad[covered], above)
            for name, values in examples.items()
            for above in (True, False)
        ]
        (gain, _), threshold = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule.append(threshold)
        covered = _coverage_mask([threshold], examples, covered)
    return rule


def _best_threshold(
    name: str, values: np.ndarray, is_bad: np.ndarray, above: bool
) -> tuple[tuple[float, float], Threshold | None]:
    """Find the split with the highest FOIL gain. Ties between statistics go to the wider margin."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    splits = np.flatnonzero(sorted_values[1:] != sorted_values[:-1])
    if not splits.size:
        return (0.0, 0.0), None
    n_bad = is_bad[order].cumsum()[splits]
    gains = n_bad * np.log2(np.maximum(n_bad, 1) / (splits + 1) / is_bad.mean())
    low, high = sorted(sorted_values[splits[gains.argmax()] :][:2])
    return (gains.max(), (high - low) / values.std()), Threshold(
        name, above, _round_threshold(low, high)
    )


def _round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = float(low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(limit for limit in rounded if abs(limit - midpoint) <= (high - low) / 4)


def _prune_rule(
    rule: list[Threshold], examples: Examples, is_bad: np.ndarray, held_out: np.ndarray
) -> list[Threshold]:
    """Return the shortest prefix of ``rule`` with the best score on the held-out examples."""

    def score_prefix(length: int) -> float:
        covered = _coverage_mask(rule[:length], examples, held_out)
        return is_bad[covered].sum() - MIN_PRECISION * covered.sum()

    return rule[: max(range(1, len(rule) + 1), key=score_prefix, default=0)]
