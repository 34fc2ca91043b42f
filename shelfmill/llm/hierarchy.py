"""Estimate hierarchical class priors from nested groups, such as a row's site and section."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmill.functions.sql import listed, literal
from shelfmill.operators.joins import NUMERIC_ROW_BYTES, lookup
from shelfmill.operators.relational import aggregate, extend, project
from shelfmill.runtime import materialize

# Bounds on the strength of a parent's prior, in pseudo-counts.
_WEAKEST, _STRONGEST = 2.0, 10_000.0
# Cap on a group's weight: additional rows add little information about between-group variance.
_TELLING_ROWS = 100


def with_priors(
    rows: DataFrame, levels: Sequence[str], n_classes: int, spread_by: Sequence[str]
) -> DataFrame:
    """Add ``priors``: the global class distribution, then that of the row's group at each level.

    ``rows`` is scanned twice and must have a ``belief`` array of class probabilities. ``levels``
    lists the grouping columns, coarsest first; null is a valid group key. A group's distribution is
    the posterior mean under a Dirichlet prior centred on its parent's. The prior strength is
    estimated per level by the method of moments, so small groups shrink toward their parent, more
    so when between-group variance is low. Each posterior excludes the subgroup or row it applies
    to, which avoids double counting.
    """
    keys = [f"_group{depth}" for depth in range(len(levels))]
    hashes = (
        f"xxhash64(to_json(struct({listed(levels[: i + 1])})))"
        for i in range(len(levels))
    )
    keyed = extend(rows, **dict(zip(keys, hashes)))
    agg_exprs = {
        "n": "sum(n)",
        "mass": sum_arrays("mass", n_classes),
        "squares": "sum(squares)",
    }
    row_stats = project(
        keyed, *keys, n="1L", mass="belief", squares=_dot("belief", "belief")
    )
    leaves = materialize(aggregate(row_stats, keys, **agg_exprs))
    global_stats = aggregate(leaves, n_leaves="count(*)", **agg_exprs).collect()[0]
    size = (
        global_stats.n_leaves * (NUMERIC_ROW_BYTES + 8 * n_classes) * (len(levels) + 2)
    )

    priors = f"array({double_array_literal(smoothed_shares(global_stats.mass))})"
    parents = None
    for depth, key in enumerate(keys):
        groups = aggregate(leaves, keys[: depth + 1], **agg_exprs)
        if parents is not None:
            groups = lookup(
                groups, parents, [keys[depth - 1]], spread_by=[key], table_bytes=size
            )
        groups = materialize(project(groups, key, *agg_exprs, priors=priors))
        strength = _strength(groups)
        priors = _append_posterior("mass", "n", strength)
        parents = project(groups, key, _parent="struct(n, mass, priors)")
    joined = lookup(keyed, parents, keys[-1:], spread_by=spread_by, table_bytes=size)
    return project(
        joined, *rows.columns, priors=_append_posterior("belief", "1", strength)
    )


def sum_arrays(column: str, length: int) -> str:
    """Build a SQL aggregate that sums fixed-length arrays element-wise."""
    return (
        f"array({', '.join(f'coalesce(sum({column}[{i}]), 0)' for i in range(length))})"
    )


def smoothed_shares(mass: Sequence[float]) -> list[float]:
    """Normalize ``mass``, spreading one pseudo-count evenly across classes to avoid zeros."""
    return [(class_mass + 1 / len(mass)) / (sum(mass) + 1) for class_mass in mass]


def double_array_literal(values: Sequence[float]) -> str:
    """Build a SQL ``array<double>`` literal."""
    return f"array({', '.join(literal(float(value)) for value in values)})"


def leave_out_posterior(
    group: str, mass: str, n: str, prior: str, strength: float
) -> str:
    """Build SQL for a group's posterior class distribution, excluding ``n`` rows with ``mass``.

    ``group`` is a struct with the fields ``n`` and ``mass``.
    """
    remaining_mass = (
        f"zip_with({group}.mass, {mass}, (whole, own) -> greatest(whole - own, 0))"
    )
    mean = f"(seen + {literal(strength)} * expected) / ({group}.n - {n} + {literal(strength)})"
    return f"zip_with({remaining_mass}, {prior}, (seen, expected) -> {mean})"


def _append_posterior(mass: str, n: str, strength: float) -> str:
    posterior = leave_out_posterior(
        "_parent", mass, n, "element_at(_parent.priors, -1)", strength
    )
    return f"array_append(_parent.priors, {posterior})"


def _strength(groups: DataFrame) -> float:
    """Estimate the Dirichlet prior strength by the method of moments.

    At strength s, the covariance of two rows in a group is 1 / (s + 1) times the prior's variance.
    """
    prior = "element_at(priors, -1)"
    weight = f"least(n - 1, {_TELLING_ROWS})"
    agreement = f"({_dot('mass', 'mass')} - squares) / n / (n - 1)"
    covariance = f"{agreement} - 2 * {_dot('mass', prior)} / n + {_dot(prior, prior)}"
    between_variance, total_variance = aggregate(
        groups.where("n > 1"),
        between=f"sum({weight} * ({covariance}))",
        possible=f"sum({weight} * (1 - {_dot(prior, prior)}))",
    ).collect()[0]
    if between_variance is None or between_variance <= 0:
        return _STRONGEST
    return min(max(total_variance / between_variance - 1, _WEAKEST), _STRONGEST)


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, x) -> total + x)"
