"""Approximate statistics from small, mergeable sketches. Input rows are never shuffled."""

import json
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from shelfmill.functions.sql import constant_at, literal, quoted
from shelfmill.operators.correlation import (
    FieldPair,
    linear_fit,
    with_field_names,
    stack_pairs,
)
from shelfmill.operators.ranges import RangeBounds, with_range_ids
from shelfmill.operators.relational import aggregate, keep_present, project
from shelfmill.runtime import coalesce_for_aggregation

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# A quantile's rank error is at most 1/accuracy of the row count.
_QUANTILE_ACCURACY = 10_000
# Quantizing ranks to this many steps changes a rank correlation by less than 0.01.
_RANK_STEPS = 1024


def build_hll_sketches(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and a HyperLogLog sketch ``<column>_sketch`` of each column per group."""

    def sketch_expr(column: str) -> str:
        # Values are hashed first because the sketch would ignore the empty string.
        hash_expr = f"if({column} IS NULL, NULL, xxhash64({column}))"
        return f"hll_sketch_agg({hash_expr}, {_HLL_LG_CONFIG_K})"

    sketch_exprs = {f"{name}_sketch": sketch_expr(quoted(name)) for name in columns}
    return aggregate(
        coalesce_for_aggregation(df), by, n_rows="count(*)", **sketch_exprs
    )


def merge_hll_sketches(sketches_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge :func:`build_hll_sketches` output into coarser groups, counting shared values once."""
    sketch_columns = [name for name in sketches_df.columns if name.endswith("_sketch")]
    union_exprs = {name: f"hll_union_agg({quoted(name)})" for name in sketch_columns}
    return aggregate(sketches_df, by, n_rows="coalesce(sum(n_rows), 0)", **union_exprs)


def distinct_estimate_expr(column: str) -> str:
    """Build an expression that estimates the distinct count of ``column`` from its sketch."""
    return f"hll_sketch_estimate({quoted(f'{column}_sketch')})"


def estimate_frequent_values(
    df: DataFrame, column: str, share: float = 0.002
) -> DataFrame:
    """Find values in at least ``share`` of the non-null rows, using a frequent-items sketch.

    No value below half that share is reported, and the error in ``n_estimate`` is less than a
    quarter of the share. ``n_total`` is exact.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"share must be between 0.0001 and 1, not {share}")
    # The sketch overestimates a count by at most 3.5 / max_tracked of all rows.
    max_tracked = int(20 / share)
    top_k = int(2 / share)
    top_k_df = aggregate(
        coalesce_for_aggregation(keep_present(df, column)),
        n_total="count(*)",
        top=f"approx_top_k({quoted(column)}, {top_k}, {max_tracked})",
    )
    candidates = top_k_df.selectExpr(
        f"inline(top) AS ({quoted(column)}, n_estimate)", "n_total"
    )
    return candidates.where(f"n_estimate >= {literal(0.75 * share)} * n_total")


def estimate_quantiles(
    df: DataFrame, by: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group. ``estimate`` is an observed value; ``n_values`` is exact."""
    fractions = ", ".join(literal(percentile / 100) for percentile in percentiles)
    quantiles_df = aggregate(
        coalesce_for_aggregation(keep_present(df, column)),
        by,
        n_values="count(*)",
        found=f"percentile_approx({quoted(column)}, array({fractions}), {_QUANTILE_ACCURACY})",
    )
    exploded_df = quantiles_df.selectExpr("*", "posexplode(found) AS (place, estimate)")
    percentile = constant_at(percentiles, "place", "int")
    return project(
        exploded_df,
        *by,
        percentile=percentile,
        n_values="n_values",
        estimate="estimate",
    )


def estimate_spearman(df: DataFrame, field_pairs: Sequence[FieldPair]) -> DataFrame:
    """Return the exact ``n_pairs`` and a ``spearman_estimate`` within 0.01 for each field pair.

    Uses two scans: the first sketches each field's quantiles, and the second approximates a value's
    rank by its position among them. A value equal to a quantile gets its own position, so ties
    keep their mean rank and only a constant field yields no estimate.
    """
    pairs_df = stack_pairs(df, field_pairs)
    fractions = json.dumps([(step + 0.5) / _RANK_STEPS for step in range(_RANK_STEPS)])
    percentile_args = f"from_json('{fractions}', 'array<double>'), {_QUANTILE_ACCURACY}"
    sketch_exprs = {
        axis: f"percentile_approx({axis}, {percentile_args})" for axis in ("x", "y")
    }
    quantile_rows = sorted(
        aggregate(
            coalesce_for_aggregation(pairs_df), ["couple"], **sketch_exprs
        ).collect()
    )
    (x_bounds, x_rank), (y_bounds, y_rank) = (
        _build_approx_rank(
            axis, [(row.couple, value) for row in quantile_rows for value in row[axis]]
        )
        for axis in ("x", "y")
    )
    ranked_df = project(
        with_range_ids(pairs_df, x_bounds, y_bounds), "couple", x=x_rank, y=y_rank
    )
    correlations = project(
        linear_fit(ranked_df, ["couple"]),
        "couple",
        "n_pairs",
        spearman_estimate="pearson",
    )
    return with_field_names(correlations, field_pairs)


def _build_approx_rank(
    axis: str, sorted_quantiles: Sequence[tuple[int, float]]
) -> tuple[RangeBounds, str]:
    """Return distinct quantiles as bounds, and an expression for mean rank among all quantiles."""
    distinct_quantiles, offsets = [], [0]
    for (pair_id, value), ties in groupby(sorted_quantiles):
        distinct_quantiles.append({"k0": pair_id, "k1": value})
        offsets.append(offsets[-1] + len(list(ties)))
    bounds = RangeBounds(
        f"_{axis}_range", ["couple", axis], json.dumps(distinct_quantiles)
    )
    is_quantile = f"{bounds.at(bounds.name)} <=> struct(couple AS k0, {axis} AS k1)"
    lower_rank = constant_at(offsets, bounds.name)
    return (
        bounds,
        f"({lower_rank} + {constant_at(offsets, f'{bounds.name} + int({is_quantile})')}) / 2",
    )
