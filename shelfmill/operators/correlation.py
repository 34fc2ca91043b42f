"""Covariance, least squares and rank correlation of paired values.

*Pairs* are rows of ``seq``, ``x`` and ``y``. A *joint table* is their joint frequency table: one
row per distinct ``(x, y)`` with its count ``n_pairs``. Ratings and years have low cardinality, so
it is much smaller than the input. Undefined statistics are null, and ungrouped summaries return
one row even for empty input.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions import statistics
from shelfmill.functions.sql import literal, quoted
from shelfmill.operators.ranking import with_ranks
from shelfmill.operators.relational import (
    aggregate,
    extend,
    keep_nonzero,
    keep_present,
    project,
    with_scalar_subquery,
)
from shelfmill.runtime import materialize


class FieldPair(NamedTuple):
    """Two fields to compare. Zeros are treated as missing and dropped unless ``keep_zeros`` is set."""

    x: str
    y: str
    keep_zeros: bool = False


def select_pairs(
    df: DataFrame, field_pair: FieldPair, carry: Sequence[str] = ("seq",)
) -> DataFrame:
    """Select the ``carry`` columns and both fields as ``x`` and ``y``, dropping incomplete pairs."""
    filter_rows = keep_present if field_pair.keep_zeros else keep_nonzero
    return project(
        filter_rows(df, field_pair.x, field_pair.y),
        *carry,
        x=quoted(field_pair.x),
        y=quoted(field_pair.y),
    )


def stack_pairs(df: DataFrame, field_pairs: Sequence[FieldPair]) -> DataFrame:
    """Unpivot several field pairs in one scan; ``couple`` is the index into ``field_pairs``."""
    structs = (
        f"""struct({i} AS couple, double({quoted(x)}) AS x, double({quoted(y)}) AS y,
            {keep_zeros} AS keep_zeros)"""
        for i, (x, y, keep_zeros) in enumerate(field_pairs)
    )
    non_null = keep_present(
        df.selectExpr(f"inline(array({', '.join(structs)}))"), "x", "y"
    )
    return non_null.where("keep_zeros OR (x != 0 AND y != 0)").drop("keep_zeros")


def with_field_names(summary: DataFrame, field_pairs: Sequence[FieldPair]) -> DataFrame:
    """Add ``field_x`` and ``field_y`` to a summary, plus a row for each field pair with no data."""
    rows = (
        f"({i}, {literal(x)}, {literal(y)})" for i, (x, y, _) in enumerate(field_pairs)
    )
    names = summary.sparkSession.sql(
        f"VALUES {', '.join(rows)} AS t(couple, field_x, field_y)"
    )
    # Safe to broadcast: the summary has at most one row per field pair.
    return names.join(F.broadcast(summary), "couple", "left").fillna({"n_pairs": 0})


def linear_fit(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute moments and the least-squares fit of ``y`` on ``x`` per group in one aggregation.

    Returns ``n_pairs``, ``mean_x``, ``mean_y``, ``var_x``, ``var_y``, ``cov_xy`` (divisor n - 1),
    ``pearson``, ``slope``, ``intercept`` and ``slope_stderr``.
    """
    return _with_fit(aggregate(pairs, by, **_moment_aggregates("x", "y")))


def joint_table(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each distinct ``(x, y)`` per group."""
    return aggregate(pairs, [*by, "x", "y"], n_pairs="count(*)")


def spearman(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_pairs`` and the exact ``spearman`` coefficient per group, shuffling only counts."""
    return joint_spearman(materialize(joint_table(pairs, by)), by)


def joint_spearman(joint_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`spearman` from a joint frequency table."""
    ranked = with_ranks(joint_counts, ["x", "y"], ["x", "y"], by=by, weight="n_pairs")
    summary = aggregate(
        ranked, by, _n="coalesce(sum(n_pairs), 0)", spearman=_spearman_expr("n_pairs")
    )
    return summary.withColumnRenamed("_n", "n_pairs")


def joint_linear_fit(joint_counts: DataFrame) -> DataFrame:
    """Compute :func:`linear_fit` from a joint frequency table, using a first pass for the means."""

    def mean_expr(column: str) -> str:
        weighted_mean = f"sum(n_pairs * double({column})) / sum(n_pairs)"
        return (
            f"if(min({column}) = max({column}), double(min({column})), {weighted_mean})"
        )

    def covariance_expr(left: str, right: str) -> str:
        sum_of_products = (
            f"sum(n_pairs * ({left} - _mean.{left}) * ({right} - _mean.{right}))"
        )
        return f"try_divide({sum_of_products}, sum(n_pairs) - 1)"

    moments = aggregate(
        with_scalar_subquery(
            joint_counts,
            "_mean",
            aggregate(joint_counts, x=mean_expr("x"), y=mean_expr("y")),
        ),
        n_pairs="coalesce(sum(n_pairs), 0)",
        mean_x="min(_mean.x)",
        mean_y="min(_mean.y)",
        var_x=covariance_expr("x", "x"),
        var_y=covariance_expr("y", "y"),
        cov_xy=covariance_expr("x", "y"),
    )
    return _with_fit(moments)


def rank_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ordinal and average ranks for ``x`` and ``y``, breaking ordinal ties by arrival order."""
    return with_ranks(pairs, ["x", "y"], ["seq"], by=by)


def rank_fit(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``spearman`` and an ordinal-rank :func:`linear_fit` from :func:`rank_pairs` output.

    The coefficient uses average ranks, so it differs from the slope when there are ties.
    """
    moments = _moment_aggregates("x_ordinal", "y_ordinal")
    return _with_fit(aggregate(ranked, by, **moments, spearman=_spearman_expr("1")))


def with_spearman(fit: DataFrame, coefficient: DataFrame) -> DataFrame:
    """Add the ``spearman`` column of an ungrouped :func:`spearman` result to a fit."""
    return fit.withColumn("spearman", project(coefficient, "spearman").scalar())


def with_fitted_value(points: DataFrame, fit: DataFrame, x: str = "x") -> DataFrame:
    """Add ``y_hat``, the value predicted by the single-row ``fit`` at each point's ``x``."""
    with_coefficients = with_scalar_subquery(
        points, "_line", project(fit, "slope", "intercept")
    )
    return extend(
        with_coefficients, y_hat=f"_line.slope * {quoted(x)} + _line.intercept"
    ).drop("_line")


def _moment_aggregates(x: str, y: str) -> dict[str, str]:
    return {
        "n_pairs": "count(*)",
        "mean_x": f"avg(double({x}))",
        "mean_y": f"avg(double({y}))",
        "var_x": statistics.covariance(x, x),
        "var_y": statistics.covariance(y, y),
        "cov_xy": statistics.covariance(x, y),
    }


def _with_fit(moments: DataFrame) -> DataFrame:
    return extend(
        moments,
        pearson=statistics.PEARSON,
        slope=statistics.SLOPE,
        intercept=statistics.INTERCEPT,
        slope_stderr=statistics.SLOPE_STDERR,
    )


def _spearman_expr(weight: str) -> str:
    """Build the Spearman expression, centring average ranks exactly on their known mean (n + 1) / 2."""
    u, v = (f"({name}_average - (n_ranked + 1) / 2)" for name in ("x", "y"))
    return statistics.correlation(
        f"sum({weight} * {u} * {v})",
        f"sum({weight} * {u} * {u})",
        f"sum({weight} * {v} * {v})",
    )
