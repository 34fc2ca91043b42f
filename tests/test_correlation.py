"""Test correlation, regression and outlier detection on hand-computed and degenerate samples."""

import numpy as np
import pytest

from shelfmill.operators import correlation, ellipse
from shelfmill.operators.prediction import with_regression_estimate
from tests.support import assert_same_rows, make_df, collect_rows, values

TIED_PAIRS = [(4.0, 4.2), (4.0, 3.8), (5.0, 4.2), (3.0, 3.5), (4.5, 4.0), (5.0, 4.8)]
STATISTICS = {"mean_x", "var_x", "pearson", "slope", "intercept", "slope_stderr"}
DEGENERATE_CASES = {
    "no pairs": ([], set()),
    "one pair": ([(1.0, 2.0)], {"mean_x"}),
    "two pairs": ([(1.0, 2.0), (2.0, 1.0)], STATISTICS - {"slope_stderr"}),
    "constant x": ([(0.1, float(n)) for n in range(97)], {"mean_x", "var_x"}),
    "constant y": (
        [(float(n), 4.7) for n in range(97)],
        STATISTICS - {"pearson", "slope_stderr"},
    ),
}


def pairs(spark, points):
    rows = [(seq, *point) for seq, point in enumerate(points)]
    return make_df(spark, {"seq": "bigint", "x": "double", "y": "double"}, rows)


def test_spearman_uses_average_ranks_and_regression_uses_ordinal_ranks(spark):
    fit_df = correlation.rank_fit(correlation.rank_pairs(pairs(spark, TIED_PAIRS)))
    (actual,) = values(
        fit_df, "spearman", "slope", "intercept", "slope_stderr", "var_x", "cov_xy"
    )
    assert actual == pytest.approx(
        (0.806060, 0.828571, 0.6, 0.279942, 3.5, 2.9), abs=1e-6
    )


def test_spearman_is_invariant_under_increasing_transform(spark):
    transformed_df = pairs(spark, [(x**9, -1 / y) for x, y in TIED_PAIRS])
    assert correlation.spearman(transformed_df).first().spearman == pytest.approx(
        0.806060, abs=1e-6
    )


@pytest.mark.parametrize("case", DEGENERATE_CASES)
def test_undefined_statistics_are_null(spark, case):
    points, defined_stats = DEGENERATE_CASES[case]
    sample_df = pairs(spark, points)
    fit_df = correlation.linear_fit(sample_df)
    (row,) = collect_rows(fit_df)
    assert {name for name in STATISTICS if row[name] is not None} == defined_stats
    assert_same_rows(
        collect_rows(correlation.joint_linear_fit(correlation.joint_table(sample_df))),
        [row],
    )
    assert (correlation.spearman(sample_df).first().spearman is not None) == (
        "pearson" in defined_stats
    )
    assert ellipse.compute_outline(fit_df).count() == (
        100 if "pearson" in defined_stats else 0
    )
    assert ellipse.find_outliers(sample_df).isEmpty()


def test_outline_is_closed_with_constant_mahalanobis_distance(spark):
    outline_df = ellipse.compute_outline(
        correlation.linear_fit(pairs(spark, TIED_PAIRS)), deviations=2.5, points=13
    )
    points = np.array(values(outline_df, "point_no", "x", "y"))[:, 1:]
    centred = points - np.mean(TIED_PAIRS, axis=0)
    squared_distances = (
        centred @ np.linalg.inv(np.cov(np.transpose(TIED_PAIRS))) * centred
    ).sum(axis=1)
    assert squared_distances == pytest.approx([2.5**2] * 13)
    assert points[0] == pytest.approx(points[-1])


def test_collinear_points_have_no_outliers(spark):
    collinear_df = pairs(spark, [(0.1 * n, 0.3 * n + 0.7) for n in [*range(50), 5000]])
    assert ellipse.find_outliers(collinear_df).isEmpty()
    assert_same_rows(
        collect_rows(ellipse.fit_with_outlier_removal(collinear_df)),
        [(1, 51, 0, 3.0, 0.7)],
    )


def test_outlier_removal_stops_at_max_fits_and_counts_final_outliers(spark):
    points = [(float(n % 7), float(n % 11)) for n in range(200)]
    points += [(1.0, 100.0**n) for n in range(1, 6)]
    fits_df = ellipse.fit_with_outlier_removal(pairs(spark, points), max_fits=3)
    history = values(fits_df, "round_no", "n_pairs", "n_outside")
    assert history == [(1, 205, 1), (2, 204, 1), (3, 203, 1)]


@pytest.mark.parametrize(
    "points", [[], TIED_PAIRS[:2], [(0.1 * n, 0.7 * n) for n in range(9)]]
)
def test_rank_deficient_regression_returns_null_estimates(spark, points):
    input_df = pairs(spark, [*points, (9.0, 1.0)]).selectExpr(
        "*", "if(x < 9, seq, NULL) AS target"
    )
    estimates_df = with_regression_estimate(input_df, "target", "x", "y", "estimate")
    assert set(values(estimates_df, "estimate")) == {None}
