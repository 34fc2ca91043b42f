"""Covariance ellipses for paired values: outlines, outlier detection and iterative outlier removal."""

from pyspark.sql import DataFrame, Row

from shelfmill.functions.sql import all_of, literal
from shelfmill.functions.statistics import mahalanobis
from shelfmill.operators.correlation import joint_linear_fit, joint_table, linear_fit
from shelfmill.operators.relational import extend, project, with_scalar_subquery
from shelfmill.runtime import cached

# The standard univariate 95% bound. It covers 85% of a bivariate normal distribution;
# 2.4477 standard deviations cover 95%.
DEFAULT_DEVIATIONS = 1.96
DEFAULT_POINTS = 100

_ELLIPSE_COLUMNS = ("mean_x", "mean_y", "var_x", "var_y", "pearson")


def compute_outline(
    fit: DataFrame, deviations: float = DEFAULT_DEVIATIONS, points: int = DEFAULT_POINTS
) -> DataFrame:
    """Return ``point_no``, ``x`` and ``y`` along a fit's ellipse; the last point repeats the first.

    A fit with undefined correlation has no ellipse and produces no rows.
    """
    if points < 2:
        raise ValueError(f"An outline needs at least 2 points, not {points}")
    angle = f"2 * pi() * point_no / {points - 1}"
    major = f"sqrt(1 + pearson) * cos({angle})"
    minor = f"sqrt(1 - pearson) * sin({angle})"
    radius = literal(float(deviations))
    return project(
        extend(
            fit.where("pearson IS NOT NULL"),
            point_no=f"explode(sequence(0, {points - 1}))",
        ),
        "point_no",
        x=f"mean_x + {radius} * sqrt(var_x / 2) * ({major} - {minor})",
        y=f"mean_y + {radius} * sqrt(var_y / 2) * ({major} + {minor})",
    )


def find_outliers(
    pairs: DataFrame, deviations: float = DEFAULT_DEVIATIONS
) -> DataFrame:
    """Return the pairs outside the ellipse, with their Mahalanobis ``distance`` from its centre."""
    with_ellipse = with_scalar_subquery(
        pairs, "_shape", project(linear_fit(pairs), *_ELLIPSE_COLUMNS)
    )
    with_distance = extend(
        with_ellipse,
        distance=mahalanobis(*(f"_shape.{name}" for name in _ELLIPSE_COLUMNS)),
    )
    return with_distance.drop("_shape").where(
        f"distance > {literal(float(deviations))}"
    )


def fit_with_outlier_removal(
    pairs: DataFrame, deviations: float = 4.0, max_fits: int = 30
) -> DataFrame:
    """Iteratively fit and drop outliers until none remain or ``max_fits`` is reached.

    Returns one row per fit: ``round_no``, ``n_pairs``, ``n_outside``, ``slope`` and ``intercept``.
    The input is scanned once into a joint frequency table, so identical pairs are tested and
    fitted as one weighted row.
    """
    inlier_predicates: list[str] = []
    history: list[str] = []
    with cached(joint_table(pairs)) as joint_counts:

        def fit_inliers() -> Row:
            return joint_linear_fit(
                joint_counts.where(all_of(inlier_predicates))
            ).collect()[0]

        fit = fit_inliers()
        for round_no in range(1, max_fits + 1):
            inlier_predicates.append(_inlier_predicate(fit, deviations))
            refit = fit_inliers()
            n_outliers = fit.n_pairs - refit.n_pairs
            history.append(
                f"({round_no}, {fit.n_pairs}L, {n_outliers}L,"
                f" double({literal(fit.slope)}), double({literal(fit.intercept)}))"
            )
            if n_outliers == 0:
                break
            fit = refit
    return pairs.sparkSession.sql(
        f"VALUES {', '.join(history)} AS fits(round_no, n_pairs, n_outside, slope, intercept)"
    )


def _inlier_predicate(fit: Row, deviations: float) -> str:
    distance = mahalanobis(*(literal(fit[name]) for name in _ELLIPSE_COLUMNS))
    return f"({distance} > {literal(float(deviations))}) IS NOT TRUE"
