"""Formulas over a row of moments: ``n_pairs``, ``mean_x``, ``mean_y``, ``var_x``, ``var_y`` and
``cov_xy``.

Undefined statistics are null. Spark's built-in ``corr`` raises on a constant column in ANSI
mode, so the formulas use ``try_divide``.
"""

# Below this, 1 - r² is floating-point noise and the points are treated as collinear.
COLLINEAR_TOLERANCE = 1e-12


def correlation(covariance: str, variance_x: str, variance_y: str) -> str:
    """Compute Pearson's r, clamped to [-1, 1] to guard against floating-point error."""
    ratio = f"try_divide({covariance}, sqrt({variance_x} * {variance_y}))"
    return f"if(abs({ratio}) > 1, sign({ratio}), {ratio})"


def covariance(x: str, y: str) -> str:
    """Build a sample covariance aggregate that is exactly 0 if either column is constant.

    Merging partial means introduces rounding error that would otherwise look like real variation.
    """
    is_constant = f"min({x}) = max({x}) OR min({y}) = max({y})"
    return f"if(count(*) > 1 AND ({is_constant}), 0D, covar_samp({x}, {y}))"


def mahalanobis(mean_x: str, mean_y: str, var_x: str, var_y: str, r: str) -> str:
    """Compute the Mahalanobis distance of (``x``, ``y``) from the means; null if undefined."""
    z_x = f"((x - {mean_x}) / sqrt({var_x}))"
    z_y = f"((y - {mean_y}) / sqrt({var_y}))"
    unexplained_var = f"(1 - {r} * {r})"
    distance = f"sqrt(pow({z_x} - {r} * {z_y}, 2) / {unexplained_var} + {z_y} * {z_y})"
    return f"if({unexplained_var} > {COLLINEAR_TOLERANCE}, {distance}, NULL)"


PEARSON = correlation("cov_xy", "var_x", "var_y")
SLOPE = "try_divide(cov_xy, var_x)"
INTERCEPT = f"mean_y - {SLOPE} * mean_x"
SLOPE_STDERR = (
    f"sqrt(try_divide((1 - pow({PEARSON}, 2)) * var_y, var_x * (n_pairs - 2)))"
)
