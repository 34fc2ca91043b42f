"""DuckDB reference SQL for :mod:`shelfmill.queries.correlations`."""

from itertools import combinations

from shelfmill.queries.common_sql import (
    CATEGORIZED_BOOKS,
    PEARSON,
    RATING_PAIRS,
    SPEARMAN,
    VOTE_PAIRS,
    YEAR_PAIRS,
    line,
    pairs,
    ranked,
)

_RANK_REGRESSION = line("x_ordinal", "y_ordinal")
_MOMENTS = f"""avg(x) AS mean_x, avg(y) AS mean_y, var_samp(x) AS var_x, var_samp(y) AS var_y,
    covar_samp(x, y) AS cov_xy, {PEARSON} AS pearson"""
_SLOPE_STDERR = f"""CASE WHEN count(*) > 2 AND {PEARSON} IS NOT NULL THEN
    sqrt(greatest(1 - corr(x, y) ^ 2, 0) * var_samp(y) / var_samp(x) / (count(*) - 2))
    END AS slope_stderr"""


def _rank_report_sql(pairs_sql: str) -> str:
    return f"""
        SELECT count(*) AS n_pairs, {SPEARMAN} AS spearman, {_RANK_REGRESSION},
            covar_samp(x_ordinal, y_ordinal) AS rank_covariance
        FROM {ranked(pairs_sql)}"""


RATING_CORRELATION = _rank_report_sql(RATING_PAIRS)

YEAR_CORRELATION = _rank_report_sql(YEAR_PAIRS)

VOTES_REVIEWS_CORRELATION = _rank_report_sql(VOTE_PAIRS)

CORRELATION_REPORT_RAW = f"""
    SELECT count(*) AS n_pairs, {SPEARMAN} AS spearman, {_MOMENTS},
        {line("x", "y")}, {_SLOPE_STDERR}
    FROM {ranked(pairs("volume", "buy_price"))}"""

ORDINAL_RANKS = f"""
    SELECT seq, date_release, date_writing, x_ordinal AS release_rank, y_ordinal AS writing_rank
    FROM {ranked(YEAR_PAIRS)}"""

AVERAGE_RANKS = f"""
    SELECT seq, x, y, x_average AS x_rank, y_average AS y_rank FROM {ranked(RATING_PAIRS)}"""

FITTED_VALUES = f"""
    WITH points AS {ranked(VOTE_PAIRS)}, fit AS (SELECT {_RANK_REGRESSION} FROM points)
    SELECT seq, x_ordinal AS x_rank, y_ordinal AS y_rank,
        (SELECT slope FROM fit) * x_ordinal + (SELECT intercept FROM fit) AS y_hat
    FROM points"""

CONFIDENCE_ELLIPSE = f"""
    WITH points AS (
        SELECT 'raw' AS basis, x, y FROM {RATING_PAIRS}
        UNION ALL SELECT 'rank', x_ordinal, y_ordinal FROM {ranked(RATING_PAIRS)}),
    shapes AS (SELECT basis, {_MOMENTS} FROM points GROUP BY basis),
    axes AS (
        SELECT *, sqrt(abs(1 + pearson)) * cos(2 * pi() * point_no / 99) AS a,
            sqrt(abs(1 - pearson)) * sin(2 * pi() * point_no / 99) AS b
        FROM (SELECT *, unnest(range(100))::INTEGER AS point_no FROM shapes)
        WHERE pearson IS NOT NULL)
    SELECT basis, point_no, mean_x + 1.96 * sqrt(var_x) * (a - b) / sqrt(2) AS x,
        mean_y + 1.96 * sqrt(var_y) * (a + b) / sqrt(2) AS y
    FROM axes"""

ELLIPSE_OUTLIERS = f"""
    WITH scaled AS (
        SELECT seq, book_key, x, y, corr(x, y) OVER () AS r,
            (x - avg(x) OVER ()) / stddev_samp(x) OVER () AS u,
            (y - avg(y) OVER ()) / stddev_samp(y) OVER () AS v
        FROM {RATING_PAIRS})
    SELECT seq, book_key, x, y, sqrt(abs((u * u - 2 * r * u * v + v * v) / (1 - r * r))) AS distance
    FROM scaled WHERE isfinite(r) AND 1 - r * r > 1e-12 AND distance > 1.96"""

PRICE_COVARIANCE_SUMMARY = " UNION ALL ".join(
    f"SELECT '{y}' AS y_field, count(*) AS n_pairs, {_MOMENTS} FROM {pairs('buy_price', y)}"
    for y in ("subscr_price", "audio_price", "paper_price")
)

PRICE_FIT_BY_YEAR = f"""
    SELECT date_release, count(*) AS n_pairs, {line("x", "y")},
        {PEARSON} AS pearson, {_SLOPE_STDERR}
    FROM {pairs("volume", "buy_price")} WHERE date_release IS NOT NULL GROUP BY date_release"""

_CATEGORIZED_RATINGS = pairs(
    "average_rating_shop", "average_rating_club", CATEGORIZED_BOOKS
)

RATING_CORRELATION_BY_CATEGORY = f"""
    SELECT category, count(*) AS n_pairs, {SPEARMAN} AS spearman, {_RANK_REGRESSION}
    FROM {ranked(_CATEGORIZED_RATINGS, "category")}
    GROUP BY category"""

_MAIN_NUMERIC_FIELDS = "average_rating_club average_rating_shop buy_price reviews_count volume votes_count_shop"

SPEARMAN_MATRIX = " UNION ALL ".join(
    f"""SELECT '{x}' AS field_x, '{y}' AS field_y, count(*) AS n_pairs, {SPEARMAN} AS spearman
    FROM {ranked(pairs(x, y))}"""
    for x, y in combinations(_MAIN_NUMERIC_FIELDS.split(), 2)
)

RANK_SCATTER_GRID = f"""
    SELECT ((x_ordinal - 1) * 50 // n)::INTEGER AS x_cell,
        ((y_ordinal - 1) * 50 // n)::INTEGER AS y_cell,
        count(*) AS n_pairs, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
    FROM (SELECT *, count(*) OVER () AS n FROM {ranked(VOTE_PAIRS)}) GROUP BY ALL"""
