"""Ranks, correlations, linear regression and confidence ellipses."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.sql import literal
from shelfmill.operators import charts, correlation, ellipse
from shelfmill.operators.correlation import (
    FieldPair,
    linear_fit,
    select_pairs,
    rank_fit,
    rank_pairs,
)
from shelfmill.operators.ranking import with_ranks
from shelfmill.operators.relational import keep_present, project, union_by_name
from shelfmill.operators.taxonomy import with_category
from shelfmill.plans.reports import (
    RATINGS,
    VOTES_AND_REVIEWS,
    YEARS,
    CorrelationReport,
    run_report,
)
from shelfmill.runtime import materialize, get_results_dir
from shelfmill.sources.tables import read_table, read_tables

PAGES_AND_PRICE = FieldPair("volume", "buy_price")
MAIN_NUMERIC_FIELDS = (
    "average_rating_club",
    "average_rating_shop",
    "buy_price",
    "reviews_count",
    "volume",
    "votes_count_shop",
)

_MOMENT_COLUMNS = ("mean_x", "mean_y", "var_x", "var_y", "cov_xy", "pearson")


def rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate shop and reader club ratings by rank, and publish the points and ellipse."""
    return _build_rank_report(spark, data_dir, RATINGS, "rating_correlation")


def year_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate release and writing years by rank, and publish the points and ellipse."""
    return _build_rank_report(spark, data_dir, YEARS, "year_correlation")


def votes_reviews_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate vote and review counts by rank, and publish the points and ellipse."""
    return _build_rank_report(
        spark, data_dir, VOTES_AND_REVIEWS, "votes_reviews_correlation"
    )


def correlation_report_raw(
    spark: SparkSession,
    data_dir: str,
    table: str = "books",
    field_pair: FieldPair = PAGES_AND_PRICE,
    ranked: bool = False,
) -> DataFrame:
    """Run the correlation report for any two fields (default: price vs. page count, unranked)."""
    df = read_table(spark, data_dir, table)
    output_dir = get_results_dir(spark, "correlation")
    summary = run_report(CorrelationReport(field_pair, ranked), df, output_dir)[
        "summary"
    ]
    return project(
        summary,
        "n_pairs",
        "spearman",
        *_MOMENT_COLUMNS,
        "slope",
        "intercept",
        "slope_stderr",
    )


def ordinal_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank release and writing years from 1 to n, breaking ties by ingestion order."""
    year_columns = ["date_release", "date_writing"]
    dated_books = project(
        keep_present(read_table(spark, data_dir, "books"), *year_columns),
        "seq",
        *year_columns,
    )
    return project(
        with_ranks(dated_books, year_columns, ["seq"]),
        *dated_books.columns,
        release_rank="date_release_ordinal",
        writing_rank="date_writing_ordinal",
    )


def average_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank both ratings, assigning tied values their average rank."""
    ranked = rank_pairs(_read_pairs(spark, data_dir, RATINGS))
    return project(ranked, "seq", "x", "y", x_rank="x_average", y_rank="y_average")


def fitted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of vote and review ranks with its fitted regression value."""
    books = read_table(spark, data_dir, "books")
    return CorrelationReport(VOTES_AND_REVIEWS).tables(books)["points"]


def confidence_ellipse(
    spark: SparkSession,
    data_dir: str,
    n_std: float = ellipse.DEFAULT_DEVIATIONS,
    n_points: int = ellipse.DEFAULT_POINTS,
) -> DataFrame:
    """Compute the outline of the ratings' covariance ellipse for both ranks and raw values."""
    pairs = _read_pairs(spark, data_dir, RATINGS)
    fits = {"raw": linear_fit(pairs), "rank": rank_fit(rank_pairs(pairs))}
    outlines = (
        ellipse.compute_outline(fit, n_std, n_points).selectExpr(
            f"{literal(basis)} AS basis", "*"
        )
        for basis, fit in fits.items()
    )
    return union_by_name(*outlines)


def ellipse_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books whose rating pair lies outside the covariance ellipse."""
    books = read_table(spark, data_dir, "books")
    return ellipse.find_outliers(select_pairs(books, RATINGS, ["seq", "book_key"]))


def ellipse_trimmed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on page count, iteratively removing outliers beyond 4 standard deviations."""
    return ellipse.fit_with_outlier_removal(
        _read_pairs(spark, data_dir, PAGES_AND_PRICE)
    )


def price_covariance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means, covariance and Pearson correlation of purchase price vs. each other price."""
    field_pairs = [
        FieldPair("buy_price", y)
        for y in ("subscr_price", "audio_price", "paper_price")
    ]
    pairs = correlation.stack_pairs(read_table(spark, data_dir, "books"), field_pairs)
    fits = correlation.with_field_names(linear_fit(pairs, ["couple"]), field_pairs)
    return fits.selectExpr("field_y AS y_field", "n_pairs", *_MOMENT_COLUMNS)


def price_fit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress price on page count separately for each release year."""
    dated_books = keep_present(read_table(spark, data_dir, "books"), "date_release")
    fits = linear_fit(
        select_pairs(dated_books, PAGES_AND_PRICE, ["date_release"]), ["date_release"]
    )
    return project(
        fits, "date_release", "n_pairs", "slope", "intercept", "pearson", "slope_stderr"
    )


def rating_correlation_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating correlation within each genre category."""
    books, genre_groups = read_tables(spark, data_dir, "books", "genre_groups")
    pairs = materialize(
        select_pairs(with_category(books, genre_groups), RATINGS, ["seq", "category"])
    )
    fits = rank_fit(rank_pairs(pairs, ["category"]), ["category"])
    return project(fits, "category", "n_pairs", "spearman", "slope", "intercept")


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Spearman correlations of the main numeric fields in a single scan."""
    field_pairs = [FieldPair(x, y) for x, y in combinations(MAIN_NUMERIC_FIELDS, 2)]
    pairs = correlation.stack_pairs(read_table(spark, data_dir, "books"), field_pairs)
    return correlation.with_field_names(
        correlation.spearman(pairs, ["couple"]), field_pairs
    ).drop("couple")


def rank_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin vote and review ranks into a 50 by 50 density grid."""
    return charts.rank_grid(_read_pairs(spark, data_dir, VOTES_AND_REVIEWS))


def sample_scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 2,000 rating pairs."""
    return charts.scatter_sample(_read_pairs(spark, data_dir, RATINGS))


def _read_pairs(spark: SparkSession, data_dir: str, field_pair: FieldPair) -> DataFrame:
    return select_pairs(read_table(spark, data_dir, "books"), field_pair)


def _build_rank_report(
    spark: SparkSession, data_dir: str, field_pair: FieldPair, name: str
) -> DataFrame:
    books = read_table(spark, data_dir, "books")
    output_dir = get_results_dir(spark, name)
    summary = run_report(CorrelationReport(field_pair), books, output_dir)["summary"]
    return project(
        summary, "n_pairs", "spearman", "slope", "intercept", rank_covariance="cov_xy"
    )
