"""Approximate statistics and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.sql import literal
from shelfmill.operators import prediction, sketches
from shelfmill.operators.relational import extend, keep_nonzero, project, union_by_name
from shelfmill.operators.taxonomy import with_category
from shelfmill.plans.reports import RATINGS, VOTES_AND_REVIEWS, YEARS
from shelfmill.runtime import new_temp_dir
from shelfmill.sources.tables import read_table, read_tables


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the three standard rank correlations to within 0.01 without sorting the catalog."""
    field_pairs = {
        "ratings": RATINGS,
        "votes_reviews": VOTES_AND_REVIEWS,
        "years": YEARS,
    }
    estimates = sketches.estimate_spearman(
        read_table(spark, data_dir, "books"), list(field_pairs.values())
    )
    pair_name_expr = (
        f"array({', '.join(map(literal, field_pairs))})[couple] AS pair_name"
    )
    return estimates.selectExpr(pair_name_expr, "n_pairs", "spearman_estimate")


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct books and authors per release year and overall from saved HLL sketches."""
    books = read_table(spark, data_dir, "books")
    path = new_temp_dir(spark, "year_summaries")
    yearly_sketches = sketches.build_hll_sketches(
        books, ["date_release"], ["book_key", "author"]
    )
    yearly_sketches.write.parquet(path)
    saved_sketches = spark.read.schema(yearly_sketches.schema).parquet(path)
    all_sketches = union_by_name(
        extend(
            saved_sketches, release_year="coalesce(string(date_release), 'unknown')"
        ),
        extend(sketches.merge_hll_sketches(saved_sketches), release_year="'all'"),
    )
    return project(
        all_sketches,
        "release_year",
        "n_rows",
        keys_estimate=sketches.distinct_estimate_expr("book_key"),
        authors_estimate=sketches.distinct_estimate_expr("author"),
    )


def approx_frequent_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which authors have at least 0.2% of the books, without counting every author."""
    return sketches.estimate_frequent_values(
        read_table(spark, data_dir, "books"), "author", 0.002
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of the purchase price for each genre category."""
    books, genre_groups = read_tables(spark, data_dir, "books", "genre_groups")
    priced_books = with_category(keep_nonzero(books, "buy_price"), genre_groups)
    quantiles = sketches.estimate_quantiles(
        priced_books, ["category"], "buy_price", [10, 25, 50, 75, 90, 99]
    )
    return project(
        quantiles,
        "category",
        "percentile",
        n_books="n_values",
        price_estimate="estimate",
    )


def predict_club_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the reader club rating from the shop rating and the log of the shop vote count."""
    books = read_table(spark, data_dir, "books")
    features = project(
        keep_nonzero(books, "average_rating_shop").where("votes_count_shop > 0"),
        "seq",
        club="nullif(average_rating_club, 0)",
        shop="average_rating_shop",
        votes="ln(votes_count_shop)",
    )
    predictions = prediction.with_regression_estimate(
        features, "club", "shop", "votes", "predicted_rating"
    )
    return predictions.selectExpr(
        "seq", "club IS NOT NULL AS is_training", "predicted_rating"
    )


def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the genre category of unlabelled books and of a 20% holdout of labelled books."""
    books, genre_groups = read_tables(spark, data_dir, "books", "genre_groups")
    texts = project(
        books, "seq", "genre", "book_name", "annotation", "description", "tags_all"
    )
    dataset = extend(
        with_category(texts, genre_groups, keep_unmapped=True),
        role="""CASE WHEN category IS NULL THEN 'unlabelled'
            WHEN seq % 5 = 0 THEN 'holdout' ELSE 'training' END""",
    )
    predictions = prediction.with_predicted_category(
        dataset.where("role != 'training'"), dataset.where("role = 'training'")
    )
    return project(predictions, "seq", "role", "category", "predicted_category")
