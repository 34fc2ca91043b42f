"""Validate sketch estimates against exact results and the genre model against a holdout set."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfmill.operators.correlation import FieldPair, spearman
from shelfmill.operators.prediction import with_predicted_category
from shelfmill.operators.sketches import estimate_spearman, estimate_frequent_values
from shelfmill.queries import correlations, correlations_sql, estimates
from shelfmill.schema import BOOKS_SCHEMA
from tests import plain_queries
from tests.support import make_df, collect_rows, run_sql, read_table_rows, values


def test_approx_distinct_counts_are_within_tolerance(dataset):
    groups = defaultdict(list, all=read_table_rows(dataset.folder, "books"))
    for book in groups["all"]:
        groups[
            "unknown" if book["date_release"] is None else str(book["date_release"])
        ].append(book)
    actual = dataset.rows(estimates.approx_distinct_counts)
    assert sorted(row["release_year"] for row in actual) == sorted(groups)
    for row in actual:
        books = groups[row["release_year"]]
        assert row["n_rows"] == len(books)
        for column, estimate_column in [
            ("book_key", "keys_estimate"),
            ("author", "authors_estimate"),
        ]:
            exact_count = len({book[column] for book in books} - {None})
            assert abs(row[estimate_column] - exact_count) <= 0.03 * exact_count


def test_approx_frequent_authors_finds_heavy_hitters(dataset):
    books = read_table_rows(dataset.folder, "books")
    exact_counts = Counter(
        book["author"] for book in books if book["author"] is not None
    )
    actual = {
        row["author"]: row for row in dataset.rows(estimates.approx_frequent_authors)
    }
    assert {
        author
        for author, n in exact_counts.items()
        if n >= 0.002 * exact_counts.total()
    } <= set(actual)
    for author, row in actual.items():
        assert row["n_total"] == exact_counts.total()
        assert (
            abs(row["n_estimate"] - exact_counts[author])
            <= 0.001 * exact_counts.total()
            <= exact_counts[author]
        )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 = 1 THEN -2
        WHEN id % 1200 = 2 THEN -3 ELSE id END"""
    frequent_df = estimate_frequent_values(
        spark.range(600_000).selectExpr(f"string({value_expr}) AS v"), "v"
    )
    estimated_counts = dict(values(frequent_df, "v", "n_estimate"))
    assert estimated_counts == pytest.approx({"-1": 200_000, "-2": 2000}, abs=300)


def test_approx_price_quantiles_are_within_rank_error_bound(dataset):
    category_by_genre = plain_queries.categories(dataset.folder)
    prices_by_category = defaultdict(list)
    for book in read_table_rows(dataset.folder, "books"):
        if book["buy_price"] and book["genre"] in category_by_genre:
            prices_by_category[category_by_genre[book["genre"]]].append(
                book["buy_price"]
            )
    actual = dataset.rows(estimates.approx_price_quantiles)
    assert len(actual) == 6 * len(prices_by_category)
    for row in actual:
        sorted_prices, price = (
            sorted(prices_by_category[row["category"]]),
            row["price_estimate"],
        )
        ranks = range(
            bisect_left(sorted_prices, price) + 1,
            bisect_right(sorted_prices, price) + 1,
        )
        rank_error = min(
            abs(rank - row["percentile"] * len(sorted_prices) / 100) for rank in ranks
        )
        assert row["n_books"] == len(sorted_prices)
        assert rank_error <= 0.005 * len(sorted_prices) + 1


def test_spearman_estimates_are_within_tolerance(dataset):
    sql_by_pair = {
        "ratings": correlations_sql.RATING_CORRELATION,
        "votes_reviews": correlations_sql.VOTES_REVIEWS_CORRELATION,
        "years": correlations_sql.YEAR_CORRELATION,
    }
    actual = {row["pair_name"]: row for row in dataset.rows(estimates.approx_spearman)}
    for name, sql in sql_by_pair.items():
        (exact,) = run_sql(dataset.folder, sql)
        assert actual[name]["n_pairs"] == exact["n_pairs"]
        assert actual[name]["spearman_estimate"] == pytest.approx(
            exact["spearman"], abs=0.01
        )


@pytest.mark.parametrize(
    "x", ["sin(id) + id / 1e4", "if(id % 5000 = 0, id - 15000, 1)"]
)
def test_spearman_estimate_is_accurate_with_no_ties_or_many_ties(spark, x):
    pairs_df = spark.range(30_000).selectExpr(
        f"double({x}) AS x", f"cos({x}) + {x} / 3 AS y"
    )
    estimate = estimate_spearman(
        pairs_df, [FieldPair("x", "y", keep_zeros=True)]
    ).first()
    assert estimate.spearman_estimate == pytest.approx(
        spearman(pairs_df).first().spearman, abs=0.01
    )


def test_scatter_sample_matches_population_distribution(dataset):
    population_rows = run_sql(dataset.folder, correlations_sql.AVERAGE_RANKS)
    sample_rows = dataset.rows(correlations.sample_scatter_points)
    population, sample = (
        plain_queries.select_fields(rows, "seq", "x", "y")
        for rows in (population_rows, sample_rows)
    )
    assert (
        len(set(sample) & set(population)) == len(sample) == min(2000, len(population))
    )
    assert all(row["n_pairs"] == len(population) for row in sample_rows)
    for population_col, sample_col in zip(zip(*population), zip(*sample)):
        ecdfs = [
            np.searchsorted(sorted(col), population_col, "right") / len(col)
            for col in (population_col, sample_col)
        ]
        assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.06


def test_predicts_known_category_for_every_non_training_book(dataset):
    category_by_genre = plain_queries.categories(dataset.folder)
    labels = {
        b["seq"]: category_by_genre.get(b["genre"])
        for b in read_table_rows(dataset.folder, "books")
    }
    training_labels = {
        seq: labels.pop(seq) for seq in list(labels) if labels[seq] and seq % 5
    }
    predictions = dataset.rows(estimates.predict_category)
    assert sorted(
        plain_queries.select_fields(predictions, "seq", "category")
    ) == sorted(labels.items())
    assert {row["predicted_category"] for row in predictions} <= set(
        training_labels.values()
    )


@pytest.mark.parametrize("categories", [[], ["study"]])
def test_genre_model_handles_missing_text_and_fewer_than_two_classes(spark, categories):
    schema = {**BOOKS_SCHEMA, "category": "string"}
    training_df = make_df(spark, schema, [{"category": name} for name in categories])
    predictions_df = with_predicted_category(make_df(spark, schema, [{}]), training_df)
    assert values(predictions_df, "predicted_category") == (categories or [None])


def test_genre_model_beats_majority_baseline_and_is_deterministic(spark, sample_dir):
    first_run, second_run = (
        collect_rows(estimates.predict_category(spark, sample_dir)) for _ in range(2)
    )
    holdout = [row for row in first_run if row["role"] == "holdout"]
    n_correct = sum(row["category"] == row["predicted_category"] for row in holdout)
    n_majority = max(Counter(row["category"] for row in holdout).values())
    assert (n_correct - n_majority) / len(holdout) >= 0.25
    assert sorted(map(str, first_run)) == sorted(map(str, second_run))
