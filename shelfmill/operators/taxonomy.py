"""Map genre labels to categories using a caller-supplied taxonomy table.

A taxonomy has ``genre_label``, ``category`` and ``priority``. Labels match exactly, and a label
listed under several categories maps to the one with the lowest ``priority`` value. For simple
counts, books are pre-aggregated before the join with the taxonomy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmill.operators.counting import count_by
from shelfmill.operators.dedup import first_per_key
from shelfmill.operators.joins import lookup
from shelfmill.operators.relational import (
    aggregate,
    extend,
    keep_present,
    project,
    roll_up,
    union_by_name,
)
from shelfmill.runtime import fits_broadcast


def build_category_lookup(taxonomy: DataFrame, label: str = "genre") -> DataFrame:
    """Return one row per label with its ``category``. ``label`` names the output label column."""
    labels = project(taxonomy, "category", "priority", **{label: "genre_label"})
    if fits_broadcast(labels):
        # A single partition avoids a shuffle, and a table this small will be broadcast anyway.
        labels = labels.coalesce(1)
    return aggregate(
        labels, [label], category="min_by(category, struct(priority, category))"
    )


def with_category(
    df: DataFrame,
    taxonomy: DataFrame,
    *,
    keep_unmapped: bool = False,
    label: str = "genre",
    spread_by: Sequence[str] = ("seq",),
) -> DataFrame:
    """Add ``category`` by ``label``. Unmapped rows are dropped, or null with ``keep_unmapped``."""
    how = "left" if keep_unmapped else "inner"
    return lookup(
        df, build_category_lookup(taxonomy, label), [label], how, spread_by=spread_by
    )


def count_by_category(
    books: DataFrame, taxonomy: DataFrame, *extra_keys: str
) -> DataFrame:
    """Count books by category and non-null ``extra_keys``, dropping unmapped genres."""
    genre_counts = count_by(books, "genre", *extra_keys)
    mapped_df = with_category(genre_counts, taxonomy, spread_by=["genre", *extra_keys])
    return aggregate(mapped_df, ["category", *extra_keys], n_books="sum(n_books)")


def count_by_listed_category(books: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Count books per category by main genre, by any listed genre, and by a listed genre only."""
    zero_counts = project(taxonomy, "category", n_books="0L")
    return aggregate(
        union_by_name(_categories_per_combination(books, taxonomy), zero_counts),
        ["category"],
        n_main="sum(if(is_main, n_books, 0))",
        n_listed="sum(if(is_listed, n_books, 0))",
        n_listed_only="sum(if(is_listed AND NOT is_main, n_books, 0))",
    )


def roll_up_by_category_year(books: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Roll up book count, distinct author count and mean rating by category and release year.

    ``level`` is 2 for a category and year, 1 for a category subtotal and 0 for the grand total.
    """
    dated_books = project(
        keep_present(books, "date_release"),
        "seq",
        "genre",
        "date_release",
        "author",
        rating="nullif(average_rating_shop, 0)",
    )
    totals = roll_up(
        with_category(dated_books, taxonomy),
        ["category", "date_release"],
        level="2 - grouping(category) - grouping(date_release)",
        n_books="count(*)",
        n_authors="count(DISTINCT author)",
        mean_rating="avg(rating)",
    )
    return totals.selectExpr(
        "level",
        "coalesce(category, 'all') AS category",
        "coalesce(string(date_release), 'all') AS release_year",
        "n_books",
        "n_authors",
        "mean_rating",
    )


def suggest_categories(books: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """For each unmapped genre, suggest the category that the most of its books are listed under."""
    genres = project(keep_present(books, "genre"), "seq", "genre", "genres_all")
    unmapped_df = with_category(genres, taxonomy, keep_unmapped=True).where(
        "category IS NULL"
    )
    candidates = _categories_per_combination(unmapped_df, taxonomy)
    votes = aggregate(candidates, ["genre", "category"], n_votes="sum(n_books)")
    top_categories = first_per_key(
        extend(votes, _negated="-n_votes"), ["genre"], ["_negated", "category"]
    )
    return project(
        count_by(unmapped_df, "genre").join(top_categories, "genre", "left"),
        "genre",
        "n_books",
        suggested_category="category",
        n_votes="coalesce(n_votes, 0)",
    )


def _categories_per_combination(books: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return one row per (``genre``, ``genres_all``, ``category``), with ``n_books``.

    ``is_main`` and ``is_listed`` flag where the category occurs. Genre combinations repeat, so
    pre-aggregating them keeps shuffle size from growing with the catalog.
    """
    group_keys = ["genre", "genres_all"]
    labels = aggregate(books, group_keys, n_books="count(*)").selectExpr(
        "*",
        "posexplode(concat(array(genre), coalesce(genres_all, array()))) AS (place, label)",
    )
    return aggregate(
        with_category(labels, taxonomy, label="label", spread_by=group_keys),
        [*group_keys, "n_books", "category"],
        is_main="min(place) = 0",
        is_listed="max(place) > 0",
    )
