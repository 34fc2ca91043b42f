"""Leaderboards, frequency tables and genre categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.sql import literal, quoted
from shelfmill.operators import counting, taxonomy
from shelfmill.operators.relational import project, union_by_name
from shelfmill.plans import reports
from shelfmill.runtime import get_results_dir
from shelfmill.sources.tables import read_table, read_tables


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by book count, and publish the leaderboard and sunburst."""
    books = read_table(spark, data_dir, "books")
    output_dir = get_results_dir(spark, "top_authors")
    return reports.run_report(reports.TOP_AUTHORS, books, output_dir)["leaderboard"]


def top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 categories by book count, and publish the leaderboard and sunburst."""
    books, genre_groups = read_tables(spark, data_dir, "books", "genre_groups")
    output_dir = get_results_dir(spark, "top_genres")
    return reports.run_report(reports.TOP_GENRES, books, output_dir, genre_groups)[
        "leaderboard"
    ]


def top_release_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 years by release count, and publish the leaderboard and bar chart."""
    books = read_table(spark, data_dir, "books")
    output_dir = get_results_dir(spark, "top_years")
    return reports.run_report(reports.TOP_YEARS, books, output_dir)["leaderboard"]


def run_tasks_by_name(
    spark: SparkSession, data_dir: str, task_names: Sequence[str] = tuple(reports.TASKS)
) -> DataFrame:
    """Run the named tasks (default: all six), publish their tables and return one row per task."""
    books, genre_groups = read_tables(spark, data_dir, "books", "genre_groups")
    return reports.run_tasks(
        task_names, books, get_results_dir(spark, "tasks"), genre_groups
    )


def counting_report(
    spark: SparkSession,
    data_dir: str,
    table: str = "books",
    fields: Sequence[str] = ("rights", "translator", "age", "page_size"),
    k: int = counting.DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top k values per field. Ties sort in the field's native type, not as strings."""
    df = read_table(spark, data_dir, table)
    leaderboards = (
        counting.leaderboard(counting.count_by(df, field), field, k).selectExpr(
            f"{literal(field)} AS field",
            "rank",
            f"string({quoted(field)}) AS value",
            "n_books",
            "top_total",
            "title",
        )
        for field in fields
    )
    return union_by_name(*leaderboards)


def top_genres_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sunburst nodes for the top categories: a root with their total and one child each."""
    books, genre_groups = read_tables(spark, data_dir, "books", "genre_groups")
    return reports.TOP_GENRES.tables(books, genre_groups)["chart"]


def top_years_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bar chart series for the top release years, ordered by count."""
    return reports.TOP_YEARS.tables(read_table(spark, data_dir, "books"))["chart"]


def count_pooled_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each name across the author and translator columns."""
    books = read_table(spark, data_dir, "books")
    name_counts = counting.count_across_columns(books, ["author", "translator"], "name")
    return name_counts.withColumnRenamed("n_books", "n_cells")


def author_frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per author and rank all authors."""
    books = read_table(spark, data_dir, "books")
    return counting.rank_counts(counting.count_by(books, "author"), "author")


def top_authors_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by book count per category, with their share of its books."""
    books, genre_groups = read_tables(spark, data_dir, "books", "genre_groups")
    counts = taxonomy.count_by_category(books, genre_groups, "author")
    return counting.top_k_per_group(counts, "category", "author", 20)


def top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 tags by book count, with the distinct author count for each."""
    counts = counting.tag_counts(read_table(spark, data_dir, "books"))
    return counting.leaderboard(counts, "tag").drop("top_total", "title")


def map_genres_to_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each book to its category, or to an empty string if its genre is null or unmapped."""
    books, genre_groups = read_tables(spark, data_dir, "books", "genre_groups")
    mapped = taxonomy.with_category(books, genre_groups, keep_unmapped=True)
    return project(
        mapped, "seq", "book_key", "genre", category="coalesce(category, '')"
    )


def category_counts_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count books per category, both by all listed genres and by main genre."""
    return taxonomy.count_by_listed_category(
        *read_tables(spark, data_dir, "books", "genre_groups")
    )


def category_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the catalog by category and release year, with subtotals and a grand total."""
    return taxonomy.roll_up_by_category_year(
        *read_tables(spark, data_dir, "books", "genre_groups")
    )


def unmapped_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre labels missing from the taxonomy, each with a suggested category."""
    return taxonomy.suggest_categories(
        *read_tables(spark, data_dir, "books", "genre_groups")
    )
