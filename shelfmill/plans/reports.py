"""The two report templates and the six standard tasks built from them.

A report is a set of named tables. The first is the main result; the others hold its chart data.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfmill.functions.sql import literal, quoted
from shelfmill.operators import charts, correlation, ellipse
from shelfmill.operators.correlation import FieldPair
from shelfmill.operators.counting import DEFAULT_TOP_K, count_by, leaderboard
from shelfmill.operators.relational import (
    aggregate,
    align_to_schema,
    extend,
    project,
    union_by_name,
)
from shelfmill.operators.taxonomy import count_by_category
from shelfmill.runtime import materialize, run_concurrently
from shelfmill.sources.folders import OutputFolder

Tables = dict[str, DataFrame]

_OVERVIEW_SCHEMA = {
    "task_name": "string",
    "n_input": "bigint",
    "top_total": "bigint",
    "spearman": "double",
}


@dataclass(frozen=True)
class CountingReport:
    """Report the ``k`` most frequent values of a column in the tables ``leaderboard`` and ``chart``.

    With ``by_taxonomy``, genres are first mapped to their groups in the column ``category``.
    """

    column: str
    k: int = DEFAULT_TOP_K
    caption: str = "Total"
    chart: Callable[[DataFrame, str, str], DataFrame] = charts.sunburst
    by_taxonomy: bool = False

    def tables(self, df: DataFrame, taxonomy: DataFrame | None = None) -> Tables:
        top_k_df = materialize(
            leaderboard(self._counts(df, taxonomy), self.column, self.k)
        )
        return {
            "leaderboard": top_k_df,
            "chart": self.chart(top_k_df, self.column, self.caption),
        }

    def overview(
        self, tables: Tables, df: DataFrame, taxonomy: DataFrame | None
    ) -> DataFrame:
        if self.by_taxonomy:
            input_counts = project(self._counts(df, taxonomy), used="n_books")
        else:
            input_counts = aggregate(df, used=f"count({quoted(self.column)})")
        top_k_counts = project(tables["leaderboard"], kept="n_books")
        return aggregate(
            union_by_name(input_counts, top_k_counts),
            n_input="coalesce(sum(used), 0)",
            top_total="coalesce(sum(kept), 0)",
        )

    def _counts(self, df: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
        if not self.by_taxonomy:
            return count_by(df, self.column)
        if taxonomy is None:
            raise ValueError("Counting by genre group needs a taxonomy")
        return count_by_category(df, taxonomy)


@dataclass(frozen=True)
class CorrelationReport:
    """Report the correlation of two fields in the tables ``summary``, ``points`` and ``ellipse``.

    The coefficient is always Spearman's. The line and the ellipse are fitted to ordinal ranks, or
    to the raw values if ``ranked`` is false. The input needs a unique ``seq`` to break ties.
    """

    couple: FieldPair
    ranked: bool = True
    deviations: float = ellipse.DEFAULT_DEVIATIONS
    ellipse_points: int = ellipse.DEFAULT_POINTS

    def tables(self, df: DataFrame, taxonomy: DataFrame | None = None) -> Tables:
        pairs = correlation.select_pairs(df, self.couple)
        if self.ranked:
            ranks = materialize(correlation.rank_pairs(pairs).drop("x", "y"))
            summary = correlation.rank_fit(ranks)
            points = project(ranks, "seq", x_rank="x_ordinal", y_rank="y_ordinal")
            x_col = "x_rank"
        else:
            fit = correlation.linear_fit(pairs)
            summary = correlation.with_spearman(fit, correlation.spearman(pairs))
            points, x_col = pairs, "x"
        summary = materialize(summary)
        return {
            "summary": summary,
            "points": correlation.with_fitted_value(points, summary, x_col),
            "ellipse": ellipse.compute_outline(
                summary, self.deviations, self.ellipse_points
            ),
        }

    def overview(
        self, tables: Tables, df: DataFrame, taxonomy: DataFrame | None
    ) -> DataFrame:
        return project(tables["summary"], n_input="n_pairs", spearman="spearman")


RATINGS = FieldPair("average_rating_shop", "average_rating_club")
YEARS = FieldPair("date_release", "date_writing", keep_zeros=True)
VOTES_AND_REVIEWS = FieldPair("votes_count_shop", "reviews_count")

# The captions read "Total number of books for the chosen authors", "genres" and "years".
TOP_AUTHORS = CountingReport("author", 20, "Общее количество книг по выбранным авторам")
TOP_GENRES = CountingReport(
    "category", 10, "Общее количество книг по выбранным жанрам", by_taxonomy=True
)
TOP_YEARS = CountingReport(
    "date_release", 5, "Общее количество книг по выбранным годам", charts.bars
)

TASKS: Mapping[str, CountingReport | CorrelationReport] = {
    "get_authors_with_most_books": TOP_AUTHORS,
    "get_more_popular_genres": TOP_GENRES,
    "count_books_by_year": TOP_YEARS,
    "calculate_ratings_rank_correlation": CorrelationReport(RATINGS),
    "correlation_date_release_and_date_writing": CorrelationReport(YEARS),
    "correlation_count_of_marks_and_count_of_comments": CorrelationReport(
        VOTES_AND_REVIEWS
    ),
}


def run_report(
    report: CountingReport | CorrelationReport,
    df: DataFrame,
    path: str,
    taxonomy: DataFrame | None = None,
) -> Tables:
    """Compute a report and publish its tables to ``path``, replacing the previous run's output."""
    tables = report.tables(df, taxonomy)
    OutputFolder(df.sparkSession, path).publish(tables)
    return tables


def publish_tasks(
    task_names: Sequence[str],
    books: DataFrame,
    output_dir: str,
    taxonomy: DataFrame | None = None,
) -> dict[str, Tables]:
    """Run the named standard tasks concurrently, publishing each to ``<output_dir>/<name>``."""
    unknown_tasks = sorted(set(task_names) - set(TASKS))
    if unknown_tasks or not task_names:
        raise ValueError(
            f"Unknown tasks {unknown_tasks}; choose at least one of {list(TASKS)}"
        )
    genre_tasks = [name for name in task_names if TASKS[name] is TOP_GENRES]
    if genre_tasks and taxonomy is None:
        raise ValueError(f"The task {genre_tasks[0]} needs a taxonomy")
    jobs = {
        name: partial(run_report, TASKS[name], books, f"{output_dir}/{name}", taxonomy)
        for name in task_names
    }
    return dict(zip(jobs, run_concurrently(books.sparkSession, *jobs.values())))


def run_tasks(
    task_names: Sequence[str],
    books: DataFrame,
    output_dir: str,
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`publish_tasks` and return one overview row per ``task_name``.

    Each row has ``n_input`` and either ``top_total`` or ``spearman``.
    """
    overviews = (
        extend(TASKS[name].overview(tables, books, taxonomy), task_name=literal(name))
        for name, tables in publish_tasks(
            task_names, books, output_dir, taxonomy
        ).items()
    )
    return align_to_schema(union_by_name(*overviews), _OVERVIEW_SCHEMA)
