"""Frequency tables and leaderboards.

A frequency table contains the counted column and ``n_books``. Counts use map-side partial
aggregation, so a hot key shuffles one row per input partition. Ties are broken by ascending value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.sql import listed, quoted
from shelfmill.functions.text import strip
from shelfmill.operators.joins import with_salt
from shelfmill.operators.ranking import with_row_number
from shelfmill.operators.relational import aggregate, extend, keep_present, project
from shelfmill.runtime import materialize

DEFAULT_TOP_K = 10


def count_by(df: DataFrame, *columns: str) -> DataFrame:
    """Count rows grouped by ``columns``, excluding rows where any of them is null."""
    return aggregate(keep_present(df, *columns), columns, n_books="count(*)")


def count_across_columns(
    df: DataFrame, columns: Sequence[str], output_column: str = "value"
) -> DataFrame:
    """Unpivot ``columns`` into ``output_column`` and count each non-null value."""
    return count_by(
        project(df, **{output_column: f"explode(array({listed(columns)}))"}),
        output_column,
    )


def rank_counts(counts: DataFrame, column: str) -> DataFrame:
    """Add a 1-based ``rank`` by descending count to every row of a frequency table."""
    with_sort_key = extend(materialize(counts), _negated="-n_books")
    ranked = with_row_number(with_sort_key, ["_negated", column], "rank")
    return project(ranked, "rank", *counts.columns)


def top_k(counts: DataFrame, column: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` rows with the highest counts, excluding any ties beyond the limit."""
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    return counts.orderBy(F.desc("n_books"), quoted(column)).limit(k)


def leaderboard(counts: DataFrame, column: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the :func:`top_k` rows with their ``rank``, summed count ``top_total`` and a ``title``."""
    # collect_list receives only the top k rows.
    entry = (
        f"struct(-n_books AS negated, {quoted(column)} AS value, struct(*) AS counted)"
    )
    top_entries = aggregate(
        top_k(counts, column, k),
        entries=f"sort_array(collect_list({entry}))",
        total="sum(n_books)",
    )
    return top_entries.selectExpr(
        "*", "posexplode(entries) AS (place, entry)"
    ).selectExpr(
        "place + 1 AS rank",
        "entry.counted.*",
        "total AS top_total",
        "concat('Top-', size(entries)) AS title",
    )


def top_k_per_group(
    counts: DataFrame, group: str, column: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` rows per group, with their ``rank`` and ``share`` of the group total.

    To handle skew, groups are first ranked per salt, so the final task for a group receives at
    most k rows per salt. This step is skipped for k up to the window group limit threshold (1,000
    by default), where Spark already applies the rank limit within each partition.
    """

    def select_top_k(df: DataFrame, *by: str) -> DataFrame:
        window = f"PARTITION BY {listed(by)} ORDER BY n_books DESC, {quoted(column)}"
        return extend(df, rank=f"row_number() OVER ({window})").where(f"rank <= {k}")

    candidates = counts
    if k > int(
        counts.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        candidates = select_top_k(with_salt(counts, [column]), group, "_salt").drop(
            "rank", "_salt"
        )
    top_rows = select_top_k(candidates, group)
    totals = aggregate(counts, [group], _total="sum(n_books)")
    joined = top_rows.join(totals, group)
    return project(joined, group, "rank", column, "n_books", share="n_books / _total")


def tag_counts(books: DataFrame) -> DataFrame:
    """Count books and distinct authors per trimmed, non-empty tag, deduplicating tags per book."""
    tags_expr = f"explode(array_distinct(transform(tags_all, item -> {strip('item')})))"
    book_tags = project(books, "author", tag=tags_expr).where("tag != ''")
    per_author = aggregate(book_tags, ["tag", "author"], n_books="count(*)")
    return aggregate(
        per_author, ["tag"], n_books="sum(n_books)", n_authors="count(author)"
    )
