"""Streaming reports that are updated as rows arrive.

After each batch, a monitor publishes its table to ``output`` with the batch ID as the version.
An output directory must therefore be used with only one checkpoint.

A batch that may be read twice is materialized first: every read would rewrite the stream's state.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfmill.operators.correlation import (
    FieldPair,
    joint_linear_fit,
    joint_spearman,
    joint_table,
    select_pairs,
    with_spearman,
)
from shelfmill.operators.counting import DEFAULT_TOP_K, count_by, leaderboard
from shelfmill.operators.pages import with_fetch_status
from shelfmill.operators.relational import (
    aggregate,
    extend,
    keep_present,
    project,
    union_by_name,
)
from shelfmill.operators.taxonomy import with_category
from shelfmill.runtime import materialize
from shelfmill.shop import DEFAULT_SHOP, Shop
from shelfmill.sources.folders import OutputFolder
from shelfmill.streaming.batches import deduplicate_stream, for_each_batch


def track_leaderboard(
    stream: DataFrame,
    column: str,
    output: OutputFolder,
    checkpoint: str,
    k: int = DEFAULT_TOP_K,
) -> DataStreamWriter:
    """Publish ``leaderboard``: the ``k`` most frequent values of ``column`` so far.

    The state store counts every value. Counts only increase, so the new top ``k`` come from the
    previous top ``k`` and the values updated in the batch, and no batch reads the full state.
    """

    def process_batch(updated_counts: DataFrame, batch_id: int) -> None:
        candidates = _union_previous_version(
            updated_counts, output, "leaderboard", batch_id
        )
        counts = aggregate(candidates, [column], n_books="max(n_books)")
        output.publish({"leaderboard": leaderboard(counts, column, k)}, batch_id)

    return for_each_batch(count_by(stream, column), process_batch, checkpoint, "update")


def track_categories(
    books: DataFrame, taxonomy: DataFrame, output: OutputFolder, checkpoint: str
) -> DataStreamWriter:
    """Publish ``counts``: distinct books per category, based on each book's first record.

    Books with a missing or unmapped genre are counted under the empty string.
    """

    def process_batch(new_books: DataFrame, batch_id: int) -> None:
        genre_counts = materialize(aggregate(new_books, ["genre"], n_books="count(*)"))
        categorized_df = with_category(
            genre_counts, taxonomy, keep_unmapped=True, spread_by=["genre"]
        )
        increments = project(
            categorized_df, "n_books", category="coalesce(category, '')"
        )
        totals = _compute_running_totals(
            increments, "category", ["n_books"], output, batch_id
        )
        output.publish({"counts": totals}, batch_id)

    distinct_books = deduplicate_stream(
        project(books, "book_key", "seq", "genre"), "book_key", ["seq"]
    )
    return for_each_batch(distinct_books, process_batch, checkpoint, "update")


def track_correlation(
    stream: DataFrame, field_pair: FieldPair, output: OutputFolder, checkpoint: str
) -> DataStreamWriter:
    """Publish ``summary``: the exact Spearman coefficient and the linear fit on raw values so far.

    A new pair shifts the ranks of earlier ones, so the state is the joint frequency table of the
    two fields. It grows with the number of distinct values, not with the row count.
    """

    def process_batch(state_df: DataFrame, batch_id: int) -> None:
        joint_counts = materialize(state_df)
        summary = with_spearman(
            joint_linear_fit(joint_counts), joint_spearman(joint_counts)
        )
        output.publish({"summary": summary}, batch_id)

    pairs = select_pairs(stream, field_pair, carry=())
    return for_each_batch(joint_table(pairs), process_batch, checkpoint, "complete")


def track_fetch_health(
    pages: DataFrame, output: OutputFolder, checkpoint: str, shop: Shop = DEFAULT_SHOP
) -> DataStreamWriter:
    """Publish ``counts``: fetches, failures and captcha blocks per UTC day.

    There is no watermark: each fetch is counted once, on its event date, however late it arrives.
    """

    def process_batch(new_fetches: DataFrame, batch_id: int) -> None:
        increments = project(
            new_fetches,
            "fetch_day",
            n_fetches="1L",
            n_failed="bigint(is_failed)",
            n_blocked="bigint(is_blocked)",
        )
        totals = _compute_running_totals(
            increments, "fetch_day", increments.columns[1:], output, batch_id
        )
        output.publish(
            {"counts": extend(totals, blocked_share="n_blocked / n_fetches")}, batch_id
        )

    fetches = project(
        with_fetch_status(keep_present(pages, "fetched_at"), shop),
        "seq",
        "is_failed",
        "is_blocked",
        fetch_day="date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400)))",
    )
    return for_each_batch(
        deduplicate_stream(fetches, "seq", ["seq"]), process_batch, checkpoint, "update"
    )


def _union_previous_version(
    df: DataFrame, output: OutputFolder, table_name: str, batch_id: int
) -> DataFrame:
    return union_by_name(df, output.read(table_name, batch_id - 1)) if batch_id else df


def _compute_running_totals(
    increments: DataFrame,
    key: str,
    count_cols: Sequence[str],
    output: OutputFolder,
    batch_id: int,
) -> DataFrame:
    combined_df = _union_previous_version(increments, output, "counts", batch_id)
    return aggregate(
        combined_df, [key], **{name: f"sum({name})" for name in count_cols}
    )
