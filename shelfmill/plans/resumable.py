"""Link list ingestion that can resume after being stopped or crashing at any point.

Lines are processed in batches. Each batch writes its books, then publishes its log and the new
offsets together. If it fails in between, the next run reprocesses the same lines and uses the
books' provenance to detect that those lines added them in this pass of this ingestion job. As a
result, no book or log entry is lost or duplicated.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfmill.functions.sql import literal
from shelfmill.operators.dedup import first_per_key
from shelfmill.operators.joins import lookup
from shelfmill.operators.page_index import PageIndex, read_selected_pages
from shelfmill.operators.pages import with_book_key
from shelfmill.operators.ranking import with_row_number
from shelfmill.operators.records import parse_pages
from shelfmill.operators.relational import (
    aggregate,
    extend,
    keep_present,
    project,
    union_by_name,
)
from shelfmill.plans.load import Load
from shelfmill.plans.progress import Progress
from shelfmill.runtime import materialize, stored, run_concurrently
from shelfmill.sources.link_lists import (
    LINE_DIGEST_EXPR,
    validate_checkpoints,
    reset_checkpoints,
    read_incremental,
)

LINES_PER_BATCH = 1_000_000

_LINE_KEY_COLUMNS = ["file_id", "pass_no", "line_no"]


class IngestResult(NamedTuple):
    """The number of books a run wrote and whether it processed all of its input."""

    n_stored: int
    is_finished: bool


def ingest_uploads(
    paths: Sequence[str],
    book_pages: DataFrame | PageIndex,
    load: Load,
    progress: Progress,
    *,
    start_index: int = -1,
    **options,
) -> IngestResult:
    """Run :func:`collect_resumably` on text files without copying already processed splits again."""
    known_splits = progress.splits() if start_index < 0 else progress.splits().limit(0)
    lines, checkpoints, splits = read_incremental(
        progress.bookmarks(), known_splits, *paths
    )
    progress.save_splits(splits)
    return collect_resumably(
        lines,
        book_pages,
        load,
        progress,
        start_index=start_index,
        bookmarks=checkpoints,
        **options,
    )


def collect_resumably(
    link_lines: DataFrame,
    book_pages: DataFrame | PageIndex,
    load: Load,
    progress: Progress,
    *,
    start_index: int = -1,
    bookmarks: DataFrame | None = None,
    lines_per_slice: int = LINES_PER_BATCH,
    should_stop: Callable[[], bool] = lambda: False,
) -> IngestResult:
    """Load the books referenced by ``link_lines``, resuming each file from its checkpoint.

    Files are ordered by ``file_no`` if present, otherwise by ``file_id``. A file whose processed
    prefix has changed is read from the start. Callers that have already validated this can pass the
    resulting checkpoints as ``bookmarks`` and omit the lines before them. A non-negative
    ``start_index`` overrides all offsets. ``should_stop`` is checked between batches.

    A run that resumes a file never clears the catalog, since it would not reprocess the earlier
    lines. Page and catalog lookups happen once per run, not once per batch.
    """
    if start_index >= 0:
        bookmarks = reset_checkpoints(progress.bookmarks(), link_lines, start_index)
    elif bookmarks is None:
        bookmarks = validate_checkpoints(progress.bookmarks(), link_lines)
    clear = load.clear and (
        start_index >= 0 or bookmarks.where("next_line > 0").isEmpty()
    )
    load = replace(load, clear=clear).begin()
    progress.begin(bookmarks, reopen_others=clear)

    run_no = progress.n_runs() + 1
    index = PageIndex.of(book_pages, load.shop)
    lines = _get_pending_lines(link_lines, progress, load)
    batch_columns = {
        "run_no": str(run_no),
        "slice": f"(place - 1) DIV {lines_per_slice}",
    }
    lines = materialize(extend(lines, **batch_columns))
    unique_links = first_per_key(lines.where("book_key != ''"), ["book_key"], ["place"])
    keys_to_load = load.wanted(unique_links).join(
        index.first_pages(), "book_key", "left"
    )
    seq_expr = f"{load.catalog.table.next_seq()}L + place"
    collect_id = literal(progress.collect_id())
    keys_to_load = materialize(
        extend(keys_to_load, seq=seq_expr, collect_id=collect_id)
    )
    # A crashed run is either the last run that saved progress or the one after it.
    is_recent = f"collect_id = {collect_id} AND run_no >= {run_no - 1} AND {not clear}"
    pages = read_selected_pages(
        keep_present(keys_to_load, "page_seq"), index.open_files, load.shop
    )
    pages, log, _ = run_concurrently(
        link_lines.sparkSession,
        lambda: _materialize_by_batch(pages, "pages"),
        lambda: _materialize_by_batch(
            _with_outcome(lines, keys_to_load, load.catalog.read().where(is_recent)),
            "log",
        ),
        lambda: load.audit.publish({"blocked_book_pages": index.blocked()}),
    )

    n_batches = aggregate(lines, n="coalesce(max(slice), 0) + 1").collect()[0].n
    n_stored = 0
    for batch_no in range(n_batches):
        if batch_no and should_stop():
            return IngestResult(n_stored, False)
        records = parse_pages(
            pages.where(f"slice = {batch_no}"), load.shop, strict=load.strict
        )
        n_stored += load.catalog.store(records, clear=clear and batch_no == 0).n_rows
        progress.save(log.where(f"slice = {batch_no}"), run_no)
    return IngestResult(n_stored, True)


def _get_pending_lines(
    link_lines: DataFrame, progress: Progress, load: Load
) -> DataFrame:
    """Return the keys and digests of unprocessed lines, with a 1-based row number in ``place``."""
    offsets = progress.bookmarks().drop("digest")
    lines = lookup(link_lines, offsets, ["file_id"], spread_by=["line_no"])
    keyed_lines = with_book_key(
        lines.where("line_no >= next_line"), "line_text", load.shop
    )
    order_by = [
        name for name in ("file_no", "file_id", "line_no") if name in lines.columns
    ]
    pending_lines = project(
        keyed_lines, *order_by, "pass_no", "book_key", digest=LINE_DIGEST_EXPR
    )
    return with_row_number(materialize(pending_lines), order_by, "place")


def _with_outcome(
    lines: DataFrame, keys_to_load: DataFrame, recent_books: DataFrame
) -> DataFrame:
    """Add each line's ``outcome``. Pending lines in ``recent_books`` were loaded by a crashed run."""
    unlogged_lines = lines.join(recent_books, [*_LINE_KEY_COLUMNS, "book_key"], "semi")
    key_statuses = union_by_name(
        project(
            keys_to_load,
            "book_key",
            first_place="place",
            has_page="page_seq IS NOT NULL",
        ),
        project(unlogged_lines, "book_key", first_place="place", has_page="true"),
    )
    outcome_expr = """CASE
        WHEN book_key = '' THEN 'empty'
        WHEN NOT has_page THEN 'no_page'
        WHEN place = first_place THEN 'added'
        ELSE 'known'
    END"""
    return extend(
        lookup(lines, key_statuses, ["book_key"], "left", spread_by=["place"]),
        outcome=outcome_expr,
    )


def _materialize_by_batch(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` sorted by batch, so that reading one batch can skip the others."""
    return stored(df.hint("rebalance", "slice").sortWithinPartitions("slice"), name)
