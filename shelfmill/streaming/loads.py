"""Streaming loads into the catalog and the fetch queue.

Keys never expire and batch loads also add them, so records are deduplicated against the target
table rather than a state store. This also makes replays idempotent, and a batch that conflicts
with a concurrent load is simply retried.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfmill.operators.page_index import (
    PageIndex,
    with_page_address,
    make_page_source,
)
from shelfmill.operators.pages import (
    PageRange,
    extract_listing_links,
    filter_page_ranges,
    with_book_key,
)
from shelfmill.operators.relational import aggregate
from shelfmill.plans import collect, restore
from shelfmill.plans.load import Load
from shelfmill.runtime import materialize
from shelfmill.shop import DEFAULT_SHOP, Shop
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.keyed_table import KeyedTable
from shelfmill.sources.loaded_table import OverlappingLoad
from shelfmill.streaming import waiting_room
from shelfmill.streaming.batches import for_each_batch


def ingest_pages(
    book_pages: DataFrame, load: Load, checkpoint: str
) -> DataStreamWriter:
    """Append the new books from each batch of pages to the catalog."""
    _reject_clear_option(load)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _retry_on_conflict(
            collect.ingest_pages,
            PageIndex.of(batch_df, load.shop),
            load.for_batch(batch_id),
        )

    return for_each_batch(with_page_address(book_pages), process_batch, checkpoint)


def refresh_pages(
    book_pages: DataFrame, load: Load, checkpoint: str
) -> DataStreamWriter:
    """Update each book from its latest titled page, regardless of arrival order or batching."""
    _reject_clear_option(load)
    refresh = partial(
        collect.refresh_catalog, shop=load.shop, only_newer=True, strict=load.strict
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        index = PageIndex.of(batch_df, load.shop)
        _retry_on_conflict(refresh, index, load.catalog)
        load.for_batch(batch_id).audit.publish(
            {"blocked_book_pages": index.blocked()}, batch_id
        )

    return for_each_batch(with_page_address(book_pages), process_batch, checkpoint)


def restore_records(
    dump_lines: DataFrame, load: Load, checkpoint: str
) -> DataStreamWriter:
    """Append new books from each batch of dump lines. Framing cannot be validated mid-stream."""
    _reject_clear_option(load)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _retry_on_conflict(restore.restore_records, batch_df, load.for_batch(batch_id))

    return for_each_batch(dump_lines, process_batch, checkpoint)


def collect_listing(
    listing_pages: DataFrame,
    book_pages: DataFrame,
    load: Load,
    checkpoint: str,
    page_range: PageRange = collect.NEW_BOOKS,
) -> DataStreamWriter:
    """Append a book once both its listing link and its page have arrived, in either order.

    ``book_pages`` must be a stream of Parquet files that are not moved or deleted after arrival.
    """
    _reject_clear_option(load)
    shop = load.shop
    page_source = make_page_source(book_pages.sparkSession)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        # Materialize the batch, since every read of it would update the state store again.
        batch_df = materialize(updates)
        ready_pages = waiting_room.get_ready_pages(batch_df)
        blocked_tables = waiting_room.build_blocked_fetch_tables(batch_df, shop)
        batch_load = load.for_batch(batch_id)
        _retry_on_conflict(
            collect.store_pages,
            ready_pages,
            ["page_seq"],
            page_source,
            batch_load,
            blocked_tables,
        )

    match_state = waiting_room.match(
        filter_page_ranges(listing_pages, page_range, shop=shop), book_pages, shop
    )
    return for_each_batch(match_state, process_batch, checkpoint, "update")


def open_queue_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a fetch queue of keys, each with the ``seq`` of the first listing page linking it."""
    return KeyedTable(
        spark, path, {"book_key": "string", "first_seq": "bigint"}, order="first_seq"
    )


def discover_links(
    listing_pages: DataFrame,
    catalog: Catalog,
    queue: KeyedTable,
    checkpoint: str,
    shop: Shop = DEFAULT_SHOP,
) -> DataStreamWriter:
    """Enqueue each linked key missing from the catalog once, when it is first seen."""

    def enqueue(linked_keys: DataFrame) -> None:
        queue_snapshot = queue.pinned()
        queue_snapshot.append(queue_snapshot.unknown(catalog.unknown(linked_keys)))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        links = with_book_key(extract_listing_links(batch_df, shop), "link", shop)
        linked_keys = aggregate(
            links.where("book_key != ''"), ["book_key"], first_seq="min(seq)"
        )
        _retry_on_conflict(enqueue, linked_keys)

    return for_each_batch(listing_pages, process_batch, checkpoint)


def _retry_on_conflict(job: Callable, *args: object) -> None:
    """Retry ``job`` as long as each write conflict is with a different concurrent load.

    Conflicting with the same load twice means the table is pinned to a stale snapshot, so the
    error is re-raised to avoid retrying forever.
    """
    last_conflict = None
    while True:
        try:
            job(*args)
            return
        except OverlappingLoad as conflict:
            if conflict.args == last_conflict:
                raise
            last_conflict = conflict.args


def _reject_clear_option(load: Load) -> None:
    if load.clear:
        raise ValueError(
            "A stream cannot clear the catalog: every batch would replace the last"
        )
