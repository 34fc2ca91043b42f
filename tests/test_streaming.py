"""Streaming tests that stop the query after each micro-batch and replay that batch."""

import os
from datetime import UTC, date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfmill.plans.load import Load
from shelfmill.plans.reports import RATINGS
from shelfmill.runtime import setting
from shelfmill.session import DEFAULT_SPARK_CONF
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.keyed_table import KeyedTable
from shelfmill.sources.tables import read_stream
from shelfmill.streaming import loads, monitors
from shelfmill.streaming.batches import run_available_now, run_one_batch
from tests.support import (
    BASE_URL,
    CAPTCHA_HTML,
    make_arrow_table,
    assert_same_rows,
    make_book_page,
    make_df,
    make_listing_page,
    collect_rows,
    shelf,
    values,
)

EXISTING_BOOK = ("/old/", "stored")


class CrashReplayFeed:
    """Writes input files for a stream and deletes each batch's commit to simulate a crash."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.checkpoint = f"{folder}/checkpoint"
        self.output = OutputFolder(spark, f"{folder}/output")

    def stream(self, table):
        (self.folder / table).mkdir()
        return read_stream(self.spark, f"{self.folder}/{table}", table)

    def run(self, writer, *batches):
        for batch_id, tables in enumerate(batches):
            for table, rows in tables.items():
                pq.write_table(
                    make_arrow_table(table, rows),
                    self.folder / f"{table}/{batch_id}.parquet",
                )
            run_available_now(writer)
            (commit_file,) = self.folder.glob(f"checkpoint/**/commits/{batch_id}")
            commit_file.unlink()
            commit_file.with_name(f".{batch_id}.crc").unlink()
            run_available_now(writer)


@pytest.fixture
def feed(spark, tmp_path):
    return CrashReplayFeed(spark, tmp_path)


def test_pages_are_ingested_once(feed, load):
    second_batch = [
        make_book_page(3, "/a/", "x"),
        make_book_page(4, "/b/", "b"),
        make_book_page(5, "/old/", ""),
    ]
    feed.run(
        loads.ingest_pages(feed.stream("book_pages"), load, feed.checkpoint),
        {
            "book_pages": [
                make_book_page(1, "/a/", "a"),
                (2, f"{BASE_URL}/b/", CAPTCHA_HTML),
            ]
        },
        {"book_pages": second_batch},
    )
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/a/", "a"), ("/b/", "b")]
    assert values(load.for_batch(0).audit.read("blocked_book_pages", 0), "seq") == [2]


def test_late_or_replayed_page_does_not_overwrite_newer_page(spark, feed, load):
    late_pages = [
        make_book_page(3, "/a/", "late"),
        make_book_page(4, "/b/", "b"),
        make_book_page(8, "/old/", "newest"),
    ]
    feed.run(
        loads.refresh_pages(feed.stream("book_pages"), load, feed.checkpoint),
        {
            "book_pages": [
                make_book_page(5, "/a/", "a"),
                make_book_page(6, "/old/", "newer"),
            ]
        },
        {
            "book_pages": [
                *late_pages,
                (9, f"{BASE_URL}/a/", "An error"),
                (10, f"{BASE_URL}/b/", CAPTCHA_HTML),
            ]
        },
    )
    assert shelf(load.catalog) == [("/old/", "newest"), ("/a/", "a"), ("/b/", "b")]
    written_rows = values(
        spark.read.parquet(load.catalog.table.path), "load", "page_seq"
    )
    assert written_rows == [(0, None), (1, 5), (1, 6), (2, 4), (2, 8)]
    assert values(load.for_batch(1).audit.read("blocked_book_pages", 1), "seq") == [10]


def test_stream_stops_after_one_batch_and_resumes_from_checkpoint(
    spark, tmp_path, load
):
    (tmp_path / "pages").mkdir()
    for seq, title in enumerate("ab"):
        path = tmp_path / f"pages/{title}.parquet"
        pq.write_table(
            make_arrow_table("book_pages", [make_book_page(seq, f"/{title}/", title)]),
            path,
        )
        os.utime(path, (seq + 1, seq + 1))
    pages_df = read_stream(spark, f"{tmp_path}/pages", "book_pages", files_per_batch=1)

    run_one_batch(loads.ingest_pages(pages_df, load, f"{tmp_path}/checkpoint"))
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/a/", "a")]
    run_available_now(loads.ingest_pages(pages_df, load, f"{tmp_path}/checkpoint"))
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/a/", "a"), ("/b/", "b")]


def test_dump_records_are_restored_once(feed, load):
    # The truncated record is synthetic.
    feed.run(
        loads.restore_records(feed.stream("dump_lines"), load, feed.checkpoint),
        {
            "dump_lines": [
                (1, 0, '{"book_key": "/a/", "book_name": "a"},'),
                (1, 1, '{"book_k'),
            ]
        },
        {"dump_lines": [(1, 2, '{"book_key": "/a/"},'), (2, 0, '{"book_key": "/b/"}')]},
    )
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/a/", "a"), ("/b/", None)]
    assert values(load.for_batch(0).audit.read("bad_records", 0), "line_no") == [1]


def test_links_and_pages_are_joined_across_restarts(feed, load):
    streams = feed.stream("listing_pages"), feed.stream("book_pages")
    feed.run(
        loads.collect_listing(*streams, load, feed.checkpoint),
        {
            "listing_pages": [
                make_listing_page(1, 1, "/late/", "/old/"),
                make_listing_page(2, 0, "/stray/"),
            ],
            "book_pages": [
                make_book_page(1, "/early/", "first"),
                make_book_page(2, "/stray/", ""),
            ],
        },
        {
            "listing_pages": [make_listing_page(3, 2, "/early/", "/unfetched/")],
            "book_pages": [
                make_book_page(3, "/early/", "again"),
                make_book_page(4, "/late/", "late"),
            ],
        },
    )
    assert shelf(load.catalog) == [
        EXISTING_BOOK,
        ("/early/", "first"),
        ("/late/", "late"),
    ]


def test_matches_are_stored_immediately_across_batches_and_a_crash(feed, load):
    def write_batch(table, batch_id, rows):
        pq.write_table(
            make_arrow_table(table, rows), feed.folder / f"{table}/{batch_id}.parquet"
        )

    streams = feed.stream("listing_pages"), feed.stream("book_pages")
    linked_keys, fetched_keys = set(), set()
    for batch_id in range(10):
        link_keys = [f"/early{batch_id - 1}/"] * bool(batch_id) + [
            f"/late{batch_id}/",
            "/old/",
        ]
        page_keys = [
            f"/early{batch_id}/",
            *[f"/late{batch_id - 1}/"] * bool(batch_id),
            "/early0/",
        ]
        write_batch(
            "listing_pages", batch_id, [make_listing_page(batch_id, 1, *link_keys)]
        )
        write_batch(
            "book_pages",
            batch_id,
            [make_book_page(9 * batch_id + i, k, k) for i, k in enumerate(page_keys)],
        )
        if batch_id == 4:
            # Fail this batch after its books are stored but before it completes.
            with patch.object(OutputFolder, "publish", side_effect=OSError("lost")):
                with pytest.raises(StreamingQueryException, match="lost"):
                    run_available_now(
                        loads.collect_listing(*streams, load, feed.checkpoint)
                    )
        run_available_now(loads.collect_listing(*streams, load, feed.checkpoint))
        linked_keys.update(link_keys)
        fetched_keys.update(page_keys)
        assert sorted(shelf(load.catalog)[1:]) == [
            (key, key) for key in sorted(linked_keys & fetched_keys)
        ]


@pytest.mark.parametrize(("n_new", "n_waiting"), [(1000, 50_000), (10_000, 1_000_000)])
def test_state_changelog_excludes_html_and_does_not_grow_with_pending_keys(
    spark, feed, load, n_new, n_waiting
):
    streams = feed.stream("listing_pages"), feed.stream("book_pages")
    blocked_pages = [(1, f"{BASE_URL}/new/page-2/", CAPTCHA_HTML)]
    pq.write_table(
        make_arrow_table("listing_pages", blocked_pages),
        feed.folder / "listing_pages/0.parquet",
    )
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    for batch_id, (n_pages, n_chars) in enumerate(
        [(n_new, 5000), (n_waiting, 1), (n_new, 5000)]
    ):
        pages = [
            make_book_page(n, f"/{batch_id}/{n}/", "x" * n_chars)
            for n in range(n_pages)
        ] + blocked_pages
        pq.write_table(
            make_arrow_table("book_pages", pages),
            feed.folder / f"book_pages/{batch_id}",
        )
        with setting(spark, provider_key, DEFAULT_SPARK_CONF[provider_key]):
            run_available_now(loads.collect_listing(*streams, load, feed.checkpoint))
    first_batch_bytes, _, last_batch_bytes = (
        sum(
            file.stat().st_size
            for file in feed.folder.glob(f"checkpoint/state/**/{n}.changelog")
        )
        for n in (1, 2, 3)
    )
    assert 0 < last_batch_bytes < 1.2 * first_batch_bytes < 100 * n_new
    audit = load.for_batch(0).audit
    assert values(audit.read("blocked_listing_pages", 0), "seq", "page_number") == [
        (1, 2)
    ]
    assert values(audit.read("blocked_book_pages", 0), "seq", "url") == [
        blocked_pages[0][:2]
    ]


def test_batch_is_retried_after_concurrent_load_conflict(spark, feed, load):
    def commit_with_conflict(*args):
        while concurrent_rows:
            load.catalog.store(make_df(spark, "books", [concurrent_rows.pop()]))
        return original_commit(*args)

    concurrent_rows = [{"seq": 101, "book_key": "/a/", "book_name": "rival"}]
    original_commit = Load.commit
    pages = [make_book_page(1, "/a/", "a"), make_book_page(2, "/b/", "b")]
    with patch.object(Load, "commit", commit_with_conflict):
        writer = loads.ingest_pages(feed.stream("book_pages"), load, feed.checkpoint)
        feed.run(writer, {"book_pages": pages})
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/a/", "rival"), ("/b/", "b")]


def test_stream_on_stale_catalog_snapshot_fails_instead_of_retrying_forever(
    spark, feed, load
):
    writer = loads.ingest_pages(
        feed.stream("book_pages"), load.begin(), feed.checkpoint
    )
    load.catalog.store(make_df(spark, "books", [{"seq": 101, "book_key": "/rival/"}]))
    with pytest.raises(StreamingQueryException, match="OverlappingLoad"):
        feed.run(writer, {"book_pages": [make_book_page(1, "/a/", "a")]})
    assert values(load.catalog.read(), "seq") == [100, 101]


def test_links_are_queued_once_with_concurrent_writer(spark, feed, load):
    def append_with_conflict(table, df):
        while concurrent_rows:
            original_append(
                queue, make_df(spark, queue.columns, [concurrent_rows.pop()])
            )
        return original_append(table, df)

    queue = loads.open_queue_table(spark, f"{feed.folder}/queue")
    concurrent_rows = [("/a/", 9)]
    original_append = KeyedTable.append
    listings_df = feed.stream("listing_pages")
    with patch.object(KeyedTable, "append", append_with_conflict):
        writer = loads.discover_links(listings_df, load.catalog, queue, feed.checkpoint)
        feed.run(writer, {"listing_pages": [make_listing_page(1, 1, "/a/", "/b/")]})
    assert values(queue.read(), "book_key", "first_seq") == [("/a/", 9), ("/b/", 1)]


def test_each_new_link_is_queued_once(spark, feed, load):
    queue = loads.open_queue_table(spark, f"{feed.folder}/queue")
    listings_df = feed.stream("listing_pages")
    feed.run(
        loads.discover_links(listings_df, load.catalog, queue, feed.checkpoint),
        {
            "listing_pages": [
                make_listing_page(2, 1, "/a/", "/old/", BASE_URL),
                make_listing_page(1, 1, "/a/"),
            ]
        },
        {"listing_pages": [make_listing_page(3, 2, "/a/", "/b/")]},
    )
    assert values(queue.read(), "book_key", "first_seq") == [("/a/", 1), ("/b/", 3)]


def test_unranked_author_can_enter_top_k_after_restart_with_configured_state_store(
    spark, feed
):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with setting(spark, provider_key, DEFAULT_SPARK_CONF[provider_key]):
        feed.run(
            monitors.track_leaderboard(
                feed.stream("books"), "author", feed.output, feed.checkpoint, k=2
            ),
            *(
                {"books": [{"author": name} for name in batch]}
                for batch in ("aaaabbc", "cc")
            ),
        )
    assert list(feed.folder.glob("checkpoint/state/**/*.changelog"))
    leaderboards = [
        values(feed.output.read("leaderboard", n), "rank", "author", "n_books")
        for n in (0, 1)
    ]
    assert leaderboards == [[(1, "a", 4), (2, "b", 2)], [(1, "a", 4), (2, "c", 3)]]


def test_category_counts_use_first_record_per_key(spark, feed):
    def make_books_batch(*rows):
        return {
            "books": [
                {"seq": seq, "book_key": key, "genre": genre}
                for seq, key, genre in rows
            ]
        }

    taxonomy_df = make_df(spark, "genre_groups", [("Йога", "health", 1)])
    feed.run(
        monitors.track_categories(
            feed.stream("books"), taxonomy_df, feed.output, feed.checkpoint
        ),
        make_books_batch((2, "/a/", "Йога"), (1, "/a/", None), (3, "/b/", "Йога")),
        make_books_batch((4, "/a/", "Йога"), (5, "/b/", "Йога"), (6, "/c/", "Йога")),
    )
    assert values(feed.output.read("counts"), "category", "n_books") == [
        ("", 1),
        ("health", 2),
    ]


def test_correlation_covers_all_batches(feed):
    def make_books_batch(*rating_pairs):
        return {"books": [dict(zip(RATINGS, pair)) for pair in rating_pairs]}

    feed.run(
        monitors.track_correlation(
            feed.stream("books"), RATINGS, feed.output, feed.checkpoint
        ),
        make_books_batch((1.0, 1.0), (0.0, 3.0)),
        make_books_batch((2.0, 8.0), (3.0, 3.0)),
    )
    summary_columns = ("n_pairs", "spearman", "slope", "intercept")
    assert values(feed.output.read("summary", 0), *summary_columns) == [
        (1, None, None, None)
    ]
    assert values(feed.output.read("summary"), *summary_columns) == [(3, 0.5, 1.0, 2.0)]


def test_late_and_duplicate_fetches_are_counted_once_by_event_date(feed):
    early_ts = datetime(2024, 3, 1, 23, 59, tzinfo=UTC)
    later_ts = datetime(2024, 3, 28, tzinfo=UTC)
    feed.run(
        monitors.track_fetch_health(
            feed.stream("book_pages"), feed.output, feed.checkpoint
        ),
        {
            "book_pages": [
                (1, "u", CAPTCHA_HTML, early_ts),
                (2, "u", "", later_ts),
                (3, "u", CAPTCHA_HTML, None),
            ]
        },
        {
            "book_pages": [
                (1, "u", CAPTCHA_HTML, early_ts),
                (4, "u", None, early_ts),
                (4, "u", None, early_ts),
            ]
        },
    )
    expected_rows = [
        (date(2024, 3, 1), 2, 1, 1, 0.5),
        (date(2024, 3, 28), 1, 0, 0, 0.0),
    ]
    assert_same_rows(collect_rows(feed.output.read("counts")), expected_rows)


def test_new_stream_cannot_reuse_output_of_previous_stream(spark, feed):
    for batch_id in (0, 0, 1):
        feed.output.publish({"counts": spark.range(1)}, batch_id)
    with pytest.raises(FileExistsError, match="another stream"):
        feed.output.publish({"counts": spark.range(1)}, 0)
