"""Tests for the catalog and audit output of loads. Malformed inputs are synthetic."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from shelfmill.operators.pages import PageRange
from shelfmill.operators.records import parse_pages
from shelfmill.plans import collect
from shelfmill.plans.progress import Progress
from shelfmill.plans.restore import restore_dumps
from shelfmill.plans.resumable import collect_resumably
from shelfmill.queries import dumps as dump_queries
from shelfmill.runtime import setting
from shelfmill.shop import Shop
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.dump_files import read_dumps, write_dump
from tests.support import (
    BASE_URL,
    CAPTCHA_HTML,
    make_book_page,
    make_df,
    make_listing_page,
    shelf,
    values,
    write_tables,
)

EXISTING_BOOK = ("/old/", "stored")
DUMP_LINES = [
    "[",
    '{"count": 9},',
    '{"book_key": "/z/", "book_name": "first"},',
    '{"book_key": "/old/", "book_name": "dumped"},',
    '{"book_key": "/z/", "book_name": "repeat"},',
    '{"book_key": "/cut',
    '{"book_name": "keyless"},',
    '{"book_key": "/a/"}',
    "]",
]


@pytest.fixture
def pages(spark):
    rows = [
        (1, f"{BASE_URL}/z/", CAPTCHA_HTML),
        make_book_page(2, "/z/", "z"),
        make_book_page(2, "/z/", "z"),
        make_book_page(3, "/old/", "refetched"),
        (4, f"{BASE_URL}/failed/", None),
        make_book_page(5, "/a/", "a"),
        make_book_page(6, "/z/", "z again"),
        (7, f"{BASE_URL}/old/", '404 <span class="quotes__count">много</span>'),
    ]
    return make_df(spark, "book_pages", rows)


def dump_lines(spark, *dumps):
    rows = [
        (dump_id, *line)
        for dump_id, lines in enumerate(dumps)
        for line in enumerate(lines)
    ]
    return make_df(spark, "dump_lines", rows)


def link_lines(spark, *files):
    rows = [
        (file_id, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines)
    ]
    return make_df(spark, "link_lines", rows)


def test_ingest_appends_in_fetch_order_and_is_idempotent(pages, load):
    assert [collect.ingest_pages(pages, load).n_rows for _ in range(2)] == [2, 0]
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/z/", "z"), ("/a/", "a")]
    assert values(load.audit.read("blocked_book_pages"), "seq", "url") == [
        (1, f"{BASE_URL}/z/")
    ]


def test_ingest_creates_missing_catalog_and_clears_on_request(
    spark, tmp_path, pages, load
):
    new_catalog_load = replace(load, catalog=Catalog.at(spark, f"{tmp_path}/new"))
    for target in (new_catalog_load, replace(load, clear=True)):
        collect.ingest_pages(pages, target)
        assert shelf(target.catalog) == [
            ("/z/", "z"),
            ("/old/", "refetched"),
            ("/a/", "a"),
        ]


def test_parse_errors_are_recorded_unless_load_is_strict(pages, load):
    unparseable_df = pages.where("seq = 7")
    strict_load = replace(load, strict=True)
    # Pages for books already in the catalog are skipped before parsing.
    assert collect.ingest_pages(unparseable_df, strict_load).n_rows == 0
    with pytest.raises(PySparkException, match="Unreadable citations"):
        collect.ingest_pages(unparseable_df, replace(strict_load, clear=True))
    assert shelf(load.catalog) == [EXISTING_BOOK]
    collect.ingest_pages(unparseable_df, replace(load, clear=True))
    assert values(load.catalog.read(), "citations", "parse_errors") == [
        (None, ["citations"])
    ]


def test_listing_is_collected_in_link_order_within_page_range(spark, pages, load):
    rows = [
        make_listing_page(1, 3, "/z/"),
        make_listing_page(2, 2, "/a/", "/old/", "/unfetched/"),
    ]
    listings_df = make_df(
        spark, "listing_pages", [*rows, (3, f"{BASE_URL}/new/page-1/", CAPTCHA_HTML)]
    )
    ranges = [PageRange("new", 3, 3), PageRange("new"), PageRange("new")]
    added_counts = [
        collect.collect_listing(listings_df, pages, load, page_range).n_rows
        for page_range in ranges
    ]
    assert added_counts == [0, 2, 0]
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/a/", "a"), ("/z/", "z")]
    assert values(load.audit.read("blocked_listing_pages"), "seq") == [3]


def test_non_plain_text_uploads_are_rejected(spark, pages, load):
    files_df = make_df(
        spark, "link_files", [(0, "text/csv"), (1, None), (2, "text/plain", -1, "1")]
    )
    lines_df = link_lines(spark, ["/z/"], ["/z/"], ["/z/", "/a/"])
    added_counts = [
        collect.ingest_link_files(files_df, lines_df, pages, load).n_rows
        for _ in range(2)
    ]
    assert added_counts == [1, 0]
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/a/", "a")]
    assert values(load.audit.read("rejected_uploads"), "file_id") == [0, 1]


def test_stopped_collect_resumes_and_tolerates_lost_offsets(
    spark, tmp_path, pages, load
):
    lines_df = link_lines(spark, ["/a/", "/z/", "/a/"], ["/z/"])
    progress, empty_progress = (
        Progress.at(spark, f"{tmp_path}/{name}") for name in "ab"
    )

    run = partial(collect_resumably, lines_df, pages, load)
    assert run(progress, lines_per_slice=1, should_stop=lambda: True) == (1, False)
    assert values(progress.offsets(), "file_id", "next_line") == [(0, 1)]
    assert run(progress) == (1, True)
    assert values(progress.offsets(), "file_id", "next_line") == [(0, 3), (1, 1)]
    assert run(empty_progress) == (0, True)
    runs = values(load.catalog.read(), "run_no", "book_key")
    assert runs == [(None, "/old/"), (1, "/a/"), (2, "/z/")]


def test_collect_recovers_from_failure_in_second_slice(spark, tmp_path, pages, load):
    class FailingProgress(Progress):
        def save(self, log, run_no):
            if self.n_runs():
                raise OSError("disk full")
            super().save(log, run_no)

    lines_df = link_lines(spark, ["/a/", "", "/z/", "/old/"], ["/failed/", "/z/"])
    with pytest.raises(OSError, match="disk full"):
        collect_resumably(
            lines_df,
            pages,
            load,
            FailingProgress.at(spark, str(tmp_path)),
            lines_per_slice=2,
        )
    progress = Progress.at(spark, str(tmp_path))
    assert (load.catalog.read().count(), values(progress.offsets(), "next_line")) == (
        3,
        [2],
    )

    collect_resumably(lines_df, pages, load, progress, lines_per_slice=3)
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/a/", "a"), ("/z/", "z")]
    outcomes = [
        row[2] for row in values(progress.log(), "file_id", "line_no", "outcome")
    ]
    assert outcomes == ["added", "empty", "added", "known", "no_page", "known"]


def test_resumed_rebuild_preserves_all_books(spark, tmp_path, pages, load):
    lines_df = link_lines(spark, ["/a/"], ["/z/"])
    progress = Progress.at(spark, f"{tmp_path}/done")
    progress.restart(lines_df, 1)
    run = partial(
        collect_resumably, lines_df, pages, replace(load, clear=True), progress
    )
    run(start_index=0, lines_per_slice=1, should_stop=lambda: True)
    run()
    assert shelf(load.catalog) == [("/a/", "a"), ("/z/", "z")]


def test_small_loads_match_existing_keys_in_large_catalog(spark, pages, load):
    key_expr = "if(id = 7, '/z/', sha2(string(id), 256)) AS book_key"
    load.catalog.adopt(spark.range(20_000).selectExpr("id AS seq", key_expr))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "2000"):
        assert collect.ingest_pages(pages, load).n_rows == 2
        collect.refresh_catalog(pages, load.catalog)
    catalog_rows = shelf(load.catalog)
    assert (len(catalog_rows), catalog_rows[7]) == (20_002, ("/z/", "z again"))


def test_refresh_replaces_all_rows_for_key_in_place(spark, pages, load):
    existing_rows = [(1, "/old/"), (2, "/kept/"), (3, "/kept/"), (4, "/old/")]
    load.catalog.adopt(make_df(spark, "books", existing_rows))
    collect.refresh_catalog(pages, load.catalog)
    first_refresh_df = load.catalog.read()
    collect.refresh_catalog(pages, load.catalog)

    unchanged_rows = [("/kept/", None)] * 2
    assert shelf(load.catalog) == [
        ("/old/", "refetched"),
        *unchanged_rows,
        ("/a/", "a"),
        ("/z/", "z again"),
    ]
    assert values(load.catalog.read(), *first_refresh_df.columns) == values(
        first_refresh_df, *first_refresh_df.columns
    )


def test_refresh_parses_one_page_per_book_unless_title_is_missing(
    spark, pages, load, monkeypatch
):
    def parse_pages_spy(selected_df, shop, **options):
        parsed_seqs.extend(values(selected_df, "page_seq"))
        return parse_pages(selected_df, shop, **options)

    parsed_seqs = []
    hot_key_rows = [make_book_page(seq, "/hot/", seq) for seq in range(1000, 2000)]
    monkeypatch.setattr(collect, "parse_pages", parse_pages_spy)
    collect.refresh_catalog(
        pages.union(make_df(spark, "book_pages", hot_key_rows)), load.catalog
    )
    assert parsed_seqs == [5, 6, 7, 1999, 3]
    assert dict(shelf(load.catalog)).items() >= {
        ("/old/", "refetched"),
        ("/hot/", "1999"),
    }


def test_restore_merges_complete_dumps_and_audits_invalid_input(spark, load):
    lines_df = dump_lines(
        spark, ["[", '{"count": 1},', '{"book_key": "/unfinished/"}'], DUMP_LINES
    )
    assert [restore_dumps(lines_df, load).n_rows for _ in range(2)] == [2, 0]
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/z/", "first"), ("/a/", None)]
    assert values(load.audit.read("rejected_dumps"), "dump_id") == [0]
    assert values(load.audit.read("wrong_counts"), "declared_count", "n_records") == [
        (9, 6)
    ]
    assert values(
        load.audit.read("bad_records"), "dump_id", "line_no", "status", "line_text"
    ) == [
        (1, 5, "broken", DUMP_LINES[5]),
        (1, 6, "keyless", DUMP_LINES[6]),
    ]


def test_only_complete_dump_clears_catalog(spark, load):
    overwrite_load = replace(load, clear=True)
    restore_dumps(dump_lines(spark, DUMP_LINES[1:]), overwrite_load)
    assert shelf(load.catalog) == [EXISTING_BOOK]
    restore_dumps(dump_lines(spark, DUMP_LINES), overwrite_load)
    assert shelf(load.catalog) == [("/z/", "first"), ("/old/", "dumped"), ("/a/", None)]
    restore_dumps(
        dump_lines(spark, ["[", '{"count": 0},', "", "]", ""]), overwrite_load
    )
    assert shelf(load.catalog) == []


@pytest.mark.parametrize(
    ("dump", "reason"),
    [
        (DUMP_LINES[:-1], "not a complete"),
        (DUMP_LINES, "declares 9 records but has 6"),
        (["[", '{"count": 6},', *DUMP_LINES[2:]], "of dump 0 is"),
    ],
)
def test_strict_restore_rejects_malformed_dumps(spark, load, dump, reason):
    with pytest.raises(ValueError, match=reason):
        restore_dumps(dump_lines(spark, dump), replace(load, strict=True))
    assert shelf(load.catalog) == [EXISTING_BOOK]


def test_dump_missing_middle_part_file_is_rejected(spark, tmp_path, load, monkeypatch):
    def write_dump_with_missing_part(books_df, path):
        with setting(spark, "spark.sql.files.maxRecordsPerFile", "1"):
            write_dump(books_df, path)
        next(
            part_file
            for part_file in Path(path).glob("part-*")
            if "/b/" in part_file.read_text()
        ).unlink()

    books = [(1, "/a/"), (2, "/b/"), (3, "/c/")]
    write_dump_with_missing_part(make_df(spark, "books", books), f"{tmp_path}/dump")
    with pytest.raises(ValueError, match="declares 3 records but has 2"):
        restore_dumps(
            read_dumps(spark, f"{tmp_path}/dump"),
            replace(load, clear=True, strict=True),
        )
    assert shelf(load.catalog) == [EXISTING_BOOK]
    monkeypatch.setattr(dump_queries, "write_dump", write_dump_with_missing_part)
    with pytest.raises(ValueError, match="declares 3 records but has 2"):
        dump_queries.dump_round_trip(
            spark, write_tables(tmp_path / "tables", books=books)
        )


def test_custom_shop_config_overrides_urls_and_dump_field_names(spark, tmp_path, load):
    shop = Shop(
        "https://other.example",
        "[^?]+",
        dump_members={"book_key": "id", "book_name": "t"},
    )
    load = replace(load, shop=shop)
    listing_url = f"{shop.base_url}/new/digital/page-1/"
    listings_df = make_df(
        spark, "listing_pages", [(1, listing_url, make_listing_page(1, 1, "/a/")[2])]
    )
    pages_df = make_df(
        spark, "book_pages", [(1, f"{shop.base_url}/a/", make_book_page(1, "", "a")[2])]
    )
    collect.collect_listing(listings_df, pages_df, load, PageRange("new/digital"))

    write_dump(load.catalog.read(), f"{tmp_path}/dump", shop)
    lines_df = read_dumps(spark, f"{tmp_path}/dump")
    assert '{"id":"/a/","t":"a"}' in values(lines_df, "line_text")
    assert restore_dumps(lines_df, replace(load, clear=True)).n_rows == 2
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/a/", "a")]


def test_uncommitted_files_from_killed_load_are_never_published(tmp_path, pages, load):
    part_file = max(
        tmp_path.glob("catalog/**/part-*"), key=lambda path: path.stat().st_size
    )
    finished_task_dir = (
        part_file.parent / "_temporary/0/task_202403010000_0001_m_000000"
    )
    finished_task_dir.mkdir(parents=True)
    (finished_task_dir / "part-killed.parquet").write_bytes(part_file.read_bytes())
    collect.ingest_pages(pages, load)
    assert shelf(load.catalog) == [EXISTING_BOOK, ("/z/", "z"), ("/a/", "a")]


def test_failed_overwrite_leaves_catalog_unchanged(spark, load):
    failing_df = spark.range(9).selectExpr(
        "id AS seq", "if(id < 8, 'k', raise_error('lost')) AS book_key"
    )
    with pytest.raises(PySparkException, match="lost"):
        load.catalog.adopt(failing_df)
    assert shelf(load.catalog) == [EXISTING_BOOK]
    load.catalog.adopt(failing_df.where("seq < 2")).compact()
    assert shelf(load.catalog) == [("k", None)]
