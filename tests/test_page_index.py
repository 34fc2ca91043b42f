"""Tests for page index file pruning and scan counts during loads."""

import re
from functools import partial
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from shelfmill.operators import page_index
from shelfmill.operators.page_index import (
    PageIndex,
    make_page_source,
    union_crawls_by_priority,
    read_selected_pages,
)
from shelfmill.operators.records import parse_pages
from shelfmill.plans import collect
from shelfmill.plans.load import Load
from shelfmill.runtime import materialize
from shelfmill.shop import DEFAULT_SHOP
from shelfmill.sources.tables import read_parquet
from tests.support import (
    BASE_URL,
    CAPTCHA_HTML,
    make_arrow_table,
    make_book_page,
    plan_of,
    values,
)

PAGES_PER_FILE = 200


@pytest.fixture
def files(tmp_path):
    """Write three Parquet files of book pages, with every tenth page blocked by a captcha."""
    (tmp_path / "a crawl").mkdir()
    paths = [
        tmp_path / f"a crawl/{file_index} [50%].parquet" for file_index in range(3)
    ]
    for file_index, path in enumerate(paths):
        page_seqs = range(
            file_index * PAGES_PER_FILE, (file_index + 1) * PAGES_PER_FILE
        )
        rows = [
            make_book_page(n, f"/{n}/", n) if n % 10 else (n, BASE_URL, CAPTCHA_HTML)
            for n in page_seqs
        ]
        pq.write_table(make_arrow_table("book_pages", rows), path, row_group_size=70)
    return paths


@pytest.fixture
def pages(spark, files):
    return read_parquet(spark, str(files[0].parent), "book_pages")


def test_files_without_selected_pages_are_pruned(spark, files, pages):
    index = PageIndex.of(pages)
    for path in files[::2]:
        path.write_bytes(bytes(path.stat().st_size))
    selected_df = materialize(index.first_pages().where("page_seq IN (201, 399)"))
    for source in (index.open_files, make_page_source(spark)):
        actual = values(read_selected_pages(selected_df, source), "page_seq", "html")
        assert actual == [make_book_page(n, "", n)[::2] for n in (201, 399)]


@pytest.mark.parametrize(("n_masks", "n_scans"), [(1000, 1), (8, 2), (1, 3)])
def test_selected_pages_are_parsed_without_shuffle(
    pages, no_broadcasts, n_masks, n_scans
):
    def parse_pages_spy(pages_df):
        plans.append(plan_of(pages_df))
        return parse_pages(pages_df)

    index = PageIndex.of(union_crawls_by_priority(pages, pages))
    plans = []
    selected_df = materialize(index.first_pages().where("page_seq % 3 = 0"))
    with patch.object(page_index, "MASKS_PER_SCAN", n_masks):
        records_df = read_selected_pages(
            selected_df, index.open_files, parse=parse_pages_spy
        )
    expected = [(n, 0, str(n)) for n in range(0, 3 * PAGES_PER_FILE, 3) if n % 10]
    assert values(records_df, "page_seq", "crawl_no", "book_name") == expected
    assert len(plans) == n_scans
    assert not any("Exchange" in plan.split("BroadcastExchange")[0] for plan in plans)


def test_load_checks_captchas_once_and_does_not_sort_or_shuffle_records(pages, load):
    def capture_plans(func, *args):
        dfs = [args[0]] if func is materialize else [args[1], *args[2].values()]
        plans.extend(map(plan_of, dfs))
        return func(*args)

    plans, original_commit = [], Load.commit
    with (
        patch.object(page_index, "materialize", partial(capture_plans, materialize)),
        patch.object(
            Load, "commit", lambda *args: capture_plans(original_commit, *args)
        ),
    ):
        assert collect.ingest_pages(pages.where("seq < 150"), load).n_rows == 135
    assert [plan.count(f", {DEFAULT_SHOP.captcha_class})") for plan in plans] == [
        1,
        0,
        0,
    ]
    assert not re.search(r"\bExchange|Sort", plans[1])
    assert load.audit.read("blocked_book_pages").count() == 15
