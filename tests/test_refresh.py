"""Tests for incremental refreshes, which process only newly fetched pages of a growing archive."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from shelfmill.cli import main
from shelfmill.operators.page_index import PageIndex
from shelfmill.plans import collect
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.document_store import collection_catalog
from shelfmill.sources.loaded_table import OverlappingLoad
from shelfmill.sources.tables import read_parquet
from tests.support import make_arrow_table, make_book_page, make_df, shelf


def write_book_pages(path, *pages):
    path.parent.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("book_pages", [make_book_page(*page) for page in pages]), path
    )


@pytest.mark.parametrize("open_catalog", [Catalog.at, collection_catalog])
def test_incremental_refresh_reads_and_writes_only_newer_pages(
    spark, tmp_path, no_broadcasts, open_catalog
):
    def build_page_index():
        return PageIndex.of(read_parquet(spark, str(first_file.parent), "book_pages"))

    catalog = open_catalog(spark, f"{tmp_path}/catalog")
    first_file = tmp_path / "pages/1.parquet"
    write_book_pages(first_file, (4, "/a/", "a"), (5, "/b/", "b"))
    assert (
        collect.refresh_catalog(build_page_index(), catalog, only_newer=True).n_rows
        == 2
    )

    write_book_pages(
        first_file.with_stem("2"),
        (1, "/a/", "late"),
        (6, "/b/", "newer"),
        (2, "/c/", "c"),
    )
    index = build_page_index()
    first_file.write_bytes(bytes(first_file.stat().st_size))
    assert collect.refresh_catalog(index, catalog, only_newer=True).n_rows == 2
    assert shelf(catalog) == [("/a/", "a"), ("/b/", "newer"), ("/c/", "c")]


def test_refresh_commits_nothing_on_concurrent_write_conflict(spark, load):
    def parse_with_concurrent_write(*args, **kwargs):
        newer_df = make_df(
            spark, "books", [{"seq": 100, "book_key": "/old/", "book_name": "newer"}]
        )
        load.catalog.table.revise(newer_df)
        return original_parse(*args, **kwargs)

    pages_df = make_df(spark, "book_pages", [make_book_page(1, "/old/", "x")])
    original_parse = collect.fresh_records
    with patch.object(
        collect, "fresh_records", parse_with_concurrent_write
    ), pytest.raises(OverlappingLoad):
        collect.refresh_catalog(pages_df, load.catalog, only_newer=True)
    assert shelf(load.catalog) == [("/old/", "newer")]


def test_batch_refresh_is_noop_after_streaming_refresh(spark, tmp_path, load, capsys):
    write_book_pages(tmp_path / "pages/1.parquet", (1, "/old/", "new"))
    path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("catalog", "pages", "audit")
    ]
    main(
        ["watch", "--refresh", f"--checkpoint={tmp_path}/checkpoint", *path_args], spark
    )
    main(["refresh", "--only-newer", *path_args], spark)
    assert capsys.readouterr().out == "Stored 0 books\n"
    assert shelf(load.catalog) == [("/old/", "new")]


def test_preview_counts_affected_values_without_modifying_catalog(
    spark, tmp_path, load, capsys
):
    books = [
        {"seq": 101, "book_key": "/a/", "author": "x"},
        {"seq": 102, "book_key": "/b/", "author": "y", "book_name": "b"},
    ]
    load.catalog.store(make_df(spark, "books", books))
    rows_before = shelf(load.catalog)
    write_book_pages(
        tmp_path / "pages/1.parquet",
        (1, "/old/", "o"),
        (2, "/a/", "a"),
        (3, "/b/", "b"),
    )
    path_args = [f"--{name}={tmp_path}/{name}" for name in ("catalog", "pages")]
    main(["preview-refresh", "--only-newer", *path_args], spark)
    table_lines = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    assert [line.replace("|", " ").split() for line in table_lines] == [
        ["field", "n_filled", "n_changed", "n_emptied"],
        ["author", "0", "0", "2"],
        ["book_name", "1", "1", "0"],
    ]
    assert shelf(load.catalog) == rows_before
