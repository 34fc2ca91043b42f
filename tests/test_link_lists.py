"""Tests for link lists that are appended to or replaced between ingestion runs."""

import os
from dataclasses import replace
from functools import partial

import pytest

from shelfmill.operators.page_index import PageIndex
from shelfmill.plans.progress import Progress
from shelfmill.plans.resumable import collect_resumably, ingest_uploads
from shelfmill.runtime import materialize, setting
from shelfmill.sources.link_lists import reset_checkpoints, read_incremental
from shelfmill.sources.text import IndexedTexts
from tests.support import make_book_page, make_df, shelf, values

LINES = [f"/book/{n:03}/" for n in range(300)]
LINES_PER_SPLIT = 50


def text(lines, end="\n"):
    return "".join(line + end for line in lines).encode()


@pytest.fixture(scope="module")
def pages(spark):
    book_pages = [make_book_page(ord(title), f"/{title}/", title) for title in "abcde"]
    return PageIndex.of(make_df(spark, "book_pages", book_pages))


@pytest.fixture(scope="module")
def reopen(spark, tmp_path_factory):
    """Provide a function that overwrites and rereads a list checkpointed after 270 lines.

    The function returns the resulting bookmark and the lines read.
    """
    base_dir = tmp_path_factory.mktemp("upload")
    parts_dir = base_dir / "my list"
    parts_dir.mkdir()

    def write_and_read(bookmarks_df, splits_df, first_part, second_part=b""):
        for name, content in {"a": first_part, "b": second_part}.items():
            (parts_dir / name).write_bytes(content)
            os.utime(parts_dir / name, (1, 1))
        split_bytes = str(LINES_PER_SPLIT * len(text(LINES[:1])))
        with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
            return read_incremental(bookmarks_df, splits_df, str(parts_dir))

    empty_progress = Progress.at(spark, f"{base_dir}/progress")
    initial_read = write_and_read(
        empty_progress.bookmarks(), empty_progress.splits(), text(LINES)
    )
    checkpoint = materialize(
        reset_checkpoints(empty_progress.bookmarks(), initial_read.lines, 270)
    ), materialize(initial_read.splits)

    def overwrite_and_resume(*contents):
        lines_df, bookmarks_df, _ = write_and_read(*checkpoint, *contents)
        return *values(bookmarks_df, "pass_no", "next_line"), values(
            lines_df, "line_no", "line_text"
        )

    return overwrite_and_resume


def test_appended_list_resumes_and_skips_completed_splits(reopen):
    extended_lines = [*LINES, "/more/", ""]
    bookmark, rows = reopen(text(extended_lines))
    assert bookmark == (1, 270) and 270 - LINES_PER_SPLIT <= rows[0][0] <= 270
    assert rows == list(enumerate(extended_lines))[rows[0][0] :]


def test_resumes_same_lines_with_different_part_files_and_line_endings(reopen):
    bookmark, rows = reopen(text(LINES[:7], "\r\n"), text([*LINES[7:270], "/changed/"]))
    assert (bookmark, rows[-1]) == ((1, 270), (270, "/changed/"))


@pytest.mark.parametrize(
    "lines",
    [[*LINES[:120], LINES[121], LINES[120], *LINES[122:]], LINES[:269], []],
    ids=["two lines swapped", "shorter", "empty"],
)
def test_restarts_when_processed_lines_change_even_with_same_size_and_mtime(
    reopen, lines
):
    assert reopen(text(lines)) == ((2, 0), list(enumerate(lines)))


@pytest.mark.parametrize(
    "lines", [LINES[::-1], LINES[:9], []], ids=["as long", "shorter", "empty"]
)
def test_raises_when_list_is_replaced_during_read(spark, tmp_path, lines):
    (tmp_path / "links").write_bytes(text(LINES))
    indexed = IndexedTexts(spark, {0: f"{tmp_path}/links"})
    (tmp_path / "links").write_bytes(text(lines))
    with pytest.raises(OSError, match="changed while"):
        indexed.lines(indexed.splits)


def test_lines_appended_during_read_are_deferred_to_next_run(spark, tmp_path):
    (tmp_path / "links").write_bytes(text(LINES[:9]))
    indexed = IndexedTexts(spark, {0: f"{tmp_path}/links"})
    (tmp_path / "links").write_bytes(text(LINES))
    rows = values(indexed.lines(indexed.splits), "line_no", "line_text")
    assert rows == list(enumerate(LINES[:9]))


def test_each_upload_to_same_path_is_ingested_once(spark, tmp_path, pages, load):
    upload_path = tmp_path / "links.txt"
    progress = Progress.at(spark, f"{tmp_path}/progress")

    def run(titles, load=load):
        upload_path.write_bytes(text(f"/{title}/" for title in titles))
        return ingest_uploads([str(upload_path)], pages, load, progress).n_stored

    assert [run(titles) for titles in ("a", "ab", "ab", "cd")] == [1, 1, 0, 2]
    history = values(progress.history(), "run_no", "pass_no", "line_no", "book_key")
    assert history == [
        (1, 1, 0, "/a/"),
        (2, 1, 1, "/b/"),
        (4, 2, 0, "/c/"),
        (4, 2, 1, "/d/"),
    ]
    assert run("ea", replace(load, clear=True)) == 2
    assert shelf(load.catalog) == [("/e/", "e"), ("/a/", "a")]


def test_only_the_pass_that_stored_a_book_logs_it_as_added(
    spark, tmp_path, pages, load
):
    lines_df = make_df(spark, "link_lines", [(0, 0, "/a/"), (0, 1, "/unfetched/")])
    first, second = (
        Progress.at(spark, f"{tmp_path}/{name}") for name in ("first", "second")
    )
    run = partial(collect_resumably, lines_df, pages, load)
    assert [run(first), run(second), run(first, start_index=0)] == [
        (1, True),
        *[(0, True)] * 2,
    ]
    for progress in (first, second):
        assert values(progress.log(), "line_no", "outcome") == [
            (0, "known"),
            (1, "no_page"),
        ]
    assert values(first.history().where("outcome = 'added'"), "pass_no", "line_no") == [
        (1, 0)
    ]
