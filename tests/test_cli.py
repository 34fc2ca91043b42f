"""End-to-end CLI tests covering the catalog lifecycle."""

import pyarrow.parquet as pq
import pytest

from shelfmill.cli import main
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.folders import OutputFolder
from tests.support import (
    CAPTCHA_HTML,
    make_arrow_table,
    make_book_page,
    make_listing_page,
    shelf,
    values,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command):
        main(command.format(tmp_path).split(), spark)
        return capsys.readouterr().out

    return run_command


def test_collect_export_restore_and_report(spark, tmp_path, run):
    (tmp_path / "pages").mkdir()
    pages = [
        make_book_page(seq, f"/{title}/", title) for seq, title in enumerate("abc")
    ]
    pq.write_table(make_arrow_table("book_pages", pages), tmp_path / "pages/0.parquet")
    pq.write_table(
        make_arrow_table("listing_pages", [make_listing_page(1, 1, "/c/")]),
        tmp_path / "listing",
    )
    (tmp_path / "links.txt").write_text("/a/\n/b/\n")
    common_args = "--catalog {0}/catalog --audit {0}/audit --pages {0}/pages"

    assert run("collect-listing {0}/listing " + common_args) == "Stored 1 books\n"
    assert (
        run("collect-links {0}/links.txt --start-index 1 " + common_args)
        == "Stored 1 books\n"
    )
    run("watch --checkpoint {0}/checkpoint --files-per-batch 1 " + common_args)
    assert run("ingest " + common_args) == "Stored 0 books\n"
    assert run("export {0}/dump --catalog {0}/catalog") == "Exported 3 books\n"
    assert (
        run("restore {0}/dump --catalog {0}/copy --audit {0}/audit")
        == "Stored 3 books\n"
    )
    assert run("refresh --catalog {0}/copy --pages {0}/pages") == "Stored 3 books\n"
    run("merge-files --catalog {0}/copy")
    assert run("count --catalog {0}/copy") == "3\n"
    assert "n_input" in run(
        "report count_books_by_year --catalog {0}/copy --output {0}/reports"
    )
    restored_catalog = Catalog.at(spark, f"{tmp_path}/copy")
    assert shelf(restored_catalog) == [("/c/", "c"), ("/b/", "b"), ("/a/", "a")]


def test_query_command_prints_result(spark, sample_dir, capsys):
    main(["query", "catalog_count", sample_dir], spark)
    assert "n_keys" in capsys.readouterr().out


def test_offsets_are_tracked_per_file_and_overridden_by_start_index(tmp_path, run):
    def write_pages(titles):
        pages = [make_book_page(ord(title), f"/{title}/", title) for title in titles]
        pq.write_table(
            make_arrow_table("book_pages", pages), tmp_path / f"pages/{titles}.parquet"
        )

    (tmp_path / "pages").mkdir()
    (tmp_path / "one").write_text("/a/\n/b/\n")
    (tmp_path / "two").write_text("/c/\n/d/\n")
    command = (
        "collect-links --catalog {0}/c --audit {0}/a --pages {0}/pages --offsets {0}/o "
    )
    write_pages("bcd")
    assert run(command + "{0}/one") == "Stored 1 books\n"
    write_pages("a")
    (tmp_path / "o/STOP").touch()
    assert (
        run(command + "{0}/two {0}/./one --lines-per-slice 1")
        == "Stored 1 books and stopped\n"
    )
    assert run(command + "{0}/two {0}/one") == "Stored 1 books\n"
    assert run(command + "{0}/two {0}/one --start-index 0") == "Stored 1 books\n"


def test_adopt_and_migrate_commands_load_documents(spark, tmp_path, run):
    documents = [
        (5, '{"id": "/a/", "book_name": "a", "n": "x"}'),
        (3, '{"id": "/b/", "n": 1}'),
    ]
    pq.write_table(
        make_arrow_table("catalog_documents", documents), tmp_path / "documents"
    )
    (tmp_path / "shop").write_text('{"dump_members": {"book_key": "id"}}')
    run("--shop {0}/shop adopt --documents {0}/documents --catalog {0}/catalog")
    assert shelf(Catalog.at(spark, f"{tmp_path}/catalog")) == [
        ("/b/", None),
        ("/a/", "a"),
    ]
    stdout = run(
        "--shop {0}/shop migrate {0}/documents --output {0}/t --override n double"
    )
    assert "n_kept" in stdout
    assert "n: variant" in run("--shop {0}/shop unfold {0}/documents")
    collection_args = "--catalog {0}/copy --format collection"
    run("--shop {0}/shop adopt --documents {0}/documents " + collection_args)
    assert run("--shop {0}/shop count " + collection_args) == "2\n"
    migrated_df = OutputFolder(spark, f"{tmp_path}/t").read("books")
    assert values(migrated_df, "storage_id", "id", "n") == [
        (3, "/b/", 1.0),
        (5, "/a/", None),
    ]


def test_quarantine_tables_are_written_to_publish_dir(spark, tmp_path, run):
    # The truncated record is synthetic test data.
    lines = [(1, 0, '{"book_key": "/a/"},'), (1, 1, '{"book_k'), (2, 5, "{},")]
    pages = [(1, "u", CAPTCHA_HTML), (1, "u", CAPTCHA_HTML), (2, "v", "")]
    write_tables(
        tmp_path / "in", dump_lines=lines, book_pages=pages, listing_pages=pages[:1]
    )
    for name in ("read_dump_records", "flag_blocked_pages"):
        run(f"query {name} {{0}}/in --publish {{0}}/out")
    bad_records_df = OutputFolder(spark, f"{tmp_path}/out/dump_quarantine").read(
        "bad_records"
    )
    assert values(bad_records_df, *bad_records_df.columns) == [
        (*lines[1], "broken"),
        (*lines[2], "keyless"),
    ]
    blocked_df = OutputFolder(spark, f"{tmp_path}/out/quarantine").read("blocked_pages")
    assert values(blocked_df, *blocked_df.columns) == [
        ("book", 1, "u"),
        ("listing", 1, "u"),
    ]
