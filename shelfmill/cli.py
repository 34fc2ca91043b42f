"""The jobs as commands."""

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shelfmill.operators.page_index import PageIndex
from shelfmill.operators.pages import PageRange
from shelfmill.plans import collect, migration, reports
from shelfmill.plans.load import Load
from shelfmill.plans.progress import Progress
from shelfmill.plans.restore import restore_dumps
from shelfmill.plans.resumable import LINES_PER_BATCH, ingest_uploads
from shelfmill.queries.index import discover_queries
from shelfmill.runtime import RESULTS_DIR_CONF, setting
from shelfmill.schema import VALUE_FIELDS
from shelfmill.session import build_session
from shelfmill.shop import DEFAULT_SHOP, Shop
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.collection import Collection
from shelfmill.sources.document_store import collection_catalog, json_catalog
from shelfmill.sources.dump_files import read_dumps, write_dump
from shelfmill.sources.folders import OutputFolder, exists
from shelfmill.sources.loaded_table import Written
from shelfmill.sources.tables import read_parquet, read_stream
from shelfmill.sources.text import read_lines
from shelfmill.streaming import loads
from shelfmill.streaming.batches import run_available_now

_CATALOG_READERS = {"collection": collection_catalog, "json": json_catalog}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in ``spark`` or in a session of its own."""
    args = _build_parser().parse_args(argv)
    args.command(spark or build_session(args.local_cores), args)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load every book that has a usable stored page."""
    _print_stored_count(
        collect.ingest_pages(_read_book_pages(spark, args), _load(spark, args))
    )


def collect_listing(spark: SparkSession, args: Namespace) -> None:
    """Load the books that a range of listing pages links."""
    listings = read_parquet(spark, args.listing_pages, "listing_pages")
    pages = PageRange(args.listing, args.start_page, args.end_page)
    load = _load(spark, args)
    _print_stored_count(
        collect.collect_listing(listings, _read_book_pages(spark, args), load, pages)
    )


def collect_links(spark: SparkSession, args: Namespace) -> None:
    """Load the books named in text files, one link per line."""
    pages = _read_book_pages(spark, args)
    load = _load(spark, args)
    if not args.offsets:
        lines = read_lines(spark, *args.files).where(f"line_no >= {args.start_index}")
        _print_stored_count(collect.ingest_link_lines(lines, pages, load))
        return
    outcome = ingest_uploads(
        args.files,
        pages,
        load,
        Progress.at(spark, args.offsets),
        start_index=args.start_index,
        lines_per_slice=args.lines_per_slice,
        should_stop=lambda: exists(spark, f"{args.offsets}/STOP"),
    )
    print(
        f"Stored {outcome.n_stored} books"
        + ("" if outcome.is_finished else " and stopped")
    )


def watch(spark: SparkSession, args: Namespace) -> None:
    """Load book pages as their files arrive. A restart goes on from the checkpoint."""
    stream = read_stream(spark, args.pages, "book_pages", args.files_per_batch)
    job = loads.refresh_pages if args.refresh else loads.ingest_pages
    writer = job(stream, _load(spark, args), args.checkpoint)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(writer)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace or add each book from its latest page."""
    catalog = _read_catalog(spark, args)
    audit = args.audit and OutputFolder(spark, args.audit)
    pages = _read_book_pages(spark, args)
    only_newer = args.only_newer
    _print_stored_count(
        collect.refresh_catalog(pages, catalog, args.shop, audit, only_newer=only_newer)
    )


def preview_refresh(spark: SparkSession, args: Namespace) -> None:
    """Show in how many stored books a refresh would fill, change or empty each field."""
    catalog = _read_catalog(spark, args)
    index = PageIndex.of(_read_book_pages(spark, args), args.shop)
    pages = collect.filter_newer_pages(index, catalog) if args.only_newer else index
    books = collect.preview_refresh(pages, catalog.read(), args.shop).where(
        "n_stored > 0"
    )
    collect.count_effects_by_field(books).orderBy("field").show(
        len(VALUE_FIELDS), truncate=False
    )


def restore(spark: SparkSession, args: Namespace) -> None:
    """Load the records of JSON dumps."""
    _print_stored_count(
        restore_dumps(read_dumps(spark, *args.dumps), _load(spark, args))
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the catalog as a JSON dump."""
    books = _read_catalog(spark, args).read()
    print(f"Exported {write_dump(books, args.output, args.shop)} books")


def adopt(spark: SparkSession, args: Namespace) -> None:
    """Make the catalog a copy of a Parquet table of books, or of JSON documents."""
    catalog = _read_catalog(spark, args)
    if not args.documents:
        catalog.adopt(read_parquet(spark, args.books, "books"))
    elif args.format == "collection":
        catalog.table.files.replace(
            read_parquet(spark, args.books, "catalog_documents")
        )
    else:
        catalog.adopt(_collection(spark, args.books, args.shop).books())


def unfold(spark: SparkSession, args: Namespace) -> None:
    """Print the whole nested schema of JSON documents, and write them as a table of that schema."""
    table = (
        _collection(spark, args.documents, args.shop).nested(dict(args.override)).table
    )
    table.printSchema()
    if args.output:
        table.write.parquet(args.output)


def migrate(spark: SparkSession, args: Namespace) -> None:
    """Move JSON documents into a typed table, and show what each member path kept."""
    output = OutputFolder(spark, args.output)
    overrides = dict(args.override)
    migration.migrate(_collection(spark, args.documents, args.shop), overrides, output)
    migration.build_migration_report(output).orderBy("n_present", ascending=False).show(
        50, False
    )


def merge_files(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the catalog and its revisions as few large files, without changing a row."""
    _read_catalog(spark, args).merge_files()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Keep only the first record of each key."""
    _read_catalog(spark, args).compact()


def count(spark: SparkSession, args: Namespace) -> None:
    """Print the number of stored books."""
    print(_read_catalog(spark, args).read().count())


def report(spark: SparkSession, args: Namespace) -> None:
    """Answer standard questions and publish their tables."""
    taxonomy = (
        read_parquet(spark, args.taxonomy, "genre_groups") if args.taxonomy else None
    )
    books = _read_catalog(spark, args).read()
    reports.run_tasks(args.tasks, books, args.output, taxonomy).show(truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of tables."""
    with (
        setting(spark, RESULTS_DIR_CONF, args.publish)
        if args.publish
        else nullcontext()
    ):
        result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfmill", description="Book catalog jobs on Spark."
    )
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine instead of a cluster"
    )
    parser.add_argument(
        "--shop", type=_shop, default=DEFAULT_SHOP, help="JSON file of shop settings"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    catalog, pages, loading, newer = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    catalog.add_argument("--catalog", required=True, help="folder of the catalog")
    catalog.add_argument(
        "--format",
        choices=["parquet", *_CATALOG_READERS],
        default="parquet",
        help="typed columns, rows of storage_id and document, or JSON Lines",
    )
    pages.add_argument(
        "--pages", required=True, help="Parquet table of fetched book pages"
    )
    loading.add_argument(
        "--audit", required=True, help="folder for whatever is set aside"
    )
    loading.add_argument("--clear", action="store_true", help="replace the catalog")
    loading.add_argument(
        "--strict", action="store_true", help="fail on unreadable input"
    )
    newer.add_argument(
        "--only-newer", action="store_true", help="skip pages up to a book's own"
    )

    def add(command: Callable, *shared: argparse.ArgumentParser) -> Callable:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        own = commands.add_parser(
            name, parents=shared, help=purpose, description=purpose
        )
        own.set_defaults(command=command)
        return own.add_argument

    add(ingest, catalog, pages, loading)

    option = add(collect_listing, catalog, pages, loading)
    option("listing_pages", help="Parquet table of fetched listing pages")
    option("--listing", default="new")
    option("--start-page", type=int, default=1)
    option("--end-page", type=int, help="the first page that is not read")

    option = add(collect_links, catalog, pages, loading)
    option("files", nargs="+", help="link lists, each a file or a folder of parts")
    option(
        "--start-index",
        type=int,
        default=-1,
        help="the first line, from 0; beats any offset",
    )
    option(
        "--offsets",
        help="folder for progress and log; a file STOP in it ends the run early",
    )
    option(
        "--lines-per-slice", type=int, default=LINES_PER_BATCH, help="how often to save"
    )

    option = add(watch, catalog, pages, loading)
    option("--checkpoint", required=True)
    option("--files-per-batch", type=int)
    option("--every", help='keep running, with a batch as often as "1 minute"')
    option(
        "--refresh",
        action="store_true",
        help="also replace stored books from newer pages",
    )

    add(refresh, catalog, pages, newer)("--audit", help="folder for the blocked pages")
    add(preview_refresh, catalog, pages, newer)
    add(restore, catalog, loading)(
        "dumps", nargs="+", help="each a file or a folder of parts"
    )
    add(export, catalog)("output", help="a folder that does not exist yet")
    add(compact, catalog)
    add(merge_files, catalog)
    add(count, catalog)

    option = add(adopt, catalog)
    option("books", help="with the book fields and a unique seq")
    option(
        "--documents",
        action="store_true",
        help="the table has storage_id and document instead",
    )

    option = add(migrate)
    option("documents", help="Parquet table of storage_id and document")
    option("--output", required=True)
    option("--override", nargs=2, action="append", default=[], metavar=("PATH", "TYPE"))

    option = add(unfold)
    option("documents", help="Parquet table of storage_id and document")
    option("--output", help="a folder that does not exist yet")
    option("--override", nargs=2, action="append", default=[], metavar=("PATH", "TYPE"))

    option = add(report, catalog)
    option(
        "tasks", nargs="+", choices=reports.TASKS, metavar="TASK", help="%(choices)s"
    )
    option("--output", required=True)
    option("--taxonomy", help="Parquet table of genre groups")

    option = add(query)
    option("name", choices=discover_queries(), metavar="NAME", help="%(choices)s")
    option("data_dir")
    option("--output", help="write Parquet here instead of showing the first rows")
    option("--publish", help="a lasting folder for the tables that the query publishes")
    return parser


def _shop(path: str) -> Shop:
    return Shop(**json.loads(Path(path).read_text(encoding="utf-8")))


def _read_catalog(spark: SparkSession, args: Namespace) -> Catalog:
    if args.format == "parquet":
        return Catalog.at(spark, args.catalog)
    return _CATALOG_READERS[args.format](
        spark, args.catalog, members=args.shop.dump_members
    )


def _load(spark: SparkSession, args: Namespace) -> Load:
    catalog = _read_catalog(spark, args)
    audit = OutputFolder(spark, args.audit)
    return Load(catalog, audit, clear=args.clear, strict=args.strict, shop=args.shop)


def _collection(spark: SparkSession, path: str, shop: Shop) -> Collection:
    return Collection(read_parquet(spark, path, "catalog_documents"), shop.dump_members)


def _read_book_pages(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.pages, "book_pages")


def _print_stored_count(written: Written) -> None:
    print(f"Stored {written.n_rows} books")
