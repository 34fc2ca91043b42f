"""The periodic job: load from every source, then publish all reports and a backup."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from shelfmill.operators.page_index import PageIndex
from shelfmill.operators.relational import project
from shelfmill.plans import collect, reports
from shelfmill.plans.load import Load
from shelfmill.plans.restore import restore_dumps
from shelfmill.runtime import run_concurrently
from shelfmill.sources.dump_files import write_dump
from shelfmill.sources.folders import OutputFolder


@dataclass(frozen=True)
class SourceTables:
    """Input tables for an update. ``book_pages`` may combine crawls via ``union_crawls_by_priority``."""

    dump_lines: DataFrame
    link_files: DataFrame
    link_lines: DataFrame
    listing_pages: DataFrame
    book_pages: DataFrame
    taxonomy: DataFrame


def update_and_publish(sources: SourceTables, load: Load, output_dir: str) -> str:
    """Load dumps, then full link files, then the new-books listing, and return the backup path.

    Each load sees the results of earlier loads and has its own audit subdirectory. The six reports
    are written to ``<output_dir>/reports`` and the dump to ``<output_dir>/backup``, replacing the
    previous run's output. Rerunning with the same input adds no books.
    """
    spark = sources.book_pages.sparkSession

    def configure_load(step_name: str, *, clear: bool = False) -> Load:
        return replace(
            load,
            audit=OutputFolder(spark, f"{load.audit.path}/{step_name}"),
            clear=clear,
        )

    pages = PageIndex.of(sources.book_pages, load.shop).where("book_key != ''")
    uploads = project(
        sources.link_files,
        "file_id",
        "mime_type",
        start_index="0L",
        checkpoint_text="''",
    )
    restore_dumps(sources.dump_lines, configure_load("dumps", clear=load.clear))
    collect.ingest_link_files(
        uploads, sources.link_lines, pages, configure_load("link_files")
    )
    collect.collect_listing(sources.listing_pages, pages, configure_load("listing"))

    books = load.catalog.read()
    backup_dir = OutputFolder(spark, f"{output_dir}/backup")

    def write_backup() -> None:
        with backup_dir.new_version() as version:
            write_dump(books, f"{version}/dump", load.shop)

    def publish_reports() -> None:
        reports.publish_tasks(
            list(reports.TASKS), books, f"{output_dir}/reports", sources.taxonomy
        )

    run_concurrently(spark, write_backup, publish_reports)
    return f"{backup_dir.current()}/dump"
