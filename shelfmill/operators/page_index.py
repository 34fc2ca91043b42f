"""Index stored pages by address and read the HTML of selected pages only.

HTML is by far the widest column, and most of a crawl covers books that are already known. A first
pass therefore reduces each fetch to its key, status and *address*: its Parquet file and row index.
All joins and sorts run on this index. A second scan opens only the files that contain selected
pages and filters out other rows before any shuffle, regardless of how many pages were selected.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfmill.functions import urls
from shelfmill.functions.sql import literal
from shelfmill.operators.dedup import first_per_key
from shelfmill.operators.joins import lookup
from shelfmill.operators.pages import with_fetch_status, with_book_key
from shelfmill.operators.relational import aggregate, extend, project, union_by_name
from shelfmill.runtime import get_broadcast_threshold, materialize, stored
from shelfmill.schema import FETCHED_PAGES_SCHEMA, to_ddl
from shelfmill.shop import DEFAULT_SHOP, Shop

ADDRESS = ("page_file", "page_row")

# Maximum number of 64-bit row masks per scan (about 8 MB), unless a single file needs more.
MASKS_PER_SCAN = 250_000

_PAGES_WORTH_A_TASK = 200
_ROW_BYTES = "octet_length(page_file) + octet_length(book_key) + 100"
_GLOB_ESCAPES = str.maketrans({char: f"\\{char}" for char in "\\*?[]{}"})

# Reads the pages in the given files, including the columns from :func:`with_page_address`.
PageSource = Callable[[Sequence[str]], DataFrame]


def with_page_address(pages: DataFrame) -> DataFrame:
    """Add the ``ADDRESS`` columns. Pages not backed by Parquet files are written to Parquet first.

    A streaming DataFrame from any other source is returned unchanged.
    """
    if set(ADDRESS) <= set(pages.columns):
        return pages
    try:
        metadata = pages.metadataColumn("_metadata")
        return pages.withColumns(
            dict(zip(ADDRESS, [metadata["file_path"], metadata["row_index"]]))
        )
    except AnalysisException:
        return pages if pages.isStreaming else with_page_address(stored(pages, "pages"))


def union_crawls_by_priority(*crawls: DataFrame) -> DataFrame:
    """Union page tables. A book's first page comes from the first crawl that has one."""
    return union_by_name(
        *(
            extend(with_page_address(pages), crawl_no=str(n))
            for n, pages in enumerate(crawls)
        )
    )


def make_page_source(spark: SparkSession) -> PageSource:
    """Return a ``PageSource`` that reads files by path, whichever job or batch indexed them."""

    def open_files(files: Sequence[str]) -> DataFrame:
        paths = (unquote(file).translate(_GLOB_ESCAPES) for file in files)
        return with_page_address(
            spark.read.schema(to_ddl(FETCHED_PAGES_SCHEMA)).parquet(*paths)
        )

    return open_files


@dataclass(frozen=True)
class PageIndex:
    """Book ``pages`` and an index of their ``fetches`` without HTML. Reusable across loads."""

    pages: DataFrame
    fetches: DataFrame

    @classmethod
    def of(
        cls, pages: "DataFrame | PageIndex", shop: Shop = DEFAULT_SHOP
    ) -> "PageIndex":
        """Build the index in one scan. This is the only captcha check during a load."""
        if isinstance(pages, cls):
            return pages
        pages = with_page_address(pages)
        return cls(
            pages,
            materialize(with_book_key(with_fetch_status(pages, shop), "url", shop)),
        )

    def where(self, condition: str) -> "PageIndex":
        """Return an index of the fetches that match ``condition``."""
        return replace(self, fetches=self.fetches.where(condition))

    def after(self, watermarks: DataFrame) -> "PageIndex":
        """Return an index of the fetches past their key's ``page_seq`` watermark, if it has one."""
        watermark_df = materialize(project(watermarks, "book_key", _reached="page_seq"))
        joined_df = lookup(
            self.fetches, watermark_df, ["book_key"], "left", spread_by=ADDRESS
        )
        new_fetches = joined_df.where("_reached IS NULL OR seq > _reached").drop(
            "_reached"
        )
        return replace(self, fetches=materialize(new_fetches))

    def blocked(self) -> DataFrame:
        """Return the distinct blocked fetches with the columns needed to retry them."""
        columns = (
            name for name in self.pages.columns if name not in ("html", *ADDRESS)
        )
        return project(self.fetches.where("is_blocked"), *columns).distinct()

    def usable(self) -> DataFrame:
        """Return ``book_key``, ``page_seq`` and the address of every usable delivery."""
        usable_df = self.fetches.where("NOT is_blocked AND NOT is_failed")
        return project(
            usable_df,
            "book_key",
            *_crawl_rank_columns(usable_df),
            *ADDRESS,
            page_seq="seq",
        )

    def first_pages(self) -> DataFrame:
        """Return the earliest :meth:`usable` page for each book."""
        return first_per_key(
            self.usable(), ["book_key"], [*_crawl_rank_columns(self.pages), "page_seq"]
        )

    def open_files(self, files: Sequence[str]) -> DataFrame:
        """Read ``files`` as a ``PageSource``. Spark prunes other files before planning the scan."""
        return self.pages.where(
            f"page_file IN ({', '.join(map(literal, files)) or 'NULL'})"
        )


def read_selected_pages(
    selected_df: DataFrame,
    source: PageSource,
    shop: Shop = DEFAULT_SHOP,
    parse: Callable[[DataFrame], DataFrame] = lambda pages: pages,
) -> DataFrame:
    """Add ``html`` to ``selected_df``, a materialized subset of :meth:`PageIndex.usable`.

    ``parse`` replaces ``html`` with parsed columns and runs before any required shuffle. A small
    selection is broadcast-joined to the pages. A large one is encoded as bitmasks and joined to the
    parsed result, with files scanned in batches to bound the size of each broadcast.
    """

    def read_files(files: Sequence[Row]) -> DataFrame:
        pages = source([file.page_file for file in files])
        key = urls.book_key("url", shop.base_url)
        return project(
            pages,
            *ADDRESS,
            *_crawl_rank_columns(pages),
            "html",
            book_key=key,
            page_seq="seq",
        )

    spark = selected_df.sparkSession
    join_keys = [*ADDRESS, *_crawl_rank_columns(selected_df), "page_seq"]
    size_exprs = {
        "n_rows": "count(*)",
        "last_row": "max(page_row)",
        "n_bytes": f"sum({_ROW_BYTES})",
    }
    # This collects one row per file, no more than Spark's own file listing already holds.
    files = sorted(aggregate(selected_df, ["page_file"], **size_exprs).collect())
    if not files or sum(file.n_bytes for file in files) <= get_broadcast_threshold(
        spark
    ):
        matched_df = (
            read_files(files).drop("book_key").join(F.broadcast(selected_df), join_keys)
        )
        max_tasks = sum(file.n_rows for file in files) // _PAGES_WORTH_A_TASK
        n_tasks = min(spark.sparkContext.defaultParallelism, max_tasks)
        return parse(
            matched_df.repartition(n_tasks) if len(files) < n_tasks else matched_df
        )
    parts = [
        parse(_prefilter_pages(read_files(batch), selected_df, batch))
        for batch in _batch_files(files)
    ]
    matched_df = (
        union_by_name(*(stored(part, "chosen") for part in parts))
        if len(parts) > 1
        else parts[0]
    )
    return matched_df.join(selected_df.drop("book_key"), join_keys)


def _batch_files(files: Sequence[Row]) -> Iterator[list[Row]]:
    batch, n_masks = [], 0
    for file in files:
        n_file_masks = min(file.n_rows, file.last_row // 64 + 1)
        if batch and n_masks + n_file_masks > MASKS_PER_SCAN:
            yield batch
            batch, n_masks = [], 0
        batch.append(file)
        n_masks += n_file_masks
    yield batch


def _prefilter_pages(
    pages: DataFrame, selected_df: DataFrame, files: Sequence[Row]
) -> DataFrame:
    """Filter pages with hash-keyed bitmasks. The later join drops hash-collision false positives."""
    batch_df = selected_df.where(
        F.col("page_file").between(files[0].page_file, files[-1].page_file)
    )
    word_key = "xxhash64(page_file, page_row DIV 64)"
    bit = "shiftleft(1L, int(page_row % 64))"
    masks = aggregate(
        project(batch_df, _word=word_key, _bit=bit), ["_word"], _mask="bit_or(_bit)"
    )
    return pages.join(
        F.broadcast(masks), F.expr(f"_word = {word_key} AND _mask & {bit} != 0"), "semi"
    )


def _crawl_rank_columns(pages: DataFrame) -> list[str]:
    return [name for name in pages.columns if name == "crawl_no"]
