"""Read and write catalog dumps, stored as JSON arrays with a record count header."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.functions.sql import literal
from shelfmill.operators.dumps import encode
from shelfmill.operators.relational import aggregate, project, union_by_name
from shelfmill.schema import BOOKS_SCHEMA, REMAINDER_COLUMNS
from shelfmill.shop import DEFAULT_SHOP, Shop
from shelfmill.sources.text import read_lines, write_lines


def write_dump(books: DataFrame, path: str, shop: Shop = DEFAULT_SHOP) -> int:
    """Export ``books`` in arrival order to the new directory ``path`` and return the record count.

    Concatenated in name order, the files form one JSON array: a ``{"count": N}`` header, then one
    record per line. Each record contains the book's non-null fields and any data preserved in its
    remainder columns. ``seq`` and provenance are not exported.
    """
    count, last_seq = aggregate(books, n="count(*)", last_seq="max(seq)").collect()[0]
    header = f'{{"count": {count}}}' + ("," if count else "")
    envelope = books.sparkSession.sql(
        f"VALUES (0, '['), (1, {literal(header)}), (3, ']') AS frame(section, frame_line)"
    )
    export_cols = [
        *BOOKS_SCHEMA,
        *(name for name in REMAINDER_COLUMNS if name in books.columns),
    ]
    record_line = (
        f"concat({encode(export_cols, shop)}, if(seq = {literal(last_seq)}, '', ','))"
    )
    rows = union_by_name(project(books, *export_cols, section="2"), envelope)
    write_lines(rows, ["section", "seq"], f"coalesce(frame_line, {record_line})", path)
    return count


def read_dumps(spark: SparkSession, *paths: str) -> DataFrame:
    """Read lines from dump files or part-file directories, with ``dump_id`` in ``paths`` order."""
    return read_lines(spark, *paths).withColumnRenamed("file_id", "dump_id")
