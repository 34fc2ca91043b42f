"""Apply a Python function to the text column of a DataFrame."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfmill.schema import Columns, to_ddl

_BATCH_ROWS = 256


def map_texts(
    df: DataFrame, make_mapper: Callable[[], Callable[[Any], tuple]], columns: Columns
) -> DataFrame:
    """Replace the ``text`` column with ``columns``, without a shuffle.

    Each task calls ``make_mapper`` once and applies the returned function to every text. The mapper
    receives a string or bytes, depending on the column type, and returns one value per new column.
    """
    passthrough = [name for name in df.columns if name != "text"]
    result_schema = StructType.fromDDL(to_ddl(columns))
    names = [*passthrough, *columns]
    result_type = to_arrow_type(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = None
        for batch in batches:
            mapper = mapper or make_mapper()
            for rows in slice_rows(batch):
                results = pa.array(
                    [mapper(text.as_py()) for text in rows["text"]], result_type
                )
                yield pa.record_batch(
                    [*rows.select(passthrough).columns, *results.flatten()], names
                )

    schema = StructType([*(df.schema[name] for name in passthrough), *result_schema])
    return df.mapInArrow(map_batches, schema)


def slice_rows(rows: pa.Array | pa.RecordBatch, size: int = _BATCH_ROWS) -> list:
    """Return zero-copy slices of at most ``size`` rows, to keep intermediate results small."""
    return [rows.slice(start, size) for start in range(0, len(rows), size)]
