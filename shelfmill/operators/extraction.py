"""Extract text fields from a column of HTML pages."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from shelfmill import page_reader
from shelfmill.functions.sql import quoted
from shelfmill.page_reader import PageReader, Selector

# Pickle the page reader by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(page_reader)


def extract_fields(
    pages: DataFrame, selectors: Mapping[str, Selector], html_column: str = "html"
) -> DataFrame:
    """Replace ``html_column`` with one column per selector, in a single pass without a shuffle.

    An unmatched selector or a null page yields null, or an empty array for list selectors. Only
    the HTML is sent to Python workers, in Arrow batches; the other columns stay in the JVM.
    """
    layout = list(selectors.values())
    result_schema = StructType()
    for name, selector in selectors.items():
        result_schema.add(
            name, ArrayType(StringType()) if selector.is_list else StringType()
        )
    arrow_type = to_arrow_type(result_schema)

    @F.arrow_udf(result_schema)
    def read_pages(batch: pa.Array) -> pa.Array:
        reader = PageReader(layout)
        return pa.array([reader.read(page.as_py()) for page in batch], arrow_type)

    passthrough = [quoted(name) for name in pages.columns if name != html_column]
    # Wrap the UDF in a generator so the optimizer does not duplicate it into downstream filters.
    extracted = pages.withColumn(
        "_found", F.explode(F.array(read_pages(quoted(html_column))))
    )
    return extracted.selectExpr(*passthrough, "_found.*")
