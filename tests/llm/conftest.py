import pytest

from shelfmill.runtime import setting
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns
from tests.support import read_table_rows


@pytest.fixture(params=["sample", "odd", "empty"])
def corpus(request, spark, sample_dir):
    """Yield rows and their DataFrame. Edge cases use large-table code paths and tiny Arrow batches."""
    if request.param == "odd":
        with (
            setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
            setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "3"),
        ):
            yield EDGE_CASE_ROWS, with_conflicting_columns(
                documents(spark, EDGE_CASE_ROWS)
            )
    else:
        records = (
            read_table_rows(sample_dir, "documents")
            if request.param == "sample"
            else []
        )
        rows = [tuple(row.values()) for row in records]
        yield rows, documents(spark, rows)
