"""Readers that load the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelfmill.schema import TABLE_SCHEMAS, to_ddl


def read_parquet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory at ``path`` with the schema of ``table_name``."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``<data_dir>/<table_name>.parquet``."""
    return read_parquet(spark, f"{data_dir}/{table_name}.parquet", table_name)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several tables from one directory."""
    return [read_table(spark, data_dir, name) for name in table_names]


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows of ``table_name`` from Parquet files arriving anywhere under ``input_dir``."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table_name])).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)
