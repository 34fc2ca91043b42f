"""Temporary catalogs for named queries that write data."""

from pyspark.sql import SparkSession

from shelfmill.plans.load import Load
from shelfmill.runtime import new_temp_dir
from shelfmill.sources.catalog import Catalog
from shelfmill.sources.folders import OutputFolder
from shelfmill.sources.tables import read_table


def prepare_new_catalog_load(spark: SparkSession, *, clear: bool = False) -> Load:
    """Prepare a load into a new catalog in a temporary directory."""
    temp_dir = new_temp_dir(spark, "load")
    catalog = Catalog.at(spark, f"{temp_dir}/catalog")
    audit = OutputFolder(spark, f"{temp_dir}/audit")
    return Load(catalog, audit, clear=clear)


def prepare_catalog_copy_load(
    spark: SparkSession, data_dir: str, *, clear: bool = False
) -> Load:
    """Prepare a load into an on-disk copy of the ``books`` table, leaving the source unchanged."""
    load = prepare_new_catalog_load(spark, clear=clear)
    load.catalog.adopt(read_table(spark, data_dir, "books"))
    return load
