"""Helpers for projection, null filtering and aggregation by column name."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.sql import all_of, named, quoted
from shelfmill.schema import Columns


def project(df: DataFrame, /, *columns: str, **expressions: str) -> DataFrame:
    """Select ``columns`` and add named SQL ``expressions``."""
    return df.selectExpr(*map(quoted, columns), *named(expressions))


def extend(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Keep every column and add named SQL ``expressions``."""
    return df.selectExpr("*", *named(expressions))


def aggregate(df: DataFrame, by: Sequence[str] = (), /, **aggregates: str) -> DataFrame:
    """Compute named SQL ``aggregates`` per group, or globally if ``by`` is empty."""
    if not by:
        return project(df, **aggregates)
    return df.groupBy(*map(quoted, by)).agg(*map(F.expr, named(aggregates)))


def roll_up(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    """Aggregate like :func:`aggregate`, adding a subtotal for every prefix of ``by``."""
    return df.rollup(*map(quoted, by)).agg(*map(F.expr, named(aggregates)))


def align_to_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Cast ``df`` to the ``columns`` schema. Extra columns are dropped; missing ones are null."""
    existing_columns = set(df.columns)
    cast_exprs = {
        name: f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS {data_type})"
        for name, data_type in columns.items()
    }
    return project(df, **cast_exprs)


def keep_present(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Zeros and empty strings are kept."""
    return df.where(all_of(f"{quoted(name)} IS NOT NULL" for name in columns))


def keep_nonzero(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null and nonzero. The shop uses 0 for "none"."""
    return df.where(all_of(f"{quoted(name)} != 0" for name in columns))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_scalar_subquery(
    df: DataFrame, name: str, single_row_df: DataFrame
) -> DataFrame:
    """Add the only row of ``single_row_df`` as a struct column, using a scalar subquery."""
    return df.withColumn(name, single_row_df.selectExpr("struct(*)").scalar())
