"""Deduplicate rows by key and filter out records that are already stored.

Rows are partially aggregated before the shuffle, so even a heavily skewed key sends only one row
per input partition to its reducer.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmill.functions.sql import listed, evaluate_once, quoted
from shelfmill.operators.joins import apply_bloom_filter
from shelfmill.operators.relational import aggregate, project
from shelfmill.runtime import estimate_size_bytes, fits_broadcast


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by ``order_by``. ``count_as`` adds a per-key row count column."""
    return _deduplicate_by_key(df, keys, order_by, "min_by", count_as)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``."""
    return _deduplicate_by_key(df, keys, order_by, "max_by", None)


def select_distinct_keys(df: DataFrame, key: str = "book_key") -> DataFrame:
    """Return the distinct values of ``key``."""
    return project(df, key).distinct()


def filter_new_records(
    incoming: DataFrame, stored: DataFrame, key: str = "book_key"
) -> DataFrame:
    """Return ``incoming`` rows whose key is not in ``stored``. Deduplicate them by key first."""
    stored_keys = project(stored, key)
    incoming_keys = project(incoming, key)
    if not fits_broadcast(stored_keys) and estimate_size_bytes(
        incoming_keys
    ) < estimate_size_bytes(stored_keys):
        stored_keys = apply_bloom_filter(stored_keys, incoming_keys, key)
    return incoming.join(select_distinct_keys(stored_keys, key), key, "left_anti")


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    count_as: str | None,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    # Pack the columns into a struct first so the aggregation copies a wide row as one block of bytes.
    packed = project(
        df,
        *keys,
        _place=f"struct({listed(order_by)})",
        _row=evaluate_once(f"struct({listed(value_columns)})"),
    )
    count_agg = {count_as: "count(*)"} if count_as else {}
    deduplicated = aggregate(
        packed, keys, _chosen=f"{agg_func}(_row, _place)", **count_agg
    )
    return deduplicated.selectExpr(
        *map(quoted, keys), "_chosen.*", *map(quoted, count_agg)
    )
