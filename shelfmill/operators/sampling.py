"""Deterministic uniform sampling, independent of partitioning and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfmill.functions.sql import listed
from shelfmill.operators.relational import extend
from shelfmill.runtime import fits_broadcast

_HASH_SPACE_SIZE = 2**64


def uniform_sample(
    df: DataFrame, size: int, key_columns: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Return the ``size`` rows with the lowest hash of ``key_columns``, or all rows if fewer.

    On a large input, rows above a hash threshold are filtered out at the scan, so the final
    merge processes a few times ``size`` rows rather than ``size`` from every partition. The
    threshold requires the row count; pass ``row_count`` if it is already known.
    """
    hashed_df = extend(df, _draw=f"xxhash64({listed(key_columns)})")
    if row_count is None and not fits_broadcast(df):
        row_count = df.count()
    # With this many rows expected, the chance of getting fewer than ``size`` is below 1 in 10^400.
    expected_rows = 2 * size + 1000
    if row_count is not None and row_count > expected_rows:
        hash_threshold = (
            _HASH_SPACE_SIZE * expected_rows // row_count - _HASH_SPACE_SIZE // 2
        )
        hashed_df = hashed_df.where(f"_draw <= {hash_threshold}")
    return hashed_df.orderBy("_draw").limit(size).drop("_draw")
