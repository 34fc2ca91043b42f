"""Join helpers that handle large tables and skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.sql import listed
from shelfmill.operators.relational import aggregate, extend, project
from shelfmill.runtime import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    get_shuffle_partitions,
)

# Size of a row with up to three numeric columns, for estimating table size from a row count.
NUMERIC_ROW_BYTES = 32

# Salts are hash-partitioned, so use several per reducer to even out collisions.
_SALTS_PER_REDUCER = 4

# Above this many keys per word, the Bloom filter's false positive rate would exceed one third.
_KEYS_PER_WORD = 25


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    table_bytes: int | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key; ``how`` is inner or left.

    A table within the session's broadcast threshold is broadcast. Its size is ``table_bytes`` if
    provided, otherwise the optimizer's estimate.

    A larger table uses a salted join. The salt is a hash of ``spread_by``, columns that distinguish
    rows sharing a join key. Lookup rows are replicated only for the salts that occur with their
    key, so hot keys are spread across all reducers while rare keys are not replicated.
    """
    spark, join_keys = rows.sparkSession, list(on)
    size_bytes = estimate_size_bytes(table) if table_bytes is None else table_bytes
    if size_bytes <= get_broadcast_threshold(spark):
        return rows.join(F.broadcast(table), join_keys, how)
    salted = with_salt(rows, spread_by)
    replicated = project(salted, *join_keys, "_salt").distinct().join(table, join_keys)
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def with_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    """Add ``_salt``, with a few values per reducer. Hashing keeps it deterministic across task retries."""
    n_salts = _SALTS_PER_REDUCER * get_shuffle_partitions(rows.sparkSession)
    return extend(rows, _salt=f"pmod(xxhash64({listed(spread_by)}), {n_salts})")


def split_by_bloom_filter(
    table: DataFrame, build_side: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``table`` at scan time into rows whose ``keys`` may be in ``build_side``, and the rest.

    This avoids shuffling a large table for a small load. A Bloom filter is built on the keys of
    ``build_side`` (``book_key`` by default) and stored as a table of 64-bit words sized to the
    session's broadcast threshold. It has no false negatives and few false positives. If the keys
    would saturate the filter, it is skipped and all rows pass. ``build_side`` is read twice.
    """
    n_words = get_broadcast_threshold(table.sparkSession) // NUMERIC_ROW_BYTES
    if (
        n_words < 1
        or fits_broadcast(table)
        or build_side.count() > _KEYS_PER_WORD * n_words
    ):
        return table, table.limit(0)
    key_columns = listed(keys or ["book_key"])
    word_index = f"pmod(xxhash64({key_columns}), {n_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, (hash({key_columns}) >> {shift}) & 63)" for shift in (0, 6, 12)
    )
    bloom_filter = aggregate(
        project(build_side, _word=word_index, _own=bit_mask),
        ["_word"],
        _bits="bit_or(_own)",
    )
    might_contain = F.expr(f"_word = {word_index} AND (({bit_mask}) & ~_bits) = 0")
    return tuple(
        table.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("semi", "anti")
    )


def apply_bloom_filter(
    table: DataFrame, build_side: DataFrame, *keys: str
) -> DataFrame:
    """Return the candidate matches from :func:`split_by_bloom_filter`.

    Follow with an exact join against ``build_side`` to remove false positives.
    """
    return split_by_bloom_filter(table, build_side, *keys)[0]
