"""Partition a sort order into ranges of roughly equal size.

``repartitionByRange`` resamples in every job, so two passes over a table would get different
ranges. Here the boundaries are sampled once and embedded in the plan as literals, so every pass and
task retry assigns a row to the same range. Boundaries affect only partition balance, never results.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame

from shelfmill.functions.sql import literal, options, quoted
from shelfmill.operators.relational import aggregate, extend, project
from shelfmill.operators.sampling import uniform_sample
from shelfmill.runtime import estimate_size_bytes, get_shuffle_partitions

MIN_RANGES = 4
MAX_RANGES = 8192
_SAMPLED_ROWS_PER_RANGE = 32
_MIN_RANGE_BYTES = 32 * 1024

_EXACT_JSON = options(
    {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    }
)


@dataclass(frozen=True)
class RangeBounds:
    """Ascending range boundaries over ``columns``, as a JSON array of ``{k0, k1, ...}`` objects.

    Range ``i`` spans boundary ``i - 1`` (exclusive) to boundary ``i`` (inclusive). ``name`` is the
    output column for the range ID.
    """

    name: str
    columns: Sequence[str]
    as_json: str

    @cached_property
    def values(self) -> list[list]:
        """The boundaries as Python values with the same equality semantics as in Spark."""
        return [
            list(boundary.values())
            for boundary in json.loads(self.as_json, parse_float=Decimal)
        ]

    def at(self, index: str) -> str:
        """Return SQL for the boundary at ``index``, or null. Requires :func:`with_range_ids`."""
        return f"get({quoted(f'{self.name}_cuts')}, {index})"

    def distribute(self, df: DataFrame) -> DataFrame:
        """Give each range from :func:`with_range_ids` its own partition, avoiding hash collisions."""
        return df.repartitionById(len(self.values) + 1, self.name)


def sample_range_bounds(
    df: DataFrame, sort_orders: Mapping[str, Sequence[str]], n_ranges: int | None = None
) -> list[RangeBounds]:
    """Compute range boundaries for each named sort order from one bounded sample of ``df``.

    Each sort order should end in a unique tie-breaker column, so that a heavily skewed value can
    be split across ranges.
    """
    columns = list(
        dict.fromkeys(name for order in sort_orders.values() for name in order)
    )
    keys = project(df, *columns)
    n_ranges = n_ranges or _range_count(keys)
    sample = uniform_sample(keys, n_ranges * _SAMPLED_ROWS_PER_RANGE, columns)
    sorted_key_exprs = {
        name: f"sort_array(collect_list({_sort_key_expr(order)}))"
        for name, order in sort_orders.items()
    }
    bounds_exprs = {
        name: _select_bounds_expr(quoted(name), n_ranges) for name in sort_orders
    }
    bounds_row = project(
        aggregate(sample, **sorted_key_exprs), **bounds_exprs
    ).collect()[0]
    return [
        RangeBounds(name, order, bounds_row[name])
        for name, order in sort_orders.items()
    ]


def with_range_ids(df: DataFrame, *all_bounds: RangeBounds) -> DataFrame:
    """Add a range ID column for each of ``all_bounds``, plus helper columns prefixed with its name.

    The binary search is unrolled into one projection per step so that it runs in generated code.
    """
    types = dict(df.dtypes)
    df = extend(
        df,
        **{
            f"{bounds.name}_cuts": _bounds_literal(bounds, types)
            for bounds in all_bounds
        },
    )
    positions = {bounds.name: "0" for bounds in all_bounds}
    n_steps = max(1, *(len(bounds.values).bit_length() for bounds in all_bounds))
    for stride in (2**power for power in reversed(range(n_steps))):
        step_exprs = {}
        for bounds in all_bounds:
            position = positions[bounds.name]
            step_column = f"{bounds.name}_{stride}" if stride > 1 else bounds.name
            exceeds_boundary = f"{bounds.at(f'{position} + {stride - 1}')} < {_sort_key_expr(bounds.columns)}"
            step_exprs[step_column] = (
                f"{position} + if({exceeds_boundary}, {stride}, 0)"
            )
            positions[bounds.name] = quoted(step_column)
        df = extend(df, **step_exprs)
    return df


def _sort_key_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(f'{quoted(name)} AS k{i}' for i, name in enumerate(columns))})"


def _bounds_literal(bounds: RangeBounds, types: Mapping[str, str]) -> str:
    fields = ", ".join(f"k{i}: {types[name]}" for i, name in enumerate(bounds.columns))
    return f"from_json({literal(bounds.as_json)}, 'array<struct<{fields}>>', {_EXACT_JSON})"


def _range_count(keys: DataFrame) -> int:
    target_count = min(
        estimate_size_bytes(keys) // _MIN_RANGE_BYTES,
        get_shuffle_partitions(keys.sparkSession),
    )
    return max(MIN_RANGES, min(target_count, MAX_RANGES))


def _select_bounds_expr(sample: str, n_ranges: int) -> str:
    boundary = f"get({sample}, int(bigint(i) * size({sample}) DIV {n_ranges}))"
    bounds = f"array_compact(transform(sequence(1, {n_ranges - 1}), i -> {boundary}))"
    return f"to_json({bounds}, {_EXACT_JSON})"
