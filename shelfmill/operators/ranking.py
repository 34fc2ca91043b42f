"""Exact ranks, row numbers and lags over tables of any size.

An unpartitioned window sorts all rows in one task, and a window partitioned by value or group
does the same for a hot key. These operators split the sort order into balanced ranges, count each
range, and run ordinary windows per range. A row's global position is its position within its range
plus the size of all earlier ranges. Each sort order costs one shuffle and no join.

The input is read several times (sample, count, rank), so it must be deterministic; materialize it
first if it is expensive to compute. Nulls sort first.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from shelfmill.functions.sql import all_of, constant_at, listed, quoted
from shelfmill.operators.ranges import RangeBounds, sample_range_bounds, with_range_ids
from shelfmill.operators.relational import aggregate, extend, project


def with_row_number(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. ``order_by`` must not have ties."""
    indexed_df, (range_index,) = _build_range_indexes(df, [[*by, *order_by]], [len(by)])
    row_number = f"{range_index.row().through} - {range_index.run(len(by)).before}"
    return project(
        range_index.cuts.distribute(indexed_df),
        *df.columns,
        **{output_column: row_number},
    )


def with_running_offset(
    df: DataFrame,
    order_by: Sequence[str],
    weight: str,
    output_column: str,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of the integer column ``weight`` over the preceding rows in each group."""
    indexed_df, (range_index,) = _build_range_indexes(
        df, [[*by, *order_by]], [len(by)], weight
    )
    offset = f"{range_index.row().before} - {range_index.run(len(by)).before}"
    return project(
        range_index.cuts.distribute(indexed_df), *df.columns, **{output_column: offset}
    )


def with_ranks(
    df: DataFrame,
    columns: Sequence[str],
    tie_breakers: Sequence[str],
    *,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rank each of ``columns`` in ascending order within each ``by`` group.

    For a column ``c`` this adds ``c_ordinal``, from 1 to n with ties resolved by ``tie_breakers``,
    and ``c_average``, where tied values share the mean of their positions. ``n_ranked`` is the size
    of the row's group. With ``weight``, a row represents that many identical rows and gets the
    ordinal rank of the last one. Windows for unused output columns are pruned.
    """
    sort_orders = [
        [*by, name, *(other for other in tie_breakers if other != name)]
        for name in columns
    ]
    indexed_df, range_indexes = _build_range_indexes(
        df, sort_orders, [len(by), len(by) + 1], weight
    )
    rank_columns = []
    for name, range_index in zip(columns, range_indexes):
        group = range_index.run(len(by))
        ties = range_index.run(len(by) + 1)
        ranks = {
            f"{name}_ordinal": f"{range_index.row().through} - {group.before}",
            f"{name}_average": f"({ties.through} + {ties.before} + 1) / 2 - {group.before}",
        }
        if not rank_columns:
            ranks["n_ranked"] = f"{group.through} - {group.before}"
        indexed_df = extend(range_index.cuts.distribute(indexed_df), **ranks)
        rank_columns += ranks
    return project(indexed_df, *df.columns, *rank_columns)


def with_lag(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    lag_columns: Mapping[str, str],
) -> DataFrame:
    """Add the previous row's values (``lag``) in groups of any size; null for a group's first row.

    ``lag_columns`` maps each output column to its source column. Uses a self-join on row numbers,
    which are evenly distributed regardless of group skew.
    """
    numbered_df = with_row_number(df, [*by, *order_by], "_place")
    source_columns = dict.fromkeys([*by, *lag_columns.values()])
    previous_df = project(
        numbered_df, _place="_place + 1", _earlier=f"struct({listed(source_columns)})"
    )
    same_group = all_of(f"{quoted(name)} <=> _earlier.{quoted(name)}" for name in by)
    lag_exprs = {
        name: f"if({same_group}, _earlier.{quoted(column)}, NULL)"
        for name, column in lag_columns.items()
    }
    return project(
        numbered_df.join(previous_df, "_place", "left"), *df.columns, **lag_exprs
    )


class _RankBounds(NamedTuple):
    """SQL expressions for the row counts before a span of sorted rows and through its last row."""

    before: str
    through: str


@dataclass(frozen=True)
class _RangeIndex:
    """A sort order with exact range and zone sizes, used to compute global row positions."""

    cuts: RangeBounds
    sizes: Sequence[Row]
    weight: str | None

    def row(self) -> _RankBounds:
        """Return the rank bounds of the current row."""
        window = self._window(len(self.cuts.columns))
        if self.weight is None:
            row_weight = "1"
            local_position = f"row_number() OVER ({window})"
        else:
            row_weight = quoted(self.weight)
            local_position = (
                f"sum({row_weight}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
            )
        through = f"({self._range_start()} + {local_position})"
        return _RankBounds(f"({through} - {row_weight})", through)

    def run(self, depth: int) -> _RankBounds:
        """Return the rank bounds of the rows that share this row's first ``depth`` sort keys."""
        if depth == 0:
            return _RankBounds("0L", f"{sum(row.size for row in self.sizes)}L")
        zone = _zone_column(self.cuts, depth)
        zone_offsets = _cumulative_offsets(
            (row[f"zone_{depth}"], row.size) for row in self.sizes
        )
        local_bounds = self._run_within_range(depth)
        offset = self._range_start()
        contains_boundary = f"{zone} % 2 = 1"
        return _RankBounds(
            f"if({contains_boundary}, {constant_at(zone_offsets, zone)}, {offset} + {local_bounds.before})",
            f"if({contains_boundary}, {constant_at(zone_offsets, f'{zone} + 1')}, {offset} + {local_bounds.through})",
        )

    def _run_within_range(self, depth: int) -> _RankBounds:
        window = self._window(depth)
        if self.weight is None:
            return _RankBounds(
                f"rank() OVER ({window}) - 1", f"count(*) OVER ({window})"
            )
        weight_sum = f"sum({quoted(self.weight)})"
        run_window = (
            f"PARTITION BY {self.cuts.name}, {listed(self.cuts.columns[:depth])}"
        )
        through = f"{weight_sum} OVER ({window})"
        return _RankBounds(f"{through} - {weight_sum} OVER ({run_window})", through)

    def _range_start(self) -> str:
        return constant_at(
            _cumulative_offsets((row.range_no, row.size) for row in self.sizes),
            self.cuts.name,
        )

    def _window(self, depth: int) -> str:
        return f"PARTITION BY {self.cuts.name} ORDER BY {listed(self.cuts.columns[:depth])}"


def _build_range_indexes(
    df: DataFrame,
    sort_orders: Sequence[Sequence[str]],
    depths: Sequence[int],
    weight: str | None = None,
) -> tuple[DataFrame, list[_RangeIndex]]:
    """Assign rows to the ranges and zones of each sort order, and count them all in one pass."""
    depths = [depth for depth in depths if depth]
    all_bounds = sample_range_bounds(
        df, {f"_range{i}": order for i, order in enumerate(sort_orders)}
    )
    zone_exprs = {
        _zone_column(bounds, depth): _zone(bounds, depth)
        for bounds in all_bounds
        for depth in depths
    }
    indexed_df = extend(with_range_ids(df, *all_bounds), **zone_exprs)

    def build_assignment_struct(bounds: RangeBounds) -> str:
        zone_fields = "".join(
            f", {_zone_column(bounds, depth)} AS zone_{depth}" for depth in depths
        )
        return f"struct({all_bounds.index(bounds)} AS order_no, {bounds.name} AS range_no{zone_fields})"

    assignments = indexed_df.selectExpr(
        f"inline(array({', '.join(map(build_assignment_struct, all_bounds))}))",
        f"{quoted(weight) if weight else 1} AS size",
    )
    # This collects at most five rows per range, regardless of table size.
    group_keys = ["order_no", "range_no", *(f"zone_{depth}" for depth in depths)]
    sizes = aggregate(assignments, group_keys, size="sum(size)").collect()
    return indexed_df, [
        _RangeIndex(bounds, [row for row in sizes if row.order_no == i], weight)
        for i, bounds in enumerate(all_bounds)
    ]


def _zone(bounds: RangeBounds, depth: int) -> str:
    """Return SQL for the row's zone, which indicates whether its run may span multiple ranges.

    A *run* is a sequence of rows that share the first ``depth`` sort keys: a group or a set of
    ties. Only a run that contains a boundary can cross into another range. The *zone* is ``2i + 1``
    for the run whose first boundary is ``i``, and ``2i`` for all runs strictly inside range ``i``.
    Zones increase with the sort order, so their sizes give the rank bounds of cross-range runs.

    Example with runs by year and boundaries at the starred rows::

        year   1990 1995 2020* 2020 2020* 2020 2021 2022* 2023
        range  0    0    0     1    1     2    2    2     3
        zone   0    0    1     1    1     1    4    5     6
    """
    boundary_zones: list[int] = []
    for _, run_boundaries in groupby(boundary[:depth] for boundary in bounds.values):
        boundary_zones += [2 * len(boundary_zones) + 1] * len(list(run_boundaries))
    branches = []
    for index in (bounds.name, f"{bounds.name} - 1"):
        same_run = all_of(
            f"{quoted(name)} <=> {bounds.at(index)}.k{i}"
            for i, name in enumerate(bounds.columns[:depth])
        )
        branches.append(
            f"if({same_run}, {constant_at(boundary_zones, index, 'int')}, NULL)"
        )
    return f"coalesce({', '.join(branches)}, 2 * {bounds.name})"


def _zone_column(bounds: RangeBounds, depth: int) -> str:
    return f"{bounds.name}_zone{depth}"


def _cumulative_offsets(sizes: Iterable[tuple[int, int]]) -> list[int]:
    """Return each index's start offset from ``(index, size)`` pairs, followed by the grand total."""
    totals: list[int] = []
    for index, size in sizes:
        totals += [0] * (index + 1 - len(totals))
        totals[index] += size
    return list(accumulate(totals, initial=0))
