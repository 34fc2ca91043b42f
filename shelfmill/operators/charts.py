"""Build chart datasets that stay small enough to plot at any catalog size."""

from pyspark.sql import DataFrame

from shelfmill.functions.sql import literal, quoted
from shelfmill.operators.ranking import with_ranks
from shelfmill.operators.relational import aggregate, extend, project
from shelfmill.operators.sampling import uniform_sample


def sunburst(leaderboard: DataFrame, column: str, caption: str) -> DataFrame:
    """Convert a leaderboard to a two-level hierarchy: a root with the total and one child per row."""
    root_label = _format_total_caption(caption)
    child_label = f"concat(string({quoted(column)}), '<br>', n_books)"
    root = f"struct(0 AS node_no, {root_label} AS label, '' AS parent, top_total AS n_books)"
    child = f"struct(rank AS node_no, {child_label} AS label, {root_label} AS parent, n_books)"
    return leaderboard.selectExpr(
        f"inline(if(rank = 1, array({root}, {child}), array({child})))"
    )


def bars(leaderboard: DataFrame, column: str, caption: str) -> DataFrame:
    """Convert a leaderboard to bar chart data, numbered in count order.

    Labels are cast to strings so that years are not plotted on a numeric axis.
    """
    return project(
        leaderboard,
        bar_no="rank",
        label=f"string({quoted(column)})",
        n_books="n_books",
        title=_format_total_caption(caption),
    )


def rank_grid(pairs: DataFrame, n_bins: int = 50) -> DataFrame:
    """Bin pairs by ordinal rank into a density grid, with each cell's range of raw values."""
    binned = extend(
        with_ranks(pairs, ["x", "y"], ["seq"]),
        x_cell=f"int((x_ordinal - 1) * {n_bins} DIV n_ranked)",
        y_cell=f"int((y_ordinal - 1) * {n_bins} DIV n_ranked)",
    )
    return aggregate(
        binned,
        ["x_cell", "y_cell"],
        n_pairs="count(*)",
        min_x="min(x)",
        max_x="max(x)",
        min_y="min(y)",
        max_y="max(y)",
    )


def scatter_sample(pairs: DataFrame, size: int = 2000) -> DataFrame:
    """Return a deterministic uniform sample of the pairs, with the population size as ``n_pairs``."""
    population = pairs.count()
    return extend(
        uniform_sample(pairs, size, ["seq"], population), n_pairs=f"{population}L"
    )


def _format_total_caption(caption: str) -> str:
    return f"concat({literal(caption)}, ': ', top_total)"
