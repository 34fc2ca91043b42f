"""Shared DuckDB SQL fragments, independent of the library's Spark code."""

BASE_URL = "https://shop.example"

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\p{Z}]"

LABEL_CATEGORIES = """(
    SELECT genre_label AS genre, arg_min(category, priority) AS category
    FROM genre_groups GROUP BY genre_label)"""

CATEGORIZED_BOOKS = f"(SELECT * FROM books JOIN {LABEL_CATEGORIES} USING (genre))"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def integer(text: str) -> str:
    return f"try_cast(nullif(regexp_extract({strip(text)}, '^[+-]?[0-9]+$'), '') AS INTEGER)"


def parse_decimal(text: str) -> str:
    pattern = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
    return f"try_cast(nullif(regexp_extract({strip(text)}, '{pattern}'), '') AS DOUBLE)"


def nan_to_null(statistic: str) -> str:
    """Convert non-finite values to NULL, since DuckDB returns NaN for some undefined statistics."""
    return f"CASE WHEN isfinite({statistic}) THEN {statistic} END"


def pairs(x: str, y: str, source: str = "books", *, keep_zeros: bool = False) -> str:
    predicate = (
        f"{x} IS NOT NULL AND {y} IS NOT NULL"
        if keep_zeros
        else f"{x} != 0 AND {y} != 0"
    )
    return f"(SELECT *, {x} AS x, {y} AS y FROM {source} WHERE {predicate})"


def ranked(pairs_sql: str, partition_by: str = "NULL") -> str:
    rank_exprs = (
        f"""row_number() OVER (PARTITION BY {partition_by} ORDER BY {axis}, seq) AS {axis}_ordinal,
        rank() OVER (PARTITION BY {partition_by} ORDER BY {axis})
            + (count(*) OVER (PARTITION BY {partition_by}, {axis}) - 1) / 2 AS {axis}_average"""
        for axis in "xy"
    )
    return f"(SELECT *, {', '.join(rank_exprs)} FROM {pairs_sql})"


def line(x: str, y: str) -> str:
    slope, intercept = (
        nan_to_null(f"regr_{coefficient}({y}, {x})")
        for coefficient in ("slope", "intercept")
    )
    return f"{slope} AS slope, {intercept} AS intercept"


SPEARMAN = nan_to_null("corr(x_average, y_average)")
PEARSON = nan_to_null("corr(x, y)")

RATING_PAIRS = pairs("average_rating_shop", "average_rating_club")
YEAR_PAIRS = pairs("date_release", "date_writing", keep_zeros=True)
VOTE_PAIRS = pairs("votes_count_shop", "reviews_count")
