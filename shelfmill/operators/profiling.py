"""Data quality profiling for the catalog and scraped text."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfmill.functions.sql import literal, quoted
from shelfmill.operators.relational import aggregate, extend
from shelfmill.schema import BOOK_FIELDS, Columns


def profile_completeness(df: DataFrame, fields: Columns = BOOK_FIELDS) -> DataFrame:
    """Count each field's non-null values, and how many of them are zero or empty, in one scan."""
    count_exprs = {"n_rows": "count(*)"}
    field_structs = []
    for i, (name, data_type) in enumerate(fields.items()):
        count_exprs[f"present_{i}"] = f"count({quoted(name)})"
        count_exprs[f"blank_{i}"] = (
            f"count_if({_size_or_value_expr(quoted(name), data_type)} = 0)"
        )
        field_structs.append(
            f"struct({literal(name)} AS field, present_{i} AS n_present, blank_{i} AS n_blank)"
        )
    field_counts = aggregate(df, **count_exprs).selectExpr(
        "n_rows", f"inline(array({', '.join(field_structs)}))"
    )
    return extend(field_counts, share_present="try_divide(n_present, n_rows)").drop(
        "n_rows"
    )


def profile_parse_errors(df: DataFrame, parse_exprs: Mapping[str, str]) -> DataFrame:
    """Report each text column's parse failure count, first failure and most frequent bad value.

    ``parse_exprs`` maps each text column to an expression that parses it or returns null on failure.
    """
    field_structs = (
        f"""struct({literal(name)} AS field, {quoted(name)} IS NOT NULL AS is_present,
            if({parse_expr} IS NULL, {quoted(name)}, NULL) AS bad_text)"""
        for name, parse_expr in parse_exprs.items()
    )
    text_counts = aggregate(
        df.selectExpr("seq", f"inline(array({', '.join(field_structs)}))"),
        ["field", "bad_text"],
        n="count_if(is_present)",
        first_seq="min(seq)",
    )
    zero_counts = df.sparkSession.sql(
        f"SELECT explode(array({', '.join(map(literal, parse_exprs))})) AS field, 0L AS n"
    )
    error_filter = "FILTER (WHERE bad_text IS NOT NULL)"
    return aggregate(
        text_counts.unionByName(zero_counts, allowMissingColumns=True),
        ["field"],
        n_present="sum(n)",
        n_unreadable=f"coalesce(sum(n) {error_filter}, 0)",
        first_bad_seq=f"min(first_seq) {error_filter}",
        top_bad_text=f"min_by(bad_text, struct(-n, bad_text)) {error_filter}",
    )


def _size_or_value_expr(column: str, data_type: str) -> str:
    if data_type.startswith("array"):
        return f"array_size({column})"
    return f"octet_length({column})" if data_type == "string" else column
