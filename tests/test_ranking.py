"""Tests comparing distributed ranking with Spark's native single-task window functions."""

import random
from datetime import UTC, datetime, timedelta

import pytest

from shelfmill.operators import ranges
from shelfmill.operators.ranking import (
    with_lag,
    with_ranks,
    with_row_number,
    with_running_offset,
)
from shelfmill.operators.sampling import uniform_sample
from shelfmill.runtime import setting
from tests.support import make_df, values

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
VALUES = {
    "int": [None, -(2**31), 2**31 - 1, *range(150)],
    "double": [
        None,
        float("nan"),
        float("inf"),
        -0.0,
        0.0,
        0.1 + 0.2,
        0.3,
        1e-300,
        -1e300,
    ],
    "string": [None, "", " ", "it's", 'a"\\', "${x}", "\U0001f4d6", "Ａ", "я", "a\nb"],
    "timestamp": [None, *(NOON + timedelta(microseconds=n) for n in range(40))],
}


def table(spark, data_type, n_rows=900):
    """Build a skewed DataFrame where one value and one group each cover about a third of rows."""
    rng = random.Random(n_rows)

    def sample_with_skew(choices):
        return choices[1] if rng.random() < 1 / 3 else rng.choice(choices)

    rows = [
        (
            seq,
            sample_with_skew([None, *map(str, range(40))]),
            sample_with_skew(VALUES[data_type]),
            rng.randrange(1, 4),
        )
        for seq in rng.sample(range(10 * n_rows), n_rows)
    ]
    return make_df(
        spark, {"seq": "bigint", "g": "string", "v": data_type, "w": "bigint"}, rows
    )


def reference_ranks(df, partition_by):
    return df.selectExpr(
        "seq",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY v, seq) AS v_ordinal",
        f"""rank() OVER (PARTITION BY {partition_by} ORDER BY v)
            + (count(*) OVER (PARTITION BY {partition_by}, v) - 1) / 2 AS v_average""",
        f"count(*) OVER (PARTITION BY {partition_by}) AS n_ranked",
    )


@pytest.mark.parametrize("by", [[], ["g"]], ids=["whole", "grouped"])
@pytest.mark.parametrize("kind", VALUES)
def test_ranks_match_native_window_functions(spark, kind, by):
    df = table(spark, kind)
    expected_df = reference_ranks(df, "g" if by else "1")
    ranked_df = with_ranks(df, ["v"], ["seq"], by=by)
    assert values(ranked_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


@pytest.mark.parametrize(
    ("n_rows", "n_ranges"), [(0, 8), (1, 8), (3, 8), (900, 2), (900, 100)]
)
def test_ranks_are_independent_of_range_count(spark, monkeypatch, n_rows, n_ranges):
    monkeypatch.setattr(ranges, "MIN_RANGES", n_ranges)
    df = table(spark, "int", n_rows)
    expected_df = reference_ranks(df, "g")
    ranked_df = with_ranks(df, ["v"], ["seq"], by=["g"])
    assert values(ranked_df, *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_weighted_ranks_match_ranks_of_exploded_rows(spark):
    df = table(spark, "int")
    exploded_df = reference_ranks(df.selectExpr("*", "explode(sequence(1, w))"), "g")
    expected_df = exploded_df.groupBy("seq").max("v_ordinal", "v_average", "n_ranked")
    ranked_df = with_ranks(df, ["v"], ["seq"], by=["g"], weight="w")
    assert values(ranked_df, *exploded_df.columns) == values(
        expected_df, *expected_df.columns
    )


def test_row_number_running_offset_and_lag_match_native_window_functions(spark):
    df = table(spark, "timestamp")
    window = "OVER (PARTITION BY g ORDER BY v, seq)"
    results_by_expr = {
        f"row_number() {window}": with_row_number(df, ["v", "seq"], "found", by=["g"]),
        f"sum(w) {window} - w": with_running_offset(
            df, ["v", "seq"], "w", "found", by=["g"]
        ),
        f"lag(seq) {window}": with_lag(df, ["g"], ["v", "seq"], {"found": "seq"}),
    }
    for reference_expr, result_df in results_by_expr.items():
        expected_df = df.selectExpr("seq", f"{reference_expr} AS found")
        assert values(result_df, "seq", "found") == values(
            expected_df, "seq", "found"
        ), reference_expr


def test_range_partitions_are_balanced_under_skew(spark):
    df = spark.range(60_000).selectExpr(
        "id AS seq", "if(id < 40000, 2020, id % 50) AS year"
    )
    (bounds,) = ranges.sample_range_bounds(df, {"part": ["year", "seq"]}, 16)
    partition_sizes = values(
        ranges.with_range_ids(df, bounds).groupBy("part").count(), "count"
    )
    assert len(partition_sizes) == 16
    assert max(partition_sizes) < 2 * 60_000 / 16


def test_sample_is_independent_of_partitioning_and_prefiltering(spark):
    df = spark.range(20_000)
    sampled_ids = values(uniform_sample(df, 100, ["id"]), "id")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert (
            values(uniform_sample(df.repartition(7), 100, ["id"]), "id") == sampled_ids
        )
    assert len(set(sampled_ids)) == 100
