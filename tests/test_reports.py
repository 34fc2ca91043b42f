"""Tests for published report outputs."""

import pytest

from shelfmill.operators.correlation import FieldPair
from shelfmill.plans import reports
from shelfmill.sources.folders import OutputFolder
from tests.support import assert_same_rows, make_df, collect_rows, values


def test_counting_task_replaces_previous_output(spark, tmp_path):
    task = "get_authors_with_most_books"
    for authors in ("xyz", "bab"):
        books_df = make_df(spark, "books", [{"author": author} for author in authors])
        reports.run_tasks([task], books_df, str(tmp_path))
    output_dir = OutputFolder(spark, f"{tmp_path}/{task}")

    root_label = f"{reports.TOP_AUTHORS.caption}: 3"
    expected_leaderboard = [(1, "b", 2, 3, "Top-2"), (2, "a", 1, 3, "Top-2")]
    assert_same_rows(collect_rows(output_dir.read("leaderboard")), expected_leaderboard)
    expected_chart = [
        (0, root_label, "", 3),
        (1, "b<br>2", root_label, 2),
        (2, "a<br>1", root_label, 1),
    ]
    assert_same_rows(collect_rows(output_dir.read("chart")), expected_chart)
    assert len(output_dir.superseded()) == 1


@pytest.mark.parametrize(
    ("ranked", "points"),
    [
        (True, [(1, 1, 1, 1.5), (2, 2, 3, 2.0), (3, 3, 2, 2.5)]),
        (False, [(1, 10, 1, 3.0), (2, 20, 8, 4.0), (3, 30, 3, 5.0)]),
    ],
)
def test_correlation_report_publishes_points_and_ellipse(
    spark, tmp_path, ranked, points
):
    rows = [(1, 10, 1), (2, 20, 8), (3, 30, 3), (4, 0, 5), (5, 7, None)]
    df = make_df(spark, {"seq": "bigint", "odd name": "int", "a.b": "int"}, rows)
    report = reports.CorrelationReport(FieldPair("odd name", "a.b"), ranked)
    reports.run_report(report, df, str(tmp_path))
    output_dir = OutputFolder(spark, str(tmp_path))

    assert values(output_dir.read("summary"), "n_pairs", "spearman") == [(3, 0.5)]
    assert_same_rows(collect_rows(output_dir.read("points")), points)
    assert output_dir.read("ellipse").count() == 100


@pytest.mark.parametrize("other", ["no_such_task", "get_more_popular_genres"])
def test_invalid_task_is_rejected_before_any_task_runs(spark, tmp_path, other):
    with pytest.raises(ValueError, match=other):
        reports.run_tasks(
            ["count_books_by_year", other], make_df(spark, "books", []), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
