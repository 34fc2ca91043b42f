"""Query tests on a small dataset with hand-computed results. Unparseable values are synthetic."""

import pytest

from shelfmill.queries.index import discover_queries
from shelfmill.schema import BOOK_FIELDS
from tests.support import QueryRunner, assert_same_rows, write_tables

COLUMNS = (
    "seq book_key author translator genre genres_all tags_all date_release".split()
)
NUMERIC_COLUMNS = ["average_rating_shop", "votes_count_shop", "reviews_count"]
BOOKS = [
    (
        1,
        "/a/",
        "Ann",
        "Ann",
        "yoga",
        ["yoga", "diet", "maths"],
        [" x", "x", ""],
        2020,
        4.0,
        5,
        9,
    ),
    (2, "/b/", "Ann", "Bob", "diet", None, ["x", "y"], 2021, 0.0, 5, 1),
    (3, "/c/", "Bob", None, "yoga", [], ["x"], 2020, 5.0, -2, 4),
    (4, "/a/", None, None, "Yoga", ["maths", "yoga"], ["y", None], 2020, None, 7, 4),
    (5, "/d/", "", None, "Yoga", ["maths"], None, None, None, 0, 3),
]
DUMPS = [
    [
        '{"book_key": "/d/", "author": "", "genre": "Yoga", "genres_all": ["maths"], "age": "6"},'
    ]
    + ['{"book_key": "/n/"},'] * 2,
    ['{"book_key": "/n/"},', '{"book_key": "/m/"}'],
    [],
]
PRESENT_AND_BLANK_COUNTS = dict.fromkeys(BOOK_FIELDS, (0, 0)) | {
    "book_key": (5, 0),
    "author": (4, 1),
    "translator": (2, 0),
    "genre": (5, 0),
    "genres_all": (4, 1),
    "tags_all": (4, 0),
    "date_release": (4, 0),
    "average_rating_shop": (3, 1),
    "votes_count_shop": (5, 1),
    "reviews_count": (5, 0),
}

EXPECTED_RESULTS = {
    "category_year_rollup": [
        (0, "all", "all", 3, 2, 4.5),
        (1, "health", "all", 3, 2, 4.5),
        (2, "health", "2020", 2, 2, 4.5),
        (2, "health", "2021", 1, 1, None),
    ],
    "category_counts_all_genres": [
        ("health", 3, 2, 1),
        ("study", 0, 3, 3),
        ("unused", 0, 0, 0),
    ],
    "unmapped_genres": [("Yoga", 2, "study", 2)],
    "top_tags": [(1, "x", 3, 2), (2, "y", 2, 1)],
    "top_authors_per_category": [
        ("health", 1, "Ann", 2, 2 / 3),
        ("health", 2, "Bob", 1, 1 / 3),
    ],
    "count_pooled_names": [("Ann", 3), ("Bob", 2), ("", 1)],
    "rank_scatter_grid": [
        (0, 12, 1, -2, -2, 4, 4),
        (12, 37, 1, 5, 5, 9, 9),
        (25, 0, 1, 5, 5, 1, 1),
        (37, 25, 1, 7, 7, 4, 4),
    ],
    "preview_restore": [(0, 1, 1, 1), (1, 0, 1, 1), (2, 0, 0, 0)],
    "dump_conflicts": [(0, 2, "/d/", 5, ["reviews_count", "votes_count_shop"])],
    "field_completeness": [
        (name, *counts, counts[0] / 5)
        for name, counts in PRESENT_AND_BLANK_COUNTS.items()
    ],
    "parse_error_report": [
        ("rating_shop_text", 2, 0, None, None),
        ("rating_club_text", 0, 0, None, None),
        ("votes_shop_text", 3, 2, 2, ""),
        ("votes_club_text", 0, 0, None, None),
        ("reviews_text", 3, 3, 1, "n/a"),
        ("citations_text", 0, 0, None, None),
    ],
}


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    lines_by_dump = [
        ["[", f'{{"count": {len(records)}}},', *records, "]"] for records in DUMPS
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("small"),
        books=[dict(zip(COLUMNS + NUMERIC_COLUMNS, book)) for book in BOOKS],
        genre_groups=[
            ("yoga", "health", 0),
            ("diet", "health", 0),
            ("maths", "study", 1),
            ("yoga", "unused", 2),
        ],
        dump_lines=[
            (dump_id, *line)
            for dump_id, lines in enumerate(lines_by_dump)
            for line in enumerate(lines)
        ],
        scraped_fields=[
            (1, "u", "4,7", None, "1 204", None, "1 204"),
            (2, "u", " 5 ", None, "many", None, "n/a"),
            (3, "u", None, None, "", None, "n/a"),
        ],
    )
    runner = QueryRunner(spark, data_dir)
    runner.start(*map(discover_queries().get, EXPECTED_RESULTS))
    yield runner
    runner.close()


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_computed_result(small_shop, name):
    assert_same_rows(small_shop.rows(discover_queries()[name]), EXPECTED_RESULTS[name])
