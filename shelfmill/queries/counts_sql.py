"""DuckDB reference SQL for :mod:`shelfmill.queries.counts`."""

from shelfmill.queries.common_sql import (
    CATEGORIZED_BOOKS,
    LABEL_CATEGORIES,
    RATING_PAIRS,
    SPEARMAN,
    VOTE_PAIRS,
    YEAR_PAIRS,
    ranked,
    strip,
)


def _frequencies_sql(column: str, source: str = "books") -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY count(*) DESC, {column}) AS rank,
            {column}, count(*) AS n_books
        FROM {source} WHERE {column} IS NOT NULL GROUP BY {column}"""


def _leaderboard_sql(column: str, k: int, source: str = "books") -> str:
    return f"""
        SELECT rank::INTEGER AS rank, {column}, n_books,
            (sum(n_books) OVER ())::BIGINT AS top_total, 'Top-' || count(*) OVER () AS title
        FROM ({_frequencies_sql(column, source)}) WHERE rank <= {k}"""


def _counting_task_sql(
    task_name: str, column: str, k: int, source: str = "books"
) -> str:
    return f"""
        SELECT '{task_name}' AS task_name, coalesce(sum(n_books), 0)::BIGINT AS n_input,
            coalesce(sum(n_books) FILTER (rank <= {k}), 0)::BIGINT AS top_total,
            NULL::DOUBLE AS spearman
        FROM ({_frequencies_sql(column, source)})"""


def _correlation_task_sql(task_name: str, pairs_sql: str) -> str:
    return f"SELECT '{task_name}', count(*), NULL, {SPEARMAN} FROM {ranked(pairs_sql)}"


TOP_AUTHORS = _leaderboard_sql("author", 20)

TOP_GENRES = _leaderboard_sql("category", 10, CATEGORIZED_BOOKS)

TOP_RELEASE_YEARS = _leaderboard_sql("date_release", 5)

RUN_TASKS_BY_NAME = " UNION ALL ".join(
    [
        _counting_task_sql("get_authors_with_most_books", "author", 20),
        _counting_task_sql(
            "get_more_popular_genres", "category", 10, CATEGORIZED_BOOKS
        ),
        _counting_task_sql("count_books_by_year", "date_release", 5),
        _correlation_task_sql("calculate_ratings_rank_correlation", RATING_PAIRS),
        _correlation_task_sql("correlation_date_release_and_date_writing", YEAR_PAIRS),
        _correlation_task_sql(
            "correlation_count_of_marks_and_count_of_comments", VOTE_PAIRS
        ),
    ]
)

COUNTING_REPORT = " UNION ALL ".join(
    f"""SELECT '{field}' AS field, rank, {field}::VARCHAR AS value, n_books, top_total, title
    FROM ({_leaderboard_sql(field, 10)})"""
    for field in ("rights", "translator", "age", "page_size")
)

TOP_GENRES_HIERARCHY = f"""
    WITH board AS (
        SELECT *, 'Общее количество книг по выбранным жанрам: ' || top_total AS root
        FROM ({TOP_GENRES}))
    SELECT DISTINCT 0 AS node_no, root AS label, '' AS parent, top_total AS n_books FROM board
    UNION ALL
    SELECT rank, category || '<br>' || n_books, root, n_books FROM board"""

TOP_YEARS_SERIES = f"""
    SELECT rank AS bar_no, date_release::VARCHAR AS label, n_books,
        'Общее количество книг по выбранным годам: ' || top_total AS title
    FROM ({TOP_RELEASE_YEARS})"""

COUNT_POOLED_NAMES = """
    SELECT name, count(*) AS n_cells
    FROM (SELECT author AS name FROM books UNION ALL SELECT translator FROM books)
    WHERE name IS NOT NULL GROUP BY name"""

AUTHOR_FREQUENCY_TABLE = _frequencies_sql("author")

TOP_AUTHORS_PER_CATEGORY = f"""
    SELECT category,
        (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, author))::INTEGER AS rank,
        author, count(*) AS n_books, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
    FROM {CATEGORIZED_BOOKS} WHERE author IS NOT NULL GROUP BY category, author
    QUALIFY rank <= 20"""

TOP_TAGS = f"""
    SELECT (row_number() OVER (ORDER BY count(DISTINCT seq) DESC, tag))::INTEGER AS rank, tag,
        count(DISTINCT seq) AS n_books, count(DISTINCT author) AS n_authors
    FROM (SELECT seq, author, {strip("unnest(tags_all)")} AS tag FROM books)
    WHERE tag != '' GROUP BY tag QUALIFY rank <= 10"""

MAP_GENRES_TO_CATEGORIES = f"""
    SELECT seq, book_key, genre, coalesce(category, '') AS category
    FROM books LEFT JOIN {LABEL_CATEGORIES} USING (genre)"""

_LISTED_CATEGORIES = f"""(
    SELECT DISTINCT seq, category
    FROM (SELECT seq, unnest(genres_all) AS genre FROM books)
    JOIN {LABEL_CATEGORIES} USING (genre))"""

CATEGORY_COUNTS_ALL_GENRES = f"""
    WITH hits AS (
        SELECT * FROM (SELECT seq, category, true AS main FROM {CATEGORIZED_BOOKS})
        FULL JOIN (SELECT *, true AS listed FROM {_LISTED_CATEGORIES}) USING (seq, category))
    SELECT category, count(main) AS n_main, count(listed) AS n_listed,
        count(listed) FILTER (main IS NULL) AS n_listed_only
    FROM (SELECT DISTINCT category FROM genre_groups) LEFT JOIN hits USING (category)
    GROUP BY category"""

CATEGORY_YEAR_ROLLUP = f"""
    SELECT (2 - grouping(b.category) - grouping(date_release))::INTEGER AS level,
        coalesce(b.category, 'all') AS category,
        coalesce(date_release::VARCHAR, 'all') AS release_year,
        count(*) AS n_books, count(DISTINCT author) AS n_authors,
        avg(nullif(average_rating_shop, 0)) AS mean_rating
    FROM {CATEGORIZED_BOOKS} AS b WHERE date_release IS NOT NULL
    GROUP BY ROLLUP (b.category, date_release) HAVING count(*) > 0"""

UNMAPPED_GENRES = f"""
    WITH unmapped AS (
        SELECT seq, genre FROM books ANTI JOIN {LABEL_CATEGORIES} USING (genre)
        WHERE genre IS NOT NULL),
    winners AS (
        SELECT genre, category, count(*) AS votes
        FROM unmapped JOIN {_LISTED_CATEGORIES} USING (seq) GROUP BY genre, category
        QUALIFY row_number() OVER (PARTITION BY genre ORDER BY count(*) DESC, category) = 1)
    SELECT genre, n_books, category AS suggested_category, coalesce(votes, 0) AS n_votes
    FROM (SELECT genre, count(*) AS n_books FROM unmapped GROUP BY genre)
    LEFT JOIN winners USING (genre)"""
