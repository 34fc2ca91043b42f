"""DuckDB SQL equivalents of the :mod:`shelfmill.queries.selections` queries."""

from shelfmill.queries.cleaning_sql import URL_TO_KEY

SCAN_CATALOG = "SELECT * FROM books"

PROJECT_COLUMNS = "SELECT seq, average_rating_shop, average_rating_club FROM books"

DROP_FIELD = "SELECT * EXCLUDE (seq) FROM books"

FILTER_PRESENT = """
    SELECT seq, date_release, date_writing FROM books
    WHERE date_release IS NOT NULL AND date_writing IS NOT NULL"""

FILTER_NONZERO = """
    SELECT seq, votes_count_shop, reviews_count FROM books
    WHERE votes_count_shop != 0 AND reviews_count != 0"""

DISTINCT_KEYS = "SELECT DISTINCT book_key FROM books"

NEW_RECORDS = f"""
    SELECT book_key, file_id, line_no FROM ({URL_TO_KEY}) ANTI JOIN books USING (book_key)
    WHERE book_key != ''
    QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY file_id, line_no) = 1"""
