"""DuckDB SQL equivalents of the queries in :mod:`shelfmill.queries.catalog`."""

from shelfmill.schema import BOOK_FIELDS

CATALOG_COUNT = (
    "SELECT count(*) AS n_books, count(DISTINCT book_key) AS n_keys FROM books"
)

FIELD_COMPLETENESS = " UNION ALL ".join(
    f"""SELECT '{name}' AS field, count({name}) AS n_present,
        count(*) FILTER ({name if data_type in ("int", "double") else f"len({name})"} = 0) AS n_blank,
        count({name}) / nullif(count(*), 0) AS share_present
    FROM books""" for name, data_type in BOOK_FIELDS.items()
)

DEDUP_CATALOG = """
    SELECT book_key, seq, author, votes_count_shop, buy_price, tags_all,
        count(*) OVER (PARTITION BY book_key) AS n_copies
    FROM books QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY seq) = 1"""

DOCUMENT_STORE_READ_WRITE = """
    SELECT * EXCLUDE (seq) FROM books
    QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY seq) = 1"""
