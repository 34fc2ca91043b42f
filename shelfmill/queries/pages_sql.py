"""DuckDB SQL equivalents of the :mod:`shelfmill.queries.pages` queries that do not parse HTML."""

SELECT_LISTING_PAGES = r"""
    WITH numbered AS (
        SELECT seq,
            regexp_extract(url, '^https://shop\.example/([^/]+)/page-([0-9]+)/', ['l', 'n']) AS p
        FROM listing_pages)
    SELECT DISTINCT seq, p.l AS listing, try_cast(p.n AS BIGINT) AS page_number
    FROM numbered
    WHERE (listing = 'new' AND page_number >= 1)
        OR (listing = 'free' AND page_number >= 2 AND page_number < 12)"""
