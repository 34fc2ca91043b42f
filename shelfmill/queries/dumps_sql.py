"""DuckDB reference SQL for :mod:`shelfmill.queries.dumps`."""

from shelfmill.queries.common_sql import SPEARMAN, pairs, ranked
from shelfmill.schema import BOOK_FIELDS, VALUE_FIELDS

_INTEGER_TYPES = "('BIGINT', 'UBIGINT')"
_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _typed_value_sql(path: str, data_type: str) -> str:
    type_expr = f"json_type(doc, '$.{path}')"
    text_expr = f"(doc ->> '$.{path}')"
    only_strings = f"list_has_all(['VARCHAR', 'NULL'], json_type(doc, '$.{path}[*]'))"
    type_check, value_expr = {
        "string": (f"{type_expr} = 'VARCHAR'", text_expr),
        "boolean": (f"{type_expr} = 'BOOLEAN'", f"try_cast({text_expr} AS BOOLEAN)"),
        "int": (
            f"{type_expr} IN {_INTEGER_TYPES}",
            f"try_cast({text_expr} AS INTEGER)",
        ),
        "bigint": (
            f"{type_expr} IN {_INTEGER_TYPES}",
            f"try_cast({text_expr} AS BIGINT)",
        ),
        "double": (
            f"{type_expr} IN {_NUMERIC_TYPES}",
            f"try_cast({text_expr} AS DOUBLE)",
        ),
        "array<string>": (
            f"{type_expr} = 'ARRAY' AND {only_strings}",
            f"(doc ->> '$.{path}[*]')",
        ),
    }[data_type]
    return f"CASE WHEN {type_check} THEN {value_expr} END"


def members(*names: str) -> str:
    return ", ".join(
        f"{_typed_value_sql(name, BOOK_FIELDS[name])} AS {name}" for name in names
    )


DUMP_CTES = rf"""
    WITH lines AS (
        SELECT *, regexp_full_match(line_text, '\{{"count": [0-9]+\}},?') AS is_header,
            NOT is_header AND line_text NOT IN ('', '[', ']') AS is_record,
            regexp_replace(line_text, ',$', '') AS body
        FROM dump_lines),
    objects AS (
        SELECT dump_id, line_no,
            CASE WHEN json_valid(body)
                THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
        FROM lines WHERE is_record),
    records AS (SELECT *, {members("book_key")} FROM objects),
    frames AS (
        SELECT dump_id, bool_or(line_no = 0 AND line_text = '[') AS has_open,
            bool_or(line_no = 1 AND is_header) AS has_header,
            coalesce(arg_max(line_text, line_no) FILTER (line_text != '') = ']', false)
                AS has_close,
            has_open AND has_header AND has_close AS is_sound,
            max(try_cast(regexp_extract(line_text, '[0-9]+') AS BIGINT))
                FILTER (line_no = 1 AND is_header) AS declared_count,
            count(*) FILTER (is_record) AS n_records
        FROM lines GROUP BY dump_id),
    good AS (SELECT * FROM records WHERE book_key IS NOT NULL),
    usable AS (SELECT * FROM good WHERE dump_id IN (SELECT dump_id FROM frames WHERE is_sound)),
    winners AS (
        SELECT * FROM usable
        QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY dump_id, line_no) = 1),
    added AS (SELECT * FROM winners ANTI JOIN books USING (book_key))"""

VALIDATE_DUMPS = f"""{DUMP_CTES}
    SELECT *, (SELECT count(*) FROM good WHERE good.dump_id = frames.dump_id) AS n_good,
        declared_count = n_records AS count_matches
    FROM frames"""

READ_DUMP_RECORDS = f"""{DUMP_CTES}
    SELECT dump_id, line_no, 'good' AS status, book_key,
        {members("book_name", "subscr_price", "volume", "genres_all")}
    FROM good
    UNION ALL BY NAME
    SELECT dump_id, line_no, if(doc IS NULL, 'broken', 'keyless') AS status
    FROM records WHERE book_key IS NULL"""

PREVIEW_RESTORE = f"""{DUMP_CTES}
    SELECT dump_id,
        (SELECT count(*) FROM usable u SEMI JOIN books USING (book_key) WHERE u.dump_id = f.dump_id)
            AS n_known,
        (SELECT count(*) FROM added a WHERE a.dump_id = f.dump_id) AS n_new,
        (SELECT count(*) FROM usable u ANTI JOIN books USING (book_key)
            ANTI JOIN added USING (dump_id, line_no) WHERE u.dump_id = f.dump_id) AS n_repeated
    FROM frames f WHERE is_sound"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN r.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in VALUE_FIELDS
)

DUMP_CONFLICTS = f"""{DUMP_CTES}
    SELECT * FROM (
        SELECT dump_id, line_no, book_key, seq AS stored_seq,
            list_sort([n FOR n IN [{_DIFFERENCES}] IF n IS NOT NULL]) AS changed_fields
        FROM (SELECT dump_id, line_no, book_key, {members(*VALUE_FIELDS)} FROM usable) r
        JOIN (SELECT * FROM books QUALIFY seq = min(seq) OVER (PARTITION BY book_key)) b
        USING (book_key))
    WHERE len(changed_fields) > 0"""

RESTORE_DUMP_MERGE = f"""{DUMP_CTES}
    SELECT book_key, seq AS source_id, false AS is_new, NULL::BIGINT AS line_no,
        author, buy_price, date_writing, tags_all
    FROM books
    UNION ALL
    SELECT book_key, dump_id, true, line_no,
        {members("author", "buy_price", "date_writing", "tags_all")}
    FROM added"""

RESTORE_DUMP_REPLACE = f"""{DUMP_CTES}
    SELECT book_key, dump_id, line_no, {members(*VALUE_FIELDS)} FROM winners"""

_RATING_FIELDS = ("average_rating_shop", "average_rating_club")

RESTORE_THEN_CORRELATE = f"""{DUMP_CTES},
    merged AS (FROM books UNION ALL BY NAME SELECT {members(*_RATING_FIELDS)} FROM added)
    SELECT 'before' AS stage, (SELECT count(*) FROM books) AS n_books, count(*) AS n_pairs,
        {SPEARMAN} AS spearman
    FROM {ranked(pairs(*_RATING_FIELDS, "books"))}
    UNION ALL
    SELECT 'after', (SELECT count(*) FROM merged), count(*), {SPEARMAN}
    FROM {ranked(pairs(*_RATING_FIELDS, "merged"))}"""

DUMP_ROUND_TRIP = """
    SELECT book_key, row_number() OVER (ORDER BY seq) AS record_no, * EXCLUDE (seq, book_key)
    FROM books QUALIFY seq = min(seq) OVER (PARTITION BY book_key)"""

SCAN_WITH_SCHEMA_OVERRIDE = f"""{DUMP_CTES}
    SELECT dump_id, line_no, book_key, {_typed_value_sql("votes_count_shop", "double")} AS votes_count_shop,
        doc ->> '$.date_release' AS date_release, doc ->> '$.crawl.page' AS crawl_page,
        {_typed_value_sql("crawl.headless", "boolean")} AS crawl_headless,
        {_typed_value_sql("reviews_count", "bigint")} AS reviews_count
    FROM good"""
