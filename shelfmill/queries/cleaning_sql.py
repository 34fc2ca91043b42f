"""DuckDB SQL equivalents of the queries in :mod:`shelfmill.queries.cleaning`."""

from shelfmill.queries.common_sql import BASE_URL, parse_decimal, integer, strip


def _rating_sql(text: str) -> str:
    return parse_decimal(f"replace({text}, ',', '.')")


def _votes_sql(text: str) -> str:
    return integer(f"replace({text}, ' ', '')")


def _price_sql(text: str, phrase: str) -> str:
    stripped = strip(f"replace({text}, '{phrase}', '')")
    return parse_decimal(f"replace(left(replace({stripped}, ',', '.'), -2), ' ', '')")


def _parse_with_errors_sql(fields: dict[str, tuple[str, str]]) -> str:
    value_exprs = ", ".join(
        f"{parse_expr} AS {name}" for name, (_, parse_expr) in fields.items()
    )
    error_exprs = ", ".join(
        f"CASE WHEN {raw_col} IS NOT NULL AND {name} IS NULL THEN '{name}' END"
        for name, (raw_col, _) in fields.items()
    )
    return f"""
        SELECT seq, {", ".join(fields)}, [e FOR e IN [{error_exprs}] IF e IS NOT NULL] AS parse_errors
        FROM (SELECT *, {value_exprs} FROM scraped_fields)"""


def _values(items: str, label: str) -> str:
    return f"[replace(i, '{label}:', '') FOR i IN {items} IF starts_with(i, '{label}')]"


def _detail_sql(label: str) -> str:
    return strip(f"{_values('detail_items', label)}[-1]")


def _year_sql(label: str) -> str:
    stripped = strip(f"regexp_replace({strip('v')}, 'г.', '', 'g')")
    year = integer(
        "CASE WHEN len(t) IN (6, 7) THEN left(t, 2) || right(t, 2) ELSE right(t, 4) END"
    )
    years = f"[{year} FOR t IN [{stripped} FOR v IN {_values('detail_items', label)}]]"
    return f"[y FOR y IN {years} IF y IS NOT NULL][-1]"


def _list_sql(label: str) -> str:
    elements = (
        f"[{strip('p')} FOR p IN string_split({_values('info_items', label)}[-1], ',')]"
    )
    return f"""CASE WHEN {elements} IS NOT NULL
        THEN list_append({elements}[:-2], replace({elements}[-1], 'Редактировать', '')) END"""


_RATING_FIELDS = {
    "average_rating_shop": ("rating_shop_text", _rating_sql("rating_shop_text")),
    "average_rating_club": ("rating_club_text", _rating_sql("rating_club_text")),
}
_COUNT_FIELDS = {
    "votes_count_shop": ("votes_shop_text", _votes_sql("votes_shop_text")),
    "votes_count_club": ("votes_club_text", _votes_sql("votes_club_text")),
    "reviews_count": ("reviews_text", integer("reviews_text")),
    "citations": ("citations_text", integer("citations_text")),
}

URL_TO_KEY = f"""
    SELECT file_id, line_no, replace({strip("line_text")}, '{BASE_URL}', '') AS book_key,
        '{BASE_URL}' || book_key AS fetch_url
    FROM link_lines"""

CLEAN_RATINGS = _parse_with_errors_sql(_RATING_FIELDS)

CLEAN_COUNTS = _parse_with_errors_sql(_COUNT_FIELDS)

CLEAN_PRICES = _parse_with_errors_sql(
    {
        "buy_price": ("buy_text", _price_sql("buy_text", "Купить и скачать за")),
        "audio_price": ("audio_text", _price_sql("audio_text", "Цена аудиокниги")),
        "paper_price": ("paper_text", _price_sql("paper_text", "Цена бумажной версии")),
        "subscr_price": (
            "subscr_text",
            f"if(len(subscr_text) < 22, 0, {_price_sql('subscr_text', 'Взять по абонементу за')})",
        ),
    }
)

CLEAN_PAGE_COUNTS = f"""
    SELECT seq, {integer("stretch")} AS volume,
        CASE WHEN coalesce(stretch, '') = '' THEN 'absent'
            WHEN volume IS NULL THEN 'unreadable' ELSE 'ok' END AS status
    FROM (SELECT seq, regexp_extract(volume_text, 'Объем:(.+?)стр', 1) AS stretch
        FROM scraped_fields)"""

CLEAN_DETAIL_NUMBERS = f"""
    SELECT seq, {integer("replace(a, '+', '')")} AS age, {integer("right(d, 4)")} AS date_release,
        {integer("left(w, -3)")} AS weight
    FROM (SELECT seq, {_detail_sql("Возрастное ограничение")} AS a,
        {_detail_sql("Дата выхода на сайте")} AS d, {_detail_sql("Общий размер")} AS w
        FROM scraped_fields)"""

CLEAN_FUZZY_YEARS = f"""
    SELECT seq, {_year_sql("Дата написания")} AS date_writing,
        {_year_sql("Дата перевода")} AS date_translation
    FROM scraped_fields"""

CLEAN_DESCRIPTIONS = """
    SELECT seq,
        replace(replace(annotation_text, chr(160), ' '), 'Аннотация от магазина', '') AS annotation,
        replace(description_text, chr(160), ' ') AS description
    FROM scraped_fields"""

EXTRACT_DETAILS = f"""
    SELECT seq, {_detail_sql("Переводчик")} AS translator, {_detail_sql("ISBN")} AS isbn,
        {_detail_sql("Правообладатель")} AS rights, {_detail_sql("Размер страницы")} AS page_size
    FROM scraped_fields"""

SPLIT_GENRE_AND_TAG_LISTS = f"""
    SELECT seq, {_list_sql("Жанр")} AS genres_all, {_list_sql("Теги")} AS tags_all FROM scraped_fields"""

PARSE_ERROR_REPORT = " UNION ALL ".join(f"""(WITH bad AS (
        SELECT seq, {raw_col} AS t FROM scraped_fields WHERE {raw_col} IS NOT NULL AND {parse_expr} IS NULL)
    SELECT '{raw_col}' AS field, (SELECT count({raw_col}) FROM scraped_fields) AS n_present,
        count(*) AS n_unreadable, min(seq) AS first_bad_seq,
        (SELECT t FROM bad GROUP BY t ORDER BY count(*) DESC, t LIMIT 1) AS top_bad_text
    FROM bad)""" for raw_col, parse_expr in (_RATING_FIELDS | _COUNT_FIELDS).values())
