"""Synthetic bookshop tables with edge cases, malformed values and skewed keys.

All data is generated for the tests, including the malformed markup, numbers and JSON. One
book, one author, one file and one dump each account for about a third of their table's rows.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from html import escape

from shelfmill.schema import BOOK_FIELDS
from shelfmill.sources.collection import LEGACY_FIELD_MAPPING
from tests.support import BASE_URL, CAPTCHA_HTML

NBSP = "\N{NO-BREAK SPACE}"
NAMES = [
    "Анна",
    "анна",
    " Анна",
    "",
    " ",
    "Й",
    "И\N{COMBINING BREVE}",
    "\U0001f4d6",
    "Ａ",
]
TEXTS = [
    *NAMES,
    'a "quoted" \\ name',
    "two\nlines\r",
    "it's ${x}",
    "a\N{LINE SEPARATOR}b",
    "]",
]
GENRES = [
    "Ужасы",
    "ужасы",
    "Физика",
    "Химия",
    "Йога",
    "Йога ",
    "Общий",
    "Без группы",
    "",
]
ISBNS = ["978-5-00-000001-1", "9785000000011", "978-5-00-000002-2", "нет", "", "12"]
NUMBER_TEXTS = [
    "4,7",
    " 17\n",
    "1 204",
    f"1{NBSP}204",
    "",
    "n/a",
    "-3",
    "+5",
    "1e3",
    "2147483648",
]
NUMBER_TEXTS += ["17.0", ".5", "5.", "NaN", "12d", f"{NBSP}0\N{EM SPACE}", "٣"]
AMOUNTS = [" 1 299,50 ₽", f" 349{NBSP}₽", " 349₽", f" 1{NBSP}299 ₽", "", " ₽"]
AMOUNTS += [" 99 руб.", " 10 $\n"]
DETAIL_VALUES = {
    "Возрастное ограничение": ["16+", "0+", "+", "нет"],
    "Дата выхода на сайте": ["14 марта 2020", "14 марта 2020 г.", "987", ""],
    "Дата написания": [
        "2005 г.",
        "1863-69",
        "1863-1869",
        "05.2010",
        "2005г",
        "XIX век",
        "г\n2001",
    ],
    "Дата перевода": ["1999-01", "2005 год", "1863-69 гг.", "2010"],
    "Переводчик": ["Анна", "", "Переводчик: дважды"],
    "ISBN": ISBNS,
    "Правообладатель": ["Соль & камень", f"{NBSP}автор "],
    "Общий размер": ["12 MB", "1,5 MB", "MB", "7 Кб"],
    "Размер страницы": ["210 x 297 мм"],
}
LIST_TEXTS = [
    "a, bРедактировать",
    "a, b Редактировать",
    "",
    f"aРедактировать,{NBSP}a,,",
]
LIST_TEXTS += ["Редактировать"]
MALFORMED_LINES = [
    '{"book_key": "/book/cut',
    "[1, 2],",
    "обрыв",
    '{"book_key": 7},',
    "{}",
    "null,",
    " ",
]
MALFORMED_LINES += [
    '{"book_key": "/x/"} tail',
    '{"book_key": "/x/"},,',
    '{"book_key": null}',
]
MALFORMED_LINES += ['{"count": 3}']


def tables(seed=7):
    rng = random.Random(seed)
    return {
        "books": [
            {"seq": 5 * n + 2**33, **_random_book(rng)}
            for n in rng.sample(range(400), 150)
        ],
        "book_pages": _random_fetch_rows(
            rng, [(_random_url(rng), _random_book_html(rng)) for _ in range(120)]
        ),
        "listing_pages": _random_fetch_rows(rng, [_listing(rng) for _ in range(60)]),
        "link_files": [
            (1, "text/plain", -1, " 3\n"),
            (2, "text/plain", 0, "9"),
            (3, "text/csv", -1, None),
            (4, "text/plain", None, "line 4"),
            (5, None, 2, None),
            (6, "text/plain", -5, "-2"),
            (7, "text/plain", 10**12, None),
        ],
        "link_lines": [
            (
                file_id,
                line_no,
                rng.choice([_random_url(rng)] * 6 + ["", " \t", BASE_URL, "# note"]),
            )
            for file_id in range(1, 10)
            for line_no in range({1: 51, 9: 1}.get(file_id, 14))
        ],
        "dump_lines": [
            (dump_id, *line)
            for dump_id in range(9)
            for line in enumerate(_random_dump(rng, dump_id))
        ],
        "scraped_fields": [
            {"seq": n, "url": _random_url(rng), **_random_scraped_fields(rng)}
            for n in range(200)
        ],
        "genre_groups": [
            ("Ужасы", "horror", 0),
            ("Общий", "horror", 0),
            ("Общий", "health", 1),
            ("Йога", "health", 1),
            ("Физика", "study", 2),
            ("Химия", "study", 2),
            ("Физика", "shadowed", 3),
        ],
        "pages": [
            (1, None, None),
            (2, "", ""),
            (
                3,
                "u",
                '<NAV><li><A HREF="/a?x=1&amp;y">1<li>none<li><a>2</a></NAV><h1>open <b>end',
            ),
            (
                4,
                "u",
                "<!-- <h1>no</h1> --><script>'<h1>'</script><div class='bad ad'>&lt;ad&gt;",
            ),
        ],
        "full_pages": _random_fetch_rows(
            rng, [(_random_url(rng), _random_book_html(rng)) for _ in range(40)]
        ),
        "catalog_documents": [
            (7 * n, _random_document(rng)) for n in rng.sample(range(300), 150)
        ],
    }


def _key(rng):
    return "/book/hot/" if rng.random() < 1 / 3 else f"/book/{rng.randrange(160)}/"


def _random_url(rng):
    templates = [BASE_URL + "{}"] * 6 + [
        "{}",
        f" {BASE_URL}{{}}{NBSP}",
        BASE_URL * 2 + "{}",
        BASE_URL.upper() + "{}",
    ]
    return rng.choice(templates).format(_key(rng).replace("hot", "promoted"))


def _random_book(rng):
    genre_lists = [rng.choices(GENRES + [None], k=3) for _ in range(9)]
    choices = {
        "string": TEXTS,
        "int": [0, -3, 1, 2, 2, 7, 510, 2020, 2020, 9999, 2**31 - 1],
        "double": [0.0, 1.0, 3.3, 4.1, 4.1, 4.7, 5.0, 1e7],
        "array<string>": [[], [""], [None], *genre_lists],
        "author": NAMES + ["Плодовитый"] * 6,
        "genre": GENRES,
        "isbn": ISBNS + [None] * 30,
    }
    fields = {
        name: choices.get(name, choices[dtype]) for name, dtype in BOOK_FIELDS.items()
    }
    fill_rate = 0 if rng.random() < 0.05 else 0.85
    book = {
        name: rng.choice(values)
        for name, values in fields.items()
        if rng.random() < fill_rate
    }
    return book | {"book_key": _key(rng)}


def _random_scraped_fields(rng):
    def format_item(label, value):
        return rng.choice(["{}: {}"] * 5 + ["{} {}", " {}: {}", "x{}:{}"]).format(
            label, value
        )

    numeric_fields = (
        "rating_shop rating_club votes_shop votes_club reviews citations".split()
    )
    texts = {f"{name}_text": rng.choice(NUMBER_TEXTS) for name in numeric_fields} | {
        "subscr_text": rng.choice(
            ["Взять по абонементу", "Взять по абонементу за 199 ₽"] + AMOUNTS
        ),
        "buy_text": "Купить и скачать за" + rng.choice(AMOUNTS),
        "audio_text": rng.choice(["Цена аудиокниги", "цена аудиокниги"])
        + rng.choice(AMOUNTS),
        "paper_text": "Цена бумажной версии" * rng.randrange(3) + rng.choice(AMOUNTS),
        "volume_text": f"Объем:{rng.choice(NUMBER_TEXTS)}стр. {rng.choice(['Объем: 5 стр', ''])}",
        "annotation_text": f"Аннотация от{rng.choice([' ', NBSP])}магазина{rng.choice(NAMES)}",
        "description_text": f" а{NBSP}б " * rng.choice([0, 1, 2000]),
        "detail_items": [
            format_item(label, rng.choice(DETAIL_VALUES[label]))
            for label in rng.choices(list(DETAIL_VALUES), k=9)
        ],
        "info_items": [
            format_item(rng.choice(["Жанр", "Теги"]), rng.choice(LIST_TEXTS))
            for _ in range(3)
        ],
    }
    for list_field in ("detail_items", "info_items"):
        texts[list_field].insert(rng.randrange(4), None)
    return {name: text for name, text in texts.items() if rng.random() < 0.85}


def _random_book_html(rng):
    texts = _random_scraped_fields(rng)

    def render_element(tag, classes, *children):
        return f'<{tag} class="{classes}">{"".join(children)}</{tag}>'

    def render_field(tag, classes, name):
        return (
            render_element(tag, classes, escape(texts[name])) if name in texts else ""
        )

    def render_items(items):
        return (f"<li>{escape(item)}</li>" for item in items if item)

    details = texts.get("detail_items", [])
    breadcrumbs = [
        render_element("li", "breadcrumbs__item", name)
        for name in ["Home", *rng.sample(GENRES, 2)]
    ]
    parts = [
        f"<!-- {CAPTCHA_HTML} --><script>'{CAPTCHA_HTML}<h1 itemprop=name>'</script><h1>Sale</h1>",
        f"<H1 title='a > b' ITEMPROP=name>Соль &amp; <b>{rng.choice(NAMES)}<br></H1></i>",
        render_element("a", "bold biblio_book_author__link", rng.choice(NAMES)),
        render_element(
            "div",
            "ab-container breadcrumbs-container",
            *breadcrumbs[: rng.choice([1, 2, 3, 3])],
        ),
        *(
            render_element(
                "div",
                f"art-rating-unit rating-source-{source} rating-popup-launcher",
                render_field(
                    "div", "rating-number bottomline-rating", f"rating_{source}_text"
                ),
                render_field(
                    "div", "votes-count bottomline-rating-count", f"votes_{source}_text"
                ),
            )
            for source in ("shop", "club")
        ),
        render_element(
            "div",
            "recenses-count",
            render_field("div", "rating-text-wrapper", "reviews_text"),
        ),
        render_element(
            "div",
            "biblio_book_buy_block",
            render_field("span", "simple-price", "buy_text"),
        ),
        render_element(
            "span",
            "type type_audio",
            render_field("span", "simple-price", "audio_text"),
        ),
        render_element(
            "span",
            "type type_hardcopy",
            render_field("span", "simple-price", "paper_text"),
        ),
        render_element(
            "a",
            f"badge flag_{rng.choice(['best', 'hit', 'free', 'hit x'])}",
            "<span class=flag_text>!",
        ),
        render_field("div", "get_book_by_subscr", "subscr_text"),
        render_field("span", "quotes__count", "citations_text"),
        render_field("div", "biblio_book_annotation", "annotation_text"),
        render_field("div", "biblio_book_descr_publishers", "description_text"),
        render_element("div", "biblio_book_text_preorder_info"),
        render_element(
            "div",
            "biblio_book_info",
            render_field("li", "volume", "volume_text"),
            *render_items(texts.get("info_items", [])),
        ),
        render_element(
            "div",
            "biblio_book_info_detailed",
            render_element(
                "ul", "biblio_book_info_detailed_right", *render_items(details[5:])
            ),
            render_element(
                "ul", "biblio_book_info_detailed_left", *render_items(details[:5])
            ),
        ),
    ]
    return "\n".join(rng.sample(parts, len(parts) - 2))


def _listing(rng):
    hrefs = [
        "{}",
        BASE_URL + "{}",
        "../..{}",
        "//shop.example{}",
        "{}?a=1&amp;b",
        "{}#top",
    ]
    anchors = [f"<a href='{href}'>" for href in [*hrefs, "http://x.test/"]]
    anchors += ["<a name=x></a><a href={}>", "", "<a href=''>"]
    cards = (
        rng.choice(anchors).format(_key(rng).replace("hot", "promoted"))
        for _ in range(12)
    )
    page_number = rng.choice([*range(16), "007", "last", 10**12])
    listing = rng.choice(["new", "new", "free", "New"])
    url = f"{BASE_URL}/{listing}/page-{page_number}/{rng.choice(['', '?l=ru'])}"
    return url, "".join(f'<p class="x art__name">{card}</p>' for card in cards)


def _random_fetch_rows(rng, pages):
    rows = []
    for n, (url, html) in enumerate(pages):
        html = rng.choice([html] * 9 + [None, "", "<h1>404</h1>", html + CAPTCHA_HTML])
        fetched_at = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(
            hours=rng.randrange(-9, 60, 3)
        )
        rows += [
            (3 * n, url, html, rng.choice([fetched_at] * 9 + [None]))
        ] * rng.choice([1, 1, 1, 3])
    return rng.sample(rows, len(rows))


def _random_dump(rng, dump_id):
    def make_record():
        overrides = [
            {},
            {"volume": "много"},
            {"author": 5},
            {"volume": 3.5},
            {"tags_all": ["a", 1]},
        ]
        overrides += [
            {"buy_price": 12},
            {"age": 2**31},
            {"isbn": None},
            {"genres_all": "Йога"},
        ]
        overrides += [
            {"crawl": {"page": 12, "headless": True, "via": {"proxy": 1.0}}},
            {"rights": {}},
        ]
        fields = _random_book(rng) | rng.choice(overrides)
        fields["book_key"] = fields["book_key"].replace(
            "hot", rng.choice(["hot", "promoted"])
        )
        return json.dumps(fields, ensure_ascii=rng.random() < 0.5) + ","

    n_records = {0: 60, 1: 0}.get(dump_id, 15)
    records = [
        make_record() if rng.random() < 0.8 else rng.choice(MALFORMED_LINES)
        for _ in range(n_records)
    ]
    lines = ["[", f'{{"count": {n_records}}}' + "," * bool(n_records), *records, "]"]
    malformed_dumps = {
        2: lines[1:],
        3: lines[:-1],
        4: lines + ["", ""],
        5: lines[:1] + lines[2:],
    }
    return malformed_dumps.get(dump_id, lines)


def _random_document(rng):
    if rng.random() < 0.1:
        return rng.choice(
            [*MALFORMED_LINES, '{"key": 7}', '{"key": "/x/"},', '{"Key": "/x/"}', ""]
        )
    schema_drift = [
        {"volume": "320"},
        {"volume": 2**63},
        {"reviews_count": 17.9},
        {"date_site": "2020"},
    ]
    schema_drift += [
        {"Reviews_Count": 4},
        {"series": 2},
        {"series": {"no": 2, "of": None}},
        {"": {}},
    ]
    schema_drift += [
        {"crawl.page": 1, "crawl": {"page": 2.5}},
        {"crawl.page": 3, "crawl": {"page": 9}},
    ]
    schema_drift += [
        {"stock": {f"shop {rng.randrange(99)}": 10**40, "`'${x}": 1}},
        {"storage_id": True},
    ]
    schema_drift += [
        {"buy_price": {"amount": 1}},
        {"author": ["a", 1, {"b": 2}]},
        {"other_values": 1e20},
    ]
    fields = {
        LEGACY_FIELD_MAPPING.get(name, name): value
        for name, value in _random_book(rng).items()
    }
    return json.dumps(
        fields | rng.choice(schema_drift), ensure_ascii=rng.random() < 0.5
    )
