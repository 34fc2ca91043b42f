"""Tests for HTML selectors, captcha detection and typed records. All markup is synthetic."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from shelfmill.operators.pages import is_blocked
from shelfmill.operators.records import parse_pages
from shelfmill.page_reader import PAGE, PageReader
from shelfmill.shop import Shop
from tests import plain_html
from tests.support import CAPTCHA_HTML, make_df, collect_rows, values

FRAGMENTS = [
    *"<div> </div> <LI> </li> <ul> </UL> <b> </b> <br> <br/> <p/> </p> </a> <a> text".split(),
    *[
        "&amp;",
        "&nbsp;",
        "&#1078;",
        " a < b ",
        " & ",
        "\n",
        "<!DOCTYPE html>",
        "<?xml ?>",
    ],
    '<div class="box wide">',
    "<div title='a > b' CLASS=box>",
    '<div class="wide box">',
    '<div data-class="box" class="boxes">',
    "<div\nclass = 'box'\n>",
    "<li class=box/>",
    '<a href="/x?a=1&amp;b=2">',
    "<A title=\"href='no'\" HREF=/y/>",
    "<a href>",
    '<!-- <div class="box"><li> -->',
    "<script>'<li></div>&amp;<div class=box>'</script>",
    "<STYLE>.box{}</style >",
]

BOOK_HTML = """
<h1 itemprop="name">Salt &amp; <b>Stone</b></h1>
<a class="x biblio_book_author__link">First</a><a class="biblio_book_author__link">Second</a>
<div class="art-rating-unit rating-source-readers rating-popup-launcher">
  <div class="rating-number bottomline-rating">4,2</div>
  <div class="votes-count bottomline-rating-count">1 204</div>
</div>
<div class="ab-container breadcrumbs-container"><ul>
  <li class="breadcrumbs__item">Home</li><li class="breadcrumbs__item">Физика</li>
</ul></div>
<div class="biblio_book_info"><ul>
  <li class="volume">Объем: 320 стр.</li><li>Теги: a, bРедактировать</li>
</ul></div>
<div class="biblio_book_info_detailed">
  <ul class="biblio_book_info_detailed_left"><li>Дата написания: 1863-69</li><li>ISBN: 1</li></ul>
  <ul class="biblio_book_info_detailed_right"><li>Дата написания: XIX век</li><li>ISBN: 2</li>
  <li>Дата перевода: давно</li></ul>
</div>"""
UNPARSEABLE_COUNT_HTML = '<span class="quotes__count">много</span>'


def read(selector, html):
    return PageReader([selector]).read(html)[0]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
def test_selectors_match_reference_parser(html):
    page = plain_html.parse_html(html)
    assert read(PAGE.every(), html) == [node.text for node in page.all()]
    assert read(PAGE.every(classes="box"), html) == [
        node.text for node in page.all(classes="box")
    ]
    assert read(PAGE.first("div", "box wide"), html) == page.one("div", "box wide").text
    assert (
        read(PAGE.first("div").nth(2, "li"), html)
        == page.one("div").one("li", index=1).text
    )
    href_selector = PAGE.every("li").first("a").value_of("href")
    assert read(href_selector, html) == plain_html.extract_hrefs(page.all("li"))


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>cut <a href='/x", "cut "),
        ("<p>cut <!-- <b>never closed", "cut "),
        ("<p>cut <", "cut <"),
        ("<p>a<script>if (a<b) '</p>'", "aif (a<b) '</p>'"),
        ("<p>&am<!-- -->p;", "&amp;"),
        ("<p>", ""),
        (None, None),
    ],
)
def test_truncated_html_returns_available_text(html, text):
    assert read(PAGE.first("p"), html) == text


def test_query_parameters_are_not_decoded_as_html_entities():
    href_selector = PAGE.first("a").value_of("href")
    assert (
        read(href_selector, '<a href="?a&copy=1&region=2&amp;b&#61;3">')
        == "?a&copy=1&region=2&b=3"
    )


def test_captcha_detection_matches_reference_parser(spark):
    rng = random.Random(3)
    fragments = [fragment.replace("box", "shop_captcha_page") for fragment in FRAGMENTS]
    html_pages = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(3000)),
    ]
    flagged_df = make_df(spark, {"html": "string"}, zip(html_pages)).selectExpr(
        "html", is_blocked()
    )
    assert dict(flagged_df.collect()) == {
        html: plain_html.is_blocked(html) for html in html_pages
    }


@pytest.mark.parametrize(
    "filler", ["<b>", "</i><b>", "<a b ", "<", "<p>word</p>", "<!--x-->"]
)
def test_long_pages_are_fully_parsed_in_linear_time(spark, filler):
    html = filler * 200_000 + ">" + CAPTCHA_HTML
    start_time = time.monotonic()
    assert read(PAGE.first("div", "shop_captcha_page"), html) == ""
    assert (
        make_df(spark, {"html": "string"}, [(html,)])
        .selectExpr(is_blocked())
        .first()[0]
    )
    assert time.monotonic() - start_time < 60


def pages(spark, *html_pages):
    return make_df(
        spark,
        {"book_key": "string", "html": "string"},
        [("/a/", html) for html in html_pages],
    )


def test_page_is_parsed_into_typed_record(spark):
    shop = Shop(club_rating_source="readers")
    (record,) = collect_rows(
        parse_pages(pages(spark, BOOK_HTML + UNPARSEABLE_COUNT_HTML), shop)
    )
    assert {name: value for name, value in record.items() if value is not None} == {
        "book_key": "/a/",
        "author": "First",
        "book_name": "Salt & Stone",
        "average_rating_club": 4.2,
        "votes_count_club": 1204,
        "volume": 320,
        "genre": "Физика",
        "date_writing": 1869,
        "isbn": "2",
        "tags_all": ["a", "b"],
        "parse_errors": ["citations", "date_translation"],
    }


def test_strict_parsing_fails_on_invalid_numbers_but_not_on_free_form_years(spark):
    assert values(parse_pages(pages(spark, BOOK_HTML), strict=True), "author") == [
        "First"
    ]
    with pytest.raises(PySparkException, match="Unreadable citations for /a/"):
        values(parse_pages(pages(spark, UNPARSEABLE_COUNT_HTML), strict=True), "author")
