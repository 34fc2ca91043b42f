"""Test main text extraction on pages with known articles. The malformed markup is synthetic."""

import html
import random
import re
import time

import numpy as np
import pytest

from shelfmill.llm import queries
from shelfmill.llm.html_extraction import (
    extract_main_text,
    main_text,
    gaussian_smooth,
    kmeans_threshold,
)
from tests.llm.sample_pages import LAYOUTS, make_article_page
from tests.llm.samples import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    make_df,
    plan_of,
    collect_rows,
    read_table_rows,
)

LONG_SENTENCE = "A sentence that is long enough to be taken for the text of an article, and then some more."
MENU_HTML = "<ul>" + "<li><a href=/x>Some section</a></li>" * 9 + "</ul>"

CASES = {
    "": "",
    "bare  text": "bare text",
    "<p>a&nbsp;&amp;\n\tb&#x1F4D6; &lt;i&gt; <b>c</b>d</p>": "a & b\U0001f4d6 <i> cd",
    "<P>one<BR/>two<p>three</div></span><p> </p>": "one\ntwo\nthree",
    "<title>T</title><script>'</p>'</script><!-- <p>c</p> --><p>a<style>b</style>c": "ac",
    "<head><title>T</title><body><p>no end of the head": "no end of the head",
    "<p>a<span hidden>b</span><i style='display: none'>c</i><button><div>d</div></button>": "a",
    "<p>cut off <a href='x": "cut off",
    "<p>cut off <!-- comment": "cut off",
    "<p>a <![if x]>b<![ ]> 1 < 2": "a b 1 < 2",
    f"<p>&#{'9' * 5000};&#{'0' * 5000}65;": "�A",
    f"<nav>{LONG_SENTENCE}</nav><div class=cookie-notice>{LONG_SENTENCE}</div><footer>{LONG_SENTENCE}</footer>": "",
    f"{MENU_HTML}<div>&copy; Someone</div>": "",
    f"<div>{LONG_SENTENCE}</div><article><h1>Ti.</h1><p>Ti.</article><div>{LONG_SENTENCE}</div>": "Ti.\nTi.",
    f"<article><header><h1>T</h1>By me</header><p>{LONG_SENTENCE}<footer>Tags</footer>": f"T\n{LONG_SENTENCE}",
    f"<main><p>Short.</p><div id=comments><article><h1>Re</h1>{LONG_SENTENCE}</article></div>": "Short.",
    f"<body class=sidebar-left><h2 id=cookies>Cookies</h2><p>{LONG_SENTENCE}": f"Cookies\n{LONG_SENTENCE}",
    f"<p>{LONG_SENTENCE}<p><a href=/x>Source</a><p>{LONG_SENTENCE}</p>{MENU_HTML}": f"{LONG_SENTENCE}\nSource\n{LONG_SENTENCE}",
    f"{MENU_HTML}<div class=t><p>{LONG_SENTENCE}</div>{MENU_HTML}<div class=t><p>End.</div>": f"{LONG_SENTENCE}\nEnd.",
    f"<div><div>{LONG_SENTENCE}</div><div>Yes.</div><div>{LONG_SENTENCE}</div></div>": f"{LONG_SENTENCE}\nYes.\n{LONG_SENTENCE}",
    f"<table><tr><td>{MENU_HTML}<td>{LONG_SENTENCE}<br><br>End.<tr><td>Imprint</table>": f"{LONG_SENTENCE}\nEnd.",
    f"<div class=a><p>1 {LONG_SENTENCE}</div>{MENU_HTML}<div class=b><p>2 {LONG_SENTENCE}</div>": f"1 {LONG_SENTENCE}",
}


def extract_article_text(page):
    blocks = re.split(
        "</?(?:p|h1|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
        for block in blocks
    )
    return "\n".join(filter(None, texts))


@pytest.mark.parametrize(("page", "text"), CASES.items(), ids=range(len(CASES)))
def test_extracts_main_text_from_small_pages(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("hints", [True, False])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_with_and_without_markup_hints(layout, hints):
    pages = [make_article_page(layout, seed) for seed in range(300)]
    n_exact = sum(
        main_text(page, hints=hints) == "\n".join(lines) for page, lines in pages
    )
    assert n_exact >= (300 if hints and layout in ("semantic", "named") else 285)


def test_gaussian_smoothing_and_kmeans_threshold_match_definitions():
    ratios = np.random.default_rng(1).exponential(1, 40) * (np.arange(40) % 20 > 9)
    weights = np.exp(-((np.arange(40)[:, None] - np.arange(40)) ** 2) / 8) / np.sqrt(
        8 * np.pi
    )
    assert gaussian_smooth(ratios, 2) == pytest.approx(weights @ ratios, abs=0.01)
    is_dense = ratios >= kmeans_threshold(ratios)
    assert (is_dense == (abs(ratios - ratios[is_dense].mean()) <= ratios)).all()


def test_malformed_markup_does_not_raise_or_take_quadratic_time():
    rng = random.Random(2)
    tags = "p div li td tr a h1 article main nav form head script svg br table".split()
    fragments = [
        *"<>&\"'= x\n",
        "<!--",
        "-->",
        "<![",
        "<!",
        "<?",
        "&#",
        " hidden",
        " href=x",
        LONG_SENTENCE,
    ]
    fragments += [
        template.format(tag)
        for tag in tags
        for template in ("<{}>", "</{}>", "<{}/>", "<{}")
    ]
    for _ in range(5000):
        text = main_text("".join(rng.choices(fragments, k=rng.randrange(30))))
        assert not re.search(r"^\s|\s$|\s\s", text)
    for fragment in (
        "<div>a",
        "<b>a</i>",
        "<article><h1>a",
        "<nav><h1>a",
        "<p>a",
        "<a x='",
    ):
        start_time = time.process_time()
        main_text(fragment * 30_000)
        assert time.process_time() - start_time < 10, fragment


@pytest.mark.parametrize("n_copies", [2, 0])
def test_returns_one_output_row_per_input_row(spark, n_copies):
    long_html = f"<p>{LONG_SENTENCE}</p>" * 20_000
    rows = [
        (1, "u", None),
        (None, None, "<p>a"),
        (2, "", ""),
        (2, "v", long_html),
    ] * n_copies
    pages = with_conflicting_columns(make_df(spark, "pages", rows)).selectExpr(
        "*", "1 AS text"
    )
    texts = ["", "a", "", "\n".join([LONG_SENTENCE] * 20_000)] * n_copies
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_same_rows(collect_rows(extract_main_text(pages)), expected)


def test_query_extracts_every_sample_article_without_shuffle(spark, sample_dir):
    result = queries.main_texts(spark, sample_dir)
    expected = [
        {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
        for page in read_table_rows(sample_dir, "pages")
        for text in [extract_article_text(page["html"])]
    ]
    assert_same_rows(collect_rows(result), expected)
    assert "Exchange" not in plan_of(result)
