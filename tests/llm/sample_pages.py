"""Synthetic HTML pages in several layouts, each paired with its expected article text."""

import random

from tests.llm.samples import prose

LAYOUTS = ("semantic", "named", "opaque", "tables", "wrapped")

# Semantic tag and descriptive CSS class of each page section, for the layouts that use them.
_PAGE_SECTIONS = {
    "top": ("header", "site-header"),
    "menu": ("nav", "mainMenu"),
    "notice": ("dialog", "cookie-banner"),
    "side": ("aside", "sidebar"),
    "advert": ("aside", "ad-slot"),
    "article": ("article", "post has-comments"),
    "comments": ("section id=comments", "comments-area"),
    "bottom": ("footer", "page_footer"),
}


def make_article_page(layout, seed):
    """Return the HTML of a generated page and the expected lines of its article."""
    rng = random.Random(f"{layout} {seed}")

    def random_words(min_words, max_words):
        return " ".join(prose(rng.random(), rng.randint(min_words, max_words)).split())

    def render_section(name, *children):
        tag, classes = _PAGE_SECTIONS[name]
        if layout == "semantic":
            return f"<{tag}>{''.join(children)}</{tag.split()[0]}>"
        classes = (
            classes
            if layout in ("named", "wrapped")
            else f"x{list(_PAGE_SECTIONS).index(name)}"
        )
        return f'<div class="{classes}">{"".join(children)}</div>'

    def render_links(n):
        return f"<ul>{''.join(f'<li><a href=/{i}>{random_words(1, 4)}</a></li>' for i in range(n))}</ul>"

    lines = [random_words(3, 9), random_words(25, 90)]
    body = [f"<h1>{lines[0]}</h1>", f"<p>{lines[1]}</p>"]
    for _ in range(rng.choice([0, 1, 3, 6, 12])):
        long_text = random_words(15, 120)
        short_text = random_words(1, 5)
        link_text = random_words(1, 3)
        html, texts = rng.choice(
            [
                *[(f"<p>\n  {long_text}\n</p>", [long_text])] * 4,
                (
                    f"<p>{long_text} <a href=/x>{link_text}</a> <em>&amp;</em></p>",
                    [f"{long_text} {link_text} &"],
                ),
                (f"<p>{short_text}</p>", [short_text]),
                (f"<h2>{short_text}</h2><p>{long_text}", [short_text, long_text]),
                (f"<ul><li>{short_text}<li>{link_text}</ul>", [short_text, link_text]),
                (f"<blockquote><p>{long_text}</p></blockquote>", [long_text]),
                (
                    f"<table><tr><td>{short_text}<td>{link_text}</table>",
                    [short_text, link_text],
                ),
                (
                    render_section(
                        "advert",
                        f"<a href=/buy><img src=b.png>{random_words(4, 12)}</a>",
                    ),
                    [],
                ),
            ]
        )
        body.append(html)
        lines += texts

    comments = (
        f"<div class=k><div><b>{random_words(1, 2)}</b> <a href=#>May</a></div><p>{random_words(5, 90)}</p></div>"
        for _ in range(rng.randrange(6))
    )
    form = f"<form><label>{random_words(2, 6)}</label><input name=q><button>Send</button></form>"
    site_name = rng.choice(["<h1>{}</h1>", "<a href=/>{}</a>"]).format(
        random_words(1, 3)
    )
    header = render_section("top", site_name) + render_section("menu", render_links(6))
    content = render_section("article", *body) + render_section(
        "comments", "<h3>Replies</h3>", *comments, form
    )
    sidebar = render_section(
        "side",
        f"<h3>{random_words(1, 3)}</h3><p>{random_words(10, 50)}</p>",
        render_links(5),
    )
    notice = render_section(
        "notice", f"<p>{random_words(20, 50)}</p><button>OK</button>"
    )
    footer = render_section(
        "bottom", f"<p>&copy; {random_words(5, 30)}</p>", render_links(3)
    )
    columns = rng.sample([content, sidebar], 2)
    if layout == "tables":
        columns = [
            "<table><tr>",
            *(f"<td>{column}</td>" for column in columns),
            "</table>",
        ]
    parts = [header, *columns, footer]
    parts.insert(rng.choice([0, len(parts)]), notice)
    if layout == "wrapped":
        parts = [
            "<form id=page><div class=content-sidebar-wrap>",
            *parts,
            "</div></form>",
        ]
    head = "<head><title>T</title><style>p{}</style><script>write('<p>no</p>')</script></head>"
    return (
        f"<!DOCTYPE html><html>{head}<body>{rng.choice(['', chr(10)]).join(parts)}",
        lines,
    )
