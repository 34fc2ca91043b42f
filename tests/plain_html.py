"""Brute-force reference parser for shop pages, built on the standard library's HTML parser."""

import re
from html.parser import HTMLParser
from urllib.parse import urljoin

from tests.support import BASE_URL

_VOID_TAGS = "area base br col embed hr img input link meta source track wbr".split()


class Node:
    def __init__(self, tag=None, attributes=()):
        self.tag, self.children = tag, []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def all(self, tag=None, classes=None, **attributes):
        matches = []
        for child in self.children:
            if isinstance(child, Node):
                class_attr = child.attributes.get("class", "")
                if (
                    tag in (None, child.tag)
                    and classes
                    in (None, class_attr, *re.split(r"[ \t\n\r\f]", class_attr))
                    and attributes.items() <= child.attributes.items()
                ):
                    matches.append(child)
                matches += child.all(tag, classes, **attributes)
        return matches

    def one(self, tag=None, classes=None, index=0, **attributes):
        matches = self.all(tag, classes, **attributes)
        return matches[index] if index < len(matches) else Node()

    @property
    def text(self):
        if self.tag is None:
            return None
        return "".join(
            child if isinstance(child, str) else child.text for child in self.children
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("")]

    def handle_starttag(self, tag, attrs):
        self.path[-1].children.append(Node(tag, attrs))
        if tag not in _VOID_TAGS:
            self.path.append(self.path[-1].children[-1])

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.path) if node.tag == tag]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        self.path[-1].children.append(data)


def parse_html(html):
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def is_blocked(html):
    return bool(parse_html(html).all(classes="shop_captcha_page"))


def is_usable(page):
    return page["html"] is not None and not is_blocked(page["html"])


def extract_book_key(url):
    return url.strip().replace(BASE_URL, "")


def parse_listing_url(url):
    match = re.match(re.escape(BASE_URL) + r"/([^/?#]+)/page-([0-9]+)/", url)
    return (match[1], int(match[2])) if match else (None, None)


def extract_hrefs(nodes):
    anchors = [node.one("a").attributes for node in nodes]
    return [anchor["href"] for anchor in anchors if "href" in anchor]


def extract_page_links(page):
    cards = parse_html(page["html"]).all(classes="art__name")
    return [urljoin(page["url"].strip(), href.strip()) for href in extract_hrefs(cards)]


def extract_text_fields(html):
    page = parse_html(html)
    breadcrumbs = page.one("div", "ab-container breadcrumbs-container")
    field_nodes = {
        "author": page.one("a", "biblio_book_author__link"),
        "book_name": page.one("h1", itemprop="name"),
        "genre": breadcrumbs.one("li", "breadcrumbs__item", index=1),
    }
    for source in ("shop", "club"):
        block = page.one(
            "div", f"art-rating-unit rating-source-{source} rating-popup-launcher"
        )
        field_nodes[f"average_rating_{source}"] = block.one(
            "div", "rating-number bottomline-rating"
        )
        field_nodes[f"votes_count_{source}"] = block.one(
            "div", "votes-count bottomline-rating-count"
        )
    field_nodes |= {
        "reviews_count": page.one("div", "recenses-count").one(
            "div", "rating-text-wrapper"
        ),
        "citations": page.one("span", "quotes__count"),
        "volume": page.one("li", "volume"),
        "subscr_price": page.one("div", "get_book_by_subscr"),
        "buy_price": page.one("div", "biblio_book_buy_block").one(
            "span", "simple-price"
        ),
        "audio_price": page.one("span", "type type_audio").one("span", "simple-price"),
        "paper_price": page.one("span", "type type_hardcopy").one(
            "span", "simple-price"
        ),
        "award_bestseller": page.one("a", "badge flag_best").one("span", "flag_text"),
        "award_hit": page.one("a", "badge flag_hit").one("span", "flag_text"),
        "mark_free": page.one("a", "badge flag_free").one("span", "flag_text"),
        "mark_not_available": page.one("div", "biblio_book_text_preorder_info"),
        "annotation": page.one("div", "biblio_book_annotation"),
        "description": page.one("div", "biblio_book_descr_publishers"),
    }
    details = page.one("div", "biblio_book_info_detailed")
    detail_lists = [
        details.one("ul", f"biblio_book_info_detailed_{side}")
        for side in ("left", "right")
    ]
    return {name: node.text for name, node in field_nodes.items()} | {
        "detail_items": [
            item.text for detail_list in detail_lists for item in detail_list.all("li")
        ],
        "info_items": [
            item.text for item in page.one("div", "biblio_book_info").all("li")
        ],
    }
