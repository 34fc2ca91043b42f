"""Shop-specific configuration: base URL, page selectors and text labels."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from shelfmill.page_reader import PAGE, Selector

# The text that precedes the amount on each price button.
PRICE_PHRASES = {
    "buy_price": "Купить и скачать за",
    "audio_price": "Цена аудиокниги",
    "paper_price": "Цена бумажной версии",
    "subscr_price": "Взять по абонементу за",
}


@dataclass(frozen=True)
class Shop:
    """Shop-specific URLs, CSS classes, labels and field names.

    ``listing_pattern`` is a regular expression, without groups, for the part of a listing's URL
    between the base and ``/page-N/``. ``dump_members`` maps a field to its name in the shop's
    dumps wherever the two differ.
    """

    base_url: str = "https://shop.example"
    listing_pattern: str = "[^/?#]+"
    captcha_class: str = "shop_captcha_page"
    shop_rating_source: str = "shop"
    club_rating_source: str = "club"
    annotation_heading: str = "Аннотация от магазина"
    release_label: str = "Дата выхода на сайте"
    dump_members: Mapping[str, str] = field(default_factory=dict)

    def member(self, name: str) -> str:
        """Return the JSON key used for the field ``name`` in a dump."""
        return self.dump_members.get(name, name)

    @property
    def item_labels(self) -> Mapping[str, str]:
        """The label that starts each field's ``Label: value`` item."""
        return {
            "age": "Возрастное ограничение",
            "date_release": self.release_label,
            "date_writing": "Дата написания",
            "date_translation": "Дата перевода",
            "translator": "Переводчик",
            "isbn": "ISBN",
            "rights": "Правообладатель",
            "weight": "Общий размер",
            "page_size": "Размер страницы",
            "genres_all": "Жанр",
            "tags_all": "Теги",
        }

    @property
    def card_links(self) -> Selector:
        """The selector for book links on a listing page."""
        return PAGE.every(classes="art__name").first("a").value_of("href")

    @property
    def book_layout(self) -> Mapping[str, Selector]:
        """The selector for each field on a book page."""
        shop, club = (
            PAGE.first(
                "div", f"art-rating-unit rating-source-{source} rating-popup-launcher"
            )
            for source in (self.shop_rating_source, self.club_rating_source)
        )
        rating = ("div", "rating-number bottomline-rating")
        votes = ("div", "votes-count bottomline-rating-count")
        amount = ("span", "simple-price")
        caption = ("span", "flag_text")
        breadcrumbs = PAGE.first("div", "ab-container breadcrumbs-container")
        reviews = PAGE.first("div", "recenses-count")
        details = PAGE.first("div", "biblio_book_info_detailed")
        return {
            "author": PAGE.first("a", "biblio_book_author__link"),
            "book_name": PAGE.first("h1", itemprop="name"),
            "genre": breadcrumbs.nth(2, "li", "breadcrumbs__item"),
            "average_rating_shop": shop.first(*rating),
            "votes_count_shop": shop.first(*votes),
            "average_rating_club": club.first(*rating),
            "votes_count_club": club.first(*votes),
            "reviews_count": reviews.first("div", "rating-text-wrapper"),
            "citations": PAGE.first("span", "quotes__count"),
            "volume": PAGE.first("li", "volume"),
            "subscr_price": PAGE.first("div", "get_book_by_subscr"),
            "buy_price": PAGE.first("div", "biblio_book_buy_block").first(*amount),
            "audio_price": PAGE.first("span", "type type_audio").first(*amount),
            "paper_price": PAGE.first("span", "type type_hardcopy").first(*amount),
            "award_bestseller": PAGE.first("a", "badge flag_best").first(*caption),
            "award_hit": PAGE.first("a", "badge flag_hit").first(*caption),
            "mark_free": PAGE.first("a", "badge flag_free").first(*caption),
            "mark_not_available": PAGE.first("div", "biblio_book_text_preorder_info"),
            "annotation": PAGE.first("div", "biblio_book_annotation"),
            "description": PAGE.first("div", "biblio_book_descr_publishers"),
            "left_items": details.first("ul", "biblio_book_info_detailed_left").every(
                "li"
            ),
            "right_items": details.first("ul", "biblio_book_info_detailed_right").every(
                "li"
            ),
            "info_items": PAGE.first("div", "biblio_book_info").every("li"),
        }


DEFAULT_SHOP = Shop()
