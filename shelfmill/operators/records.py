"""Extract raw fields from book pages and parse them into typed records.

*Raw fields* are a page's untyped strings, each named after its target field, plus the arrays
``detail_items`` and ``info_items`` of ``Label: value`` lines.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfmill.functions import cleaners
from shelfmill.functions.sql import literal, matching_condition_names
from shelfmill.functions.text import to_int
from shelfmill.operators.extraction import extract_fields
from shelfmill.operators.relational import extend, project
from shelfmill.schema import VALUE_FIELDS
from shelfmill.shop import PRICE_PHRASES, DEFAULT_SHOP, Shop

# Maps each field to its text column in a scraped-fields table.
SCRAPED_COLUMNS = {
    "average_rating_shop": "rating_shop_text",
    "average_rating_club": "rating_club_text",
    "votes_count_shop": "votes_shop_text",
    "votes_count_club": "votes_club_text",
    "reviews_count": "reviews_text",
    "citations": "citations_text",
    "subscr_price": "subscr_text",
    "buy_price": "buy_text",
    "audio_price": "audio_text",
    "paper_price": "paper_text",
    "volume": "volume_text",
    "annotation": "annotation_text",
    "description": "description_text",
}

# Free-form dates such as "19th century" are valid, so these fields never fail a strict run.
FREE_FORM_FIELDS = ("date_writing", "date_translation")


@dataclass(frozen=True)
class FieldRule:
    """A field's source expression and parser. Fields without a ``reader`` never fail to parse."""

    source: str
    reader: Callable[[str], str] | None = None


def field_rules(shop: Shop = DEFAULT_SHOP) -> dict[str, FieldRule]:
    """Return the parsing rule for every field except the key."""
    labels = shop.item_labels

    def detail_expr(field: str) -> str:
        return cleaners.extract_labelled_value("detail_items", labels[field])

    def build_price_rule(field: str, parser: Callable[[str, str], str]) -> FieldRule:
        return FieldRule(field, partial(parser, phrase=PRICE_PHRASES[field]))

    def build_year_rule(field: str) -> FieldRule:
        items = f"nullif({cleaners.filter_by_label('detail_items', labels[field])}, array())"
        return FieldRule(
            items, partial(cleaners.last_readable_year, label=labels[field])
        )

    def build_list_rule(field: str) -> FieldRule:
        return FieldRule(
            cleaners.extract_labelled_value("info_items", labels[field]),
            cleaners.comma_list,
        )

    default_rules = {field: FieldRule(field) for field in VALUE_FIELDS}
    return default_rules | {
        "average_rating_shop": FieldRule("average_rating_shop", cleaners.comma_decimal),
        "votes_count_shop": FieldRule("votes_count_shop", cleaners.grouped_count),
        "average_rating_club": FieldRule("average_rating_club", cleaners.comma_decimal),
        "votes_count_club": FieldRule("votes_count_club", cleaners.grouped_count),
        "reviews_count": FieldRule("reviews_count", to_int),
        "subscr_price": build_price_rule("subscr_price", cleaners.subscription_price),
        "buy_price": build_price_rule("buy_price", cleaners.price),
        "audio_price": build_price_rule("audio_price", cleaners.price),
        "paper_price": build_price_rule("paper_price", cleaners.price),
        "volume": FieldRule(cleaners.extract_page_count_text("volume"), to_int),
        "citations": FieldRule("citations", to_int),
        "annotation": FieldRule(cleaners.prose("annotation", shop.annotation_heading)),
        "description": FieldRule(cleaners.prose("description")),
        "age": FieldRule(detail_expr("age"), cleaners.age_limit),
        "date_release": FieldRule(detail_expr("date_release"), cleaners.trailing_year),
        "date_writing": build_year_rule("date_writing"),
        "date_translation": build_year_rule("date_translation"),
        "translator": FieldRule(detail_expr("translator")),
        "isbn": FieldRule(detail_expr("isbn")),
        "rights": FieldRule(detail_expr("rights")),
        "weight": FieldRule(detail_expr("weight"), cleaners.file_size),
        "page_size": FieldRule(detail_expr("page_size")),
        "genres_all": build_list_rule("genres_all"),
        "tags_all": build_list_rule("tags_all"),
    }


def extract_raw_fields(pages: DataFrame, shop: Shop = DEFAULT_SHOP) -> DataFrame:
    """Replace the ``html`` column of book pages with the raw fields extracted from it."""
    extracted_df = extract_fields(pages, shop.book_layout)
    scalar_columns = [
        name for name in extracted_df.columns if not name.endswith("_items")
    ]
    return project(
        extracted_df,
        *scalar_columns,
        detail_items="concat(left_items, right_items)",
        info_items="info_items",
    )


def scraped_to_raw_fields(scraped_df: DataFrame) -> DataFrame:
    """Rename the text columns of a scraped-fields table to their raw field names."""
    return scraped_df.withColumnsRenamed(
        {column: field for field, column in SCRAPED_COLUMNS.items()}
    )


def parse_fields(
    raw_df: DataFrame,
    keep_columns: Sequence[str],
    fields: Sequence[str] = VALUE_FIELDS,
    shop: Shop = DEFAULT_SHOP,
) -> DataFrame:
    """Parse raw fields, returning ``keep_columns``, the typed ``fields`` and ``parse_errors``.

    A non-null value that cannot be parsed becomes null, and its field is added to ``parse_errors``.
    """
    rules = field_rules(shop)
    source_df = project(
        raw_df, *keep_columns, **{f"_{field}": rules[field].source for field in fields}
    )
    parsers = {field: rules[field].reader for field in fields if rules[field].reader}
    value_exprs = {field: f"_{field}" for field in fields}
    value_exprs |= {field: parser(f"_{field}") for field, parser in parsers.items()}
    error_conditions = {
        field: f"_{field} IS NOT NULL AND {field} IS NULL" for field in parsers
    }
    return project(
        extend(source_df, **value_exprs),
        *keep_columns,
        *fields,
        parse_errors=matching_condition_names(error_conditions),
    )


def parse_pages(
    pages: DataFrame, shop: Shop = DEFAULT_SHOP, *, strict: bool = False
) -> DataFrame:
    """Replace ``html`` with the typed record fields. ``pages`` must already have a ``book_key``.

    With ``strict``, the first unparseable number fails the job, reporting its book and field.
    """
    keep_columns = [name for name in pages.columns if name != "html"]
    records = parse_fields(extract_raw_fields(pages, shop), keep_columns, shop=shop)
    if not strict:
        return records
    fatal_errors = f"array_except(parse_errors, array({', '.join(map(literal, FREE_FORM_FIELDS))}))"
    message = (
        f"concat('Unreadable ', array_join({fatal_errors}, ', '), ' for ', book_key)"
    )
    # The check is a generator, so it runs even if no later step reads ``parse_errors``.
    check_expr = (
        f"explode(if(size({fatal_errors}) = 0, array(true), raise_error({message})))"
    )
    return extend(records, _checked=check_expr).drop("_checked")
