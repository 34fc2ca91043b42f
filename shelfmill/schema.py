"""Schemas for book records, the catalog and the input tables."""

from collections.abc import Mapping

from shelfmill.functions.sql import quoted

Columns = Mapping[str, str]

BOOK_FIELDS: Columns = {
    "book_key": "string",
    "author": "string",
    "book_name": "string",
    "average_rating_shop": "double",
    "votes_count_shop": "int",
    "average_rating_club": "double",
    "votes_count_club": "int",
    "reviews_count": "int",
    "subscr_price": "double",
    "buy_price": "double",
    "audio_price": "double",
    "paper_price": "double",
    "volume": "int",
    "genre": "string",
    "award_bestseller": "string",
    "award_hit": "string",
    "mark_free": "string",
    "mark_not_available": "string",
    "citations": "int",
    "annotation": "string",
    "description": "string",
    "age": "int",
    "date_release": "int",
    "date_writing": "int",
    "date_translation": "int",
    "translator": "string",
    "isbn": "string",
    "rights": "string",
    "weight": "int",
    "page_size": "string",
    "genres_all": "array<string>",
    "tags_all": "array<string>",
}

VALUE_FIELDS = tuple(name for name in BOOK_FIELDS if name != "book_key")

# ``seq`` is arrival order: unique and increasing, with gaps.
BOOKS_SCHEMA: Columns = {"seq": "bigint", **BOOK_FIELDS}

# Source JSON data that the typed fields cannot represent. ``other_members`` is a JSON object of the
# members outside the schema. ``verbatim`` holds the raw JSON of each field that was null, did not
# match its type, or was a number that would be serialized differently.
REMAINDER_COLUMNS: Columns = {
    "other_members": "string",
    "verbatim": "array<struct<field: string, json: string>>",
}

# Source metadata for a catalog row. Each load populates only the columns that apply to it.
PROVENANCE_COLUMNS: Columns = {
    "page_seq": "bigint",
    "page_number": "bigint",
    "file_id": "bigint",
    "dump_id": "bigint",
    "line_no": "bigint",
    "collect_id": "string",
    "pass_no": "int",
    "run_no": "int",
    "parse_errors": "array<string>",
}

CATALOG_SCHEMA: Columns = {**BOOKS_SCHEMA, **REMAINDER_COLUMNS, **PROVENANCE_COLUMNS}

FETCHED_PAGES_SCHEMA: Columns = {
    "seq": "bigint",
    "url": "string",
    "html": "string",
    "fetched_at": "timestamp",
}

SCRAPED_FIELDS_SCHEMA: Columns = {
    "seq": "bigint",
    "url": "string",
    "rating_shop_text": "string",
    "rating_club_text": "string",
    "votes_shop_text": "string",
    "votes_club_text": "string",
    "reviews_text": "string",
    "citations_text": "string",
    "subscr_text": "string",
    "buy_text": "string",
    "audio_text": "string",
    "paper_text": "string",
    "volume_text": "string",
    "annotation_text": "string",
    "description_text": "string",
    "detail_items": "array<string>",
    "info_items": "array<string>",
}

TABLE_SCHEMAS: Mapping[str, Columns] = {
    "books": BOOKS_SCHEMA,
    "book_pages": FETCHED_PAGES_SCHEMA,
    "full_pages": FETCHED_PAGES_SCHEMA,
    "listing_pages": FETCHED_PAGES_SCHEMA,
    "link_files": {
        "file_id": "bigint",
        "mime_type": "string",
        "start_index": "bigint",
        "checkpoint_text": "string",
    },
    "link_lines": {"file_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "dump_lines": {"dump_id": "bigint", "line_no": "bigint", "line_text": "string"},
    "catalog_documents": {"storage_id": "bigint", "document": "string"},
    "scraped_fields": SCRAPED_FIELDS_SCHEMA,
    "genre_groups": {"genre_label": "string", "category": "string", "priority": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
