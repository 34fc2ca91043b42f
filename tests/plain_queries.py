"""Brute-force Python reference implementations of the queries that cannot be expressed in SQL."""

import json
import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import pairwise
from operator import itemgetter

import duckdb
import numpy as np

from shelfmill.operators.records import SCRAPED_COLUMNS
from shelfmill.queries import cleaning_sql, dumps_sql
from shelfmill.queries.collection import SCHEMA_DRIFT_OVERRIDES, NESTED_OVERRIDES
from shelfmill.schema import BOOK_FIELDS, VALUE_FIELDS
from shelfmill.sources.collection import LEGACY_FIELD_MAPPING
from tests import plain_html
from tests.plain_html import (
    is_blocked,
    is_usable,
    extract_book_key,
    extract_page_links,
    parse_listing_url,
)
from tests.support import make_arrow_table, run_sql, read_table_rows

_TYPING_STATEMENTS = (
    cleaning_sql.CLEAN_RATINGS,
    cleaning_sql.CLEAN_COUNTS,
    cleaning_sql.CLEAN_PRICES,
    cleaning_sql.CLEAN_PAGE_COUNTS,
    cleaning_sql.CLEAN_DETAIL_NUMBERS,
    cleaning_sql.CLEAN_FUZZY_YEARS,
    cleaning_sql.CLEAN_DESCRIPTIONS,
    cleaning_sql.EXTRACT_DETAILS,
    cleaning_sql.SPLIT_GENRE_AND_TAG_LISTS,
)


@cache
def fetches(data_dir, table):
    """Return a page table's rows, deduplicated and sorted by ``seq``, with a ``usable`` flag."""
    pages = {page["seq"]: page for page in read_table_rows(data_dir, table)}
    return [pages[seq] | {"usable": is_usable(pages[seq])} for seq in sorted(pages)]


@cache
def page_records(data_dir, table="book_pages"):
    """Return a record per usable book fetch, extracted from the HTML tree and cast by DuckDB."""
    records = {
        page["seq"]: {
            "page_seq": page["seq"],
            "book_key": extract_book_key(page["url"]),
        }
        | {
            "fetched_at": page["fetched_at"],
            **plain_html.extract_text_fields(page["html"]),
        }
        for page in fetches(data_dir, table)
        if page["usable"]
    }
    scraped_rows = [
        {SCRAPED_COLUMNS.get(name, name): text for name, text in raw_fields.items()}
        | {"seq": seq}
        for seq, raw_fields in records.items()
    ]
    with duckdb.connect() as connection:
        connection.register(
            "scraped_fields", make_arrow_table("scraped_fields", scraped_rows)
        )
        for statement in _TYPING_STATEMENTS:
            cursor = connection.execute(statement)
            for seq, *typed_values in cursor.fetchall():
                records[seq].update(
                    zip((column[0] for column in cursor.description[1:]), typed_values)
                )
    return list(records.values())


def get_first_records(data_dir, table="book_pages"):
    return {
        record["book_key"]: record for record in reversed(page_records(data_dir, table))
    }


def read_catalog_keys(data_dir):
    return {book["book_key"] for book in read_table_rows(data_dir, "books")}


def collect_new_records(data_dir, candidates):
    """Return page records for new keys, using the first ``(key, origin)`` candidate per key."""
    seen_keys = read_catalog_keys(data_dir)
    records = get_first_records(data_dir)
    new_records = []
    for key, origin in candidates:
        if key not in seen_keys and key in records:
            seen_keys.add(key)
            new_records.append(records[key] | origin)
    return new_records


def get_listing_links(data_dir, listing):
    usable_pages = [
        page for page in fetches(data_dir, "listing_pages") if page["usable"]
    ]
    pages = [(parse_listing_url(page["url"]), page) for page in usable_pages]
    listing_pages = [
        (page_no, page)
        for (name, page_no), page in pages
        if name == listing and page_no >= 1
    ]
    return [
        (n, link)
        for n, page in sorted(listing_pages, key=itemgetter(0))
        for link in extract_page_links(page)
    ]


def read_dump_documents(data_dir):
    """Yield ``(dump_id, line_no, document)`` for each valid record, in dump and line order."""
    for line in sorted(
        read_table_rows(data_dir, "dump_lines"), key=itemgetter("dump_id", "line_no")
    ):
        try:
            document = json.loads(line["line_text"].removesuffix(","))
        except ValueError:
            continue
        if isinstance(document, dict) and isinstance(document.get("book_key"), str):
            yield line["dump_id"], line["line_no"], document


def select_fields(rows, *names):
    return [itemgetter(*names)(row) for row in rows]


def flag_blocked_pages(data_dir):
    return [
        (kind, page["seq"], page["url"], is_blocked(page["html"]))
        for kind in ("book", "listing")
        for page in fetches(data_dir, f"{kind}_pages")
    ]


def extract_links(data_dir):
    pages = [page for page in fetches(data_dir, "listing_pages") if page["usable"]]
    return [
        (page["seq"], *indexed_link)
        for page in pages
        for indexed_link in enumerate(extract_page_links(page))
    ]


def export_free_book_links(data_dir):
    return list(
        enumerate(
            dict.fromkeys(link for _, link in get_listing_links(data_dir, "free"))
        )
    )


def extract_page_fields(data_dir):
    pages = [page for page in fetches(data_dir, "book_pages") if page["usable"]]
    return [
        {"seq": page["seq"]} | plain_html.extract_text_fields(page["html"])
        for page in pages
    ]


def typed_page_fields(data_dir):
    return select_fields(page_records(data_dir), "page_seq", "book_key", *VALUE_FIELDS)


def extract_with_custom_selectors(data_dir):
    rows = []
    for page in read_table_rows(data_dir, "pages"):
        tree = plain_html.parse_html(page["html"])
        nodes = (
            tree.one("h1"),
            tree.one("div", "ad"),
            tree.one("nav").one("li", index=1),
        )
        links = plain_html.extract_hrefs(tree.one("nav").all("li"))
        rows.append((page["page_id"], *(node.text for node in nodes), links))
    return rows


def crawl_backlog(data_dir):
    listing_counts = Counter(
        extract_book_key(link) for _, _, link in extract_links(data_dir)
    )
    link_file_counts = Counter(
        extract_book_key(line["line_text"])
        for line in read_table_rows(data_dir, "link_lines")
    )
    outcomes = defaultdict(list)
    for page in fetches(data_dir, "book_pages"):
        outcomes[extract_book_key(page["url"])].append(
            "failed" if page["html"] is None else "blocked"
        )
    missing_keys = {*listing_counts, *link_file_counts} - {
        "",
        *read_catalog_keys(data_dir),
        *get_first_records(data_dir),
    }
    return [
        (
            key,
            listing_counts[key],
            link_file_counts[key],
            len(outcomes[key]),
            ["never_fetched", *outcomes[key]][-1],
        )
        for key in missing_keys
    ]


def listing_gaps(data_dir):
    attempted_pages = defaultdict(set)
    usable_pages = defaultdict(set)
    for page in fetches(data_dir, "listing_pages"):
        listing, page_no = parse_listing_url(page["url"])
        if page_no:
            attempted_pages[listing].add(page_no)
            usable_pages[listing].update([page_no] if page["usable"] else [])
    return [
        (listing, low + 1, high, sum(low < page_no < high for page_no in page_numbers))
        for listing, page_numbers in attempted_pages.items()
        for low, high in pairwise(
            [0, *sorted(usable_pages[listing]), max(page_numbers) + 1]
        )
        if high - low > 1
    ]


def price_changes(data_dir):
    history = [
        r
        for r in page_records(data_dir)
        if None not in (r["fetched_at"], r["buy_price"])
    ]
    history.sort(key=itemgetter("book_key", "fetched_at", "page_seq"))
    return [
        (
            new["page_seq"],
            new["book_key"],
            old["page_seq"],
            old["buy_price"],
            new["buy_price"],
        )
        for old, new in pairwise(history)
        if old["book_key"] == new["book_key"] and old["buy_price"] != new["buy_price"]
    ]


def collect_from_listings(data_dir):
    candidates = [
        (extract_book_key(link), {"page_number": page_no})
        for page_no, link in get_listing_links(data_dir, "new")
    ]
    new_records = collect_new_records(data_dir, candidates)
    return select_fields(
        new_records,
        "book_key",
        "page_number",
        "page_seq",
        "author",
        "book_name",
        "genre",
    )


def collect_from_link_files(data_dir):
    start_offsets = {}
    for upload in read_table_rows(data_dir, "link_files"):
        raw_offset = (upload["checkpoint_text"] or "").strip()
        checkpoint = (
            int(raw_offset)
            if re.fullmatch(r"\+?[0-9]+", raw_offset) and int(raw_offset) < 2**31
            else 0
        )
        has_start_index = (
            upload["start_index"] is not None and upload["start_index"] >= 0
        )
        if upload["mime_type"] == "text/plain":
            start_offsets[upload["file_id"]] = (
                upload["start_index"] if has_start_index else checkpoint
            )
    lines = sorted(
        read_table_rows(data_dir, "link_lines"), key=itemgetter("file_id", "line_no")
    )
    pending_lines = [
        line
        for line in lines
        if line["line_no"] >= start_offsets.get(line["file_id"], math.inf)
    ]
    candidates = [
        (key, line)
        for line in pending_lines
        if (key := extract_book_key(line["line_text"]))
    ]
    new_records = collect_new_records(data_dir, candidates)
    return select_fields(
        new_records,
        "book_key",
        "file_id",
        "line_no",
        "page_seq",
        "author",
        "reviews_count",
    )


def merged_catalog(data_dir):
    new_records = collect_new_records(
        data_dir, [(key, {"is_new": True}) for key in get_first_records(data_dir)]
    )
    existing_records = [
        b | {"page_seq": b["seq"], "is_new": False}
        for b in read_table_rows(data_dir, "books")
    ]
    return existing_records + new_records


def ingest_pages(data_dir):
    output_columns = ("author", "genre", "average_rating_shop", "votes_count_shop")
    return select_fields(
        merged_catalog(data_dir), "book_key", "page_seq", "is_new", *output_columns
    )


def categories(data_dir):
    groups = sorted(
        read_table_rows(data_dir, "genre_groups"),
        key=itemgetter("priority"),
        reverse=True,
    )
    return {group["genre_label"]: group["category"] for group in groups}


def ingest_then_top_genres(data_dir):
    category_by_genre = categories(data_dir)
    book_counts = Counter()
    new_counts = Counter()
    for book in merged_catalog(data_dir):
        if book["genre"] in category_by_genre:
            book_counts[category_by_genre[book["genre"]]] += 1
            new_counts[category_by_genre[book["genre"]]] += book["is_new"]
    top_categories = sorted(
        book_counts, key=lambda category: (-book_counts[category], category)
    )[:10]
    return [
        (rank, name, book_counts[name], new_counts[name])
        for rank, name in enumerate(top_categories, 1)
    ]


def rebuild_catalog_from_pages(data_dir):
    output_columns = (
        "book_key",
        "page_seq",
        "book_name",
        "buy_price",
        "isbn",
        "date_release",
    )
    return select_fields(get_first_records(data_dir).values(), *output_columns)


def refresh_catalog_upsert(data_dir):
    latest_by_key = {
        r["book_key"]: r for r in page_records(data_dir) if r["book_name"] is not None
    }
    existing_keys = read_catalog_keys(data_dir)
    rows = [
        r | {"action": "updated" if key in existing_keys else "inserted"}
        for key, r in latest_by_key.items()
    ]
    for book in read_table_rows(data_dir, "books"):
        if book["book_key"] not in latest_by_key:
            rows.append(book | {"page_seq": book["seq"], "action": "kept"})
    output_columns = ("book_name", "average_rating_shop", "votes_count_shop")
    return select_fields(rows, "book_key", "page_seq", "action", *output_columns)


def preview_refresh(data_dir):
    latest_by_key = {
        r["book_key"]: r for r in page_records(data_dir) if r["book_name"] is not None
    }
    existing_by_key, rows = defaultdict(list), []
    for book in sorted(read_table_rows(data_dir, "books"), key=itemgetter("seq")):
        existing_by_key[book["book_key"]].append(book)
    for key, record in latest_by_key.items():
        filled, changed, emptied = [], [], []
        for field in sorted(VALUE_FIELDS):
            old = existing_by_key[key][0][field] if existing_by_key[key] else None
            new = record[field]
            if old != new:
                (filled if old is None else emptied if new is None else changed).append(
                    field
                )
        rows.append(
            (
                key,
                record["page_seq"],
                len(existing_by_key[key]),
                filled,
                changed,
                emptied,
            )
        )
    return rows


def iter_path_values(members, prefix=""):
    for name, value in members.items():
        if value is not None:
            yield prefix + name, value
        if isinstance(value, dict):
            yield from iter_path_values(value, f"{prefix}{name}.")


def infer_path_types(documents):
    """Yield each path, its inferred type and its ``(document index, value)`` occurrences."""
    occurrences_by_path = defaultdict(list)
    for doc_index, document in enumerate(documents):
        for path, value in iter_path_values(document):
            occurrences_by_path[path].append((doc_index, value))
    type_rules = [
        ({int}, "bigint"),
        ({int, float}, "double"),
        ({bool}, "boolean"),
        ({list}, "array"),
    ]
    for path, occurrences in occurrences_by_path.items():
        if (types := {type(value) for _, value in occurrences}) != {dict}:
            yield path, next(
                (name for allowed, name in type_rules if types <= allowed), "string"
            ), occurrences


def infer_document_schema(data_dir):
    paths = infer_path_types(
        document for _, _, document in read_dump_documents(data_dir)
    )
    return [
        (path, len(dict(occurrences)), inferred_type)
        for path, inferred_type, occurrences in paths
    ]


def read_collection_documents(data_dir):
    """Yield ``(storage_id, document)`` for each valid book document, in ``storage_id`` order."""
    for row in sorted(
        read_table_rows(data_dir, "catalog_documents"), key=itemgetter("storage_id")
    ):
        try:
            document = json.loads(row["document"])
        except ValueError:
            continue
        if isinstance(document, dict) and isinstance(document.get("key"), str):
            yield row["storage_id"], document


def coerce_to_type(value, kind):
    bits = {"int": 31, "bigint": 63}.get(kind)
    if bits:
        return value if type(value) is int and -(2**bits) <= value < 2**bits else None
    if kind == "double":
        return float(value) if type(value) in (int, float) else None
    return value if type(value) is str else None


def migrate_collection(data_dir):
    rows = []
    for path, inferred_type, occurrences in infer_path_types(
        doc for _, doc in read_collection_documents(data_dir)
    ):
        target_type, retained, numeric_values = (
            SCHEMA_DRIFT_OVERRIDES.get(path, inferred_type),
            occurrences,
            [],
        )
        if target_type in ("bigint", "double"):
            retained = [
                (n, value)
                for n, value in occurrences
                if coerce_to_type(value, target_type) is not None
            ]
            numeric_values = [float(value) for _, value in retained]
        min_max = min(numeric_values, default=None), max(numeric_values, default=None)
        rows.append(
            (
                path,
                inferred_type,
                target_type,
                len(dict(occurrences)),
                len(dict(retained)),
                *min_max,
            )
        )
    return rows


def iter_json_nodes(value, pointer="", place=()):
    """Yield each descendant's JSON pointer, schema path (array indices as None) and value."""
    if isinstance(value, (dict, list)):
        for segment, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            escaped = str(segment).replace("~", "~0").replace("/", "~1")
            location = f"{pointer}/{escaped}", (
                *place,
                segment if isinstance(segment, str) else None,
            )
            yield *location, child
            yield from iter_json_nodes(child, *location)


def extract_nested_scalars(documents, overrides):
    type_names = {dict: "object", list: "array", str: "string", bool: "boolean"}
    nodes = [
        (doc_id, *node)
        for doc_id, doc in documents
        for node in iter_json_nodes(doc)
        if node[2] is not None
    ]
    types_by_path, rows = defaultdict(set), []
    for _, _, path, value in nodes:
        numeric_type = "double" if coerce_to_type(value, "bigint") is None else "bigint"
        types_by_path[path].add(type_names.get(type(value), numeric_type))
    inferred_types = {
        path: (
            max(types) if len(types) == 1 or types == {"bigint", "double"} else "mixed"
        )
        for path, types in types_by_path.items()
    }
    overrides_by_path = {
        tuple(dotted_path.split(".")): dtype for dotted_path, dtype in overrides.items()
    }
    for storage_id, pointer, path, value in nodes:
        type_chain = []
        for prefix in (path[:depth] for depth in range(1, len(path) + 1)):
            type_chain.append(overrides_by_path.get(prefix, inferred_types[prefix]))
            if prefix in overrides_by_path:
                value = (
                    coerce_to_type(value, type_chain[-1]) if prefix == path else None
                )
            if type_chain[-1] == "mixed":
                break
        typed_values = [
            coerce_to_type(value, "string"),
            coerce_to_type(value, "double"),
        ]
        typed_values.append(value if isinstance(value, bool) else None)
        if typed_values != [None] * 3:
            rows.append((storage_id, pointer, type_chain, *typed_values))
    return rows


def scan_nested_collection(data_dir):
    return extract_nested_scalars(read_collection_documents(data_dir), NESTED_OVERRIDES)


def restore_and_export_whole_records(data_dir):
    validation_results = run_sql(data_dir, dumps_sql.VALIDATE_DUMPS)
    valid_dump_ids = {
        result["dump_id"] for result in validation_results if result["is_sound"]
    }
    uploaded_docs = [
        (doc["book_key"], doc)
        for dump_id, _, doc in read_dump_documents(data_dir)
        if dump_id in valid_dump_ids
    ]
    stored_docs = [(doc["key"], doc) for _, doc in read_collection_documents(data_dir)]
    type_names = {str: "string", bool: "boolean", int: "integer", float: "float"}
    type_names |= {list: "array", dict: "object", type(None): "null"}
    rows = []
    for source, records in {
        "uploads": uploaded_docs,
        "collection": stored_docs,
    }.items():
        first_by_key = {}
        for key, record in records:
            first_by_key.setdefault(key, record)
        for record_no, (key, record) in enumerate(first_by_key.items(), 1):
            for pointer, _, value in iter_json_nodes(record):
                json_type = type_names[type(value)]
                text = (
                    json.dumps(value)
                    if isinstance(value, int)
                    else coerce_to_type(value, "string")
                )
                if json_type not in ("array", "object") or not value:
                    float_value = value if json_type == "float" else None
                    rows.append(
                        (source, record_no, key, pointer, json_type, text, float_value)
                    )
    return rows


def get_refreshed_documents(data_dir):
    """Return the expected ``refresh_collection_in_place`` rows, with upserted JSON as dicts."""
    latest_by_key = {
        r["book_key"]: r for r in page_records(data_dir) if r["book_name"] is not None
    }
    field_mapping = {name: LEGACY_FIELD_MAPPING.get(name, name) for name in BOOK_FIELDS}
    books = dict(read_collection_documents(data_dir))

    def build_row(action, source_id, book, unchanged_text=None):
        if action != "kept":
            page = latest_by_key[book["key"]]
            book = {
                name: value
                for name, value in book.items()
                if name not in field_mapping.values()
            }
            book |= {
                field_mapping[name]: page[name]
                for name in field_mapping
                if page[name] is not None
            }
        title = book.get("book_name")
        votes = book.get("votes_count_site")
        fields = (
            book.get("key"),
            coerce_to_type(title, "string"),
            coerce_to_type(votes, "int"),
        )
        upserted_doc = None if action == "kept" else book
        return (
            action,
            source_id,
            *fields,
            sorted(book) or None,
            unchanged_text,
            upserted_doc,
        )

    rows = []
    existing_rows = read_table_rows(data_dir, "catalog_documents")
    for storage_id, text in select_fields(existing_rows, "storage_id", "document"):
        book = books.get(storage_id, {})
        action, unchanged_text = (
            ("updated", None) if book.get("key") in latest_by_key else ("kept", text)
        )
        rows.append(build_row(action, storage_id, book, unchanged_text))
    new_keys = set(latest_by_key) - {book["key"] for book in books.values()}
    return rows + [
        build_row("inserted", latest_by_key[key]["page_seq"], {"key": key})
        for key in new_keys
    ]


def report_from_collection(data_dir):
    def get_column(name):
        field = LEGACY_FIELD_MAPPING.get(name, name)
        return [
            coerce_to_type(doc.get(field), BOOK_FIELDS[name]) for _, doc in documents
        ]

    documents = list(read_collection_documents(data_dir))
    rows = []
    for report_name, values, k in [
        ("authors", get_column("author"), 20),
        ("genres", map(categories(data_dir).get, get_column("genre")), 10),
        ("release_years", get_column("date_release"), 5),
    ]:
        counts = Counter(value for value in values if value is not None)
        top_k = enumerate(
            sorted(counts, key=lambda value: (-counts[value], value))[:k], 1
        )
        rows += [
            (report_name, rank, str(value), counts[value], None, None, None)
            for rank, value in top_k
        ]
    for report_name, x, y, excluded_values in [
        ("ratings", "average_rating_shop", "average_rating_club", {None, 0}),
        ("votes_reviews", "votes_count_shop", "reviews_count", {None, 0}),
        ("years", "date_release", "date_writing", {None}),
    ]:
        pairs = [
            pair
            for pair in zip(get_column(x), get_column(y))
            if excluded_values.isdisjoint(pair)
        ]
        statistics = [None] * 3
        if pairs:
            axes = np.array(pairs).T
            centred_ranks = [np.sign(axis[:, None] - axis).sum(axis=1) for axis in axes]
            coefficients = np.polyfit(*axes.argsort(kind="stable").argsort() + 1, 1)
            statistics = map(float, [np.corrcoef(*centred_ranks)[0, 1], *coefficients])
        rows.append((report_name, 0, None, len(pairs), *statistics))
    return rows


def load_all_sources_and_publish(data_dir):
    output_columns = ("book_key", "source", "author", "genre", "reviews_count")
    books = sorted(read_table_rows(data_dir, "books"), key=itemgetter("seq"))
    restore_sql = f"""{dumps_sql.DUMP_CTES}
        SELECT book_key, 'dump' AS source, {dumps_sql.members(*output_columns[2:])}
        FROM added ORDER BY dump_id, line_no"""
    records = [book | {"source": "stored"} for book in books] + run_sql(
        data_dir, restore_sql
    )
    uploads = select_fields(
        read_table_rows(data_dir, "link_files"), "file_id", "mime_type"
    )
    lines = sorted(
        select_fields(
            read_table_rows(data_dir, "link_lines"), "file_id", "line_no", "line_text"
        )
    )
    links = [
        ("link_file", link)
        for file_id, _, link in lines
        if (file_id, "text/plain") in uploads
    ]
    links += [("listing", link) for _, link in get_listing_links(data_dir, "new")]
    pages = get_first_records(data_dir) | get_first_records(data_dir, "full_pages")
    seen_keys = {"", *select_fields(records, "book_key")}
    for source, link in links:
        if (key := extract_book_key(link)) not in seen_keys and key in pages:
            seen_keys.add(key)
            records.append(pages[key] | {"source": source})
    return [
        (record_no, *record)
        for record_no, record in enumerate(select_fields(records, *output_columns), 1)
    ]


def find_connected_components(edges):
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours, root_by_node = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in root_by_node:
                root_by_node[node] = start
                stack += neighbours[node]
    return root_by_node


def edition_clusters(data_dir):
    first_seq_by_key, edges = {}, []
    for book in read_table_rows(data_dir, "books"):
        isbn = (book["isbn"] or "").replace("-", "")
        work_key = tuple(
            (book[name] or "").strip().lower() for name in ("author", "book_name")
        )
        match_keys = [("key", book["book_key"])]
        match_keys += [("isbn", isbn)] if re.fullmatch("[0-9]{13}", isbn) else []
        match_keys += [("work", work_key)] if all(work_key) else []
        edges += [
            (book["seq"], first_seq_by_key.setdefault(key, book["seq"]))
            for key in match_keys
        ]
    root_by_node = find_connected_components(edges)
    sizes = Counter(root_by_node.values())
    return [(seq, root, sizes[root]) for seq, root in root_by_node.items()]


def ellipse_trimmed_fit(data_dir):
    pairs = select_fields(read_table_rows(data_dir, "books"), "volume", "buy_price")
    points = np.array([pair for pair in pairs if all(pair)]).reshape(-1, 2)
    fits = []
    while len(fits) < 30:
        is_outlier = np.zeros(len(points), bool)
        coefficients = (None, None)
        if len(set(points[:, 0])) > 1:
            coefficients = tuple(map(float, np.polyfit(points[:, 0], points[:, 1], 1)))
            centred = points - points.mean(axis=0)
            covariance = np.cov(points.T)
            if np.linalg.matrix_rank(covariance) == 2:
                is_outlier = (centred @ np.linalg.inv(covariance) * centred).sum(
                    axis=1
                ) > 16
        fits.append((len(fits) + 1, len(points), int(is_outlier.sum()), *coefficients))
        if not is_outlier.any():
            break
        points = points[~is_outlier]
    return fits


def predict_club_rating(data_dir):
    books = read_table_rows(data_dir, "books")
    eligible_books = [
        b
        for b in books
        if b["average_rating_shop"] and (b["votes_count_shop"] or 0) > 0
    ]
    features = [
        [1, b["average_rating_shop"], math.log(b["votes_count_shop"])]
        for b in eligible_books
    ]
    ratings = select_fields(eligible_books, "average_rating_club")
    training_data = [(row, rating) for row, rating in zip(features, ratings) if rating]
    weights = None
    if training_data and np.linalg.matrix_rank([row for row, _ in training_data]) == 3:
        weights = np.linalg.lstsq(*zip(*training_data))[0]
    return [
        (book["seq"], bool(rating), None if weights is None else float(weights @ row))
        for book, row, rating in zip(eligible_books, features, ratings)
    ]
