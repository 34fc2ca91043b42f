"""Test helpers for building small tables and comparing query results."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfmill.schema import TABLE_SCHEMAS

BASE_URL = "https://shop.example"
CAPTCHA_HTML = '<div class="shop_captcha_page"></div>'

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class QueryRunner:
    """Run queries concurrently on one data directory, since small jobs are mostly idle."""

    def __init__(self, spark, data_dir):
        self.spark, self.folder = spark, data_dir
        self._pool = ThreadPoolExecutor(max_workers=4)
        self._results = {}

    def start(self, *queries):
        for query in queries:
            if query not in self._results:
                self._results[query] = self._pool.submit(self._run, query)

    def rows(self, query):
        self.start(query)
        return self._results[query].result()

    def close(self):
        self._pool.shutdown(cancel_futures=True)

    def _run(self, query):
        return collect_rows(query(self.spark, self.folder))


def make_arrow_table(columns, rows):
    """Build an Arrow table from dicts or tuples in column order. Missing fields are null."""
    columns = TABLE_SCHEMAS[columns] if isinstance(columns, str) else columns
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, columns, rows):
    """Create a DataFrame with the given columns, or with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(columns, rows))


def make_book_page(seq, key, title):
    return seq, BASE_URL + key, f'<h1 itemprop="name">{title}</h1>'


def make_listing_page(seq, page_no, *keys):
    cards = "".join(f'<p class="art__name"><a href="{key}"></a></p>' for key in keys)
    return seq, f"{BASE_URL}/new/page-{page_no}/", cards


def random_json(rng, depth=2):
    """Generate random JSON text that may contain non-canonical numbers and duplicate keys."""
    scalars = (
        "7 -0 12.0 4.50 1e2 1e400 0.12345678901234567890123 true false null".split()
    )
    scalars += [
        str(2**31),
        str(10**40),
        *map(json.dumps, ["", "7", ":", "7:", '{"\\ж\n', "[]"]),
    ]
    if depth == 0 or rng.random() < 0.6:
        return rng.choice(scalars)
    children = [random_json(rng, depth - 1) for _ in range(rng.randrange(4))]
    keys = map(
        json.dumps, rng.choices(["a", "A", "", "a/b~", "~*", "0"], k=len(children))
    )
    members = (f"{key} : {value}" for key, value in zip(keys, children))
    return rng.choice([f"[{', '.join(children)}]", f"{{{', '.join(members)}}}"])


def exact_json(text):
    """Parse JSON, preserving numeric literals verbatim as bytes."""
    return json.loads(text, parse_int=str.encode, parse_float=str.encode)


def shelf(catalog):
    """Return a catalog's keys and titles in ingestion order, asserting that ``seq`` is unique."""
    rows = values(catalog.read(), "seq", "book_key", "book_name")
    assert len({seq for seq, _, _ in rows}) == len(rows)
    return [row[1:] for row in rows]


def write_tables(data_dir, **tables):
    """Write each input table to ``data_dir`` in up to three files. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        rows = tables.get(name, [])
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(3 if rows else 1):
            pq.write_table(
                make_arrow_table(name, rows[part::3]),
                data_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted values for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    return [row if len(columns) > 1 else row[0] for row in sorted(rows, key=_sort_key)]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if actual and isinstance(expected[0], dict):
        assert list(actual[0]) == list(
            expected[0]
        ), f"{list(actual[0])} != {list(expected[0])}"
    for actual_row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected)
    ):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_close, actual_row, expected_row)
        )
        assert rows_match, f"{actual_row!r:.600} != {expected_row!r:.600}"


def _sorted_tuples(rows):
    tuples = (tuple(row.values()) if isinstance(row, dict) else row for row in rows)
    return sorted(tuples, key=_sort_key)


def _close(actual, expected):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-7)
    return actual == expected


def _sort_key(row):
    def make_value_key(value):
        if isinstance(value, list):
            return 1, [make_value_key(item) for item in value]
        if isinstance(value, float):
            return 1, float(f"{value:.6g}")
        return (0, 0) if value is None else (1, value)

    return [make_value_key(value) for value in row]
