"""Small test corpora. All prose, low-quality text and credentials are synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from shelfmill.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.support import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at wh ing ly".split(),
    "de": "sch ung keit ein ver ach ü ä tz pf ge lich".split(),
    "fr": "eau eux oi é è ç elle ier ment que ou aux".split(),
}

# Column names the operators use themselves, for testing name collisions.
CONFLICTING_COLUMNS = (
    "bits bucket size node root component_id spans fingerprint words lines counts length offset "
    "piece sequence_id piece_key kept good quality evidence belief priors host row_id queue target "
    "repeat position taken start end anchor n_words n_tokens n_rows last _salt partition lane "
    "window n path phrase score rank form digest h1 n_units prefix_chars"
).split()


def prose(seed, n_words, lang="en"):
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 26 + [", ", ". ", ". ", ".\n"]) for word in words
    )


def junk(seed, n_words):
    words = prose(seed, n_words).split()
    noise_fns = [
        lambda word: f"{word}### ",
        lambda word: f"{word.upper()}!! ",
        "{} | ".format,
    ]
    return "".join(map(noise_fns[seed % len(noise_fns)], words))


def documents(spark, rows, n_partitions=3):
    """Build a documents DataFrame from texts (assigned ids 0, 1, ...) or tuples in column order."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(n_partitions)


def labels(spark, rows):
    return make_df(spark, LABELS_SCHEMA, list(rows))


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"array('x') AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", ""),
    (3, " \t\r\n\x0b\x0c", "en", "a"),
    (4, "one", None, "a"),
    (5, prose(5, 60), "en", "a"),
    (5, prose(5, 60), "en", "a"),
    (6, "a" + prose(6, 40), "en", "B"),
    (6, "b" + prose(7, 45, "de"), "de", None),
    (None, prose(8, 50), "en", "a"),
    (
        -(2**63),
        "É\N{NO-BREAK SPACE}\U0001f4d6 \x00 ſ\x1c " + prose(5, 60),
        "fr",
        "\U0001f4d6",
    ),
    (2**63 - 1, prose(9, 70_000), "en", "Ａ"),
    (10, "x" * 200_000, "en", "a"),
    (11, "la " * 70_000, "fr", "é"),
    (12, prose(5, 60), "en", None),
]


def deduplicate_by_id(rows):
    """Return one row per non-null id, keeping the text that sorts last, as the operators do."""
    sorted_rows = sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[1] or ""
    )
    return sorted({row[0]: row for row in sorted_rows}.values())


def run_corpus_sql(data_dir, statement):
    """Run a DuckDB statement on the ``documents`` table in ``data_dir`` and return rows as dicts."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        cursor = connection.execute(statement)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]
