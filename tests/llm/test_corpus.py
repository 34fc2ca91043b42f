"""Test which row is kept when documents are deduplicated by id."""

import pytest

from shelfmill.llm import mixing, simhash
from tests.llm.samples import documents, prose
from tests.support import values

UNORDERABLE_COLUMNS = {
    "bits": "map('copy', n_chars)",
    "size": "array(named_struct('inner', map('copy', n_chars)))",
    "last": "parse_json(string(n_chars))",
}


def mixed_once(docs):
    return mixing.build_mix(docs, mixing.named_weights({}, others=1), max_repeats=1)


@pytest.mark.parametrize("operator", [simhash.drop_near_duplicates, mixed_once])
def test_deduplication_preserves_unorderable_columns_of_selected_row(spark, operator):
    rows = [
        (i, prose(i, 30), "en", "a", n_chars)
        for i, n_chars in [(1, 7), (1, 9), (1, 8), (2, 5)]
    ]
    extra_columns = (
        f"{expression} AS `{name}`" for name, expression in UNORDERABLE_COLUMNS.items()
    )
    docs = documents(spark, rows).selectExpr("doc_id", "text", "source", *extra_columns)
    result = operator(docs).selectExpr(
        "doc_id", "bits.copy AS a", "size[0].inner.copy AS b", "bigint(`last`) AS c"
    )
    assert values(result, "doc_id", "a", "b", "c") == [(1, 9, 9, 9), (2, 5, 5, 5)]
