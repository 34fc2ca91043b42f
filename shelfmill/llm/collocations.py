"""Extract collocations: phrases whose words are strongly associated.

Scoring a phrase requires the counts of its prefixes, suffixes and extensions. As in external-memory
language model estimation (Heafield et al., 2013), these come from two sorted streams instead of
hash table lookups. In *prefix order*, a phrase sorts after its prefixes and before its right
extensions. In *suffix order*, which reverses the words, the same holds for its suffixes and left
extensions. Each stream is scanned once with a stack holding one phrase per length, and a final
merge by phrase combines the results.

The streams are range-partitioned evenly, even when many phrases share a word. The few prefixes that
span a partition boundary are replicated, so each partition can be processed independently.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfmill.llm.phrase_counts import count_phrases
from shelfmill.operators.ranges import sample_range_bounds, with_range_ids
from shelfmill.operators.ranking import with_row_number
from shelfmill.operators.relational import aggregate, extend, project, union_by_name
from shelfmill.runtime import materialize, stored

MAX_WORDS = 4
MIN_COUNT = 30
NESTED_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000

# Scores are Dice coefficients in millionths; the scale includes the formula's factor of 2.
_SCORE_SCALE = 2_000_000

_PHRASE_STATS_SCHEMA = "key string, counts array<bigint>, extension bigint"


def find_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    nested_percent: int = NESTED_PERCENT,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times per ``lang``.

    The ``score`` of a ``phrase`` is the minimum Dice coefficient over its two-way splits,
    ``2 * n_phrase / (n_left + n_right)``, in millionths, rounded down and exact at any scale. Ties
    go to the earliest split, and ``left_words`` is the number of words before it. ``n_words`` is
    the language's total word count. A phrase is dropped if at least ``nested_percent`` percent of
    its occurrences are nested in a single longer frequent phrase.

    See :func:`count_phrases` for tokenization and edge cases. Empty input yields an empty result.
    """
    counts = stored(count_phrases(docs, max_words, min_count), "phrase_counts")
    return score_phrases(counts, nested_percent)


def score_phrases(counts: DataFrame, nested_percent: int = NESTED_PERCENT) -> DataFrame:
    """Score the stored output of :func:`count_phrases`; see :func:`find_collocations`."""
    subphrase_stats = union_by_name(
        _subphrase_counts(counts, backwards=False).withColumnRenamed("counts", "lefts"),
        _subphrase_counts(counts, backwards=True).withColumnRenamed("counts", "rights"),
    )
    merged = aggregate(
        stored(subphrase_stats, "phrase_streams").repartitionByRange("lang", "phrase"),
        ["lang", "phrase"],
        **{name: f"max({name})" for name in ("lefts", "rights", "extension")},
    )
    # Extending a phrase never increases its count, so checking one-word extensions is enough.
    not_nested = f"100 * {_to_decimal('extension')} < {nested_percent} * {_to_decimal('n_phrase')}"
    left = "lefts[k]"
    right = "element_at(rights, -k - 1)"
    score = f"{_SCORE_SCALE} * {_to_decimal('n_phrase')} DIV ({_to_decimal(left)} + {right})"
    split = f"struct({score} AS score, k AS left_words, {left} AS n_left, {right} AS n_right)"
    scored = project(
        extend(merged, n_phrase="element_at(lefts, -1)").where(not_nested),
        *("lang", "phrase", "n_phrase"),
        n_words="lefts[0]",
        cut=f"array_min(transform(sequence(1, size(lefts) - 2), k -> {split}))",
    )
    return scored.selectExpr("* EXCEPT (cut)", "cut.*")


def top_collocations(scored: DataFrame, k: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """Return the top ``k`` per language with a ``rank`` by score, then count, then UTF-8 bytes."""
    keyed = materialize(extend(scored, weakness="-score", rarity="-n_phrase"))
    ranked = with_row_number(
        keyed, ["weakness", "rarity", "phrase"], "rank", by=["lang"]
    )
    return project(ranked.where(f"rank <= {k}"), "rank", *scored.columns)


def _subphrase_counts(counts: DataFrame, *, backwards: bool) -> DataFrame:
    """Collect prefix counts (suffix counts if ``backwards``) for each multi-word phrase.

    The ``counts`` column holds the counts of its first or last 0, 1, ... words, and ``extension``
    the highest count of an extension at the opposite end. Emits one row per phrase and range.
    """

    def in_scan_order(words: str) -> str:
        return f"reverse({words})" if backwards else words

    path = f"concat_ws(' ', url_encode(lang), {in_scan_order('words')})"
    # ``beyond`` is an exclusive upper bound on extension keys, since "!" follows space in ASCII.
    keyed = project(
        counts, "n", key=f"concat({path}, ' ')", beyond=f"concat({path}, '!')"
    )
    (bounds,) = sample_range_bounds(keyed, {"own_range": ["key"]})
    bucketed = with_range_ids(
        keyed, bounds, replace(bounds, name="last_range", columns=["beyond"])
    )
    replicated = project(
        bucketed, "key", "n", own_range="explode(sequence(own_range, last_range))"
    )
    schema = to_arrow_schema(StructType.fromDDL(_PHRASE_STATS_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["key"].tolist(), batch["n"].tolist())
        )
        for records in batched(_merge_join_prefixes(rows), 10_000):
            yield pa.RecordBatch.from_pylist(list(records), schema)

    stats = (
        bounds.distribute(replicated)
        .sortWithinPartitions("key")
        .mapInArrow(scan_partition, _PHRASE_STATS_SCHEMA)
    )
    return project(
        extend(stats.where("size(counts) > 2"), path="split(key, ' ')"),
        *("counts", "extension"),
        lang="url_decode(path[0])",
        phrase=f"array_join({in_scan_order('slice(path, 2, size(path) - 2)')}, ' ')",
    )


def _merge_join_prefixes(rows: Iterable[tuple[str, int]]) -> Iterator[dict]:
    """Merge-join sorted keys to their prefixes, using a stack with one phrase per length."""
    stack = []
    for key, count in rows:
        while len(stack) >= key.count(" "):
            yield stack.pop()
        prefix_counts = []
        if stack:
            prefix_counts = stack[-1]["counts"]
            stack[-1]["extension"] = max(stack[-1]["extension"], count)
        stack.append({"key": key, "counts": [*prefix_counts, count], "extension": 0})
    yield from stack


def _to_decimal(count: str) -> str:
    return f"CAST({count} AS decimal(19, 0))"
