"""Mix sources according to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled for every repeat. A document's virtual finish time
is its queue's cumulative word count through that document, divided by the source's target. All
documents are range-sorted by finish time and the result is truncated at the budget. The target
proportions therefore hold for every contiguous range of the mix as well as for the whole.

The budget runs out at time 1, when every queue is partway through a document. That document is
truncated rather than dropped; otherwise one long document could exclude its entire source.

Both running sums are computed over evenly sized ranges of the sort order, so a very large source
does not cause skew. Only ids and sizes are shuffled until :func:`build_mix` joins the texts back.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfmill.functions.sql import constant_at, literal, quoted
from shelfmill.llm.corpus import WORD, WORDS, deduplicate_by_id
from shelfmill.operators.joins import NUMERIC_ROW_BYTES, lookup
from shelfmill.operators.ranking import with_row_number, with_running_offset
from shelfmill.operators.relational import aggregate, extend, project
from shelfmill.runtime import materialize

MAX_REPEATS = 3

_SPACED_WORD = rf"\G\s*+{WORD}"

# A transform that adds a ``weight`` column to a DataFrame with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]


class Mix(NamedTuple):
    """A mix plan: one ``schedule`` row per occurrence and one ``documents`` row per document.

    ``schedule`` has ``doc_id``, ``repeat`` (zero-based), ``size`` (words used), ``is_cut``
    (whether it is truncated), ``finish`` and ``position`` (word offset in the mix). ``documents``
    has ``doc_id``, ``source``, ``size``, the source's ``source_size`` and ``target``, and
    ``taken`` (words contributed to the mix, including repeats).
    """

    schedule: DataFrame
    documents: DataFrame


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Assign weights by source name. Sources with zero weight are excluded from the mix."""
    cases = "".join(
        f"WHEN source <=> {literal(name)} THEN {literal(float(weight))} "
        for name, weight in weights.items()
    )
    weight_expr = f"CASE WHEN false THEN 0D {cases}ELSE {literal(float(others))} END"
    return lambda sources: extend(sources, weight=weight_expr)


def cycled_weights(*pattern: float) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = extend(sources, unnamed="source IS NULL")
        numbered = with_row_number(flagged, ["unnamed", "source"], "place")
        weight_expr = constant_at(
            pattern, f"int((place - 1) % {len(pattern)})", "double"
        )
        return project(numbered, *sources.columns, weight=weight_expr)

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> Mix:
    """Plan which documents to sample from each ``source``, how many times and in what order.

    ``budget`` words (by default, the total in ``docs``) are allocated to sources by weight. Each
    target is capped at ``max_repeats`` times the source's size, and the excess is redistributed.
    Only a source's last scheduled document can be truncated, so each source misses its target by
    less than one word and the mix never exceeds the budget. The result is deterministic for the
    given rows and ``seed``; ties are broken by id.

    A null source is treated as its own source. Texts that are null or have no words have size zero
    and are never sampled. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return _build_plan(
        deduplicate_by_id(docs, "text", "source"), weights, budget, max_repeats, seed
    )


def build_mix(
    docs: DataFrame,
    weights: Weights,
    budget: int | None = None,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Return one row of ``docs`` for each occurrence scheduled by :func:`plan_mix`.

    ``position`` gives the row order and overwrites any existing column of that name. For a
    truncated occurrence, ``text`` contains only the scheduled words.
    """
    extra_columns = [
        name
        for name in docs.columns
        if name not in ("doc_id", "text", "source", "position")
    ]
    deduplicated = deduplicate_by_id(docs, "text", "source", *extra_columns)
    schedule = _build_plan(deduplicated, weights, budget, max_repeats, seed).schedule
    occurrence_struct = (
        "struct(position AS first, if(is_cut, int(size), NULL) AS n_words)"
    )
    occurrences = deduplicated.join(
        project(schedule, "doc_id", position=occurrence_struct), "doc_id"
    )
    spaced_words = f"regexp_extract_all(text, {literal(_SPACED_WORD)}, 0)"
    truncated_text = f"array_join(slice({spaced_words}, 1, position.n_words), '')"
    overrides = {
        "text": f"nvl2(position.n_words, {truncated_text}, text)",
        "position": "position.first",
    }
    return project(
        occurrences, **{name: quoted(name) for name in docs.columns} | overrides
    )


def _build_plan(
    docs: DataFrame, weights: Weights, budget: int | None, max_repeats: int, seed: int
) -> Mix:
    queue_key = "coalesce(concat('=', source), '')"
    doc_sizes = project(
        docs, "doc_id", "source", queue=queue_key, size=f"bigint(size({WORDS}))"
    )
    doc_sizes = materialize(doc_sizes)
    sources = materialize(
        aggregate(doc_sizes, ["queue", "source"], source_size="sum(size)")
    )
    n_words, source_bytes = aggregate(
        sources,
        n_words="coalesce(sum(source_size), 0)",
        n_bytes=f"coalesce(sum(octet_length(queue) + {NUMERIC_ROW_BYTES}), 0)",
    ).collect()[0]
    budget = n_words if budget is None else budget
    targets = _allocate_budget(materialize(weights(sources)), budget, max_repeats)
    queued_docs = lookup(
        doc_sizes, targets, ["queue"], spread_by=["doc_id"], table_bytes=source_bytes
    )
    schedule = _build_schedule(queued_docs, budget, max_repeats, seed)
    doc_usage = queued_docs.join(
        aggregate(schedule, ["doc_id"], taken="sum(size)"), "doc_id", "left"
    )
    columns = ["doc_id", "source", "size", "source_size", "target"]
    return Mix(schedule, project(doc_usage, *columns, taken="coalesce(taken, 0)"))


def _allocate_budget(sources: DataFrame, budget: int, max_repeats: int) -> DataFrame:
    """Compute each source's target by water-filling.

    Increase the words per unit of weight until the uncapped sources cover the remaining budget.
    """
    capacity = f"{max_repeats} * source_size"
    words_per_weight = 0.0
    n_uncapped = None
    while True:
        is_uncapped = f"weight * {literal(words_per_weight)} < {capacity}"
        stats = aggregate(
            sources.where("weight > 0"),
            n_open=f"count_if({is_uncapped})",
            open_weight=f"sum(if({is_uncapped}, weight, 0))",
            supplied=f"sum(if({is_uncapped}, 0, {capacity}))",
        ).collect()[0]
        if stats.n_open in (0, n_uncapped):
            target = f"least(double({capacity}), greatest(weight, 0) * {literal(words_per_weight)})"
            return project(sources, "queue", "source_size", target=target)
        n_uncapped = stats.n_open
        words_per_weight = max(
            words_per_weight, (budget - stats.supplied) / stats.open_weight
        )


def _build_schedule(
    queued_docs: DataFrame, budget: int, max_repeats: int, seed: int
) -> DataFrame:
    occurrences = project(
        queued_docs.where("size > 0 AND target > 0"),
        *("doc_id", "queue", "size", "target"),
        repeat=f"explode(sequence(0, {max_repeats - 1}))",
    )
    shuffled = extend(occurrences, draw=f"xxhash64({seed}L, repeat, doc_id)")
    order_by = ["repeat", "draw", "doc_id"]
    with_offsets = with_running_offset(
        shuffled, order_by, "size", "ahead", by=["queue"]
    )
    # Floating-point error can leave an integer target slightly below its true value.
    within_target = extend(with_offsets, due="floor(target + 1e-6) - ahead").where(
        "due > 0"
    )
    with_finish_times = project(
        within_target,
        *("doc_id", "repeat"),
        finish="(ahead + least(size, due)) / target",
        is_cut="due < size",
        size="least(size, due)",
    )
    order_by = ["finish", "doc_id", "repeat"]
    schedule = with_running_offset(
        materialize(with_finish_times), order_by, "size", "position"
    )
    return schedule.where(f"position + size <= {budget}")
