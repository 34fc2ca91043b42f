"""Compute exact counts of all frequent phrases (word n-grams) with a single external sort.

Each word starts one *window*: that word and the next few in the same segment. Sorting makes windows
with a common prefix adjacent, so a single pass counts phrases of every length (Berberich and
Bedathur, 2013). Only one window per word is shuffled, rather than every phrase.

Each task first sorts and counts its windows locally, then :mod:`shelfmill.llm.sorted_runs` merges
them, range-partitioned on the full window. This avoids skew: a very common word or bigram is spread
over many ranges, whose partial counts are summed afterwards.
"""

from collections.abc import Iterator
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfmill.llm.corpus import TEXT_BYTES
from shelfmill.llm.sorted_runs import differs_from_previous, summarize_in_order
from shelfmill.llm.texts import slice_rows
from shelfmill.operators.relational import aggregate, project

# Segment delimiters. Phrases never span these characters.
PIECE_ENDS = ".,;:!?\n\v\f\r"

_NORMAL_FORM = bytes.maketrans(
    f"{ascii_uppercase}\t{PIECE_ENDS}".encode(),
    f"{ascii_lowercase} {'.' * len(PIECE_ENDS)}".encode(),
)
_BYTES_AT_A_TIME = 2**22
_WINDOWS_AT_A_TIME = 2**20


def count_phrases(docs: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Return ``lang``, ``words`` and ``n`` for phrases with ``n >= min_count`` in a language.

    Texts are ASCII-lowercased, split into segments at ``PIECE_ENDS``, and tokenized on spaces and
    tabs. A phrase is up to ``max_words`` consecutive words in one segment, and overlapping
    occurrences all count. For the empty phrase, ``n`` is the language's total word count.

    A null ``lang`` becomes "und", a null text has no words, and invalid UTF-8 becomes U+FFFD.
    All rows are counted, including duplicates and rows without an id.
    """
    # URL-encode the language so it is a single token that can prefix each window.
    lang = "url_encode(make_valid_utf8(coalesce(lang, 'und')))"
    texts = project(docs, lang=f"binary({lang})", text=TEXT_BYTES)
    build_runs = partial(_build_sorted_runs, max_words)
    sum_counts = partial(_sum_counts_by_prefix, min_count)
    partial_counts = summarize_in_order(
        texts, build_runs, sum_counts, {"path": "array<string>", "n": "bigint"}
    )
    frequent = aggregate(partial_counts, ["path"], n="sum(n)").where(
        f"n >= {min_count}"
    )
    return project(
        frequent, lang="url_decode(path[0])", words="slice(path, 2, size(path))", n="n"
    )


def _build_sorted_runs(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by("lang")
        for rows in slice_rows(
            sorted_batch, len(batch) * _BYTES_AT_A_TIME // max(batch.nbytes, 1) + 1
        ):
            starts = np.flatnonzero(differs_from_previous(rows["lang"])).tolist()
            for start, end in zip(starts, [*starts[1:], len(rows)]):
                tokens = _tokenize(b".".join(rows["text"][start:end].to_pylist()))
                for offset in range(0, len(tokens), _WINDOWS_AT_A_TIME):
                    chunk = tokens.slice(offset, _WINDOWS_AT_A_TIME + max_words - 1)
                    yield _build_sorted_run(rows["lang"][start], chunk, max_words)


def _tokenize(text: bytes) -> pa.Array:
    """Split text into normalized words, emitting a "." token for each segment delimiter."""
    valid_utf8 = text.decode(errors="replace").encode()
    normalized = pa.array(
        [valid_utf8.translate(_NORMAL_FORM).replace(b".", b" . ")], pa.binary()
    )
    tokens = pc.split_pattern(normalized, " ").flatten()
    return tokens.filter(pc.not_equal(tokens, b""))


def _build_sorted_run(
    lang: pa.Scalar, tokens: pa.Array, max_words: int
) -> pa.RecordBatch:
    """Sort and count the distinct windows that start in the first ``_WINDOWS_AT_A_TIME`` tokens.

    A window's key is its language and words, each followed by a space. Windows are sorted by token
    id, where a word's id is its index in the sorted vocabulary and 0 marks a delimiter or padding.
    """
    encoded = tokens.dictionary_encode()
    terms = pc.binary_join_element_wise(encoded.dictionary, b"", b" ")
    terms = pc.if_else(pc.equal(terms, b". "), b"", terms)
    vocabulary = pa.concat_arrays([pa.array([b""]), terms]).unique().sort()
    token_ids = pc.index_in(terms, vocabulary).take(encoded.indices).to_numpy()
    token_ids = np.pad(token_ids, (0, max_words))

    starts = np.flatnonzero(token_ids[:_WINDOWS_AT_A_TIME])
    columns = [token_ids[starts]]
    for offset in range(1, max_words):
        columns.append(np.where(columns[-1] == 0, 0, token_ids[starts + offset]))
    keys = _sort_keys(columns, len(vocabulary))
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    words = (vocabulary.take(column[order[group_starts]]) for column in columns)
    windows = pc.binary_join_element_wise(lang, b" ", *words, b"")
    return pa.record_batch(
        {"key": windows, "n": np.diff(group_starts, append=len(order))}
    )


def _sort_keys(columns: list[np.ndarray], base: int) -> np.ndarray:
    """Encode each row as an integer key that preserves lexicographic order.

    Keys are replaced by their dense ranks whenever the next digit could cause an overflow.
    """
    keys = np.zeros(len(columns[0]), np.int64)
    for digits in columns:
        if keys.max(initial=0) >= np.iinfo(np.int64).max // base:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + digits
    return keys


def _sum_counts_by_prefix(
    min_count: int, run: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Sum the counts of sorted windows by phrase prefix, one chunk at a time.

    Yield phrases that reach ``min_count`` in the chunk or may continue across its boundaries.
    """
    for chunk in slice_rows(run, 2**15):
        paths = pc.split_pattern(chunk["key"].view(pa.string()), " ")
        offsets = paths.offsets.to_numpy()
        counts = chunk["n"].to_numpy()
        first, last = offsets[:-1], offsets[1:] - 1
        is_new_prefix = np.zeros(len(chunk), bool)
        for depth in range((last - first).max()):
            is_new_prefix |= differs_from_previous(
                paths.values.take(np.minimum(first + depth, last))
            )
            starts = np.flatnonzero(is_new_prefix)
            prefix_counts = np.add.reduceat(counts, starts)
            keep_mask = prefix_counts >= min_count
            keep_mask[[0, -1]] = True
            keep_mask &= (last - first)[starts] > depth
            phrases = pc.list_slice(paths.take(starts[keep_mask]), 0, depth + 1)
            yield pa.record_batch({"path": phrases, "n": prefix_counts[keep_mask]})
