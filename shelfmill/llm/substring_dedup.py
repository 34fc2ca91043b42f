"""Remove passages that occurred earlier in the corpus, using seed-and-extend matching.

*Seed.* Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the shingle with the lowest hash
in every window of words as an anchor. Equal windows select the same anchor, and only about a
seventh of all positions are selected. Each anchor is joined only to its first occurrence, so the
number of seeds is linear rather than quadratic in the number of copies of a passage.

*Extend.* The words around each seed are compared in both directions with those around the first
occurrence, and a match at least one window long is a duplicate. Only the required tiles
(fixed-size chunks) of the earlier text are shuffled.

*Resolve.* Two later texts may share a window that their anchor's first occurrence lacks. Both then
have a seed that did not extend over it, so only those windows are compared, by a 128-bit hash.
The result is equivalent to comparing every window with all earlier ones.

As in a partial aggregation, only each batch's first occurrence of an anchor or window enters the
global comparison, so frequent passages do not cause task skew.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shelfmill.llm.corpus import TEXT_BYTES, deduplicate_by_id
from shelfmill.llm.texts import slice_rows
from shelfmill.operators.joins import lookup
from shelfmill.operators.relational import aggregate, extend, project, union_by_name
from shelfmill.runtime import stored

WINDOW_WORDS = 20
ANCHOR_WORDS = 8

_TILE_WORDS = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_Words = Sequence[bytes]
_Span = tuple[int, int]
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def deduplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, anchor_words: int = ANCHOR_WORDS
) -> DataFrame:
    """Drop every word covered by a window of ``window_words`` words that also occurs earlier.

    Earlier means in a document with a lower id, or at a lower position in the same document, and
    always refers to the input. Returns one row per document: ``doc_id``, ``n_words``,
    ``n_removed``, the maximal ``repeats`` as word positions (start, end exclusive), and ``text``,
    the remaining words joined by single spaces. ``anchor_words`` trades the number of anchors
    against false-positive seeds and never changes the result.

    Texts are not truncated; a null or blank text has no words and becomes empty. Rows with a null
    id are dropped, and the rest are deduplicated by id.
    """
    search = _DuplicateSearch(window_words, min(anchor_words, window_words))
    # The three joins below reuse one shuffle of the texts because they are in the same query plan.
    texts = project(
        deduplicate_by_id(docs, "text"), doc_id="bigint(doc_id)", text=TEXT_BYTES
    )
    schema = "doc_id bigint, start bigint, anchor bigint, copies bigint, end bigint"
    winnowed = stored(texts.mapInArrow(search.anchors, schema), "anchors")
    seeds = stored(_find_seed_matches(winnowed.where("end = 0")), "seeds")

    required_tiles = aggregate(seeds, ["origin"], tiles="collect_set(tile)")
    sources = texts.join(required_tiles.withColumnRenamed("origin", "doc_id"), "doc_id")
    tiles = sources.mapInArrow(search.tiles, "origin bigint, tile bigint, words binary")
    paired = lookup(seeds, tiles, ["origin", "tile"], spread_by=["doc_id"])
    pairs = aggregate(
        paired, ["doc_id"], pairs="collect_list(struct(tile, shift, starts, words))"
    )
    schema = "doc_id bigint, start bigint, end bigint, window binary"
    extended = texts.join(pairs, "doc_id").mapInArrow(search.extend, schema)

    window_spec = (
        "PARTITION BY window, if(window IS NULL, doc_id, 0) ORDER BY doc_id, start"
    )
    ranked = extend(extended, place=f"row_number() OVER ({window_spec})")
    repeats = union_by_name(
        ranked.where("window IS NULL OR place > 1"), winnowed.where("end > 0")
    )
    spans = aggregate(repeats, ["doc_id"], spans="collect_list(array(start, end))")
    schema = "doc_id bigint, n_words bigint, n_removed bigint, "
    schema += "repeats array<struct<start: bigint, end: bigint>>, text binary"
    deduplicated = texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, schema)
    return project(
        deduplicated, "doc_id", "n_words", "n_removed", "repeats", text="string(text)"
    )


def _find_seed_matches(anchors: DataFrame) -> DataFrame:
    """Match each repeated anchor to its first occurrence.

    Each row lists the ``starts`` of anchors first seen in one ``tile`` of document ``origin``, at
    a relative offset of ``shift`` words.
    """
    window_spec = "PARTITION BY anchor ORDER BY doc_id, start"
    batch_firsts = extend(
        anchors.where("copies > 0"),
        origin=f"first(doc_id) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
        origin_start=f"first(start) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)",
        recurs=f"copies > 1 OR lead(start) OVER ({window_spec}) IS NOT NULL",
    )
    is_first = "(origin = doc_id AND origin_start = start)"
    shared = stored(batch_firsts.where(f"recurs OR NOT {is_first}"), "shared-anchors")
    origins = project(shared.where(is_first), "anchor", "origin", "origin_start")
    batch_duplicates = project(anchors.where("copies = 0"), "anchor", "doc_id", "start")
    duplicates = union_by_name(
        shared.where(f"NOT {is_first}"),
        lookup(batch_duplicates, origins, ["anchor"], spread_by=["doc_id"]),
    )
    seeds = extend(
        duplicates, tile=f"origin_start DIV {_TILE_WORDS}", shift="origin_start - start"
    )
    return aggregate(
        seeds, ["doc_id", "origin", "tile", "shift"], starts="collect_list(start)"
    )


@dataclass(frozen=True)
class _DuplicateSearch:
    """The word-level steps of the search, as ``mapInArrow`` functions."""

    window: int
    anchor: int

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield anchors (``end`` = 0), then within-document duplicate spans (``end`` > 0).

        ``copies`` is the anchor's count in the batch on its first occurrence, and 0 otherwise.
        """
        for batch in filter(len, batches):
            ids, texts = batch["doc_id"].to_numpy(), batch["text"]
            order = np.argsort(ids)
            starts, hashes, repeats = zip(
                *(self._winnow(texts[i].as_py().split()) for i in order)
            )
            doc_ids = np.repeat(ids[order], list(map(len, starts)))
            starts = np.concatenate(starts)
            hashes = np.concatenate(hashes)
            _, first_indices, counts = np.unique(
                hashes, return_index=True, return_counts=True
            )
            copies = np.zeros_like(hashes)
            copies[first_indices] = counts
            names = ["doc_id", "start", "anchor", "copies", "end"]
            yield pa.record_batch(
                [doc_ids, starts, hashes, copies, np.zeros_like(starts)], names
            )
            doc_ids = np.repeat(ids[order], list(map(len, repeats)))
            starts, ends = np.concatenate(repeats).T
            yield pa.record_batch(
                [doc_ids, starts, 0 * starts, 0 * starts, ends], names
            )

    def tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each requested tile's words, padded to cover every window around its anchors."""
        schema = pa.schema(
            {"origin": pa.int64(), "tile": pa.int64(), "words": pa.binary()}
        )
        for rows in (chunk for batch in batches for chunk in slice_rows(batch)):
            results = []
            for doc_id, text, tiles in _values(rows):
                words = text.split()
                results += [
                    (doc_id, tile, b" ".join(words[self._tile(tile)])) for tile in tiles
                ]
            yield _to_record_batch(results, schema)

    def extend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield confirmed duplicates (null ``window``) and the hashes of unresolved windows."""
        int_fields = dict.fromkeys(["doc_id", "start", "end"], pa.int64())
        schema = pa.schema({**int_fields, "window": pa.binary()})
        for batch in filter(len, batches):
            chunks = [
                _to_record_batch(
                    [span for row in _values(rows) for span in self._extended(*row)],
                    schema,
                )
                for rows in slice_rows(batch)
            ]
            spans = pa.Table.from_batches(chunks).sort_by(
                [(name, "ascending") for name in int_fields]
            )
            codes = (
                spans["window"]
                .combine_chunks()
                .dictionary_encode()
                .indices.fill_null(-1)
            )
            is_first = np.zeros(len(codes), bool)
            is_first[np.unique(codes.to_numpy(), return_index=True)[1]] = True
            unresolved = pc.if_else(is_first, spans["window"], None)
            yield from spans.set_column(3, "window", unresolved).to_batches()

    def _winnow(self, words: _Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a text's anchor positions, anchor hashes and within-document duplicate spans.

        Windows inside those spans need no anchor, which keeps a text of one repeated word cheap.
        """
        if len(words) < self.window:
            return (
                np.zeros(0, np.int64),
                np.zeros(0, np.int64),
                np.zeros((0, 2), np.int64),
            )
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        shingles = np.zeros(len(words) - self.anchor + 1, np.uint64)
        for offset in range(self.anchor):
            shingles = (
                shingles * _HASH_MULTIPLIER
                + word_hashes[offset : offset + len(shingles)]
            )
        windows = sliding_window_view(shingles, self.window - self.anchor + 1)
        selected = windows.argmin(axis=1) + np.arange(len(windows))
        starts = _deduplicate_sorted(selected)
        repeats = []
        hashes = shingles[starts].tolist()
        if len(set(hashes)) < len(hashes):
            last_seen, seeds = {}, []
            for start, anchor in zip(starts.tolist(), hashes):
                if anchor in last_seen:
                    seeds.append((start, last_seen[anchor] - start))
                last_seen[anchor] = start
            repeats = self._matches(words, words, seeds)
            starts = _deduplicate_sorted(
                selected[~self._windows_within(repeats, len(selected))]
            )
        return (
            starts,
            shingles[starts].view(np.int64),
            np.array(repeats, np.int64).reshape(-1, 2),
        )

    def _extended(self, doc_id: int, text: bytes, pairs: list[dict]) -> Iterator[tuple]:
        words, repeats = text.split(), []
        has_seed = np.zeros(len(words) - self.window + 1, bool)
        for pair in pairs:
            shift = pair["shift"] - self._tile(pair["tile"]).start
            seeds = [(start, shift) for start in sorted(pair["starts"])]
            repeats += self._matches(words, pair["words"].split(), seeds)
            for start in pair["starts"]:
                has_seed[max(start + self.anchor - self.window, 0) : start + 1] = True
        for start, end in _merge_spans(repeats):
            yield doc_id, start, end, None
        for start in np.flatnonzero(
            has_seed & ~self._windows_within(repeats, len(has_seed))
        ).tolist():
            end = start + self.window
            yield doc_id, start, end, xxh3_128_digest(b" ".join(words[start:end]))

    def _matches(
        self, words: _Words, source: _Words, seeds: Iterable[_Span]
    ) -> list[_Span]:
        """Extend ascending seeds (start, shift) while ``words[i] == source[i + shift]``."""
        matches, covered_end = [], 0
        for start, shift in seeds:
            if start + self.anchor <= covered_end:
                continue
            end = start
            max_end = min(len(words), len(source) - shift)
            while end < max_end and words[end] == source[end + shift]:
                end += 1
            # Anything further left is already covered by the previous match.
            min_start = max(0, -shift, covered_end - self.window)
            while start > min_start and words[start - 1] == source[start - 1 + shift]:
                start -= 1
            if end - start >= self.window:
                matches.append((start, end))
                covered_end = max(covered_end, end)
        return matches

    def _windows_within(self, spans: Iterable[_Span], n_windows: int) -> np.ndarray:
        is_covered = np.zeros(n_windows, bool)
        for start, end in spans:
            is_covered[start : end - self.window + 1] = True
        return is_covered

    def _tile(self, index: int) -> slice:
        start = index * _TILE_WORDS
        return slice(
            max(start + self.anchor - self.window, 0), start + _TILE_WORDS + self.window
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    int_fields = dict.fromkeys(["doc_id", "n_words", "n_removed"], pa.int64())
    schema = pa.schema({**int_fields, "repeats": _SPANS_TYPE, "text": pa.binary()})
    for rows in (chunk for batch in batches for chunk in slice_rows(batch)):
        results = []
        for doc_id, text, spans in _values(rows):
            words = text.split()
            repeats = _merge_spans(spans or [])
            retained, prev_end = [], 0
            for start, end in [*repeats, (len(words), len(words))]:
                retained += words[prev_end:start]
                prev_end = end
            results.append(
                (
                    doc_id,
                    len(words),
                    len(words) - len(retained),
                    repeats,
                    b" ".join(retained),
                )
            )
        yield _to_record_batch(results, schema)


def _merge_spans(spans: Iterable[_Span]) -> list[_Span]:
    merged: list[_Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _values(rows: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*((value.as_py() for value in column) for column in rows.columns))


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
