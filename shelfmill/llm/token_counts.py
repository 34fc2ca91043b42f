"""Count the tokens of a unigram tokenizer without materializing them.

An Aho-Corasick automaton lists vocabulary matches by end position. The Viterbi algorithm then
tracks only two numbers per position, the best score and that path's piece count, so it needs no
lattice or backtracking. As in the tokenizers themselves, ties go to the longest final piece, and
a character without its own piece may be treated as unknown, scoring ten less than the lowest
score. Scores are accumulated in double precision, as in the ``tokenizers`` library.
"""

import heapq
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import chain, compress, count
from operator import itemgetter
from pathlib import Path
from string import punctuation, whitespace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from shelfmill.llm.corpus import VALID_TEXT
from shelfmill.llm.texts import slice_rows
from shelfmill.operators.relational import project
from shelfmill.schema import to_ddl

UNKNOWN_PENALTY = 10.0

_WORD = "▁+[^▁]*|[^▁]+"
_LETTER = r"[^\W\d_]"
_REMEMBERED_WORDS = 400_000
_LONGEST_COMMON_WORD = 64
_BYTES_AT_A_TIME = 2**19

# Protocol buffer fields that override a model file's own when appended to it: the BPE model type,
# and a normalizer with no character map, no added prefix and no whitespace trimming.
_TYPE_BPE = bytes.fromhex("1202 1802")
_NO_NORMALIZER = bytes.fromhex("1a06 1200 1800 2000")


def count_tokens(
    docs: DataFrame, model_path: str, *, with_encoder: bool = False
) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` (excluding special tokens) per row, without a shuffle.

    ``model_path`` is a SentencePiece file, which only needs to exist on the driver. Its normalizer
    is applied, and its pieces and scores are read as a unigram model. ``with_encoder`` adds
    ``n_encoded``, the count from the model's own encoder, which differs if it was trained as BPE.

    Texts are not truncated; a null or empty text has no tokens. Rows are processed independently,
    including duplicates and rows with a null id.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    columns = (
        ["doc_id", "n_tokens", "n_encoded"] if with_encoder else ["doc_id", "n_tokens"]
    )

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            counter = counter or CachedTokenCounter(model.value, with_encoder)
            for rows in slice_rows(
                batch, len(batch) * _BYTES_AT_A_TIME // max(batch.nbytes, 1) + 1
            ):
                counts = counter.count(rows["text"].to_pylist())
                yield pa.record_batch([rows["doc_id"], *counts], columns)

    texts = project(docs, doc_id="bigint(doc_id)", text=VALID_TEXT)
    return texts.mapInArrow(count_batches, to_ddl(dict.fromkeys(columns, "bigint")))


class CachedTokenCounter:
    """A token counter with a bounded cache of per-word counts."""

    def __init__(self, model: bytes, with_encoder: bool):
        self._processor = SentencePieceProcessor(model_proto=model)
        vocabulary = extract_vocabulary(self._processor)
        self._pattern = _word_pattern(*vocabulary)
        self._viterbi = _viterbi(*vocabulary)
        self._with_encoder = with_encoder
        self._word_encoder = _word_encoder(self._processor) if with_encoder else None
        # Pack a word's two counts into one integer, 32 bits each, so a single sum totals both.
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[np.ndarray]:
        """Return the count columns of :func:`count_tokens` for ``texts``."""
        words_per_text = [
            self._pattern.findall(self._processor.normalize(text)) for text in texts
        ]
        uncached = list(set().union(*words_per_text).difference(self._known))
        counts = self._viterbi(uncached)
        if self._word_encoder is not None:
            counts |= _encoded_lengths(self._word_encoder, uncached) << 32
        self._known.update(zip(uncached, counts.tolist()))
        totals = [sum(map(self._known.__getitem__, words)) for words in words_per_text]
        self._forget(word for word in uncached if len(word) > _LONGEST_COMMON_WORD)
        n_encoded, n_tokens = np.divmod(np.array(totals, np.int64), 2**32)
        if self._with_encoder and self._word_encoder is None:
            n_encoded = _encoded_lengths(self._processor, texts)
        return [n_tokens, n_encoded] if self._with_encoder else [n_tokens]

    def _forget(self, long_words: Iterable[str]) -> None:
        for word in long_words:
            del self._known[word]
        if len(self._known) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newest entries first.
            while len(self._known) > _REMEMBERED_WORDS // 2:
                self._known.popitem()


def extract_vocabulary(
    processor: SentencePieceProcessor,
) -> tuple[dict[str, float], bool]:
    """Return the scores of all non-special pieces, and whether the model uses byte fallback."""
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = range(processor.get_piece_size())
    regular_ids = (
        i for i in ids if not any(is_special(i) for is_special in special_checks)
    )
    scores = {processor.id_to_piece(i): processor.get_score(i) for i in regular_ids}
    return scores, any(map(processor.is_byte, ids))


def make_piece_counter(
    scores: Mapping[str, float], byte_fallback: bool
) -> Callable[[str], int]:
    """Return a function that counts the pieces in the best segmentation of a normalized text.

    With ``byte_fallback``, unknown characters count as one piece per UTF-8 byte. Otherwise, each
    run of unknown characters counts as one piece.
    """
    pattern = _word_pattern(scores, byte_fallback)
    viterbi = _viterbi(scores, byte_fallback)
    return lambda text: int(viterbi(pattern.findall(text)).sum())


def _encoded_lengths(processor: SentencePieceProcessor, texts: list[str]) -> np.ndarray:
    return np.fromiter(
        map(len, processor.encode(texts, num_threads=1)), np.int64, len(texts)
    )


def _word_encoder(processor: SentencePieceProcessor) -> SentencePieceProcessor | None:
    """Return an encoder for normalized words, or None if their counts may not sum to the text's.

    Counts are additive for BPE, where every merge produces a piece, unless some pieces are marked
    as unused.
    """
    if any(map(processor.is_unused, range(processor.get_piece_size()))):
        return None
    model = processor.serialized_model_proto()
    try:
        bpe_model = SentencePieceProcessor(
            model_proto=model + _TYPE_BPE
        ).serialized_model_proto()
        encoder = SentencePieceProcessor(model_proto=model + _NO_NORMALIZER)
    except RuntimeError:
        # A model file may contain self-test samples, which make it fail to load once modified.
        return None
    return encoder if bpe_model == model else None


def _viterbi(
    scores: Mapping[str, float], byte_fallback: bool
) -> Callable[[list[str]], np.ndarray]:
    """Return a function that counts the pieces in the best segmentation of each word."""
    alphabet = set("".join(scores))
    separator = next(
        character for character in map(chr, count(1)) if character not in alphabet
    )
    # The automaton scans initial characters in order, so add the separator first, scored to never win.
    entries = {separator: -math.inf, **scores}
    matcher = ahocorasick.Automaton()
    for piece_id, piece in enumerate(entries):
        matcher.add_word(piece, piece_id)
    matcher.make_automaton()
    transitions = [(len(piece), score, 1) for piece, score in entries.items()]
    lengths = np.fromiter(map(len, entries), int)
    piece_scores = np.fromiter(entries.values(), float)
    known_chars = {piece for piece in scores if len(piece) == 1}
    unknown_score = min(scores.values()) - UNKNOWN_PENALTY

    def find_matches(text: str) -> Iterable[tuple[int, tuple[int, float, int | None]]]:
        """Return (last index, (length, score, piece count)), by last index and then longest first.

        The piece count is None for unknown characters when consecutive ones merge into one piece.
        """
        known = ((last, transitions[piece_id]) for last, piece_id in matcher.iter(text))
        if known_chars.issuperset(text):
            return known
        unknown = (
            (
                index,
                (1, unknown_score, len(character.encode()) if byte_fallback else None),
            )
            for index, character in enumerate(text)
            if character not in known_chars
        )
        return heapq.merge(known, unknown, key=itemgetter(0))

    def count_single(text: str) -> int:
        # Both lists are indexed by a path's last character. The extra entry at -1 is the empty path.
        best = [-math.inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        last_unknown = None
        for last, (length, score, n_pieces) in find_matches(text):
            score += best[last - length]
            if score > best[last]:
                if n_pieces is None:
                    n_pieces = int(last_unknown != last - 1)
                    last_unknown = last
                best[last], counts[last] = score, counts[last - length] + n_pieces
        return counts[len(text) - 1]

    def count_vectorized(words: list[str]) -> np.ndarray:
        """Run Viterbi on many short words at once. Each separator position holds the empty path."""
        sizes = np.fromiter(map(len, words), int, len(words)) + 1
        separator_indices = sizes.cumsum() - 1
        text = separator.join(words) + separator
        ends, piece_ids = (
            np.fromiter(chain.from_iterable(matcher.iter(text)), int).reshape(-1, 2).T
        )
        word_offsets = np.arange(len(text)) - np.repeat(
            separator_indices - sizes, sizes
        )
        sort_keys = (
            word_offsets[ends] * _LONGEST_COMMON_WORD - lengths[piece_ids]
        ).astype(np.int16)
        order = np.argsort(sort_keys, kind="stable")
        best = np.full(len(text), -math.inf)
        counts = np.zeros(len(text), np.int64)
        best[separator_indices] = 0.0
        for group in np.split(order, np.flatnonzero(np.diff(sort_keys[order])) + 1):
            last = ends[group]
            length = lengths[piece_ids[group[0]]]
            score = piece_scores[piece_ids[group]] + best[last - length]
            is_better = score > best[last]
            last = last[is_better]
            best[last], counts[last] = score[is_better], counts[last - length] + 1
        return counts[separator_indices - 1]

    def count_pieces(words: list[str]) -> np.ndarray:
        vectorizable = [
            len(w) <= _LONGEST_COMMON_WORD and known_chars.issuperset(w) for w in words
        ]
        needs_fallback = ~np.array(vectorizable, bool)
        counts = np.zeros(len(words), np.int64)
        counts[needs_fallback] = [
            count_single(words[i]) for i in np.flatnonzero(needs_fallback)
        ]
        if any(vectorizable):
            counts[~needs_fallback] = count_vectorized(
                list(compress(words, vectorizable))
            )
        return counts

    return count_pieces


def _word_pattern(scores: Mapping[str, float], byte_fallback: bool) -> re.Pattern:
    """Build a regex matching segments that can be counted independently.

    No piece or run of unknown characters crosses a segment boundary.
    """
    if "▁" not in scores or not all(re.fullmatch(_WORD, piece) for piece in scores):
        return re.compile("(?s).+")
    after_letters = set(re.findall(f"(?s)(?<={_LETTER}).", "▁".join(scores)))
    candidates = (
        char for char in punctuation + whitespace if byte_fallback or char in scores
    )
    delimiters = re.escape(
        "".join(char for char in candidates if char not in after_letters)
    )
    patterns = [f"▁*+{_LETTER}++(?=[▁{delimiters}])", _WORD]
    if byte_fallback and not any("\n" in piece for piece in scores):
        patterns[1:] = [r"▁+[^▁\n]*", r"[^▁\n]+", r"\n"]
    return re.compile("|".join(patterns))
