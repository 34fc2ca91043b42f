"""Tokenize documents and split long ones into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfmill.llm.corpus import VALID_TEXT
from shelfmill.llm.texts import slice_rows
from shelfmill.operators.relational import project

SEQUENCE_LENGTH = 2048
EOS_ID = 0

ID_TYPE = np.dtype("<u4")

_BATCH_BYTES = 2**21
_MAX_CACHE_BYTES = 2**23

# Lead bytes of all UTF-8 whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int = SEQUENCE_LENGTH,
    eos_id: int = EOS_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of up to ``max_length`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``
    (little-endian 32-bit integers). Only a document's first piece can be shorter than
    ``max_length``. A null or empty text yields only the EOS token. Every row is treated as a
    document, including rows with a null id and duplicates, such as those produced by mixing.

    ``tokenizer_path`` is a ``tokenizers`` JSON file. It only needs to exist on the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, and every extra thread would keep its own cache.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = None
        for batch in batches:
            encoder = encoder or CachedWordEncoder(broadcast_tokenizer.value)
            for rows in slice_rows(
                batch, len(batch) * _BATCH_BYTES // max(batch.nbytes, 1) + 1
            ):
                yield _build_pieces_batch(
                    rows["doc_id"], *encoder.encode(rows["text"]), max_length, eos_id
                )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return project(docs, doc_id="bigint(doc_id)", text=VALID_TEXT).mapInArrow(
        tokenize_partition, schema
    )


class CachedWordEncoder:
    """A tokenizer wrapper that stores each word's token ids in a size-bounded cache.

    Caching is exact for byte-level tokenizers, which encode words independently. Other tokenizers
    bypass the cache and encode full texts.
    """

    def __init__(self, tokenizer: Tokenizer, max_cache_bytes: int = _MAX_CACHE_BYTES):
        self._tokenizer = tokenizer
        self._remembered_bytes = max_cache_bytes
        self._boundaries = _word_boundaries(tokenizer)
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the token count of each text."""
        if self._boundaries is None:
            return _encode_each(self._tokenizer, texts)
        words, text_offsets = _words(texts, self._boundaries)
        dict_encoded = words.dictionary_encode()
        _, byte_offsets, ids = (
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(byte_offsets, np.int32)[text_offsets] // ID_TYPE.itemsize
        )
        return np.frombuffer(ids, ID_TYPE, token_offsets[-1]), np.diff(
            token_offsets
        ).astype(np.int64)

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        if self._known.nbytes > self._remembered_bytes:
            # Evict the newer half of the cache, since common words tend to appear early.
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        match_indices = pc.index_in(self._known, unique_words)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[match_indices.drop_null()] = np.flatnonzero(
            match_indices.is_valid()
        )
        new_words = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(new_words))
        encoded = (
            _to_binary_array(*_encode_each(self._tokenizer, batch))
            for batch in slice_rows(new_words)
        )
        self._known_ids = pa.concat_arrays([self._known_ids, *encoded])
        self._known = pa.concat_arrays([self._known, new_words])
        return self._known_ids.take(cache_indices)


def _word_boundaries(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a mask of the byte pairs the tokenizer always splits between, or None if unknown."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    required_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer is not None
        or not required_config.items() <= config.items()
    ):
        return None
    if any(
        " " in token.content or token.lstrip or token.rstrip or token.single_word
        for token in added_tokens
    ):
        return None
    boundaries = np.zeros((256, 256), bool)
    boundaries[np.ix_(list(ascii_letters.encode()), list(punctuation.encode()))] = True
    boundaries[0x21:0x7F, list(b" \n")] = True
    for token in added_tokens:
        token_bytes = list(token.content.encode())
        boundaries[token_bytes[:-1], token_bytes[1:]] = False
    return boundaries


def _words(texts: pa.Array, boundaries: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at safe boundaries into a zero-copy word array and per-text offsets into it."""
    _, offsets_buffer, data = pa.concat_arrays([texts.cast(pa.string())]).buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    raw = np.frombuffer(data, np.uint8, text_offsets[-1])
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_non_whitespace = np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES, invert=True)
    is_boundary[:-2] = (raw[:-1] == ord(" ")) & is_non_whitespace[raw[1:]]
    is_boundary[1:-1] |= boundaries.ravel()[raw[:-1].astype(np.uint16) << 8 | raw[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.string(), len(word_offsets) - 1, [None, pa.py_buffer(word_offsets), data]
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _encode_each(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encodings = tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
    ids = [encoding.ids for encoding in encodings]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.fromiter(
        map(len, ids), np.int64
    )


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Return consecutive slices of ``ids`` with the given ``lengths`` as an Arrow binary array."""
    offsets = (np.concatenate([[0], lengths.cumsum()]) * ID_TYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def _build_pieces_batch(
    doc_ids: pa.Array,
    ids: np.ndarray,
    token_counts: np.ndarray,
    max_length: int,
    eos_id: int,
) -> pa.RecordBatch:
    n_full, remainder = np.divmod(token_counts, max_length)
    doc_index = np.repeat(np.arange(len(token_counts)), n_full + 1)
    piece_index = np.arange(len(doc_index)) - np.searchsorted(doc_index, doc_index)
    first_length = remainder[doc_index] + 1
    lengths = np.where(piece_index == 0, first_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": first_length + piece_index * max_length - lengths,
            "length": lengths,
            "ids": _to_binary_array(
                np.insert(ids, token_counts.cumsum(), eos_id), lengths
            ),
        }
    )
