"""Tests for token counts against real tokenizers that use the same vocabulary."""

import random
import struct
from unittest.mock import patch

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from shelfmill.llm import token_counts
from shelfmill.llm.corpus import resolve_tokenizer_path
from shelfmill.llm.token_counts import (
    CachedTokenCounter,
    count_tokens,
    make_piece_counter,
    extract_vocabulary,
)
from tests.support import assert_same_rows, collect_rows

UNIGRAM, BPE, WHOLE_WORDS = 1, 2, 3
NORMAL, UNKNOWN, BYTE = 1, 2, 6


def make_unigram_tokenizer(scores, byte_fallback):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256 * byte_fallback)]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


def make_sentencepiece_model(scores, byte_fallback, model_type=UNIGRAM):
    """Build a SentencePiece processor from a manually serialized model protobuf."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, UNKNOWN),
        *(
            encode_piece(f"<0x{byte:02X}>", 0, BYTE)
            for byte in range(256 * byte_fallback)
        ),
        *(encode_piece(text, score, NORMAL) for text, score in scores.items()),
    ]
    trainer_spec = encode_field(2, bytes([0x18, model_type, 0x98, 0x02, byte_fallback]))
    return SentencePieceProcessor(model_proto=b"".join(pieces) + trainer_spec)


def test_counts_match_reference_tokenizers(corpus):
    rows, docs = corpus
    path = resolve_tokenizer_path("piece_bpe_32k.model")
    bpe = SentencePieceProcessor(model_file=path)
    unigram = make_unigram_tokenizer(*extract_vocabulary(bpe))
    texts = [(row[0], row[1] or "") for row in rows]
    expected = [
        (i, len(unigram.tokenize(bpe.normalize(t))), len(bpe.encode(t)))
        for i, t in texts
    ]
    assert_same_rows(
        collect_rows(count_tokens(docs, path, with_encoder=True)), expected
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("inner", ["ab", "ab▁", "aabb.\n"])
def test_ties_and_unknown_characters_match_reference_tokenizers(byte_fallback, inner):
    rng = random.Random(1)
    for _ in range(150):
        suffixes = ("".join(rng.choices(inner, k=rng.randrange(4))) for _ in range(14))
        pieces = sorted({rng.choice("ab▁é.") + suffix for suffix in suffixes})
        scores = {piece: -float(rng.choice([len(piece), 2])) for piece in pieces}
        sp_unigram = make_sentencepiece_model(scores, byte_fallback)
        hf_unigram = make_unigram_tokenizer(scores, byte_fallback)
        count_pieces = make_piece_counter(*extract_vocabulary(sp_unigram))
        for length in range(40):
            text = "".join(rng.choices("aaabbb  é中.!\n", k=length))
            actual = count_pieces(sp_unigram.normalize(text))
            assert actual == len(sp_unigram.encode(text)), (text, scores)
            assert actual == len(hf_unigram.tokenize(sp_unigram.normalize(text)))


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("model_type", [UNIGRAM, BPE, WHOLE_WORDS])
def test_word_caching_and_eviction_preserve_counts(model_type, byte_fallback):
    rng = random.Random(2)
    for suffix_alphabet in ["ab", "ab▁", "aabb.\n"] * 30:
        suffixes = (
            "".join(rng.choices(suffix_alphabet, k=rng.randrange(4))) for _ in range(20)
        )
        pieces = sorted({"▁", *(rng.choice("ab▁é.") + suffix for suffix in suffixes)})
        scores = {piece: -float(rng.randint(1, 4)) for piece in pieces}
        processor = make_sentencepiece_model(scores, byte_fallback, model_type)
        unigram = make_unigram_tokenizer(scores, byte_fallback)
        counter = CachedTokenCounter(
            processor.serialized_model_proto(), with_encoder=True
        )
        with patch.object(token_counts, "_REMEMBERED_WORDS", 8):
            for lengths in (range(1), range(20), range(20, 40), range(40, 60)):
                texts = ["".join(rng.choices("aaabbb  é中.!\n", k=n)) for n in lengths]
                unigram_counts = [
                    len(unigram.tokenize(processor.normalize(text))) for text in texts
                ]
                encoder_counts = [len(processor.encode(text)) for text in texts]
                assert list(map(list, counter.count(texts))) == [
                    unigram_counts,
                    encoder_counts,
                ], (texts, scores)


def test_score_ties_prefer_longest_last_piece_over_fewer_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert make_piece_counter(scores, False)("abcd") == 3
