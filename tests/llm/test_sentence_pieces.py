"""Tests that the transducer's encoding and decoding match the SentencePiece library."""

import random
import struct

import numpy as np
import pytest
import sentencepiece

from tests.llm.support import load_texts
from tests.support import assert_rows_equal
from webgloss.llm import queries, sentence_pieces
from webgloss.llm.piece_models import PieceType, parse_model
from webgloss.llm.vocabularies import resolve_vocabulary_path
from webgloss.sources import storage

# Fragments for generating synthetic test texts.
TEXT_FRAGMENTS = [
    *"abetTH 0.,\n\t▁é́ßﬁＡ\xa0中😀𐍈\x01",
    "  ",
    " " * 19,
    " the",
    "ing",
    "<s>",
    "aaaaa",
]


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def bpe_file(spark, path):
    return storage.read_bytes(spark, path)


@pytest.fixture(scope="module")
def library(bpe_file):
    return sentencepiece.SentencePieceProcessor(model_proto=bpe_file)


def random_texts(count):
    rng = random.Random(11)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def assert_matches_sentencepiece(model_proto):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    codec = sentence_pieces.PieceCodec(model_proto)
    texts = random_texts(3000)
    for text, ids in zip(texts, codec.encode(texts)):
        assert ids.tolist() == reference.encode(text), text
        assert codec.decode(ids) == reference.decode(ids.tolist()), text


def test_sample_data_matches_sentencepiece_and_round_trips(spark, tiny, library):
    encoded = {
        doc_id: library.encode(text) for doc_id, text in load_texts(tiny).items()
    }
    expected = [(doc_id, len(ids), ids, True) for doc_id, ids in encoded.items()]
    assert_rows_equal(queries.encoded_documents(spark, tiny), expected)


def test_bpe_model_with_byte_fallback(bpe_file):
    assert_matches_sentencepiece(bpe_file)


def test_unigram_model_with_normaliser(bpe_file):
    def serialise_piece(text, score, piece_type):
        fields = b"\x0a%c%b\x15%b\x18%c" % (
            len(text),
            text,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%b" % (len(fields), fields)

    # Build a synthetic model from a subset of the BPE pieces, with random scores.
    rng = random.Random(12)
    pieces = [
        p.text
        for p in parse_model(bpe_file).pieces
        if not p.text.strip("▁abetTHhingé.")
    ]
    scores = {text: -rng.randrange(1, 2**14) / 1024 for text in pieces}
    entries = [
        serialise_piece(text.encode(), score, PieceType.NORMAL)
        for text, score in scores.items()
    ]
    normaliser = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    unk_entry = serialise_piece(b"<unk>", 0, PieceType.UNKNOWN)
    assert_matches_sentencepiece(
        b"".join([unk_entry, *entries, normaliser.serialized_model_proto()])
    )


def test_decoding_random_ids_matches_sentencepiece(bpe_file, library):
    rng = random.Random(13)
    codec = sentence_pieces.PieceCodec(bpe_file)
    for _ in range(2000):
        ids = [
            rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(rng.randrange(6))
        ]
        assert codec.decode(np.array(ids, int)) == library.decode(ids), ids


def test_edge_case_rows_and_conflicting_columns(cluttered, frame, path, library):
    rows = [(1, None), (2, ""), (3, " a "), (3, " a "), (None, "𐍈"), (4, "ab" * 50_000)]
    encoded = sentence_pieces.encode(cluttered(rows), path)
    expected = [
        (doc_id, None if text is None else library.encode(text))
        for doc_id, text in rows
    ]
    assert_rows_equal(encoded, expected)
    assert_rows_equal(sentence_pieces.decode(encoded, path), rows)
    assert sentence_pieces.encode(cluttered([]), path).collect() == []
    invalid_ids_df = frame([(1, [None, 32_000])], "doc_id bigint, ids array<int>")
    assert sentence_pieces.decode(invalid_ids_df, path).first().text == library.decode(
        [0, 0]
    )
