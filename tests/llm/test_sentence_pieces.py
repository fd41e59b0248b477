"""SentencePiece encoding and decoding against the library itself."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tokomart.llm import sentence_pieces


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.model_bytes("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def odd_texts(pieces):
    rng = random.Random(11)
    out = ["", " ", "\n\n a\tb", "▁▁ a", "<s>x</s>", "<0x0A>", "\x00", "漢字👩‍👧", "TRACE" * 40, "=-" * 70, " " * 500 + "a", " " * 77 + "\n" + " " * 33, "-" * 3000]
    out += ["".join(rng.choices(pieces, k=rng.randint(1, 12))).replace("▁", " ") for _ in range(800)]
    return out + ["".join(rng.choices("ab-= \n1_TRACEns", k=rng.randint(1, 60))) for _ in range(400)]


def test_merge_rounds_give_the_library_ids(model, library):
    pieces = sentence_pieces.PieceModel(model)
    texts = odd_texts(list(pieces.piece_ids))
    assert [np.frombuffer(i, "<i4").tolist() for i in pieces.encode(texts)] == library.encode(texts)


def test_any_ids_decode_as_in_the_library(model, library):
    pieces, rng = sentence_pieces.PieceModel(model), random.Random(12)
    # mostly bytes, so that many do not decode
    texts = [[rng.randint(3, 290) if rng.random() < 0.7 else rng.randint(259, 31_999) for _ in range(rng.randint(0, 9))] for _ in range(1000)]
    bounds = np.cumsum([0] + [len(ids) for ids in texts])
    assert pieces.decode(np.concatenate(texts).astype(int), bounds) == [library.decode(ids) for ids in texts]


def test_documents_survive_the_round_trip(docs, texts, model, library):
    rows = sentence_pieces.decode_texts(sentence_pieces.encode_texts(docs, model), model).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id // 10] or ""
        assert row.ids == library.encode(text) and row.decoded == library.decode(row.ids)


def test_no_documents(no_docs, model):
    encoded = sentence_pieces.encode_texts(no_docs, model)
    assert sentence_pieces.decode_texts(encoded, model).collect() == []
