"""Encoding and decoding with a merge-type model, against the library that defines both."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from ledgerline.llm import piece_encoding


@pytest.fixture(scope="module")
def model() -> bytes:
    return Path(piece_encoding.default_model()).read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def odd_texts(library) -> list[str]:
    """Invented texts: single oddities, pieces in random order, and random characters."""
    draw = random.Random(5)
    names = library.id_to_piece(list(range(259, library.get_piece_size())))
    texts = ["", " ", "   a", " \n\r\n x", "▁▁ ▁a", "<s></s><unk> <0x0A>", "\0", "\U0001f389é", "a" * 90, "ab" * 400, "=-" * 70, " " * 77 + "x" + " " * 33]
    for _ in range(1500):
        texts.append("".join(draw.choices(names, k=draw.randrange(1, 12))).replace("▁", draw.choice(["", " ", "▁"])))
        texts.append("".join(chr(draw.choice([draw.randrange(32, 127), draw.randrange(0x3000), 0x1F600])) for _ in range(draw.randrange(1, 40))))
    return texts


@pytest.mark.parametrize("window", [7, piece_encoding.WINDOW])
def test_ids_and_texts_equal_the_library(model, library, monkeypatch, window):
    monkeypatch.setattr(piece_encoding, "WINDOW", window)
    encoder = piece_encoding.PieceEncoder(model)
    for text in odd_texts(library):
        expected = library.encode(text, add_bos=True, add_eos=True)
        assert encoder.encode(text) == packed(expected), text
        assert encoder.decode(packed(expected)) == library.decode(expected), text


def test_any_ids_decode_as_in_the_library(model, library):
    encoder, draw = piece_encoding.PieceEncoder(model), random.Random(6)
    for _ in range(1500):
        ids = [draw.randrange(draw.choice([259, library.get_piece_size()])) for _ in range(draw.randrange(1, 8))]
        assert encoder.decode(packed(ids)) == library.decode(ids), ids


def test_long_text_without_spaces(model, library):
    text = "".join(random.Random(7).choices("aeinrst", k=200_000))
    assert piece_encoding.PieceEncoder(model).encode(text) == packed(library.encode(text, add_bos=True, add_eos=True))


def test_documents(spark, library, tmp_path):
    rows = [(1, "Hello  world\n", "x"), (1, "Hello  world\n", "x"), (2, None, "x"), (None, "", None), (3, "é" * 5000, "x")]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for number, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = (hashlib.sha256(data).hexdigest() for data in (packed(ids), library.decode(ids).encode()))
        expected.append((number, len(ids), *digests))
    found = piece_encoding.encoded_documents(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert piece_encoding.encoded_documents(spark, f"{tmp_path}/none").collect() == []
