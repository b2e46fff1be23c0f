from __future__ import annotations

import json
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlake.llm.packing import WordEncoder, balance, default_tokenizer, pack, pack_documents

TEXTS = [
    "plain words, isn't it?", "  two  spaces\n\n\nand lines \t", "", " ", None, "\n", "é  wide   space", "<|endoftext|> as text",
    "x" * 5000, "many words " * 9000, "many words " * 9000, "日本語 テキスト",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


def test_word_by_word_ids_are_those_of_the_whole_text(tokenizer):
    encoder = WordEncoder(open(default_tokenizer(), encoding="utf-8").read(), remembered=3)
    for _ in range(2):
        for text, ids in zip(TEXTS, encoder.encode([t or "" for t in TEXTS])):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_differencing_balances_and_respects_capacity():
    sizes = np.random.default_rng(1).integers(1, 500, 400)
    loads = np.bincount(balance(sizes, 40), sizes, 40)
    assert loads.sum() == sizes.sum() and loads.max() - loads.min() <= 10
    halves = balance(np.array([8, 7, 6, 5, 4]), 2)
    assert sorted(np.bincount(halves, [8, 7, 6, 5, 4])) == [14, 16]
    places = pack(np.array([60, 60, 60]), 100)  # two windows would hold 180 in total, but not these pieces
    assert sorted(places.tolist()) == [0, 1, 2]


@pytest.mark.parametrize("block", [2048, 5])
def test_every_token_lies_in_one_piece_and_one_window(table, tokenizer, block):
    rows = [(i, text, 1, 2) for i, text in enumerate(TEXTS)] + [(None, "no id", 1, 2)]
    packed = pack_documents(table(rows, "doc_id long, text string, start int, sequence_id int"), default_tokenizer(), block=block)
    found = packed.collect()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for piece in sorted((r for r in found if r.doc_id == doc_id), key=lambda r: r.start):
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[piece.start : at].tobytes())
        assert at == len(ids)
    windows = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == windows.get(r.sequence_id, 0)
        windows[r.sequence_id] = r.offset + r.length
    assert max(windows.values()) <= 2048


def test_empty_table(table):
    assert pack_documents(table([], "doc_id long, text string"), default_tokenizer()).count() == 0


def test_the_vocabulary_writes_one_character_per_byte():
    vocabulary = json.load(open(default_tokenizer(), encoding="utf-8"))["model"]["vocab"]
    assert vocabulary["Ġthe"] and len("Ġthe") == len(" the".encode())
