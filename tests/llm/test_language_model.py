from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import language_model
from ledgerlake.llm.language_model import PAIR, TRIPLE, score_texts
from ledgerlake.llm.ngram_trie import NgramTrie, RisingList, quantised, restored

SCHEMA = "doc_id long, text string, learn boolean, x string"


def tokens_of(text: str | None) -> list[str]:
    return [w.decode() for w in (text or "").encode().lower().split()] + ["\n"]


def plain_model(texts: list[str | None], frequent: int):
    """Counts and a function for the model's P(c | a b) and P(c | b), in plain Python."""
    learnt = [tokens_of(t) for t in texts]
    single = Counter(w for t in learnt for w in t)
    total = sum(single.values())
    top = {w: n for w, n in single.items() if n * frequent >= total}
    left = (total - sum(top.values()) + 1) / (len(single) - len(top) + 1)
    follow = [["\n", *t] for t in learnt]
    pairs = Counter(p for t in follow for p in zip(t, t[1:]))
    triples = Counter(p for t in follow for p in zip(t, t[1:], t[2:]))

    def chance(c, b, a=None):
        p = (pairs[b, c] + PAIR * top.get(c, left) / (total + 1)) / (single[b] + PAIR)
        return p if a is None else (triples[a, b, c] + TRIPLE * p) / (pairs[a, b] + TRIPLE)

    return single, total, chance


@pytest.mark.parametrize("frequent, shard_tokens", [(1 << 20, 1_000_000), (12, 300), (1, 50)])
def test_scores_agree_with_plain_counting(table, frequent, shard_tokens):
    deal = random.Random(3)
    # made-up texts over few words, with copies
    words = ["The", "the", "cat", "Éa", "éa", "\x1f", "sat", "on", "mat", "dog", "ran", "far"]
    texts = [" ".join(deal.choices(words, range(1, 13), k=deal.randint(0, 30))) for _ in range(120)]
    rows = [(i, t, i % 4 > 0, "x") for i, t in enumerate(texts)] + [(500, None, True, "x"), (501, " \t\n", False, None), (502, "never  seen\nthe cat", None, "x")]
    rows += [(3, texts[3], True, "x"), (None, "the cat", True, "x")]
    found = score_texts(table(rows, SCHEMA), F.col("learn"), frequent=frequent, shard_tokens=shard_tokens).collect()
    assert len(found) == len(rows)
    single, total, chance = plain_model([t for _, t, learn, _ in rows if learn], frequent)
    by_id = {r.doc_id: r for r in found}
    for doc_id, text, learn, _ in rows:
        tokens = tokens_of(text)
        r = by_id[doc_id]
        assert (r.learned, r.n_tokens, r.train_tokens) == (bool(learn), len(tokens), total)
        assert r.n_known == sum(single[t] > 0 for t in tokens)
        assert r.base_score == pytest.approx(sum(math.log10((single[t] + 1) / (total + len(single) + 1)) for t in tokens), rel=1e-6)
        path = ["\n", *tokens]
        exact = math.log10(chance(path[1], "\n")) + sum(math.log10(chance(c, b, a)) for a, b, c in zip(path, path[1:], path[2:]))
        assert exact - 0.002 * len(tokens) <= r.score <= exact + 1e-4


def test_empty_table_and_nothing_to_learn_from(table):
    assert score_texts(table([], SCHEMA), F.col("learn")).collect() == []
    (row,) = score_texts(table([(1, "a b", False, "x")], SCHEMA), F.col("learn")).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)


def test_long_texts_are_cut_between_words_and_joined_again(monkeypatch):
    text = " ".join(f"w{i % 37}" for i in range(500))
    batch = pa.record_batch({"id": [1, 2, 3, None], "text": ["a b", text, None, "c"], "learn": [True, True, False, True]})
    context = type("Context", (), {"get": staticmethod(lambda: type("Task", (), {"partitionId": lambda self: 0})())})
    monkeypatch.setattr(language_model, "TaskContext", context)

    class Known:
        value = language_model.Frequent(np.zeros(0, np.int64), np.zeros(0, np.int64), 0, 0)

    def triples():
        found, tokens = Counter(), Counter()
        for part in language_model._send(Known, 3)(iter([batch])):
            (about,) = (t for t in part.column("texts").to_pylist() if t)
            texts = pa.ipc.open_stream(about).read_all().to_pylist()
            for t in texts:
                tokens[t["row"], t["id"], t["learned"]] += t["tokens"]
            (b, c, a, place, times), _ = language_model._unpacked(part.column("packet").to_pylist())
            for event in zip(b.tolist(), c.tolist(), a.tolist(), place.tolist(), times.tolist()):
                found[event[:3], texts[event[3] >> 1]["row"]] += event[4]
        return found, tokens

    whole = triples()
    monkeypatch.setattr(language_model, "_BLOCK", 100)
    assert len(list(language_model._pieces(batch))) > 10
    assert triples() == whole


def test_rising_lists_hold_and_find_their_numbers():
    deal = np.random.default_rng(5)
    for count, most in ((0, 1), (1, 5), (20, 21), (40_000, 90_000), (50_000, 1 << 62)):
        numbers = np.unique(deal.integers(0, most, count))
        packed = RisingList.pack(numbers)
        asked = np.sort(np.concatenate([numbers, deal.integers(0, most, 500)]))
        places = {n: i for i, n in enumerate(numbers.tolist())}
        assert packed.find(asked).tolist() == [places.get(n, -1) for n in asked.tolist()]


def test_trie_is_searched_in_a_mapped_file(out_dir):
    values = quantised(np.log10([0.5, 0.25, 0.125]))
    path = f"{out_dir}/trie"
    with open(path, "wb") as file:
        file.write(NgramTrie.pack(10, [(np.array([2, 7, 9]), [values]), (np.array([3, 13, 19]), [values])]))
    trie = NgramTrie.open(path)
    first = trie.successors(0, np.zeros(3, int), np.array([7, 2, 5]))
    assert first.tolist() == [1, 0, -1]
    # below word 7 stand 3 and 9, below word 2 stands 3
    second = trie.successors(1, np.array([1, 1, 0, 0, -1]), np.array([9, 3, 3, 9, 3]))
    assert second.tolist() == [2, 1, 0, -1, -1]
    assert trie.value(1, 0, second, 0.0).tolist() == [*restored(values[[2, 1, 0]]), 0.0, 0.0]
