from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest

from ledgerlake.llm.toxicity import drop_toxic, fit, marginals, score_toxicity, train

#: Invented insults: two words, and two stems with changing endings.
INSULTS = ["blorg", "snarp", *(f"vexulo{e}" for e in "abcdefgh"), *(f"grimpa{e}" for e in "klmnopq")]


def labelled(seed: int, size: int) -> list[tuple]:
    """Made-up documents; a fifth hold insults."""
    draw = random.Random(seed)
    rows = []
    for i in range(size):
        words = ["".join(draw.choices("abcdefghilmnorst", k=draw.randint(2, 7))) for _ in range(draw.randint(5, 80))]
        toxic = int(draw.random() < 0.2)
        for _ in range(3 * toxic):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS).capitalize())
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def model():
    rows = labelled(1, 900)
    return fit([r[1] for r in rows], np.array([r[2] for r in rows]))


def test_marginals_agree_with_summing_over_all_taggings():
    moves = np.array([[0.9, 0.1], [0.4, 0.6]])
    factors = [np.array([0.2, 5.0, 1.5, 0.1]), np.zeros(0), np.array([3.0]), np.array([0.5, 7.0])]
    for factor, found in zip(factors, marginals(factors, moves)):
        weights = np.zeros((len(factor), 2))
        for tags in product((0, 1), repeat=len(factor)):
            weight = sum(0.5 * moves[start, tags[0]] for start in (0, 1)) if tags else 1
            for t, tag in enumerate(tags):
                weight *= (factor[t] if tag else 1) * (moves[tags[t - 1], tag] if t else 1)
            for t, tag in enumerate(tags):
                weights[t, tag] += weight
        assert found == pytest.approx(weights[:, 1] / weights.sum(1)) if len(factor) else len(found) == 0


def test_new_documents_are_scored_right_and_insults_found(table, model):
    rows = labelled(2, 500)
    docs = table(rows, "doc_id long, text string, score int")
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    right = sum((found[i].score >= 0.7) == bool(toxic) for i, _, toxic in rows)
    assert right >= 490
    caught = [text[s.start : s.end].lower() for i, text, toxic in rows if toxic for s in found[i].spans]
    assert sum(word in INSULTS for word in caught) >= 0.95 * len(caught) > 200
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in found if found[i].score < 0.7}


def test_long_labelled_texts_are_learned_from(table):
    """Made-up documents of over 1,000 words each; the insults stand near the end."""
    draw = random.Random(4)
    toxic = np.arange(120) % 3 == 1
    texts = []
    for i, bad in enumerate(toxic):
        words = ["".join(draw.choices("abcdefghilmnorst", k=draw.randint(2, 4))) for _ in range(1300)]
        texts.append(" ".join(["b" if i else "a", *words, *["blorg", "snarp"] * int(bad), "end"]))
    docs = table([(1, "you are a blorg snarp to me"), (2, "you are a friend")], "doc_id long, text string")
    found = {r.doc_id: len(r.spans) for r in score_toxicity(docs, fit(texts, toxic)).collect()}
    assert found == {1: 2, 2: 0}


def test_odd_texts_and_missing_labels(table, model):
    rows = [(1, None), (2, ""), (3, "123 !"), (None, "blorg snarp vexuloa grimpak"), (5, "word " * 50_000)]
    docs = table(rows, "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert found[1] == found[2] == found[3] < 0.5 < found[None] <= 1 and 0 <= found[5] < 0.5
    assert score_toxicity(table([], "doc_id long, text string"), model).count() == 0
    nothing = train(docs, table([], "doc_id long, toxic int"))
    assert nothing is None and {r.score for r in score_toxicity(docs, nothing).collect()} == {0.0}


def test_held_out_labels_are_never_learned(table):
    rows = labelled(3, 600)
    docs = table([(i, t) for i, t, _ in rows], "doc_id long, text string")
    held = [(i, toxic) for i, _, toxic in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert train(docs, table(held, "doc_id long, toxic int")) is None
    assert train(docs, table([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")) is not None


def test_spans_refer_to_the_text_as_written(table, model):
    # a capital that becomes two characters in lower case stands before the insult
    (row,) = score_toxicity(table([(1, "İİİ Blorg İ snarp!")], "doc_id long, text string"), model).collect()
    assert ["İİİ Blorg İ snarp!"[s.start : s.end] for s in row.spans] == ["Blorg", "snarp"]
