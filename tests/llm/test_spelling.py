from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlake.llm.spelling import near_words, spelling_variants


def one_edit(a: str, b: str) -> bool:
    """Whether ``a`` and ``b`` differ by exactly one inserted, deleted or replaced code point."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(texts: list[str | None]) -> dict[str, tuple]:
    """The result by comparing all pairs of words."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)) if len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: [v for v in counts if one_edit(v, w)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= 10 * n else None
    found = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, n, len(near[w]), counts.get(forms[w]))
    return found


def test_variants_agree_with_comparing_all_pairs(table):
    deal = random.Random(7)
    texts: list[str | None] = [None, "", "short words only", "ÉCOLIÈRE écolière ÉCOLIÈRE Écolière"]
    # made-up words over few letters, so that many are one edit apart and edits fall on repeated letters
    for _ in range(150):
        word = "".join(deal.choices("aabÀé", k=deal.randint(7, 15)))
        for times in (120, 11, 2, 1):
            texts.append(" ".join([word] * times))
            spot, letter = deal.randrange(len(word)), deal.choice(["", "a", "B", "é"])
            word = word[:spot] + letter + word[spot + deal.randint(0, 1) :]
    found = spelling_variants(table([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string"))
    rows = found.collect()
    expected = plain_variants(texts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected
    assert len(rows) == len(expected) and any(v[0] != v[1] for v in expected.values())


@pytest.mark.parametrize("tile_rows", [20, 60, 2048])
def test_large_groups_lose_no_pair_and_count_none_twice(table, tile_rows):
    words = sorted({"inter" + a + b + c + "ation" for a in "abcdefg" for b in "hijklmn" for c in "opqrst"})
    pairs = near_words(table([(w, 2) for w in words], "word string, n long"), tile_rows).collect()
    assert len(pairs) == len(words) * (6 + 6 + 5)
    assert len({(r.word, r.near) for r in pairs}) == len(pairs) and all(one_edit(r.word, r.near) for r in pairs)


def test_empty_table_and_very_long_word(table):
    schema = "doc_id long, text string"
    assert spelling_variants(table([], schema)).collect() == []
    long = "ab" * 30_000
    rows = spelling_variants(table([(1, f"{long} {long}1{long}x {long}x")], schema)).collect()
    assert {(len(r.word), r.n, r.n_near, r.form) for r in rows} == {(60_000, 2, 1, None), (60_001, 2, 1, None)}
