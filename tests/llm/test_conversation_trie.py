from __future__ import annotations

import hashlib
import random

import pytest

from ledgerlake.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string"


def plain_trie(turns: list[tuple], others: list[int] = ()) -> list[tuple]:
    """The result by listing the members of every prefix."""
    talks: dict[int, list] = {c: [] for c in others}
    for conv, turn, role, text, *_ in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        talks.setdefault(conv, []).append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv, talk in talks.items():
        for depth in range(len(talk) + 1):
            members.setdefault(tuple(talk[:depth]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        children = sum(len(n) == len(node) + 1 for n in below)
        leaves = sum(n not in inner for n in below)
        rows.append((min(convs), len(node), parent, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("block", [1, 3, 4])
def test_nodes_agree_with_listing_all_prefixes(table, block):
    deal = random.Random(block)
    # made-up turns: few different ones, so that openings are shared and part at any depth
    talks = {c: [(deal.choice(["user", None]), deal.choice(["a b", "c", "", None])) for _ in range(deal.randint(1, 3))] for c in range(0, 160, 2)}
    for c in range(1, 160, 2):
        start = talks[deal.randrange(0, 160, 2)]
        talks[c] = [*start, *([("user", "same turn again")] * deal.randint(0, 9)), *([("user", f"t{c % 5}")] * deal.randint(0, 2))]
    turns = [(c, None if i == 0 else i, role, text, "x") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    others = [-5, 500, 3]
    found = prefix_trie(table(turns, SCHEMA), table([(c,) for c in others], "conv_id long"), block).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(turns, others)


def test_many_copies_of_one_conversation(table):
    turns = [(c, i, "user", f"turn {i}", "x") for c in range(9000) for i in range(2)] + [(9001, 0, "user", "turn 0", "x")]
    found = prefix_trie(table(turns, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(turns)


def test_odd_tables(table):
    assert prefix_trie(table([], SCHEMA)).collect() == []
    silent = prefix_trie(table([], SCHEMA), table([(4,), (4,), (2,), (None,)], "conv_id long")).collect()
    assert list(map(tuple, silent)) == plain_trie([], [4, 2])
    # a repeated row is a turn of its own; turns of no conversation are left out
    rows = [(1, 1, "user", "hello", "x")] * 2 + [(None, 1, "user", "hello", "x")] + [(2, 1, "user", "word " * 100_000, "x")]
    assert sorted(map(tuple, prefix_trie(table(rows, SCHEMA)).collect()), key=str) == plain_trie([r for r in rows if r[0]])
