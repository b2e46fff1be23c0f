from __future__ import annotations

import random
import re

import xxhash

from ledgerlake.llm.linking import connected
from ledgerlake.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates

SCHEMA = "doc_id long, text string, print int, bucket string"


def plain_fingerprint(text: str) -> int:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def corpus(seed: int, size: int) -> list[tuple]:
    """Made-up texts, some with a word or two changed."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefgÄÉ", k=draw.randint(1, 6)))
    texts = [" ".join(word() for _ in range(draw.randint(0, 400))) for _ in range(size)]
    for _ in range(size):
        words = draw.choice(texts).split(" ")
        words[draw.randrange(len(words))] = word()
        texts.append(" ".join(words))
    return [(i, t, i, "b") for i, t in enumerate(texts)]


def test_fingerprint_follows_its_definition():
    for _, text, *_ in corpus(1, 40):
        assert fingerprint(text.encode()) % (1 << 64) == plain_fingerprint(text)


def test_components_agree_with_all_pairs_also_in_cut_buckets(table):
    rows = [*corpus(2, 60), (998, None, None, None), (999, " \n", None, None), (997, "One", None, None), (996, "one ", None, None)]
    prints = {i: plain_fingerprint(text or "") for i, text, *_ in rows}
    component = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads along links
        component = {a: min(component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
    assert len(set(component.values())) < len(rows) - 20
    for bucket_rows in (2048, 2):
        found = near_duplicates(table(rows, SCHEMA), bucket_rows=bucket_rows).collect()
        assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in found} == {
            i: (prints[i], component[i]) for i in prints
        }
    kept = drop_near_duplicates(table(rows, SCHEMA))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(component.values()))


def test_null_ids_and_empty_tables(table):
    found = near_duplicates(table([(None, "a b c d", 1, ""), (7, "a b c d", 1, ""), (None, "x", 1, "")], SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 7), (7, 7)]
    assert near_duplicates(table([], SCHEMA)).count() == 0


def test_a_long_chain_is_one_group(table):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (5, 5)]
    for contract in (True, False):
        found = connected(table(chain, "a long, b long"), contract=contract).collect()
        assert {(r.node, r.root) for r in found} == {(i, 1) for i in range(2, 61)} | {(101, 100)}


def test_rows_that_repeat_an_id_are_told_apart(table):
    rows = [(1, "one two three four", 1, ""), (2, "one two three four", 1, ""), (2, "a text of its own", 1, "")]
    kept = drop_near_duplicates(table(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, "one two three four"), (2, "a text of its own")]
