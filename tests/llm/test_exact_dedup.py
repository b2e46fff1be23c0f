from __future__ import annotations

import hashlib

from ledgerlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

SCHEMA = "doc_id long, text string, head string, kept int"  # the last two clash with the operator's own names
ROWS = [
    (5, "a  b\n c", "x", 1),
    (3, "a b c", None, 1),
    (9, "a\tb c", "y", 0),
    (4, None, None, None),
    (6, "", "z", 2),
    (7, " ", "z", 2),
    (8, "a b c ", "z", 2),
    (1, "x" * 300_000, "z", 2),
    (2, "x" * 300_000, "z", 2),
]


def brute(rows):
    import re

    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in groups.items() for i in ids}


def test_groups_agree_with_brute_force_at_any_table_size(table):
    docs = table(ROWS, SCHEMA)
    for table_bytes in (96 << 20, 1):  # with one byte, every level settles one text per bucket
        found = exact_duplicates(docs, table_bytes=table_bytes).collect()
        assert {r[0]: tuple(r)[1:] for r in found} == brute(ROWS)
        assert len(found) == len(ROWS)


def test_one_of_repeated_rows_stays(table):
    rows = [(1, "same", "a", 0), (1, "same", "a", 0), (None, "same", "a", 0), (None, None, None, None), (2, "other", "b", 0)]
    docs = table(rows, SCHEMA)
    found = exact_duplicates(docs).collect()
    assert sorted(r.kept for r in found) == [False, False, True, True, True]
    assert {r.keep_id for r in found if r.group_size == 3} == {1}
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, ""), (1, "same"), (2, "other")]


def test_empty_table(table):
    assert exact_duplicates(table([], SCHEMA)).count() == 0
    assert drop_exact_duplicates(table([], SCHEMA)).count() == 0
