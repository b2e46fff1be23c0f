from __future__ import annotations

from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.mixing import apportion, first_words, mix_sources, mixed_texts, source_targets, word_count


def plain_seats(votes: list[int], seats: int) -> list[int]:
    """Seats given one by one to the highest quotient."""
    won = [0] * len(votes)
    for _ in range(seats):
        won[max(range(len(votes)), key=lambda i: (Fraction(votes[i], 2 * won[i] + 1), -i))] += 1
    return won


@pytest.mark.parametrize("votes, seats", [([53, 24, 23], 7), ([5, 5, 5, 1], 10), ([100, 1, 1, 1], 3), ([7, 0, 3], 4), ([1000, 10], 0), ([3] * 9, 40)])
def test_apportionment_agrees_with_giving_seats_one_by_one(table, votes, seats):
    rows = table([("g", i, v, seats) for i, v in enumerate(votes)], "g string, k int, v long, n long")
    found = {r.k: r.quota for r in apportion(rows, ["g"], "k", "v", "n").collect()}
    assert [found[i] for i in range(len(votes))] == plain_seats(votes, seats)


def test_targets_stop_at_three_times_the_size_and_share_the_rest(table):
    sizes = {"Z": 10, "a": 1000, "b": 20, "é": 500, None: 0}
    found = source_targets(table(list(sizes.items()), "s string, n long"), "s", "n").collect()
    # weights 1, 2, 3, 1, 2 in code point order, NULL last: Z and b are full, a and é share the rest 2 to 1
    rest = 1530 - 30 - 60
    expected = {"Z": 30, "a": rest * 2 / 3, "b": 60, "é": rest / 3, None: 0}
    assert {r.s: pytest.approx(r.target) for r in found} == expected


def test_taken_words_meet_targets_and_reruns_agree(table):
    rows = [(i, ["hot", "b", "c", None][min(i % 9, 3)] if i % 3 else "hot", 1 + i * 37 % 211, "x") for i in range(900)]
    rows += [(None, "b", 40, "x"), (5, "b", 0, "x"), (5, "b", 0, "x")]
    schema = "doc_id long, source string, size long, target2 string"
    found = mix_sources(table(rows, schema), block=8, shard_rows=50).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in found)
    for source in ("hot", "b", "c", None):
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sum(r.size for r in own)}
        assert abs(sum(r.taken for r in own) - own[0].target) <= 8 * (1 + len(own) / 50)
    again = mix_sources(table(rows, schema, partitions=5), block=8, shard_rows=50).collect()
    key = lambda r: (r.doc_id or -1, r.size, r.taken)
    assert sorted(map(key, found)) == sorted(map(key, again))


def test_words_are_counted_and_cut_with_their_white_space(table):
    rows = table([("a  b\n\tc d ",), (None,), (" \n",), ("é x y",)], "t string", partitions=1)
    assert [r[0] for r in rows.select(word_count(F.col("t"))).collect()] == [4, 0, 0, 2]
    assert rows.select(first_words(F.col("t"), F.lit(3))).first()[0] == "a  b\n\tc"


def test_mixed_texts_hold_the_words_taken(table):
    rows = [(i, " ".join([f"w{i}"] * (1 + i % 40)), "en", "small" if i < 20 else "large", 0) for i in range(400)]
    docs = table([*rows, (500, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    mixed = mixed_texts(docs, block=4)
    assert mixed.columns == docs.columns
    found = mixed.collect()
    assert all(r.n_chars == len(r.text) and set(r.text.split()) == {f"w{r.doc_id}"} for r in found)
    words = sum(len(r.text.split()) for r in found)
    assert abs(words - sum(1 + i % 40 for i in range(400))) <= 16
    small = sum(len(r.text.split()) for r in found if r.source == "small")
    assert abs(small - 3 * sum(1 + i % 40 for i in range(20))) <= 8


def test_empty_table(table):
    assert mix_sources(table([], "doc_id long, source string, size long")).count() == 0
