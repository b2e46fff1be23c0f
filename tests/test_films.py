"""Searching, recommending and linking films, on made-up films and people."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import permutations

import numpy as np

from ledgerlake.plans import film_links
from ledgerlake.plans.film_links import costar_links, film_recommendations, linked_films
from ledgerlake.plans.film_search import build_film_index, search_films, write_film_index
from ledgerlake.plans.film_tastes import Fame


def test_terms_are_unicode_words_and_rare_ones_weigh_more(spark, out_dir):
    films = spark.createDataFrame(
        [("1", "The ÉCLAIR—2", "the café, the end"), ("2", "the", None), ("3", "THE éclair_x", "٣"), ("4", "the ...", "")], "_id string, title string, plot string"
    )
    index = {(r.term, r.film_id): (r.occurrences, r.weight) for r in build_film_index(films).collect()}
    assert index["the", "1"] == (3, 0.0) and index["the", "4"] == (1, 0.0)
    assert index["éclair", "1"] == (1, math.log(2)) and index["café", "1"] == (1, math.log(4))
    assert {t for t, f in index if f == "3"} == {"the", "éclair", "x", "٣"}
    write_film_index(films, f"{out_dir}/index")
    assert [r.film_id for r in search_films(spark, f"{out_dir}/index", "Éclair end").collect()] == ["1", "3"]


def test_recommendations_follow_tastes_better_than_popularity(spark):
    deal = random.Random(1)
    # made-up tastes: everybody knows the hits, and each group its own films
    rows, kept = [], {}
    for person in range(120):
        taste = [f"{person % 4}-{i:02}" for i in range(20)]
        liked = deal.sample(taste, 12)
        kept[f"p{person}"] = set(liked[8:])
        rows += [(f"p{person}", film) for film in liked[:8] + deal.sample([f"hit-{i}" for i in range(12)], 6)]
    rows += [("p0", rows[0][1]), ("newcomer", "unknown film")]
    names = sorted({film for _, film in rows})
    films = spark.createDataFrame([(f, f.upper()) for f in names if f != "unknown film"], "_id string, title string")
    found = film_recommendations(films, spark.createDataFrame(rows, "email string, movie_id string"), k=8).collect()
    seen = set(rows)
    assert not [r for r in found if (r.email, r.film_id) in seen] and all(r.title == r.film_id.upper() for r in found)
    hits = sum(r.film_id in kept.get(r.email, ()) for r in found)
    fans = {f: sum(film == f for _, film in seen) for f in names}
    popular = sum(
        len(kept[p].intersection(sorted((f for f in names if (p, f) not in seen), key=lambda f: (-fans[f], f))[:8])) for p in kept
    )
    assert hits > 2 * popular
    assert sorted(r.rank for r in found if r.email == "newcomer") == list(range(1, 9))


def test_links_are_the_strongest_of_all_pairs_and_pairs_are_never_sent(spark, monkeypatch):
    monkeypatch.setattr(film_links, "_PART", 8)
    deal = random.Random(2)
    # made-up people; few films have many fans
    drawn = [{int(60 * deal.random() ** 2) for _ in range(deal.randint(1, 40))} for _ in range(50)]
    order = [film for film, _ in sorted(Counter(f for films in drawn for f in films).items(), key=lambda c: (-c[1], c[0]))]
    people = [sorted(order.index(f) for f in films) for films in drawn]
    fans = Counter(f for films in people for f in films)
    both = Counter(pair for films in people for pair in permutations(films, 2))
    levels = Counter(fans.values())
    fame = Fame(np.array(sorted(levels, reverse=True)), np.cumsum([levels[n] for n in sorted(levels, reverse=True)]))
    baskets = spark.createDataFrame(list(enumerate(people)), "person long, films array<int>")
    packets = linked_films(baskets, fame, neighbours=5, blocks=3).collect()
    assert len(packets) <= 3 * 3 < len(both)
    found = {}
    for packet in packets:
        for film, other, n in zip(packet.films, packet.others, packet.both):
            assert other % 3 == packet.block and n == both[film, other]
            found.setdefault(film, []).append(n / fans[other] ** 0.2)
    for film in fans:
        strengths = sorted((n / fans[b] ** 0.2 for (a, b), n in both.items() if a == film), reverse=True)[:5]
        assert np.allclose(sorted(found.get(film, []), reverse=True), strengths)


def test_no_known_films_give_no_recommendations(spark):
    films = spark.createDataFrame([("a", "A")], "_id string, title string")
    comments = spark.createDataFrame([("p", "other")], "email string, movie_id string")
    assert film_recommendations(films, comments).collect() == []


def test_chains_of_any_length_are_followed(spark):
    # a chain of thirty films, and a pair that nobody is linked to
    films = [(f"f{i:02}", [f"a{i:02}", f"a{i + 1:02}", None, f"a{i:02}"]) for i in range(30)]
    films += [("x1", ["a00"]), ("x2", ["a00"]), ("y", ["lone", "lone wolf"]), ("z", []), ("none", None)]
    found = {r.actor: (r.links, r.film_id) for r in costar_links(spark.createDataFrame(films, "_id string, cast array<string>")).collect()}
    assert found == {"a00": (0, None), "lone": (None, None), "lone wolf": (None, None)} | {f"a{i:02}": (i, f"f{i - 1:02}") for i in range(1, 31)}
