"""Distributed operators against brute-force windows, under several partitionings."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlake.operators import (
    assign_dense_ids,
    encode_foreign_key,
    extremes_with_ranks,
    join_counted,
    keep_first_per_key,
    lookup_nested,
    nth_per_group,
    pairs_within,
    rank_scores,
    rank_values,
    running_total,
    sort_key,
    top_k_per_group,
)


def _amounts(spark, n, partitions, seed):
    rng = random.Random(seed)
    # few distinct values, so ties at and around rank k are common
    rows = [(i, rng.choice([0, 1, 1, 2, 5, 5, 5, 7, 9, 9])) for i in range(n)]
    return spark.createDataFrame(rows, "id bigint, amount int").repartition(partitions)


@pytest.mark.parametrize("n,partitions,k", [(40, 1, 3), (40, 7, 3), (5, 3, 3), (2, 2, 3), (200, 5, 1)])
def test_extremes_with_ranks_matches_global_rank(spark, n, partitions, k):
    df = _amounts(spark, n, partitions, seed=n * 31 + k)
    got = {
        r.id: (r.rank_asc, r.rank_desc)
        for r in extremes_with_ranks(df, "amount", k).collect()
    }
    brute = df.select(
        "id",
        F.rank().over(Window.orderBy("amount")).alias("a"),
        F.rank().over(Window.orderBy(F.col("amount").desc())).alias("d"),
    ).where(f"a <= {k} or d <= {k}")
    expected = {r.id: (r.a, r.d) for r in brute.collect()}
    assert got == expected


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_assign_dense_ids_matches_row_number(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.randint(0, 10**6), f"v{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "first bigint, value string").repartition(partitions)
    got = {(r.first, r.value): r.id for r in assign_dense_ids(df, ["first", "value"], "id", 4).collect()}
    brute = df.select("first", "value", F.row_number().over(Window.orderBy("first", "value")).alias("rn"))
    assert got == {(r.first, r.value): r.rn for r in brute.collect()}
    assert sorted(got.values()) == list(range(1, 501))


def test_keep_first_per_key_prefers_price_then_nulls_last(spark):
    rows = [
        (1, "b", 10.0), (1, "a", 10.0), (1, None, 10.0), (1, "z", 9.0),
        (2, None, 5.0), (2, None, 5.0),
        (3, None, 1.0), (3, "c", 1.0),
    ]
    df = spark.createDataFrame(rows, "product_id bigint, brand string, list_price double")
    kept = keep_first_per_key(df, ["product_id"], [-F.col("list_price"), *sort_key("brand")])
    assert sorted(tuple(r) for r in kept.collect()) == [(1, "a", 10.0), (2, None, 5.0), (3, "c", 1.0)]


def test_top_k_per_group_and_nth(spark):
    rows = [("A", i, 100 - i) for i in range(10)] + [("B", 20, 5), ("B", 21, 5)]
    df = spark.createDataFrame(rows, "seg string, id bigint, amount int").repartition(3)
    top = top_k_per_group(df, ["seg"], [F.col("amount").desc(), F.col("id").asc()], 5)
    got = sorted((r.seg, r.rn, r.id) for r in top.collect())
    assert got == [("A", i + 1, i) for i in range(5)] + [("B", 1, 20), ("B", 2, 21)]
    second = nth_per_group(df, ["seg"], [F.col("amount").desc(), F.col("id").asc()], 2)
    assert sorted((r.seg, r.id) for r in second.collect()) == [("A", 1), ("B", 21)]


def test_lookup_nested_gives_sorted_arrays_and_empty_for_none(spark):
    left = spark.createDataFrame([("m1",), ("m2",)], "_id string")
    right = spark.createDataFrame([("c2", "m1"), ("c1", "m1"), ("c3", "zz")], "_id string, movie_id string")
    out = {r["_id"]: [c["_id"] for c in r["comments"]] for r in
           lookup_nested(left, right, "_id", "movie_id", "comments", ["_id"]).collect()}
    assert out == {"m1": ["c1", "c2"], "m2": []}


def test_encode_foreign_key_matches_null_to_null(spark):
    df = spark.createDataFrame([(1, "x"), (2, None), (3, "missing")], "k bigint, v string")
    dim = spark.createDataFrame([(10, "x"), (11, None)], "v_id bigint, v string")
    got = sorted(tuple(r) for r in encode_foreign_key(df, dim, ["v"], "v_id").collect())
    assert got == [(1, 10), (2, 11), (3, None)]


def test_running_totals_and_ranks_do_not_depend_on_partitions(spark):
    rows = [(g, i, (i * 7) % 5) for g in ("a", None) for i in range(300)] + [("b", 0, 9)]
    df = spark.createDataFrame(rows, "g string, i int, n int")
    found = {(r.g, r.i): r.before for r in running_total(df, ["i"], "n", "before", group=["g"]).collect()}
    for g, i, _ in rows:
        assert found[g, i] == sum(n for h, j, n in rows if h == g and j < i)
    ranked = {(r.name, r.value): (r.ties, r.below) for r in rank_values(df, ["i", "n"]).collect()}
    for name, column in (("i", 1), ("n", 2)):
        values = [r[column] for r in rows]
        assert {v: ranked[name, v] for v in values} == {v: (values.count(v), sum(w < v for w in values)) for v in values}


def test_scores_are_shared_by_equal_values(spark):
    values = [5, 5, 5, 1, 2, 9, 9, 3, 5, 7]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    score = rank_scores(df, ["v"])["v"]
    expected = {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}
    assert {r.v: r.s for r in df.select("v", score.alias("s")).collect()} == expected


def test_pairs_of_a_large_group_are_whole(spark):
    rows = [(1, i) for i in range(90)] + [(2, i) for i in (4, 8, 15)] + [(3, 1)]
    found = pairs_within(spark.createDataFrame(rows, "g int, item int"), "g", "item", limit=10).collect()
    expected = {(g, a, b) for g, a in rows for h, b in rows if g == h and a < b}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_keys_with_many_rows_are_joined_like_others(spark):
    rows = spark.createDataFrame([(0, i) for i in range(3000)] + [(k, k) for k in range(1, 2000)], "k int, v int")
    counted = rows.groupBy("k").count()
    found = join_counted(rows, counted, "k", "count")
    assert found.count() == 4999 and found.where("k = 0 AND count = 3000").count() == 3000
