"""Quality checks on tiny invented tables."""

from __future__ import annotations

from ledgerlake.plans import quality


def test_check_columns_counts_characters_not_bytes(spark):
    # 128 Cyrillic letters are 256 bytes but within the limit; 129 ASCII letters are not
    df = spark.createDataFrame([(1, "ж" * 128), (2, "a" * 129), (None, None)], "id bigint, name string")
    got = {(r.column_name, r.rule): r.violations for r in quality.check_columns(df, "t", ["id", "name"]).collect()}
    assert got == {("id", "not_null"): 1, ("name", "not_null"): 1, ("name", "max_length"): 1}


def test_check_unique_reports_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e")], "k bigint, v string")
    got = sorted((r.key_value or "", r.copies, r.distinct_rows) for r in quality.check_unique(df, "k", "t").collect())
    assert got == [("", 1, 1), ("1", 2, 1), ("2", 2, 2)]


def test_check_references_lets_null_children_pass(spark):
    child = spark.createDataFrame([(1,), (2,), (2,), (None,), (5,)], "pid bigint")
    parent = spark.createDataFrame([(1,), (1,), (3,)], "id bigint")
    row = quality.check_references(child, "pid", parent, "id", "c.pid->p.id").first()
    assert (row.relation, row.orphan_rows, row.orphan_keys) == ("c.pid->p.id", 3, 2)
    clean = quality.check_references(parent, "id", parent, "id", "p.id->p.id").first()
    assert (clean.orphan_rows, clean.orphan_keys) == (0, 0)


def test_profile_counts_structs_as_present_when_not_null(spark):
    df = spark.createDataFrame([(1, {"a": None}), (2, None)], "id bigint, s struct<a:int>")
    got = {r.column_name: (r.data_type, r.rows, r.non_null) for r in quality.profile_table(df, "t").collect()}
    assert got == {"id": ("bigint", 2, 2), "s": ("struct<a:int>", 2, 1)}
