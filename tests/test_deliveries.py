"""Loading whole deliveries: what arrives, and what a single bad field does."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from ledgerlake.plans.deliveries import create_merged_table, load_csv_deliveries, load_exported_documents, merge_delivery
from ledgerlake.sources import bulk_load_csv, read_current, read_documents, replace_tables, write_csv

PEOPLE = "id bigint, name string, born date, score float"
ROWS = [
    (1, 'semi;colon, comma and "quotes"', dt.date(1843, 12, 21), 0.1),
    (2, "line\nbreak\r\nand\ttab ", None, -3.5),
    (2, "line\nbreak\r\nand\ttab ", None, -3.5),
    (3, "", None, None),
    (4, None, dt.date(2024, 2, 29), None),
    (5, " n/a", None, None),
    (6, '""', None, None),
    (7, "007", None, None),
    (8, "\\", None, None),
    (9, 'a\\"b', None, None),
]


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)
    return path


@pytest.mark.parametrize("sep", [",", ";"])
def test_csv_round_trip_keeps_every_byte(spark, out_dir, sep):
    df = spark.createDataFrame(ROWS, PEOPLE)
    write_csv(df, f"{out_dir}/people", sep)
    back = bulk_load_csv(spark, f"{out_dir}/people", df.schema, sep)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_cells_quoted_by_other_programs(spark, out_dir):
    path = _write(out_dir, "p.csv", 'id,name,born,score\n1,"two\nlines, ""quoted""",,\n2,"",,1.5\n3,,,\n')
    found = bulk_load_csv(spark, path, spark.createDataFrame([], PEOPLE).schema).select("id", "name").collect()
    assert [tuple(r) for r in found] == [(1, 'two\nlines, "quoted"'), (2, ""), (3, None)]


# deliberately broken deliveries
@pytest.mark.parametrize("row", ["3.7,x,,", "abc,x,,", "1,x,2024-02-30,", "1,x,,high", "1,x,", "1,x,,,1"])
def test_one_bad_row_leaves_all_tables_as_they_were(spark, out_dir, row):
    old = spark.createDataFrame(ROWS[:1], PEOPLE)
    replace_tables({"a": old, "b": old}, f"{out_dir}/tables")
    good = _write(out_dir, "good.csv", "id,name,born,score\n5,x,,\n")
    bad = _write(out_dir, "bad.csv", f"id,name,born,score\n5,x,,\n{row}\n")
    with pytest.raises(Exception):
        load_csv_deliveries(spark, {"a": (good, ","), "b": (bad, ",")}, f"{out_dir}/tables")
    assert [read_current(spark, f"{out_dir}/tables/{t}").first().id for t in "ab"] == [1, 1]
    load_csv_deliveries(spark, {"a": (good, ","), "b": (good, ",")}, f"{out_dir}/tables")
    assert [read_current(spark, f"{out_dir}/tables/{t}").first().id for t in "ab"] == [5, 5]


FILMS = "_id string, year int, at timestamp_ntz, cast array<string>, imdb struct<rating: double, votes: bigint>, seen array<struct<by: string, on: timestamp_ntz>>"


def test_wrapped_values_are_unwrapped_at_any_depth(spark, out_dir):
    lines = [
        '{"_id": {"$oid": "a"}, "year": 1999, "at": {"$date": "2012-03-13T04:05:06.007Z"}, "cast": [], "imdb": {"rating": 7.3, "votes": {"$numberLong": "12"}}}',
        '{"_id": "b", "year": {"$numberInt": "3"}, "at": {"$date": {"$numberLong": "-1"}}, "cast": ["é\\n", null], "imdb": {"rating": 7}, "extra": {"x": 1}}',
        '{"_id": "c", "year": null, "seen": [{"by": {"$oid": "u"}, "on": {"$date": 0}}, {}]}',
    ]
    schema = spark.createDataFrame([], FILMS).schema
    path = _write(out_dir, "films.json", "\n".join(lines) + "\n")
    found = load_exported_documents(spark, {"films": (path, schema)}, f"{out_dir}/tables")["films"].orderBy("_id").collect()
    assert tuple(found[0]) == ("a", 1999, dt.datetime(2012, 3, 13, 4, 5, 6, 7000), [], (7.3, 12), None)
    assert tuple(found[1]) == ("b", 3, dt.datetime(1969, 12, 31, 23, 59, 59, 999000), ["é\n", None], (7.0, None), None)
    assert tuple(found[2]) == ("c", None, None, None, None, [("u", dt.datetime(1970, 1, 1)), (None, None)])


@pytest.mark.parametrize(
    "line",
    [
        '{"year": "abc"}', '{"year": 3.7}', '{"year": "3"}', '{"year": 99999999999}', '{"year": {"$numberInt": "x"}}', '{"_id": 5}',
        '{"_id": {"$id": "a"}}', '{"at": {"$date": "yesterday"}}', '{"at": {"$date": true}}', '{"cast": "one"}', '{"cast": [1]}',
        '{"imdb": 3}', '{"imdb": {"rating": "high"}}', '{"seen": [{"on": "never"}]}', '{"_id": "a"', "[]", "text",
    ],
)
def test_values_that_do_not_fit_fail_the_read(spark, out_dir, line):
    path = _write(out_dir, "films.json", '{"_id": "fine"}\n' + line + "\n")
    with pytest.raises(Exception):
        read_documents(spark, path, spark.createDataFrame([], FILMS).schema).collect()


def test_deliveries_add_correct_and_set_aside(spark, out_dir):
    schema = "id bigint, status string"
    rows = lambda df: sorted(map(tuple, df.collect()))
    frame = lambda r: spark.createDataFrame(r, schema)
    create_merged_table(frame([]), "orders", out_dir)
    merge = lambda label, r: merge_delivery(spark, frame(r), "orders", out_dir, "id", label)
    assert rows(merge("1", [(1, "new"), (1, "new"), (2, "new")])["orders"]) == [(1, "new"), (2, "new")]
    for _ in range(2):  # the second time changes nothing
        found = merge("2", [(2, None), (1, "a"), (1, "b"), (3, "c"), (3, "d"), (4, "new")])
        assert rows(found["orders"].fillna("-")) == [(1, "new"), (2, "-"), (4, "new")]
        assert rows(found["orders_set_aside"]) == [(1, "a", "2"), (1, "b", "2"), (3, "c", "2"), (3, "d", "2")]
    with pytest.raises(Exception):  # deliberately broken delivery
        merge_delivery(spark, frame([(9, "x")]).selectExpr("id", "raise_error('broken') AS status"), "orders", out_dir, "id", "3")
    assert read_current(spark, f"{out_dir}/orders").count() == 3


def test_a_delivery_writes_only_what_it_changes(spark, out_dir):
    merge = lambda label, rows: merge_delivery(spark, spark.createDataFrame(rows, "id bigint, status string"), "orders", out_dir, "id", label)["orders"]
    create_merged_table(spark.createDataFrame([], "id bigint, status string"), "orders", out_dir)
    first = set(merge("1", [(i, "old") for i in range(100)]).inputFiles())
    second = set(merge("2", [(i, "old") for i in range(100, 103)]).inputFiles())
    assert first < second  # nothing to replace
    third = merge("3", [(101, "new"), (200, "new")])
    assert first < set(third.inputFiles()) and not (second - first) & set(third.inputFiles())
    found = dict(read_current(spark, f"{out_dir}/orders").collect())
    assert found == {i: "old" for i in range(103)} | {101: "new", 200: "new"}
