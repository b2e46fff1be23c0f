"""Readers and writers round-trip through fresh temporary folders."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from ledgerlake.schemas import RETAIL_ORDER_ITEMS, SHOPPERS
from ledgerlake.sources import (
    append_rows,
    bulk_load_csv,
    create_table,
    drop_tables,
    export_report,
    list_databases,
    list_tables,
    read_csv_inferred,
    read_csv_typed,
    read_documents,
    run_sql,
    truncate_reload,
)

# Invented customer rows for the test: a ';' separator, a quoted separator,
# Cyrillic text, a leading-zero postcode and three missing-value markers.
CUSTOMER_CSV = """customer_id;first_name;last_name;gender;DOB;job_title;job_industry_category;wealth_segment;deceased_indicator;owns_car;address;postcode;state;country;property_valuation
1;Анна;"Smith; Jr";F;1980-02-29;Senior Analyst;n/a;Mass Customer;N;Yes;1 Main St;0042;NSW;Australia;7
2;Bob;;Male;NaN;;IT;Affluent Customer;N;No;2 Side St;2000;VIC;Australia;10
"""

ITEMS_CSV = """order_item_id,order_id,product_id,quantity,item_list_price_at_sale,item_standard_cost_at_sale
1,10,100,3.0,71.49,50.125
2,10,101,2,10.00,
"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_csv_typed_clears_markers_and_keeps_text(spark, out_dir):
    path = _write(out_dir, "customers.csv", CUSTOMER_CSV)
    rows = read_csv_typed(spark, path, SHOPPERS, sep=";").orderBy("customer_id").collect()
    first, second = rows
    assert first.first_name == "Анна" and first.last_name == "Smith; Jr"
    assert first.postcode == "0042" and first.DOB == dt.date(1980, 2, 29)
    assert first.job_industry_category is None
    assert second.last_name is None and second.DOB is None and second.job_title is None
    assert second.property_valuation == 10


def test_read_csv_typed_casts_loose_numbers(spark, out_dir):
    path = _write(out_dir, "items.csv", ITEMS_CSV)
    rows = read_csv_typed(spark, path, RETAIL_ORDER_ITEMS).orderBy("order_item_id").collect()
    assert rows[0].quantity == 3 and rows[0].item_list_price_at_sale == Decimal("71.49")
    assert rows[0].item_standard_cost_at_sale == Decimal("50.13")
    assert rows[1].item_standard_cost_at_sale is None


def test_bulk_load_csv_fails_on_a_malformed_row(spark, out_dir):
    good = _write(out_dir, "good.csv", ITEMS_CSV)
    assert bulk_load_csv(spark, good, RETAIL_ORDER_ITEMS).count() == 2
    # deliberately broken input: a quantity that is not a number
    bad = _write(out_dir, "bad.csv", ITEMS_CSV + "3,11,102,three,1.00,1.00\n")
    with pytest.raises(Exception):
        bulk_load_csv(spark, bad, RETAIL_ORDER_ITEMS).collect()


def test_read_csv_inferred(spark, out_dir):
    path = _write(out_dir, "items.csv", ITEMS_CSV)
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes)["order_id"] == "int"


def test_read_documents_unwraps_object_ids(spark, out_dir):
    docs = [
        {"_id": {"$oid": "5a9427648b0beebeb69579cc"}, "title": "A", "genres": ["Drama"]},
        {"_id": "5a9427648b0beebeb69579cd", "title": "B", "genres": []},
        {"_id": "5a9427648b0beebeb69579ce", "title": "C"},
    ]
    path = _write(out_dir, "movies.json", "\n".join(json.dumps(d) for d in docs))
    schema = T.StructType([
        T.StructField("_id", T.StringType()), T.StructField("title", T.StringType()),
        T.StructField("genres", T.ArrayType(T.StringType())),
    ])
    rows = {r["title"]: r for r in read_documents(spark, path, schema).collect()}
    assert rows["A"]["_id"] == "5a9427648b0beebeb69579cc"
    assert rows["B"]["_id"] == "5a9427648b0beebeb69579cd" and rows["B"]["genres"] == []
    assert rows["C"]["genres"] is None


def test_export_report_names_and_round_trips(spark, out_dir):
    df = spark.createDataFrame([("Анна", Decimal("1.50"))], "first_name string, amount decimal(10,2)")
    path = export_report(df, out_dir, "spend_extremes", dt.datetime(2024, 3, 5, 6, 7, 8))
    assert path.endswith("/20240305_060708_spend_extremes")
    back = spark.read.option("header", True).csv(path).collect()
    assert [tuple(r) for r in back] == [("Анна", "1.50")]


def test_catalog_create_append_reload_drop(spark, out_dir):
    name = "ledgerlake_test_items"
    drop_tables(spark, [name])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("v", T.StringType())])
    create_table(spark, name, schema, location=os.path.join(out_dir, name))
    create_table(spark, name, schema, location=os.path.join(out_dir, name))
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "v string, id bigint")
    append_rows(rows, name)
    append_rows(rows, name)
    assert spark.table(name).count() == 4
    truncate_reload(rows, name)
    truncate_reload(rows, name)
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, "a"), (2, "b")]
    assert name in [r.tableName for r in list_tables(spark).collect()]
    assert "default" in [r[0] for r in list_databases(spark).collect()]
    assert run_sql(spark, f"SELECT count(*) AS n FROM {name} WHERE id > :lo", {"lo": 1}).first().n == 1
    drop_tables(spark, [name])
    assert not spark.catalog.tableExists(name)


def test_versions_replace_a_table_without_deleting(spark, out_dir):
    from ledgerlake.sources import read_current, write_version

    table = os.path.join(out_dir, "t")
    write_version(spark.createDataFrame([(1,), (2,)], "x int"), table, "20240101")
    write_version(spark.createDataFrame([(3,)], "x int"), table, "20240102")
    assert [r.x for r in read_current(spark, table).collect()] == [3]
    assert sorted(os.listdir(table)) == ["version=20240101", "version=20240102"]
    with pytest.raises(Exception):
        write_version(spark.createDataFrame([(4,)], "x int"), table, "20240102")


def test_a_fraction_never_becomes_a_whole_number(spark, out_dir):
    from pyspark.sql import types as T

    from ledgerlake.sources import append_csv, conform_schema

    target = T.StructType([T.StructField("n", T.IntegerType())])
    rows = spark.createDataFrame([("3.7",), ("3.0",), ("4",), ("n/a",)], "n string")
    assert [r.n for r in conform_schema(rows, target).collect()] == [None, 3, 4, None]
    with pytest.raises(Exception, match="not a whole number"):
        conform_schema(rows, target, strict=True).collect()

    table = f"loaded_{os.path.basename(out_dir).replace('-', '_')}"
    spark.sql(f"CREATE TABLE {table} (n INT) USING parquet LOCATION '{out_dir}/table'")
    for name, text in (("good", "n\n1\n2\n"), ("bad", "n\n5\n3.7\n")):
        with open(f"{out_dir}/{name}.csv", "w") as file:
            file.write(text)
    append_csv(spark, f"{out_dir}/good.csv", table)
    with pytest.raises(Exception, match="not a whole number"):
        append_csv(spark, f"{out_dir}/bad.csv", table)
    assert sorted(r.n for r in spark.table(table).collect()) == [1, 2]
    spark.sql(f"DROP TABLE {table}")


def test_wrapped_dates_arrive_as_times(spark, out_dir):
    from pyspark.sql import types as T

    lines = [
        '{"_id": {"$oid": "a"}, "at": {"$date": "2012-03-13T04:05:06.000Z"}}',
        '{"_id": "b", "at": {"$date": {"$numberLong": "1331611506000"}}}',
        '{"_id": "c", "at": {"$date": 1331611506000}}',
        '{"_id": "d", "at": "2012-03-13 04:05:06"}',
        '{"_id": "e"}',
    ]
    with open(f"{out_dir}/docs.json", "w") as file:
        file.write("\n".join(lines))
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("at", T.TimestampType())])
    found = {r[0]: r[1] for r in read_documents(spark, f"{out_dir}/docs.json", schema).selectExpr("_id", "CAST(at AS STRING)").collect()}
    assert found == {i: "2012-03-13 04:05:06" for i in "abcd"} | {"e": None}


def test_the_jdbc_driver_follows_the_url():
    from ledgerlake.sources.jdbc import driver_for

    assert driver_for("jdbc:postgresql://db/shop") is None
    assert driver_for("jdbc:derby:memory:x;create=true") == "org.apache.derby.jdbc.EmbeddedDriver"


def test_a_query_result_becomes_a_table_once(spark, out_dir):
    from ledgerlake.sources import create_table_as, drop_tables, scan_table

    name = f"stored_{os.path.basename(out_dir).replace('-', '_')}"
    create_table_as(spark.range(3), name, location=f"{out_dir}/stored")
    assert scan_table(spark, name).count() == 3
    with pytest.raises(Exception, match="(?i)exists"):
        create_table_as(spark.range(4), name)
    drop_tables(spark, [name])
