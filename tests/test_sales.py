"""The stored sales table and the cleaned customer sheet on a few made-up rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlake.plans.customers import checked_customers, clean_customer_sheet
from ledgerlake.plans.sales import sales_facts, write_sales_table
from ledgerlake.schemas import ORDER_HEADERS, ORDER_LINES, PRODUCT_CATALOG, SHOPPERS
from ledgerlake.sources import read_current


def _shopper(cid, first="A", gender="F", state="NSW", born=dt.date(1990, 1, 1), industry="IT", address="1 Main St"):
    return (cid, first, None, gender, born, None, industry, "Mass Customer", "N", "Yes", address, "0001", state, "Australia", 5)


def test_every_line_is_kept_once_and_reports_by_customer_need_no_shuffle(spark):
    shoppers = spark.createDataFrame([_shopper(1), _shopper(2), _shopper(2, first="B")], SHOPPERS)
    day = dt.date(2017, 1, 1)
    orders = [(10, 1, day, True, "Approved"), (11, 2, day, True, "Approved"), (12, 1, day, True, "Approved"), (12, 1, day, True, "Cancelled")]
    lines = [(i, order, 5, 2.0, 10.005, None) for i, order in enumerate([10, 11, 12, 99])]
    products = [(5, brand, "Road", "low", "small", price, 1.0) for brand, price in (("Alder", 3.0), ("Corvo", 4.0), (None, 4.0))]
    frames = [spark.createDataFrame(r, s) for r, s in ((orders, ORDER_HEADERS), (lines, ORDER_LINES), (products, PRODUCT_CATALOG))]
    name = f"sales_{os.getpid()}"
    for _ in range(2):  # a rerun replaces the table
        stored = write_sales_table(sales_facts(shoppers, *frames), name, buckets=4)
    found = {r.order_id: (r.customer_id, r.wealth_segment, r.order_status, r.brand) for r in spark.table(name).collect()}
    assert stored.count() == 4
    assert found == {
        10: (1, "Mass Customer", "Approved", "Corvo"), 11: (2, None, "Approved", "Corvo"), 12: (None, None, None, "Corvo"), 99: (None, None, None, "Corvo"),
    }
    report = spark.table(name).groupBy("customer_id").agg(F.sum("revenue"))
    assert "Exchange" not in report._jdf.queryExecution().sparkPlan().toString()
    assert "Exchange" not in report._jdf.queryExecution().executedPlan().toString()


def test_only_what_the_sales_table_needs_is_shuffled(spark):
    # made-up rows: a customer whose two rows differ in the name only, and an order and a line without ids
    shoppers = spark.createDataFrame([_shopper(1), _shopper(1, first="B"), _shopper(2), _shopper(None)], SHOPPERS)
    orders = spark.createDataFrame([(order, customer, None, None, "Approved") for order, customer in ((10, 1), (11, 2), (12, None), (None, 2))], ORDER_HEADERS)
    lines = spark.createDataFrame([(i, order, None, 3.0, 0.335, cost) for i, (order, cost) in enumerate([(10, None), (11, 1.0), (12, 1.0), (None, 1.0)])], ORDER_LINES)
    facts = sales_facts(shoppers, orders, lines, spark.createDataFrame([], PRODUCT_CATALOG))
    found = {r.order_id: (r.customer_id, r.state, str(r.revenue), r.cost and str(r.cost)) for r in facts.collect()}
    assert found == {10: (1, None, "1.02", None), 11: (2, "NSW", "1.02", "3.00"), 12: (None, None, "1.02", "3.00"), None: (None, None, "1.02", "3.00")}
    after, before = facts._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "AS revenue" in after and "AS revenue" not in before
    assert "struct(job_industry_category" in before and "struct(first_name" not in before


def test_rejected_rows_say_why_and_no_row_is_lost(spark, out_dir):
    rows = [
        _shopper(1, " Ann　", " femal ", "Northern", dt.date(1843, 12, 21), "N/A"), _shopper(1, "Ann", "FEMALE", "NRT", None, None),
        _shopper(2), _shopper(2, "B"), _shopper(3, "  ", None), _shopper(None, "n/A"), _shopper(4, "D", "x", address=""),
    ]
    sheet = spark.createDataFrame(rows, SHOPPERS)
    accepted = clean_customer_sheet(sheet, out_dir)["customers"].collect()
    assert [(r.customer_id, r.first_name, r.gender, r.state, r.DOB, r.job_industry_category) for r in accepted] == [(1, "Ann", "Female", "NRT", None, None)]
    rejected = {(r.customer_id, r.first_name): r.reasons for r in read_current(spark, f"{out_dir}/rejected_customers").collect()}
    several = ["several rows for one customer_id"]
    assert rejected == {
        (2, "A"): several, (2, "B"): several, (3, None): ["missing first_name"], (None, None): ["missing customer_id", "missing first_name"],
        (4, "D"): ["missing address"],
    }
    assert checked_customers(sheet).count() == len(accepted) + len(rejected)
