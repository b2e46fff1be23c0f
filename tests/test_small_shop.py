"""One small made-up shop, and what each query must say about it, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

import pytest

from pyspark.sql import functions as F

from ledgerlake.plans import documents, hotel, loading, quality, retail
from ledgerlake.plans.normalize import extract_dimension
from ledgerlake.schemas import FILM_COMMENTS, FILMS, ORDER_HEADERS, ORDER_LINES, PRODUCT_CATALOG, SHOPPERS, STAY_BOOKINGS
from ledgerlake.sources import read_current


def _shopper(cid, industry, state, valuation, deceased="N", last="L"):
    return (cid, f"P{cid}", last, "F", dt.date(1980, 1, 1), "Clerk", industry, "Mass Customer", deceased, "Yes",
            f"{cid} Main St", "0001", state, "Australia", valuation)


SHOP = {
    "shoppers": [
        _shopper(1, "IT", "NSW", 9), _shopper(2, "Financial Services", "NSW", 1), _shopper(3, "Financial Services", "VIC", 5),
        _shopper(4, "n/a", "VIC", 3, "Y"), _shopper(5, None, "VIC", 4), _shopper(7, "Retail", "WA", 9), _shopper(8, "Retail", "WA", 1),
    ],
    "products": [
        (100, "Alder", "Road", "high", "small", 50.0, 2000.0), (101, "Corvo", "Road", "low", "small", 40.0, 10.0),
        (102, None, "Road", "low", "small", 30.0, 1600.0), (103, "Only", "Road", "low", "small", 60.0, None),
    ],
    "orders": [
        (10, 1, dt.date(2017, 4, 1), True, "Approved"), (11, 2, dt.date(2017, 4, 1), True, "Approved"),
        (12, 3, dt.date(2017, 4, 3), True, "Approved"), (13, 3, dt.date(2017, 4, 3), None, "Approved"),
        (14, 2, dt.date(2017, 4, 2), True, "Cancelled"), (15, 1, dt.date(2017, 4, 3), True, "Approved"),
        (16, 1, dt.date(2017, 4, 9), True, "Approved"),
        *[(i, 7, dt.date(2017, 5, i), True, "Approved") for i in (17, 18, 19)],
    ],
    "lines": [
        (1, 10, 100, 600), (2, 10, 101, 1), (3, 11, 100, 500), (4, 11, 103, 2), (5, 12, 102, 1001), (6, 13, 103, 1),
        (7, 14, 101, 5000), (8, 16, 100, 1), (9, 17, 101, 1), (10, 18, 101, 1), (11, 19, 101, 1),
    ],
}


@pytest.fixture(scope="module")
def shop(spark):
    lines = [(i, order, product, float(units), 1.0, None) for i, order, product, units in SHOP["lines"]]
    return {
        "s": spark.createDataFrame(SHOP["shoppers"], SHOPPERS), "o": spark.createDataFrame(SHOP["orders"], ORDER_HEADERS),
        "l": spark.createDataFrame(lines, ORDER_LINES), "p": spark.createDataFrame(SHOP["products"], PRODUCT_CATALOG),
    }


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_exclusive_brands(shop):
    # Alder was also bought by the IT customer; a missing brand counts as a brand
    found = _rows(retail.exclusive_brands(shop["s"], shop["o"], shop["l"], shop["p"]))
    assert sorted(found, key=str) == [("Only",), (None,)]
    plan = retail.exclusive_brands(shop["s"], shop["o"], shop["l"], shop["p"])._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" not in plan


def test_premium_brands_thresholds(shop):
    args = shop["o"], shop["l"], shop["p"]
    assert _rows(retail.premium_brands(*args, min_units=1001)) == [("Alder",)]  # more than 1001 units
    assert sorted(_rows(retail.premium_brands_all_units(*args, min_units=1001)), key=str) == [("Alder",), (None,)]  # at least


def test_daily_online_orders(shop):
    day = lambda n: dt.date(2017, 4, n)
    some = [(day(1), 2, 2), (day(3), 2, 2), (day(9), 1, 1)]
    assert _rows(retail.daily_online_orders(shop["o"])) == some
    known = {d: (n, c) for d, n, c in some}
    assert _rows(retail.daily_online_orders_filled(shop["o"])) == [(day(n), *known.get(day(n), (0, 0))) for n in range(1, 10)]


def test_top_online_brand_buyers(shop):
    args = shop["s"], shop["o"], shop["l"], shop["p"], ("Alder", "Corvo")
    # only 1, 3 and 7 are above their state's mean; 3 bought none of these brands online
    assert [r[0] for r in _rows(retail.top_online_brand_buyers(*args))] == [1, 7]  # two products, one product
    assert [r[0] for r in _rows(retail.top_online_brand_buyers_by_orders(*args))] == [7, 1]  # three orders, two orders


def test_top_product_buyers(shop):
    args = shop["s"], shop["o"], shop["l"], shop["p"]
    assert _rows(retail.top_product_buyers(*args, top=3)) == [(1, "P1", "L")]
    assert _rows(retail.top_product_buyers(*args, top=2)) == []  # the second product is only the third dearest


def test_customers_by_industry(shop):
    assert _rows(retail.customers_by_industry(shop["s"])) == [("Financial Services", 2), ("Retail", 2), ("n\\a", 2), ("IT", 1)]


def test_order_and_line_statistics(shop):
    orders = {r.customer_id: r for r in retail.order_revenue_stats(shop["s"], shop["o"], shop["l"]).collect()}
    one = orders[1]  # amounts 601 and 1, and an order without lines
    assert (one.sum_revenue, one.max_revenue, one.min_revenue, one.num_orders, one.avg_revenue) == (602, 601, 1, 3, 301)
    lines = {r.customer_id: r for r in retail.customer_line_revenue_stats(shop["s"], shop["o"], shop["l"]).collect()}
    assert (lines[1].sum_revenue, lines[1].max_revenue, lines[1].min_revenue, lines[1].avg_revenue) == (602, 600, 1, M("200.66"))
    assert lines[4].sum_revenue is None and lines[4].num_orders == 0
    per_row = retail.customer_revenue_stats(shop["s"], shop["o"], shop["l"]).where("customer_id = 1")
    assert per_row.count() == 4  # three lines, and the order without lines


def test_spend_extremes_with_inactive_customers(shop):
    found = {r[0]: tuple(r)[2:] for r in retail.spend_extremes(shop["s"], shop["o"], shop["l"], include_inactive=True).collect()}
    assert found == {
        "P4": (0, 1, 5), "P5": (0, 1, 5), "P8": (0, 1, 5), "P1": (602, 5, 3), "P3": (1002, 6, 2), "P2": (5502, 7, 1)
    }


def test_monthly_brand_revenue_and_status_shares(shop):
    assert _rows(retail.monthly_brand_revenue(shop["o"], shop["l"], shop["p"])) == [
        (2017, 4, "Alder", 1101, 1101), (2017, 4, "Corvo", 1, 1), (2017, 4, "Only", 3, 3), (2017, 4, None, 1001, 1001),
        (2017, 5, "Corvo", 3, 3),
    ]
    assert _rows(retail.order_status_shares(shop["o"])) == [
        (2017, 4, 7, 14.286, 6, 16.667), (2017, 5, 3, 0.0, 3, 0.0)
    ]


def test_state_valuation_summary(shop):
    assert _rows(retail.state_valuation_summary(shop["s"])) == [
        ("NSW", "Mass Customer", 2, 5, 1, 9), ("VIC", "Mass Customer", 3, 4, 3, 5), ("WA", "Mass Customer", 2, 5, 1, 9)
    ]


def test_a_repeated_customer_id_is_one_customer(spark, shop):
    twice = shop["s"].unionByName(spark.createDataFrame([_shopper(1, "IT", "NSW", 9, last=None), _shopper(4, "IT", "VIC", 2, last="A")], SHOPPERS))
    gaps = {r.customer_id: (r.last_name, r.max_interval_days) for r in retail.max_order_gap_by_customer(twice, shop["o"]).collect()}
    assert gaps == {1: ("L", 6), 2: ("L", 1), 3: ("L", 0), 7: ("L", 1)}
    none = _rows(retail.online_customers_without_approved(
        twice.withColumn("wealth_segment", F.lit("High Net Worth")), shop["o"], as_of="2018-01-01"))
    assert sorted(none) == [(4, "P4", "A"), (5, "P5", "L"), (8, "P8", "L")]


def test_an_order_on_two_rows_adds_its_revenue_once(spark, shop):
    again = spark.createDataFrame([(10, 1, dt.date(2017, 4, 2), False, "Approved")], ORDER_HEADERS)
    args = {"start": "2017-04-01", "end": "2017-05-01", "min_orders": 2}
    for revenue, expected in ((601, [1]), (602, [])):
        found = retail.high_value_customers(shop["s"], shop["o"].unionByName(again), shop["l"], min_revenue=revenue, **args)
        assert [r.customer_id for r in found.collect()] == expected


def test_key_violations_compare_rows_only_where_needed(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, None), (None, "x")], "id int, t string")
    found = sorted(_rows(quality.check_unique(df, "id", "t")), key=str)
    assert found == [("t", "2", 2, 1), ("t", "3", 2, 2), ("t", None, 1, 1)]


def test_average_lead_time(spark):
    default = {"month": 5, "status": "Not_Canceled", "lead_time": 10}
    rows = [default, default | {"lead_time": 11}, default | {"lead_time": 90, "status": "Canceled"}, default | {"month": 6}]
    bookings = spark.createDataFrame([[r.get(f.name) for f in STAY_BOOKINGS.fields] for r in rows], STAY_BOOKINGS)
    assert _rows(hotel.avg_lead_time_by_month(bookings)) == [(5, M("10.500")), (6, M("10.000"))]


def test_comment_counts_and_stored_documents(spark, out_dir):
    film = lambda i: [{"_id": i, "title": f"T{i}", "year": 2000}.get(f.name) for f in FILMS.fields]
    comment = lambda n, i: [{"_id": str(n), "movie_id": i}.get(f.name) for f in FILM_COMMENTS.fields]
    films = spark.createDataFrame([film("a"), film("b"), film("c")], FILMS)
    comments = spark.createDataFrame([comment(n, i) for n, i in enumerate("abbxb")], FILM_COMMENTS)
    assert _rows(documents.comment_counts(films, comments)) == [(3, "Tb", 2000), (1, "Ta", 2000)]
    loaded = loading.load_film_documents({"films": films, "film_comments": comments}, out_dir)
    assert sorted(_rows(loaded)) == [("film_comments", 5), ("films", 3)]


def test_load_retail_tables_stores_typed_rows(spark, shop, out_dir):
    raw = {"shoppers": shop["s"], "order_headers": shop["o"], "order_lines": shop["l"].union(shop["l"]), "product_catalog": shop["p"]}
    loaded = dict(_rows(loading.load_retail_tables(raw, out_dir)))
    assert loaded == {"retail_customer": 7, "retail_orders": 10, "retail_order_items": 11, "retail_product": 4, "retail_product_cor": 4}
    stored = read_current(spark, f"{out_dir}/retail_customer").where("customer_id = 4").first()
    assert stored.job_industry_category is None  # 'n/a' marks a missing value


def test_a_customer_on_two_different_rows_comes_out_once(spark, shop):
    again = [_shopper(1, "IT", "NSW", 9, last=name) for name in ("K", None)]
    shoppers = shop["s"].unionByName(spark.createDataFrame(again, SHOPPERS))
    o, l, p = shop["o"], shop["l"], shop["p"]
    assert _rows(retail.high_value_customers(shoppers, o, l, ["IT"], "2017-04-01", "2017-05-01", 2, 600)) == [(1, "P1", "K", "IT")]
    assert _rows(retail.top_product_buyers(shoppers, o, l, p)) == [(1, "P1", "K")]
    for rank_by in ("products", "orders"):
        found = _rows(retail.top_online_brand_buyers(shoppers, o, l, p, ["Alder", "Corvo"], rank_by=rank_by))
        assert found.count((1, "P1", "K")) == 1 and [r[0] for r in found].count(1) == 1


def test_lookup_ids_put_missing_values_last_on_a_tie(spark):
    rows = [(1, None, "x"), (1, "a", None), (1, "a", "y"), (2, None, None)]
    found = extract_dimension(spark.createDataFrame(rows, "k int, a string, b string"), ["a", "b"], "k", "id")
    assert sorted(_rows(found)) == [(1, "a", "y"), (2, "a", None), (3, None, "x"), (4, None, None)]
