"""Hand-computed cases on tiny tables, one rule at a time.

Every row here (customers, orders, bookings, films) is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgerlake.plans import documents, hotel, retail
from ledgerlake.schemas import (
    CINEMAS,
    FILM_COMMENTS,
    FILMS,
    ORDER_HEADERS,
    ORDER_LINES,
    PRODUCT_CATALOG,
    SHOPPERS,
    STAY_BOOKINGS,
)

D = dt.date


def shopper(cid, first="F", last="L", dob=D(1980, 1, 1), title="Clerk", industry="IT",
            segment="Mass Customer", deceased="N", car="Yes", state="NSW", valuation=5):
    return (cid, first, last, "F", dob, title, industry, segment, deceased, car,
            f"{cid} Main St", "0001", state, "Australia", valuation)


def frames(spark, shoppers, orders, lines, products=()):
    return (spark.createDataFrame(shoppers, SHOPPERS), spark.createDataFrame(orders, ORDER_HEADERS),
            spark.createDataFrame(lines, ORDER_LINES), spark.createDataFrame(list(products), PRODUCT_CATALOG))


def test_spend_extremes_ties_and_unknown_ids_use_up_ranks(spark):
    s, o, l, _ = frames(
        spark,
        [shopper(1, "A"), shopper(2, "B", None), shopper(3, "C"), shopper(4, "E")],
        [(10, 1, D(2017, 1, 1), True, "Approved"), (11, 2, D(2017, 1, 1), True, "Cancelled"),
         (12, 3, D(2017, 1, 1), True, "Approved"), (13, 4, D(2017, 1, 1), True, "Approved"),
         (14, 99, D(2017, 1, 1), True, "Approved")],
        [(1, 10, 1, 1.0, 10.0, None), (2, 11, 1, 1.0, 10.0, None), (3, 12, 1, 2.0, 10.0, None),
         (4, 13, 1, 3.0, 10.0, None), (5, 14, 1, 1.0, 5.0, None)],
    )
    got = sorted(tuple(r) for r in retail.spend_extremes(s, o, l).collect())
    assert got == [("A", "L", Decimal("10.00"), 2, 3), ("B", "n\\a", Decimal("10.00"), 2, 3),
                   ("C", "L", Decimal("20.00"), 4, 2), ("E", "L", Decimal("30.00"), 5, 1)]


def test_top_per_segment_small_segment_zero_spend_and_ties(spark):
    s, o, l, _ = frames(
        spark,
        [shopper(i, f"P{i}", segment="Affluent Customer") for i in range(1, 8)] + [shopper(20, "Solo", segment="High Net Worth"),
                                                                                   shopper(21, "Zero", segment="High Net Worth")],
        [(100 + i, i, D(2017, 1, 1), True, "Approved") for i in range(1, 8)] + [(120, 20, D(2017, 1, 1), None, "Cancelled")],
        [(i, 100 + i, 1, 1.0, 10.0 if i <= 3 else 5.0, None) for i in range(1, 8)] + [(20, 120, 1, 1.0, 1.0, None)],
    )
    got = sorted((r.wealth_segment, r.rn, r.first_name, r.amount) for r in retail.top_customers_per_segment(s, o, l).collect())
    assert got == [("Affluent Customer", 1, "P1", Decimal("10.00")), ("Affluent Customer", 2, "P2", Decimal("10.00")),
                   ("Affluent Customer", 3, "P3", Decimal("10.00")), ("Affluent Customer", 4, "P4", Decimal("5.00")),
                   ("Affluent Customer", 5, "P5", Decimal("5.00")), ("High Net Worth", 1, "Solo", Decimal("1.00"))]
    inactive = retail.top_customers_per_segment(s, o, l, include_inactive=True).where("wealth_segment = 'High Net Worth'")
    assert sorted((r.rn, r.first_name, r.amount) for r in inactive.collect()) == [(1, "Solo", Decimal("1.00")), (2, "Zero", Decimal("0.00"))]


def test_senior_titles_age_boundaries_and_case(spark):
    s = spark.createDataFrame([
        shopper(1, dob=D(1983, 1, 1), title="Senior Analyst"),           # exactly 36 on 2019-01-01
        shopper(2, dob=D(1983, 1, 2), title="Senior Analyst"),           # 35
        shopper(3, dob=D(1980, 2, 29), title="Lead Engineer", industry="Financial Services"),
        shopper(4, dob=None, title="Senior Developer"),
        shopper(5, dob=D(1970, 1, 1), title="senior clerk"),
        shopper(6, dob=D(1970, 1, 1), title="Lead Engineer", industry="IT"),
    ], SHOPPERS)
    assert sorted(r.job_title for r in retail.senior_job_titles(s, as_of="2019-01-01").collect()) == ["Lead Engineer", "Senior Analyst"]
    # born 29 February 1980: 36 on 1 March 2016, still 35 on 28 February 2016
    assert retail.senior_job_titles(s.where("customer_id = 3"), as_of="2016-02-28").count() == 0
    assert retail.senior_job_titles(s.where("customer_id = 3"), as_of="2016-03-01").count() == 1


def test_high_value_thresholds_end_date_and_lineless_orders(spark):
    s, o, l, _ = frames(
        spark,
        [shopper(1, industry="IT"), shopper(2, industry="Health"), shopper(3, industry="Retail")],
        [(10, 1, D(2017, 1, 5), True, "Approved"), (11, 1, D(2017, 2, 5), True, "Approved"),
         (12, 1, D(2017, 2, 28), True, "Approved"), (13, 1, D(2017, 2, 28), True, "Approved"),
         (20, 2, D(2017, 1, 5), True, "Approved"), (21, 2, D(2017, 1, 6), True, "Approved"),
         (22, 2, D(2017, 3, 1), True, "Approved"), (23, 2, D(2017, 1, 7), True, "Approved"),
         (30, 3, D(2017, 1, 5), True, "Approved"), (31, 3, D(2017, 1, 6), True, "Approved"),
         (32, 3, D(2017, 1, 7), True, "Approved")],
        [(1, 10, 1, 1.0, 5000.0, None), (2, 11, 1, 1.0, 3000.0, None), (3, 12, 1, 1.0, 2000.01, None),
         (4, 20, 1, 1.0, 5000.0, None), (5, 21, 1, 1.0, 5000.0, None), (6, 22, 1, 1.0, 5000.0, None),
         (7, 30, 1, 10.0, 5000.0, None), (8, 31, 1, 1.0, 1.0, None), (9, 32, 1, 1.0, 1.0, None)],
    )
    # customer 1: three orders with lines (13 has none), 10000.01; customer 2: order on the end
    # date does not count, so two orders; customer 3 is Retail
    got = [r.customer_id for r in retail.high_value_customers(s, o, l).collect()]
    assert got == [1]


def test_brand_counts_keep_null_and_empty_brands(spark):
    s, o, l, p = frames(
        spark,
        [shopper(1, industry="IT"), shopper(2, industry="Health")],
        [(10, 1, D(2017, 1, 1), True, "Approved"), (11, 1, D(2017, 1, 2), None, "Approved"),
         (12, 2, D(2017, 1, 3), True, "Approved")],
        [(1, 10, 100, 1.0, 1.0, None), (2, 10, 100, 2.0, 1.0, None), (3, 10, 102, 1.0, 1.0, None),
         (4, 11, 100, 1.0, 1.0, None), (5, 12, 101, 1.0, 1.0, None)],
        [(100, "Alder Bikes", "Road", None, None, 1.0, None), (101, "Corvo Cycles", "Road", None, None, 1.0, None),
         (102, None, "Road", None, None, 1.0, None)],
    )
    products = retail.best_products(p)
    lines_ = {r.brand: r.num_orders for r in retail.brand_online_orders(s, o, l, products).collect()}
    orders_ = {r.brand: r.num_orders for r in retail.brand_online_distinct_orders(s, o, l, products).collect()}
    assert lines_ == {"Alder Bikes": 2, None: 1, "Corvo Cycles": 0}
    assert orders_ == {"Alder Bikes": 1, None: 1, "Corvo Cycles": 0}


def test_lapsed_customers_repeat_per_order_and_cutoff(spark):
    s, o, _, _ = frames(
        spark,
        [shopper(1, segment="Affluent Customer"), shopper(2, segment="Mass Customer"),
         shopper(3, segment="High Net Worth", car="No"), shopper(4, segment="High Net Worth")],
        [(10, 1, D(2018, 1, 1), True, "Cancelled"), (11, 1, D(2018, 6, 1), True, None),
         (12, 1, D(2017, 12, 31), True, "Cancelled"), (13, 1, D(2018, 6, 2), False, "Cancelled"),
         (20, 2, D(2018, 6, 1), True, "Cancelled"), (30, 3, D(2018, 6, 1), True, "Cancelled"),
         (40, 4, D(2018, 6, 1), True, "Approved")],
        [],
    )
    assert sorted(r.id for r in retail.lapsed_online_customers(s, o, as_of="2019-01-01").collect()) == [1, 1]
    without = sorted(r.id for r in retail.online_customers_without_approved(s, o, as_of="2019-01-01").collect())
    assert without == [1]


def test_monthly_revenue_groups_unknown_and_lineless_orders(spark):
    s, o, l, _ = frames(
        spark,
        [shopper(1, industry="n/a"), shopper(2, industry="IT")],
        [(10, 1, D(2017, 1, 5), True, "Approved"), (11, 99, D(2017, 1, 6), True, "Approved"),
         (12, 2, D(2017, 2, 1), True, "Approved"), (13, 2, D(2017, 2, 2), True, "Cancelled")],
        [(1, 10, 1, 1.0, 1.5, None), (2, 11, 1, -2.0, 1.25, None), (3, 13, 1, 1.0, 7.0, None)],
    )
    got = sorted(tuple(r) for r in retail.monthly_revenue_by_industry(s, o, l).collect())
    assert got == [("IT", 2017, 2, None), ("n\\a", 2017, 1, Decimal("-1.00"))]


def test_order_sequence_and_gaps(spark):
    s, o, _, _ = frames(
        spark,
        [shopper(1, "Ann", "Lee", title="Nurse"), shopper(2, "Ann", "Lee", title="Nurse"), shopper(3, "Solo")],
        [(10, 1, D(2017, 1, 1), True, "Approved"), (11, 1, D(2017, 1, 11), True, "Approved"),
         (12, 1, D(2017, 1, 11), True, "Approved"), (20, 2, D(2017, 3, 1), True, "Approved"),
         (21, 2, D(2017, 3, 1), True, "Approved"), (30, 3, D(2017, 1, 1), True, "Approved"),
         (40, 99, D(2017, 1, 1), True, "Approved"), (41, 99, D(2017, 2, 1), True, "Approved")],
        [],
    )
    assert [r.order_id for r in retail.repeat_customer_order(s, o).collect()] == [10, 20]
    assert [r.order_id for r in retail.second_customer_order(s, o).collect()] == [11, 21]
    assert [tuple(r) for r in retail.max_order_gap(s, o).collect()] == [("Ann", "Lee", "Nurse", 10)]
    per_id = sorted((r.customer_id, r.max_interval_days) for r in retail.max_order_gap_by_customer(s, o).collect())
    assert per_id == [(1, 10), (2, 0)]


def test_order_gaps_count_repeated_rows_once_and_shuffle_a_row_per_customer(spark):
    days = [D(2017, 1, 1) + dt.timedelta(day * day) for day in range(20)]
    once = (2, 2, D(2017, 5, 1), None, "Approved")
    orders = [(100 + i, 1, day, True, "Approved") for i, day in enumerate(days)] + [once, once, (3, 3, days[0], None, "Approved"), (3, 3, days[0], None, "Cancelled")]
    s, o, _, _ = frames(spark, [shopper(1), shopper(1), shopper(2), shopper(3, "G")], orders, [])
    assert sorted(tuple(r) for r in retail.max_order_gap(s, o).collect()) == [("F", "L", "Clerk", 37), ("G", "L", "Clerk", 0)]
    # whole orders never reach the shuffle
    assert "Window" not in retail.max_order_gap(s, o)._jdf.queryExecution().toString()
    per_id = sorted((r.customer_id, r.max_interval_days) for r in retail.max_order_gap_by_customer(s, o).collect())
    assert per_id == [(1, 37), (3, 0)]


def booking(bid, y, m, d, adults=2, children=0, we=1, wk=1, price=100.0, status="Not_Canceled",
            segment="Online", repeated=0):
    return (bid, adults, children, we, wk, "Meal 1", 0, "Room 1", 10, y, m, d, segment, repeated, 0, 0,
            price, 0, status)


def test_hotel_calendar_keys_and_occupancy(spark):
    b = spark.createDataFrame([
        booking("B1", 2018, 2, 29, adults=500),             # impossible date, more guests than capacity
        booking("B2", 2018, 12, 31, we=0, wk=0),             # zero nights
        booking("B3", 2018, 12, 30, we=1, wk=1, status="Canceled"),
        booking("B4", 2016, 12, 31, we=0, wk=2, adults=3),  # stay crosses into the range
    ], STAY_BOOKINGS)
    arrivals = {r.calendar_dt: (r.num_guests, r.proportion) for r in
                hotel.daily_arrival_occupancy(b, "2018-12-30", "2018-12-31").collect()}
    assert arrivals == {"2018-29-02": (500, 125.0), "2018-31-12": (2, 0.5), "2018-30-12": (2, 0.5),
                        "2016-31-12": (3, 0.75)}
    in_house = [(r.calendar_dt, r.num_guests) for r in hotel.daily_in_house_occupancy(b, "2017-01-01", "2017-01-02").collect()]
    assert in_house == [("2017-02-01", 0), ("2017-01-01", 3)]
    assert sorted(r.calendar_dt for r in hotel.observed_calendar(b).collect()) == [
        "2016-31-12", "2018-29-02", "2018-30-12", "2018-31-12"]
    log = {r.ID: r for r in hotel.load_booking_log(b).collect()}
    assert log["B1"].arrival_date is None and log["B4"].arrival_date == D(2016, 12, 31)
    assert log["B3"].confirmed is False and log["B2"].revenue == 0.0


def test_hotel_means_pivot_and_shares(spark):
    b = spark.createDataFrame([
        booking("A", 2018, 1, 1, we=1, wk=0, price=10.0, segment="Online"),
        booking("B", 2018, 1, 2, we=1, wk=1, price=None, segment="Corporate"),
        booking("C", 2018, 1, 3, we=0, wk=1, price=20.0, segment="Online", status="Canceled"),
        booking("D", 2018, 2, 1, we=1, wk=2, price=0.0, segment="Complementary", repeated=1),
        booking("E", 2018, 2, 2, we=0, wk=1, price=0.0, segment="Complementary", repeated=1),
    ], STAY_BOOKINGS)
    assert [tuple(r) for r in hotel.avg_nights_by_month(b).collect()] == [(2018, 1, 1.5), (2018, 2, 2.0)]
    pivot = {(r.year, r.month): r for r in hotel.segment_revenue_pivot(b).collect()}
    assert pivot[(2018, 1)].Online == 10.0 and pivot[(2018, 1)].Corporate == 0.0
    assert pivot[(2018, 2)].Complementary == 0.0 and pivot[(2018, 2)].Aviation == 0.0
    months = [tuple(r) for r in hotel.top_cancellation_months(b, 2018, 3).collect()]
    assert months == [(1, 33.333), (2, 0.0)]
    guests = {r.ID: (r.guest_revenue, r.proportion) for r in hotel.top_repeat_guests(b).collect()}
    assert guests == {"D": (0.0, None), "E": (0.0, None)}


def test_documents_slots_missing_fields_and_orphans(spark):
    films = spark.createDataFrame([
        ("m1", "One", 1945, ["Drama", "Comedy"], None, None, None, None, "movie", None),
        ("m2", "Two", 1946, ["Comedy", "Drama"], None, None, None, None, "movie", None),
        ("m3", "Three", 1947, [], None, None, None, None, "movie", None),
        ("m4", "Four", None, None, None, None, None, None, "movie", None),
    ], FILMS)
    comments = spark.createDataFrame([
        ("c2", "u", "e", "m1", None, dt.datetime(2000, 1, 1)),
        ("c1", "u", "e", "m1", "first", dt.datetime(2000, 1, 2)),
        ("c3", "v", "e", "missing", "x", dt.datetime(2000, 1, 3)),
    ], FILM_COMMENTS)
    cinemas = spark.createDataFrame([
        ("t1", 1, {"address": {"street1": "s", "city": "Bramport", "state": "NX", "zipcode": "1"}, "geo": None}),
        ("t2", 2, None),
        ("t3", 3, {"address": None, "geo": None}),
    ], CINEMAS)
    assert documents.count_by_first_genre(films, "Drama").first()["count"] == 1
    assert sorted(r.title for r in documents.movie_titles(films, ("Drama", "Comedy"), 1940, 1949).collect()) == ["One", "Two"]
    assert [r.text for r in documents.one_comment_by(comments, "u").collect()] == ["first"]
    assert documents.one_comment_by(comments, "nobody").count() == 0
    assert [r._id for r in documents.theaters_in(cinemas, "Bramport", "NX").collect()] == ["t1"]
    assert [tuple(r) for r in documents.top_commented_movies(films, comments).collect()] == [("One", 2)]
    attached = {r._id: [c._id for c in r.comments] for r in documents.films_with_comments(films, comments).collect()}
    assert attached == {"m1": ["c1", "c2"], "m2": [], "m3": [], "m4": []}
