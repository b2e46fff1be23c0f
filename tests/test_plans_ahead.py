"""Rooms and demand: results that are open within laws, which made-up rows must keep."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

from ledgerlake.plans.baskets import product_demand_forecast
from ledgerlake.plans.rooms import room_assignment
from ledgerlake.schemas import ORDER_HEADERS, ORDER_LINES
from ledgerlake.sources import read_table


def _check_rooms(rows: list) -> None:
    nights, rooms = defaultdict(list), defaultdict(set)
    for r in rows:
        rooms[r.room_type].add(r.room_number)
        for day in range((r.departure_date - r.arrival_date).days):
            nights[r.room_type, r.arrival_date + dt.timedelta(day)].append(r.room_number)
    assert all(len(taken) == len(set(taken)) for taken in nights.values())
    for kind, numbers in rooms.items():
        most = max(len(taken) for (k, _), taken in nights.items() if k == kind)
        assert numbers == set(range(1, most + 1))


def test_no_two_stays_share_a_room_and_no_room_is_spare(spark):
    deal = random.Random(2)
    rows = [
        ("b", deal.choice(["single", "single", "double", None]), 2018, deal.randint(1, 3), deal.randint(1, 31), deal.randint(0, 2), deal.randint(0, 9), deal.choice(["Not_Canceled", "Not_Canceled", "Canceled"]))
        for _ in range(900)
    ]
    rows += rows[:50]  # repeated rows are stays of their own
    schema = "ID string, room_type string, year int, month int, date int, weekend_nights int, week_nights int, status string"
    found = room_assignment(spark.createDataFrame(rows, schema)).collect()
    possible = [r for r in rows if r[7] == "Not_Canceled" and r[5] + r[6] > 0 and not (r[3] == 2 and r[4] > 28)]
    assert len(found) == len(possible)
    _check_rooms(found)


def test_rooms_of_the_odd_booking_log(spark, odd_dir):
    _check_rooms(room_assignment(read_table(spark, odd_dir, "stay_bookings")).collect())


def test_forecasts_learn_only_from_earlier_months(spark):
    # made-up sales: product 1 steady at ten a month for 14 months, 2 returned only, 3 first sold in the last month
    days = [dt.date(2017 + m // 12, m % 12 + 1, 5) for m in range(14)]
    orders = [(m, 1, day, True, "Approved") for m, day in enumerate(days)] + [(99, 1, dt.date(2019, 1, 1), True, "Cancelled")]
    lines = [(m, m, 1, 10.0, 1.0, None) for m in range(13)] + [(20, 13, 1, 400.0, 1.0, None), (21, 3, 2, -4.0, 1.0, None), (22, 13, 3, 5.0, 1.0, None), (23, 99, 1, 9.0, 1.0, None)]
    frames = spark.createDataFrame(orders, ORDER_HEADERS), spark.createDataFrame(lines, ORDER_LINES)
    found = {(r.product_id, r.month): (r.forecast_units, r.actual_units) for r in product_demand_forecast(*frames).collect()}
    latest, coming = dt.date(2018, 2, 1), dt.date(2018, 3, 1)
    assert found == {(1, latest): (10.0, 400.0), (1, coming): (42.5, None), (2, latest): (0.0, 0.0), (2, coming): (0.0, None)}


def test_forecasts_beat_the_month_before(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    orders, lines = (read_table(spark, base, t).distinct() for t in ("order_headers", "order_lines"))
    rows = product_demand_forecast(orders, lines).where("actual_units IS NOT NULL").collect()
    month = rows[0].month
    before = (month - dt.timedelta(1)).replace(day=1)
    dated = orders.where("order_status = 'Approved'").selectExpr("order_id", "trunc(order_date, 'month') AS month").where(f"month = '{before}'")
    naive = {r.product_id: r.units for r in lines.join(dated, "order_id").groupBy("product_id").agg({"quantity": "sum"}).toDF("product_id", "units").collect()}
    error = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    assert error < sum(abs(naive.get(r.product_id, 0) - r.actual_units) for r in rows)
