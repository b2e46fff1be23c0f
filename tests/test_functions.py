"""Column helpers: exact truncation and rounding, ages, dates, labels."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import (
    NA_LABEL,
    age_years,
    date_from_parts,
    day_month_text,
    line_revenue,
    minus_one_year,
    na_label,
    null_if_tokens,
    ratio_half_up,
    split_and_index,
    truncate_decimal,
    truncated_mean,
)


def test_truncate_decimal_cuts_toward_zero(spark):
    df = spark.createDataFrame([(Decimal("1.239"),), (Decimal("-1.239"),), (None,)], "x decimal(10,3)")
    got = [r[0] for r in df.select(truncate_decimal("x")).collect()]
    assert got == [Decimal("1.23"), Decimal("-1.23"), None]


def test_truncated_mean_is_exact_for_large_counts(spark):
    # 1999999.99 / 2000000 = 0.999999995, which a six-place decimal division
    # would round to 1.000000 before truncation
    df = spark.createDataFrame([(Decimal("1999999.99"), 2000000), (Decimal("-7.00"), 3), (Decimal("5"), 0)],
                               "s decimal(38,2), n bigint")
    got = [r[0] for r in df.select(truncated_mean("s", "n")).collect()]
    assert got == [Decimal("0.99"), Decimal("-2.33"), None]


def test_ratio_half_up_rounds_halves_up(spark):
    df = spark.createDataFrame([(1, 8), (5, 2000), (2, 3), (-1, 8), (1, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(ratio_half_up("n", "d", 3)).collect()]
    assert got == [0.125, 0.003, 0.667, -0.125, None]


def test_line_revenue_rounds_float_price_to_cents(spark):
    # 71.49 as a float is 71.48999786...; the cent value is still 71.49
    df = spark.createDataFrame([(3.0, 71.49), (-2.0, 10.005)], "quantity double, item_list_price_at_sale float")
    got = [r[0] for r in df.select(line_revenue()).collect()]
    assert got == [Decimal("214.47"), Decimal("-20.02")]


def test_age_counts_completed_years_and_leap_birthdays(spark):
    rows = [
        (dt.date(1983, 1, 1), dt.date(2019, 1, 1), 36),
        (dt.date(1983, 1, 2), dt.date(2019, 1, 1), 35),
        (dt.date(2000, 2, 29), dt.date(2019, 2, 28), 18),
        (dt.date(2000, 2, 29), dt.date(2019, 3, 1), 19),
        (dt.date(2000, 2, 29), dt.date(2020, 2, 29), 20),
    ]
    df = spark.createDataFrame(rows, "dob date, as_of date, expected int")
    for r in df.select(age_years("dob", "as_of").alias("age"), "expected").collect():
        assert r.age == r.expected


def test_minus_one_year_moves_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 29),), (dt.date(2019, 1, 1),)], "d date")
    assert [r[0] for r in df.select(minus_one_year("d")).collect()] == [dt.date(2019, 2, 28), dt.date(2018, 1, 1)]


def test_day_month_text_and_date_from_parts(spark):
    df = spark.createDataFrame([(2018, 3, 5), (2018, 2, 29)], "y int, m int, d int")
    rows = df.select(day_month_text("y", "m", "d").alias("t"), date_from_parts("y", "m", "d").alias("dt")).collect()
    assert [(r.t, r.dt) for r in rows] == [("2018-05-03", dt.date(2018, 3, 5)), ("2018-29-02", None)]


def test_labels_tokens_and_split(spark):
    df = spark.createDataFrame([("n/a",), ("",), ("NaN",), ("x;y",), (None,)], "s string")
    cleaned = [r[0] for r in df.select(null_if_tokens("s")).collect()]
    assert cleaned == [None, None, None, "x;y", None]
    assert [r[0] for r in df.select(na_label("s")).collect()][-1] == NA_LABEL == "n\\a"
    assert df.select(split_and_index("s", ";", 1)).collect()[3][0] == "y"
    assert df.select(split_and_index(F.lit("a.b"), ".", 1)).first()[0] == "b"


def test_exact_helpers_match_python_decimal_on_random_cases(spark):
    import random
    from decimal import ROUND_DOWN, ROUND_HALF_UP

    rng = random.Random(7)
    rows = []
    for _ in range(3000):
        d = rng.choice([1, 2, 3, 4, 7, 8, 1000, 2000, 999983, rng.randint(1, 10**9)])
        n = rng.randint(-10**12, 10**12)
        rows.append((n, d))
    df = spark.createDataFrame(rows, "n bigint, d bigint")
    got = df.select(
        "n", "d",
        ratio_half_up("n", "d", 3).alias("r"),
        truncated_mean(F.col("n").cast("decimal(38,2)") / 100, "d").alias("t"),
    ).collect()
    for row in got:
        exact = Decimal(row.n) / Decimal(row.d)
        half_up = abs(exact).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP) * (1 if exact >= 0 else -1)
        assert row.r == float(half_up), (row.n, row.d)
        cents = (Decimal(row.n) / 100 / Decimal(row.d)).quantize(Decimal("0.01"), rounding=ROUND_DOWN)
        assert row.t == cents, (row.n, row.d)
