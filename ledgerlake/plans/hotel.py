"""Hotel booking queries over the booking log, one row per booking.

The log is taken as it is: repeated rows count every time.  Nights are
weekend plus week nights, revenue is nights times the average room price,
and a confirmed booking has status ``Not_Canceled``.  Arrival dates arrive as
three integers that may form impossible dates such as 2018-02-29.

Means are rounded half up to three places from exact sums and counts: room
prices are taken as decimals with six places, so the rounding never depends
on binary fractions or on the order in which partial sums were combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import date_from_parts, day_month_text, ratio_half_up
from ledgerlake.operators import pivot_table, top_k
from ledgerlake.sources import read_table

CONFIRMED = "Not_Canceled"
CANCELED = "Canceled"
SEGMENTS = ("Aviation", "Complementary", "Corporate", "Offline", "Online")
MICRO = 10 ** 6


def read_bookings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stay_bookings")


def nights() -> Column:
    return F.col("weekend_nights") + F.col("week_nights")


def confirmed() -> Column:
    return F.col("status") == CONFIRMED


def revenue_micros() -> Column:
    """Revenue in millionths, as a whole decimal: nights x price (NULL price gives NULL)."""
    price = F.col("avg_room_price").cast("decimal(18,6)")
    return (nights().cast("decimal(10,0)") * price * F.lit(MICRO)).cast("decimal(38,0)")


def _sorted_days(df: DataFrame, descending: bool = True) -> DataFrame:
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in ("_y", "_m", "_d")]
    return df.orderBy(*cols)


def load_booking_log(bookings: DataFrame) -> DataFrame:
    """Each booking's ID, arrival date (NULL when the parts form no date), nights, revenue, confirmation."""
    return bookings.select(
        "ID",
        date_from_parts("year", "month", "date").alias("arrival_date"),
        nights().cast("int").alias("nights"),
        (nights().cast("double") * F.col("avg_room_price")).alias("revenue"),
        F.coalesce(confirmed(), F.lit(False)).alias("confirmed"),
    )


def avg_nights_by_month(bookings: DataFrame) -> DataFrame:
    """Mean nights of confirmed bookings per arrival (year, month)."""
    return (
        bookings.where(confirmed())
        .groupBy("year", "month")
        .agg(ratio_half_up(F.sum(nights()), F.count(F.lit(1)), 3).alias("avg_nights"))
        .orderBy("year", "month")
    )


def top_cancellation_months(bookings: DataFrame, year: int = 2018, k: int = 3) -> DataFrame:
    """The ``k`` months of ``year`` with the highest percentage of cancelled bookings.

    Ranked on the rounded percentage, ties by month.
    """
    rates = (
        bookings.where(F.col("year") == year)
        .groupBy("month")
        .agg(
            ratio_half_up(
                F.count_if(F.col("status") == CANCELED) * 100, F.count(F.lit(1)), 3
            ).alias("Cancel_proportion")
        )
    )
    return top_k(rates, [F.col("Cancel_proportion").desc(), F.col("month").asc()], k)


def avg_lead_time_by_month(bookings: DataFrame) -> DataFrame:
    """Mean lead time of confirmed bookings per arrival month, all years together."""
    return (
        bookings.where(confirmed())
        .groupBy("month")
        .agg(ratio_half_up(F.sum("lead_time"), F.count(F.lit(1)), 3).alias("avg_lead_time"))
        .orderBy("month")
    )


def segment_revenue_pivot(bookings: DataFrame, segments: Sequence[str] = SEGMENTS) -> DataFrame:
    """Mean confirmed revenue per (year, month), one column per market segment; 0 where empty.

    The segments are passed to the pivot, so no extra job discovers them.
    """
    pivoted = pivot_table(
        bookings.where(confirmed()).withColumn("_rev", revenue_micros()),
        ["year", "month"],
        "market_segment",
        segments,
        {"s": F.sum("_rev"), "n": F.count("_rev")},
    )
    means = [
        F.coalesce(
            ratio_half_up(F.col(f"{s}_s"), F.col(f"{s}_n") * F.lit(MICRO), 3), F.lit(0.0)
        ).alias(s)
        for s in segments
    ]
    return pivoted.select("year", "month", *means).orderBy("year", "month")


def top_repeat_guests(bookings: DataFrame, k: int = 5) -> DataFrame:
    """Repeat-guest booking IDs with the highest revenue, and each one's share of all of it.

    Every status counts.  The share's denominator is a scalar subquery over
    all repeat-guest revenue, evaluated once.
    """
    per_id = (
        bookings.where(F.col("repeated_guest") == 1)
        .groupBy("ID")
        .agg(F.sum(revenue_micros()).alias("_rev"))
    )
    total = per_id.agg(F.sum("_rev")).scalar()
    top = top_k(per_id, [F.col("_rev").desc_nulls_last(), F.col("ID").asc()], k)
    return top.select(
        "ID",
        ratio_half_up(F.col("_rev"), F.lit(MICRO), 3).alias("guest_revenue"),
        ratio_half_up(F.col("_rev") * 100, total, 3).alias("proportion"),
    )


def _calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every day of [start, end] as (year, month, day) integers."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("_day")
    )
    return days.select(
        F.year("_day").alias("_y"), F.month("_day").alias("_m"), F.dayofmonth("_day").alias("_d")
    )


def daily_arrival_occupancy(
    bookings: DataFrame, start: str = "2017-01-01", end: str = "2018-12-31", capacity: int = 400
) -> DataFrame:
    """Guests arriving per day and their percentage of ``capacity``; any status.

    Rows: every calendar day of the range plus every arrival key outside it,
    impossible dates included (the join is on the integer parts).  Newest
    first.
    """
    arrivals = bookings.groupBy(
        F.col("year").alias("_y"), F.col("month").alias("_m"), F.col("date").alias("_d")
    ).agg(F.sum(F.col("n_adults") + F.col("n_children")).alias("_g"))
    days = _calendar(bookings.sparkSession, start, end)
    joined = days.join(arrivals, ["_y", "_m", "_d"], "full")
    guests = F.coalesce(F.col("_g"), F.lit(0)).cast("bigint")
    return _sorted_days(
        joined.select(
            "_y", "_m", "_d",
            day_month_text("_y", "_m", "_d").alias("calendar_dt"),
            guests.alias("num_guests"),
            (guests * 100.0 / capacity).alias("proportion"),
        )
    ).drop("_y", "_m", "_d")


def daily_in_house_occupancy(
    bookings: DataFrame, start: str = "2017-01-01", end: str = "2018-12-31", capacity: int = 400
) -> DataFrame:
    """Guests staying each night of [start, end] and their percentage of ``capacity``.

    A confirmed booking with nights > 0 and a valid arrival date d stays the
    nights d .. d + nights - 1.  Each stay adds its guests on arrival and
    removes them on departure; the per-day changes are summed (one row per
    distinct day, combined on the map side) and a running sum over the days
    gives the guests in house.  That running sum orders at most one row per
    day of the log's span, so its single task is bounded by the calendar,
    not by the number of bookings.
    """
    spark = bookings.sparkSession
    stays = bookings.where(confirmed() & (nights() > 0)).select(
        date_from_parts("year", "month", "date").alias("_arr"),
        nights().alias("_n"),
        (F.col("n_adults") + F.col("n_children")).alias("_g"),
    ).where(F.col("_arr").isNotNull())
    changes = stays.select(F.col("_arr").alias("_day"), F.col("_g").alias("_delta")).unionByName(
        stays.select(F.date_add("_arr", F.col("_n")).alias("_day"), (-F.col("_g")).alias("_delta"))
    )
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("_day"),
        F.lit(0).alias("_delta"),
    )
    per_day = changes.unionByName(days).groupBy("_day").agg(F.sum("_delta").alias("_delta"))
    running = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_house = per_day.withColumn("_guests", F.sum("_delta").over(running)).where(
        F.col("_day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    guests = F.col("_guests").cast("bigint")
    return in_house.orderBy(F.col("_day").desc()).select(
        F.date_format("_day", "yyyy-dd-MM").alias("calendar_dt"),
        guests.alias("num_guests"),
        (guests * 100.0 / capacity).alias("proportion"),
    )


def observed_calendar(bookings: DataFrame) -> DataFrame:
    """Distinct arrival (year, month, day) of the log as ``yyyy-dd-MM`` text, impossible dates kept."""
    return (
        bookings.select("year", "month", "date")
        .distinct()
        .select(day_month_text("year", "month", "date").alias("calendar_dt"))
    )


def booking_pace(bookings: DataFrame) -> DataFrame:
    """How far ahead each arrival month fills: confirmed bookings and nights made at least so many days before.

    One row per arrival month and lead time that occurs in it.  Every log row
    counts, also on impossible days.  Rows are added up per month and lead time
    first, so the running sums pass over at most one row for each lead time.
    """
    confirmed = bookings.where(F.col("status") == "Not_Canceled")
    made = confirmed.groupBy("year", "month", F.col("lead_time").alias("days_before")).agg(
        F.count(F.lit(1)).alias("_bookings"), F.sum(F.col("weekend_nights") + F.col("week_nights")).alias("_nights")
    )
    month = Window.partitionBy("year", "month")
    earlier = month.orderBy(F.col("days_before").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = made.select(
        "year", "month", "days_before",
        F.sum("_bookings").over(earlier).alias("bookings"),
        F.sum("_nights").over(earlier).alias("nights"),
        F.sum("_bookings").over(month).alias("_all"),
    )
    return summed.withColumn("booked_share", 100 * F.col("bookings") / F.col("_all")).drop("_all")


# --------------------------------------------------------------------------
# Entry points over a folder of raw tables
# --------------------------------------------------------------------------


def load_booking_log_job(spark: SparkSession, base: str) -> DataFrame:
    return load_booking_log(read_bookings(spark, base))


def avg_nights_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    return avg_nights_by_month(read_bookings(spark, base))


def top_cancellation_months_job(spark: SparkSession, base: str) -> DataFrame:
    return top_cancellation_months(read_bookings(spark, base))


def avg_lead_time_by_month_job(spark: SparkSession, base: str) -> DataFrame:
    return avg_lead_time_by_month(read_bookings(spark, base))


def segment_revenue_pivot_job(spark: SparkSession, base: str) -> DataFrame:
    return segment_revenue_pivot(read_bookings(spark, base))


def top_repeat_guests_job(spark: SparkSession, base: str) -> DataFrame:
    return top_repeat_guests(read_bookings(spark, base))


def daily_arrival_occupancy_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_arrival_occupancy(read_bookings(spark, base))


def daily_in_house_occupancy_job(spark: SparkSession, base: str) -> DataFrame:
    return daily_in_house_occupancy(read_bookings(spark, base))


def observed_calendar_job(spark: SparkSession, base: str) -> DataFrame:
    return observed_calendar(read_bookings(spark, base))


def booking_pace_job(spark: SparkSession, base: str) -> DataFrame:
    return booking_pace(read_table(spark, base, "stay_bookings"))
