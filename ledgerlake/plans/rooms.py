"""Giving every hotel stay a room, with as few rooms as possible.

A room type needs n rooms, the largest number of its stays that share a night.
Think of its free rooms as a queue: an arriving guest takes the room that has
been free the longest, a departing guest's room goes to the end.  Then the j-th
arrival takes fresh room j while j <= n, and after that the room left by
departure j - n.  So ranks among arrivals and among departures tell each stay who
had its room before, and following these links to a fresh room numbers all stays
at once, without going through a room type's stays one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.functions import date_from_parts
from ledgerlake.operators import running_total
from ledgerlake.session import work_root
from ledgerlake.sources import read_table


def confirmed_stays(bookings: DataFrame) -> DataFrame:
    """Confirmed bookings of at least one night with a possible arrival date; repeated rows are stays of their own."""
    arrival = date_from_parts("year", "month", "date")
    nights = F.col("weekend_nights") + F.col("week_nights")
    stays = bookings.where(F.col("status") == "Not_Canceled").select(
        "ID", "room_type", arrival.alias("arrival_date"), F.date_add(arrival, nights).alias("departure_date")
    )
    return stays.where("departure_date > arrival_date")


def rooms_needed(stays: DataFrame) -> DataFrame:
    """(room_type, rooms): the largest number of stays that share one night.

    Arrivals and departures are added up per day first, so the running sum of a
    room type passes over days, not stays.
    """
    changes = F.array(F.struct(F.col("arrival_date").alias("day"), F.lit(1).alias("n")), F.struct(F.col("departure_date").alias("day"), F.lit(-1).alias("n")))
    days = stays.select("room_type", F.explode(changes).alias("c")).groupBy("room_type", "c.day").agg(F.sum("c.n").alias("n"))
    guests = F.sum("n").over(Window.partitionBy("room_type").orderBy("day"))
    return days.select("room_type", guests.alias("guests")).groupBy("room_type").agg(F.max("guests").alias("rooms"))


def room_assignment(bookings: DataFrame) -> DataFrame:
    """Each stay with its dates and room_number, 1 to n for each room type without gaps.

    No two stays share a room on one night; a room can be taken again on the day
    of departure.
    """
    work_root(bookings.sparkSession)
    # numbered once: repeated rows must stay apart in all that follows
    stays = confirmed_stays(bookings).withColumns({"stay": F.monotonically_increasing_id(), "one": F.lit(1)}).checkpoint()
    ranked = running_total(stays, ["arrival_date", "stay"], "one", "arrived", group=["room_type"])
    ranked = running_total(ranked, ["departure_date", "stay"], "one", "left", group=["room_type"])
    kind = F.coalesce("room_type", F.lit("")).alias("kind"), F.col("room_type").isNull().alias("unknown")
    sized = rooms_needed(stays).select(*kind, "rooms")
    ranked = ranked.select("*", *kind).join(sized, ["kind", "unknown"]).checkpoint()

    fresh = F.col("arrived") < F.col("rooms")
    left = ranked.select("kind", "unknown", F.col("left").alias("turn"), F.col("stay").alias("before"))
    links = ranked.withColumn("turn", F.when(~fresh, F.col("arrived") - F.col("rooms")))
    found = links.where(fresh).select("stay", (F.col("arrived") + 1).alias("room"), F.lit(None).cast("long").alias("before"))
    links = found.unionByName(links.join(left, ["kind", "unknown", "turn"]).select("stay", F.lit(None).cast("long").alias("room"), "before")).checkpoint()
    # each step doubles the way back that is covered, so chains of k stays take log2(k) steps
    while not links.where("room IS NULL").isEmpty():
        known, open_links = links.where("room IS NOT NULL"), links.where("room IS NULL")
        earlier = links.select(F.col("stay").alias("before"), F.col("room").alias("room_before"), F.col("before").alias("two_before"))
        stepped = open_links.join(earlier, "before").select("stay", F.col("room_before").alias("room"), F.col("two_before").alias("before"))
        links = known.unionByName(stepped).checkpoint()
    return stays.join(links, "stay").select("ID", "room_type", "arrival_date", "departure_date", F.col("room").cast("int").alias("room_number"))


def room_assignment_job(spark: SparkSession, base: str) -> DataFrame:
    return room_assignment(read_table(spark, base, "stay_bookings"))
