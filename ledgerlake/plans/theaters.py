"""The nearest other theater of every theater.

Places are points on a sphere, sorted into cubic cells.  Whatever lies within one
cell width of a place is in its own cell or a neighbouring one, so a place
that finds another one that near is done.  The others look again in cells four
times as wide.  The first cells are so small that none holds many places, and
those that still search in wide cells are far apart, so no step compares all with all.
The places of a first cell stay together in one row.  A place meets such rows, not
single places, and keeps the nearest of each, so no task holds or sorts all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import top_k_per_group
from ledgerlake.session import work_root
from ledgerlake.sources import read_table

RADIUS_KM = 6371.0
#: Cell widths are 2 to the power of minus these, on a sphere of radius 1.
_WIDEST, _SMALLEST = -1, 25


def located(theaters: DataFrame) -> DataFrame:
    """(theater_id, lon, lat) of theaters with two coordinates in range; one place has one pair of them."""
    point = F.col("location.geo.coordinates")
    rows = theaters.where(F.size(point) == 2).select(F.col("_id").alias("theater_id"), point[0].alias("lon"), point[1].alias("lat"))
    rows = rows.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90))
    lon = F.when(F.abs("lat") == 90, 0.0).when(F.col("lon") == -180, 180.0).otherwise(F.col("lon") + 0.0)
    return rows.select("theater_id", lon.alias("lon"), (F.col("lat") + 0.0).alias("lat"))


def _cell(width_power: int) -> list[Column]:
    """The three numbers of the cell of a place."""
    x, y = (F.cos(F.radians("lat")) * turn(F.radians("lon")) for turn in (F.cos, F.sin))
    return [F.floor(c * 2.0**width_power) for c in (x, y, F.sin(F.radians("lat")))]


def _cells_around(width_power: int) -> Column:
    """The cells on and around that of a place, without those that the sphere doesn't touch."""
    i, j, k = _cell(width_power)
    steps = (-1, 0, 1)
    cells = F.array(*[F.struct((i + a).alias("i"), (j + b).alias("j"), (k + c).alias("k")) for a in steps for b in steps for c in steps])
    # no corner of a cell is farther from its centre than 0.87 widths
    height = lambda cell: F.sqrt(sum(F.pow(cell[n] + 0.5, F.lit(2)) for n in "ijk"))
    return F.explode(F.filter(cells, lambda cell: F.abs(height(cell) - 2.0**width_power) < 0.9))


def _haversine(other: Column) -> Column:
    """The haversine of the angle between (lon, lat) and those of ``other``."""
    half = lambda name: F.pow(F.sin(F.radians(F.col(name) - other[name]) / 2), 2)
    return half("lat") + F.cos(F.radians("lat")) * F.cos(F.radians(other["lat"])) * half("lon")


def nearest_theaters(theaters: DataFrame, crowd: int = 64) -> DataFrame:
    """(theater_id, nearest_id, distance_km): ties go to the smallest id; theaters without a usable place are left out.

    ``crowd`` is the number of places that the first cells should not exceed.
    """
    work_root(theaters.sparkSession)
    rows = located(theaters).checkpoint()
    firsts = top_k_per_group(rows, ["lon", "lat"], [F.col("theater_id")], 2)
    places = firsts.groupBy("lon", "lat").agg(F.min("theater_id").alias("first"), F.max("theater_id").alias("second")).checkpoint()
    shared = rows.join(places.where("first < second"), ["lon", "lat"])
    together = F.when(F.col("theater_id") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    found = shared.select("theater_id", together.alias("nearest_id"), F.lit(0.0).alias("distance_km"))

    power = _WIDEST
    while power < _SMALLEST and (places.groupBy(*_cell(power)).count().agg(F.max("count")).first()[0] or 0) > crowd:
        power += 2
    searching = places.where("first = second").select("lon", "lat", F.col("first").alias("theater_id"))
    first = power
    place = F.struct(F.col("first").alias("id"), "lon", "lat")
    packs = places.groupBy(*[c.alias(n) for c, n in zip(_cell(power), "ijk")]).agg(F.collect_list(place).alias("places")).checkpoint()
    while True:
        # a cell of this width is made of whole first cells
        others = packs.select(F.struct(*[F.shiftright(n, first - power).alias(n) for n in "ijk"]).alias("cell"), "places")
        # many times as many rows as places: never to be held whole by each task, as a broadcast would
        pairs = searching.withColumn("cell", _cells_around(power)).join(others.hint("merge"), "cell")
        apart = F.filter("places", lambda other: other["id"] != F.col("theater_id"))
        near = F.array_min(F.transform(apart, lambda other: F.struct(_haversine(other).alias("h"), other["id"].alias("id"))))
        # unpacked, so that the places are not carried on into the sort for the groups
        found_near = pairs.select("theater_id", F.inline(F.array(near))).where("h IS NOT NULL")
        nearest = found_near.groupBy("theater_id").agg(F.min(F.struct("h", "id")).alias("best"))
        # a chord is twice the root of the haversine; one cell width is sure to be covered
        if power > _WIDEST:
            nearest = nearest.where(4 * F.col("best.h") <= 4.0**-power)
        nearest = nearest.checkpoint()
        distance = 2 * RADIUS_KM * F.asin(F.least(F.sqrt("best.h"), F.lit(1.0)))
        found = found.unionByName(nearest.select("theater_id", F.col("best.id").alias("nearest_id"), distance.alias("distance_km")))
        searching = searching.join(nearest, "theater_id", "left_anti").checkpoint()
        if power == _WIDEST or searching.isEmpty():
            return found
        power -= 2


def nearest_theaters_job(spark: SparkSession, base: str) -> DataFrame:
    return nearest_theaters(read_table(spark, base, "cinemas"))
