"""Nearest theaters against comparing all pairs, on made-up places."""

from __future__ import annotations

import math
import random

from pyspark.sql.classic.dataframe import DataFrame

from ledgerlake.plans.theaters import nearest_theaters

SCHEMA = "_id string, location struct<geo struct<coordinates array<double>>>"


def _km(a, b):
    (x, p), (y, q) = (tuple(map(math.radians, c)) for c in (a, b))
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((x - y) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_remote_crowded_and_shared_places(spark):
    deal = random.Random(4)
    points = [(179.9, -17.0), (-179.8, -17.2), (0.0, 90.0), (120.0, 90.0), (77.0, -89.0), (-180.0, 5.0), (180.0, 5.0)]
    points += [(13.4 + deal.random() / 1000, 52.5 + deal.random() / 1000) for _ in range(250)]  # a crowd
    points += [(deal.uniform(-180, 180), deal.uniform(-90, 90)) for _ in range(60)] + [(2.0, 48.0)] * 4
    rows = [(f"t{i:03}", ((list(p),),)) for i, p in enumerate(points)]
    unusable = [("u1", ((None,),)), ("u2", (([200.0, 0.0],),)), ("u3", (([1.0],),)), ("u4", None), ("u5", (([1.0, None],),)), ("u6", (([1.0, 2.0, 3.0],),))]
    found = {r.theater_id: r for r in nearest_theaters(spark.createDataFrame(rows + unusable, SCHEMA), crowd=20).collect()}
    assert set(found) == {i for i, _ in rows}
    for (name, _), place in zip(rows, points):
        others = [(_km(place, q), other) for (other, _), q in zip(rows, points) if other != name]
        nearest = min(others)[0]
        assert abs(found[name].distance_km - nearest) < 1e-6
        assert found[name].nearest_id == min(other for km, other in others if km <= nearest + 1e-9)


def test_a_single_theater_has_no_neighbour(spark):
    assert nearest_theaters(spark.createDataFrame([("a", (([1.0, 2.0],),))], SCHEMA)).collect() == []
    assert nearest_theaters(spark.createDataFrame([], SCHEMA)).collect() == []


def test_places_are_compared_without_a_row_for_each_pair(spark, monkeypatch):
    """A place meets whole cells: what is grouped has one row for each cell near it, not one for each place."""
    joined = []
    plain = DataFrame.join

    def join(self, other, on=None, how=None):
        found = plain(self, other, on, how)
        if on == "cell":
            joined.append(found)
        return found

    monkeypatch.setattr(DataFrame, "join", join)
    deal = random.Random(5)
    rows = [(f"t{i:03}", (([13 + deal.random() / 10, 52 + deal.random() / 10],),)) for i in range(300)]
    assert nearest_theaters(spark.createDataFrame(rows, SCHEMA), crowd=64).count() == 300
    assert joined and joined[0].count() <= 300 * 27
