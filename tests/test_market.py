"""Running totals, quantiles, distribution gaps and market operators on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuator.operators import neighbours, running

SHARES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def test_quartiles_are_interpolated_in_groups_of_any_size(spark):
    rng = random.Random(3)
    groups = {"few": [500.0, 100.0, 300.0, 200.0], None: [7.0], "many": [float(rng.randint(0, 900)) for _ in range(5000)], "none": [None]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    frame = spark.createDataFrame(rows, "g string, v double")
    found = {r["g"]: tuple(r)[1:] for r in running.exact_quantiles(frame, ["g"], "v", SHARES).collect()}
    assert found["few"] == (175.0, 250.0, 350.0) and found[None] == (7.0, 7.0, 7.0) and "none" not in found
    assert found["many"] == pytest.approx(tuple(np.quantile(groups["many"], list(SHARES.values()))))


def test_gap_between_distributions(spark):
    pairs = {
        "equal": ([1, 2, 2, 3], [3, 2, 1, 2] * 50, 0.0),
        "apart": (range(1000), range(2000, 2100), 1.0),
        "tied": ([1, 1, 1, 2], [1, 2, 2, 2], 0.5),
        "one side": ([1, 2], [None], None),
    }
    rows = [(n, None if v is None else float(v), ours) for n, (a, b, _) in pairs.items() for ours, side in ((True, a), (False, b)) for v in side]
    frame = spark.createDataFrame(rows, "feature string, value double, ours boolean")
    found = {r["feature"]: r["distance"] for r in running.largest_gaps(frame, "feature", "value", "ours").collect()}
    assert found == {n: want for n, (_, _, want) in pairs.items()}
    swapped = running.largest_gaps(frame.withColumn("ours", ~frame.ours), "feature", "value", "ours")
    assert {r["feature"]: r["distance"] for r in swapped.collect()} == found


def test_remote_places_open_few_squares_of_a_town(spark):
    rng = random.Random(6)
    places = [(47.5 + rng.uniform(-0.04, 0.04), -122.3 + rng.uniform(-0.04, 0.04)) for _ in range(4000)]
    places += [(47.0, 179.9999), (47.0, -179.9999), (89.9999, 10.0), (-90.0, 0.0)]
    remote = [places[0], (0.5, -122.3), (47.5, 12.0), (46.9, -122.0), (47.0, 180.0), (90.0, -170.0), (-90.0, 180.0)]
    houses = [(i, *p, float(i), 1.0) for i, p in enumerate(places)]
    houses = spark.createDataFrame(houses, "house_id long, lat double, long double, sqft_living double, sqft_lot double")
    asked = spark.createDataFrame([(i, 0, 0, *p) for i, p in enumerate(remote)], "request_id long, seq int, id long, lat double, long double")

    def metres(a: tuple[float, float], b: tuple[float, float]) -> int:
        h = math.sin(math.radians(a[0] - b[0]) / 2) ** 2
        h += math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2
        return round(2 * 6371000 * math.asin(math.sqrt(min(h, 1.0))))

    def pairs(found) -> list[list[tuple[int, int]]]:
        rows = found.collect()
        return [sorted((r["distance_m"], r["house_id"]) for r in rows if r["request_id"] == i) for i in range(len(remote))]

    want = [sorted((metres(p, h), j) for j, h in enumerate(places) if j)[:15] for p in remote]
    assert pairs(neighbours.nearest_by_squares(asked, houses, 15)) == want
    assert pairs(neighbours.nearest_houses(asked, houses, 15)) == want
    opened = neighbours.squares_in_reach(asked.where("request_id in (1, 2, 3)"), houses, 15)
    assert opened.groupBy("request_id").count().agg(F.max("count")).first()[0] < 1000
    assert len(neighbours.nearest_houses(asked, houses.limit(9), 15).where("request_id = 1").collect()) == 8
