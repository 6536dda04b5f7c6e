"""The nearest houses of a place, however far they are.

Places are searched in widening circles: a place with enough houses within the circle is settled, as
none outside can be nearer.  Circles around a remote place would take in whole towns at once, so the few
places still open after three circles are searched by squares of the map instead: from the number of
houses in each square follows how far the nearest can be, and only squares within that reach are opened.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valuator.operators.market import DEGREE_M, EARTH_RADIUS_M, circle_holding, distance_m, nearest_within
from valuator.session import written

REQUEST = ["request_id", "seq"]
# Sides of the squares, in thousandths of a degree; each holds a hundred of the next.
SIDES = (10_000, 1000, 100, 10, 1)


def house_areas(sales: DataFrame) -> DataFrame:
    """Each house by its last loaded row with a place and both areas: house_id, lat, long, sqft_living, sqft_lot."""
    areas = ["sqft_living", "sqft_lot", "lat", "long"]
    usable = sales.select("id", "loaded_at", *areas).where("lat between -90 and 90 and long between -180 and 180")
    for area in areas[:2]:
        usable = usable.where(F.col(area).isNotNull() & ~F.isnan(area))
    last = F.max(F.struct("loaded_at", *areas)).alias("_last")
    return usable.groupBy(F.col("id").alias("house_id")).agg(last).select("house_id", *(f"_last.{c}" for c in areas))


def _square(side: int) -> list[Column]:
    return [F.floor(F.floor(F.col(c) * 1000) / side).alias(name) for c, name in (("lat", "_row"), ("long", "_column"))]


def squares_in_reach(requests: DataFrame, houses: DataFrame, count: int) -> DataFrame:
    """Each request with the smallest squares (_row, _column) that may hold one of its ``count`` nearest houses.

    Ever smaller squares are opened.  One with more than ``count`` houses proves that enough lie no farther
    than its far end (_reach, in metres), and squares that begin beyond that are left out.
    """
    visits = requests.withColumns({"_reach": F.lit(4 * EARTH_RADIUS_M), "_row": F.lit(0), "_column": F.lit(0)})
    for side in SIDES:
        parent = [F.floor(F.col(c) / 10) if side < SIDES[0] else F.lit(0) for c in ("_row", "_column")]
        squares = houses.groupBy(*_square(side)).agg(F.count("*").alias("_houses"))
        squares = squares.select(parent[0].alias("_row"), parent[1].alias("_column"), F.struct("_row", "_column", "_houses").alias("_in"))
        middle = [(F.col(f"_in.{c}") + 0.5) * side / 1000 for c in ("_row", "_column")]
        away = distance_m(F.col("lat"), F.col("long"), F.least(middle[0], F.lit(90.0)), middle[1])
        # No place in a square is farther from its middle than half its diagonal; distances are rounded.
        half = math.sqrt(0.5) * DEGREE_M * side / 1000 + 2
        enough = F.min(F.when(F.col("_in._houses") > count, F.col("_away") + half)).over(Window.partitionBy(*REQUEST))
        visits = visits.join(squares, ["_row", "_column"]).withColumn("_away", away)
        visits = visits.withColumn("_reach", F.least("_reach", enough)).where(F.col("_away") - half <= F.col("_reach"))
        visits = visits.select(*requests.columns, "_reach", "_in._row", "_in._column")
    return visits


def nearest_by_squares(requests: DataFrame, houses: DataFrame, count: int) -> DataFrame:
    """The ``count`` nearest houses of each request, looked for in the squares within its reach only."""
    placed = houses.select("*", *_square(SIDES[-1])).withColumnsRenamed({"lat": "_lat", "long": "_long"})
    near = squares_in_reach(requests, houses, count).join(placed, ["_row", "_column"]).where("id <> house_id")
    near = near.withColumn("distance_m", distance_m(F.col("lat"), F.col("long"), F.col("_lat"), F.col("_long")))
    nearest = Window.partitionBy(*REQUEST).orderBy("distance_m", "house_id")
    return near.where("distance_m <= _reach").withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)


def nearest_houses(requests: DataFrame, houses: DataFrame, count: int = 15) -> DataFrame:
    """The ``count`` nearest houses of each request (request_id, seq, id, lat, long), or all if there are fewer.

    Columns: request_id, seq, distance_m and the columns of ``houses``.  A request's own house does not
    count, and ties go to the smaller house id.
    """
    asked = written(requests.select(*REQUEST, "id", "lat", "long"), "place-requests")
    houses = written(houses.where("house_id is not null"), "placed-houses")
    widest = 16 * circle_holding(houses, 2 * count)
    near = nearest_within(asked, houses, count, widest, F.col("id") != F.col("house_id"), 2 * count)
    settled = near.where(F.col("rank") == count).select(*REQUEST)
    remote = written(nearest_by_squares(asked.join(settled, REQUEST, "left_anti"), houses, count), "remote-houses")
    columns = [*REQUEST, "distance_m", *houses.columns]
    return near.join(settled, REQUEST, "left_semi").select(*columns).unionByName(remote.select(*columns))
