"""A repeat-sales price index: the market's level from houses sold more than once.

Each pair of consecutive sales of a house says how far the level moved between two months.  Pairs are
summed per pair of months, so what the least-squares fit needs is as small as the calendar, however
many sales there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuator import schema as S
from valuator.operators.market import sale_date
from valuator.operators.ranking import label_value


def month_pairs(sales: DataFrame) -> DataFrame:
    """Per two months (earlier, later): pairs, the consecutive sales of a house in them, and total, the sum
    of their log price ratios.

    A house's sales of one day count once, at the last loaded price, then the highest.
    """
    price = label_value(S.LABEL)
    usable = sales.select("id", sale_date().alias("day"), "loaded_at", price.alias("price"))
    usable = usable.where(F.col("day").isNotNull() & (F.col("price") > 0) & (F.col("price") < float("inf")))
    daily = usable.groupBy("id", "day").agg(F.max_by("price", F.struct("loaded_at", "price")).alias("price"))
    before = Window.partitionBy("id").orderBy("day")  # a house has at most one row a day
    moves = daily.select(
        F.trunc(F.lag("day").over(before), "month").alias("earlier"),
        F.trunc("day", "month").alias("later"),
        (F.log("price") - F.log(F.lag("price").over(before))).alias("move"),
    )
    return moves.where("earlier < later").groupBy("earlier", "later").agg(F.count("*").alias("pairs"), F.sum("move").alias("total"))


def fit_levels(pairs: list[tuple]) -> list[tuple]:
    """(month, pairs, index) per month of ``pairs`` (earlier, later, pairs, total), by month.

    The levels minimise the squared errors of all pairs; the earliest month has index 100.  A month that
    no chain of pairs links to it has no index.
    """
    months = sorted({m for row in pairs for m in row[:2]})
    place = {m: i for i, m in enumerate(months)}
    normal, moves = np.zeros((len(months), len(months))), np.zeros(len(months))
    for earlier, later, count, total in pairs:
        a, b = place[earlier], place[later]
        normal[[a, b], [a, b]] += count
        normal[[a, b], [b, a]] -= count
        moves[[a, b]] += (-total, total)
    linked, fresh = set(), {0} if months else set()
    while fresh:
        linked |= fresh
        fresh = {int(j) for i in fresh for j in np.flatnonzero(normal[i])} - linked
    free = sorted(linked - {0})
    levels = dict(zip(free, np.linalg.solve(normal[np.ix_(free, free)], moves[free]), strict=True)) | {0: 0.0}
    return [(m, int(normal[i, i]), float(100 * np.exp(levels[i])) if i in levels else None) for m, i in place.items()]
