"""Exact order statistics of groups of any size: running totals, quantiles and distribution gaps.

Values are counted first, so repeats cost nothing.  The distinct values are then range-partitioned:
every partition sums its own part of a group, and the few groups that span partitions get the totals
of the parts before.  No group is ever sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valuator.session import materialize

_PART = "_part"


def running_totals(df: DataFrame, groups: list[str], order: str, sums: list[str]) -> DataFrame:
    """``df`` with before_<column> for each of ``sums``: its total over the group's rows that come earlier.

    ``df`` has one row per group and value of ``order``; a null group is a group like any other.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = materialize(df.repartitionByRange(parts, *groups, order).withColumn(_PART, F.spark_partition_id()))
    totals = dealt.groupBy(_PART, *groups).agg(*(F.sum(c).alias(f"_{c}") for c in sums))
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        F.col(_PART).alias("_at"),
        *(F.col(g).alias(f"_group_{g}") for g in groups),
        *(F.sum(f"_{c}").over(earlier).alias(f"_carried_{c}") for c in sums),
    ).where(F.col(f"_carried_{sums[0]}").isNotNull())  # at most one group a partition continues from the one before
    same = F.col(_PART) == F.col("_at")
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_group_{g}"))
    within = Window.partitionBy(_PART, *groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    before = {f"before_{c}": F.coalesce(F.sum(c).over(within), F.lit(0)) + F.coalesce(F.col(f"_carried_{c}"), F.lit(0)) for c in sums}
    return dealt.join(F.broadcast(carried), same, "left").select(*df.columns, *(v.alias(k) for k, v in before.items()))


def exact_quantiles(df: DataFrame, groups: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Per group with a value: one column for each of ``shares``, its quantile.

    The quantile for q of n values is the value at place q * (n - 1), counted from 0 in ascending
    order, interpolated linearly between neighbours.  Null values are left out.
    """
    counted = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("_value")).agg(F.count("*").alias("_times"))
    placed = running_totals(counted, groups, "_value", ["_times"])
    sizes = counted.groupBy(*(F.col(g).alias(f"_of_{g}") for g in groups)).agg(F.sum("_times").alias("_size"))
    same = F.lit(True)
    for g in groups:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    ends = {}
    for name, share in shares.items():
        at = F.lit(share) * (F.col("_size") - 1)
        for side, place in (("low", F.floor(at)), ("high", F.ceil(at))):
            holds = (F.col("before__times") <= place) & (place < F.col("before__times") + F.col("_times"))
            ends[f"{name}_{side}"] = F.max(F.when(holds, F.col("_value")))
        ends[f"{name}_part"] = F.max(at - F.floor(at))
    found = placed.join(sizes, same).groupBy(*groups).agg(*(v.alias(k) for k, v in ends.items()))
    low, high, part = ({n: F.col(f"{n}_{x}") for n in shares} for x in ("low", "high", "part"))
    return found.select(*groups, *((low[n] + part[n] * (high[n] - low[n])).alias(n) for n in shares))


def largest_gaps(df: DataFrame, group: str, value: str, side: str) -> DataFrame:
    """Per ``group``: distance, the largest difference between two distribution functions.

    ``side`` (true or false) tells whose value it is.  The distance is 0 for equal distributions, 1 for
    disjoint ranges, and null when a side has no value; null values are left out.
    """
    count = {"_ours": F.count_if(F.col(side)), "_theirs": F.count_if(~F.col(side))}
    counted = df.where(F.col(value).isNotNull()).groupBy(group, F.col(value).alias("_value")).agg(*(c.alias(n) for n, c in count.items()))
    placed = running_totals(counted, [group], "_value", list(count))
    totals = counted.groupBy(group).agg(F.sum("_ours").alias("_our_rows"), F.sum("_theirs").alias("_their_rows"))
    ours = (F.col("before__ours") + F.col("_ours")) / F.nullif(F.col("_our_rows"), F.lit(0))
    theirs = (F.col("before__theirs") + F.col("_theirs")) / F.nullif(F.col("_their_rows"), F.lit(0))
    return placed.join(totals, group).groupBy(group).agg(F.max(F.abs(ours - theirs)).alias("distance"))
