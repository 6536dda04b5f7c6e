"""Connected components of a large, sparse graph by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuator.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` (a, b) to one row per linked node: node, component (its smallest node).

    In each pass a node takes the smallest component among its own and its neighbours', then
    the component of that component; passes end when nothing changes.  Both steps are joins and
    partial aggregations, and each pass is checkpointed.
    """
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a <> b")
    both = materialize(both.distinct())
    found = materialize(both.groupBy("a").agg(F.min("b").alias("low")).selectExpr("a as node", "least(a, low) as component"))
    while True:
        near = both.join(found, both.b == found.node).groupBy("a").agg(F.min("component").alias("near"))
        hooked = found.join(near, found.node == near.a).selectExpr("node", "component as was", "least(component, near) as via")
        roots = found.selectExpr("node as root", "component as top")
        jumped = hooked.join(roots, F.col("via") == F.col("root"), "left")
        jumped = materialize(jumped.selectExpr("node", "least(via, coalesce(top, via)) as component", "was"))
        found = jumped.select("node", "component")
        if jumped.where("component <> was").isEmpty():
            return found
