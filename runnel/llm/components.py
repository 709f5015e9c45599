"""Connected groups of linked ids, labelled by their smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every id in the links ``(a, b)``: the smallest id reachable from it.

    Each round gives a node the smallest label among its neighbours and then
    the label of that label, so the number of rounds grows with the logarithm
    of a chain's length.  Each round's labels are written to the checkpoint
    folder: the plan stays short, and a lost executor repeats one round.  Ids
    without a link, or null, are not returned.
    """
    links = links.select("a", "b").where("a <> b")
    both = materialize(links.union(links.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
    while True:
        offers = both.join(labels, both.b == labels.node).select(F.col("a").alias("node"), "component")
        nearest = labels.union(offers).groupBy("node").agg(F.min("component").alias("near"))
        beyond = labels.select(F.col("node").alias("near"), F.col("component").alias("beyond"))
        new = materialize(nearest.join(beyond, "near").select("node", F.least("near", "beyond").alias("component")))
        if new.exceptAll(labels).isEmpty():
            return new
        labels = new
