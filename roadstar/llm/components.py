"""Connected components of a graph of numbered nodes, by alternating stars.

Each step replaces a node's links by links to the smallest node it can see,
so a component shrinks to one star around its smallest member in a number of
steps that grows with the logarithm of its diameter.  All work is joins and
minima by node; nothing is gathered on the driver except a change count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstar.llm.tables import store


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours to the smallest one; ``larger`` picks which neighbours move.

    ``links`` has (u, v) with u > v.  The large star moves the larger
    neighbours of every node, the small star the node itself and the smaller ones.
    """
    if larger:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        moved = both.where("v > u").join(least, "u", "left").select("v", F.coalesce("m", "u").alias("m"))
        return moved.toDF("u", "v").distinct()
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u")
    tied = moved.where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return tied.unionByName(least.toDF("u", "v")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``' two columns.

    The component is the smallest node that can be reached.  Links to oneself
    and repeated links change nothing; without links the result is empty, and
    rows with a null end are ignored.
    """
    u, v = links.columns
    links = links.select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).where(F.col(u).isNotNull() & F.col(v).isNotNull() & (F.col(u) != F.col(v)))
    current, before = store(links.distinct(), "links"), None
    while True:
        totals = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if totals == before or totals[0] == 0:
            break
        before = totals
        current = store(_star(_star(current, larger=True), larger=False), "links")
    ends = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return ends.unionByName(current.select(F.col("v").alias("node"), F.col("v").alias("component"))).distinct()
