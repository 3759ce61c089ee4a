"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node next to it.  Each
    component ends as a star around its smallest node.  A step never holds a
    node's neighbours together: it takes their minimum and joins it back.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).withColumn("least", F.least("node", "least"))
        links = (both.where("to > node").join(least, "node")
                 .select(F.col("to").alias("node"), F.col("least").alias("to")).distinct())
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        down = links.join(least, "node")
        links = staged(down.select(F.col("to").alias("node"), F.col("least").alias("to")).where("node <> to")
                       .unionByName(least.select("node", F.col("least").alias("to"))).distinct(), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select("node", F.col("to").alias("component")).unionByName(
                links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct())
        before = now
