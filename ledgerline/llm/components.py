"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sinks.paths import shared_root


def connected(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b): node, component (the least node it is connected with).

    Every round links each node's larger neighbours, then its smaller ones, to the least
    node around; the links form stars after a number of rounds that grows with the
    logarithm of the longest chain.  Each round is checkpointed.
    """
    shared_root(links.sparkSession)
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low")).withColumn("low", F.least("low", "node"))
        large = both.where(F.col("to") > F.col("node")).join(least, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        large = large.where("node != to").distinct()
        least = large.groupBy("node").agg(F.min("to").alias("low"))
        small = large.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("to")), F.struct(F.col("to").alias("node"), F.col("low").alias("to")))).alias("e"))
        edges = small.select("e.*").where("node != to").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.hash("node", "to").cast("long"))).first()
        if state == before:
            return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())
        before = state
