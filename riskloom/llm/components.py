"""Connected components of a graph of links that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has columns a and b of one orderable type; direction, repeats and
    loops don't matter and rows with a null end are ignored.  Returns (node, component),
    one row per node that has a link to another one.

    Each round links every node's larger neighbours to its smallest one, then every
    node's neighbours below it to the smallest of those, until each component is a star
    around its smallest node.  The number of rounds grows with the logarithm of the
    longest path, nothing is collected, and the joins are of two shuffled sides, so Spark
    can split those of a node with very many links.
    """
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = stored(links, "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        lowest = stored(both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low"))
                        .select("at", F.least("at", "low").alias("low")), "lowest")
        links = (both.join(lowest, F.col("a") == F.col("at")).where("b > a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        links = stored(links, "links")
        lowest = stored(links.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("low")), "lowest")
        links = (links.join(lowest, F.col("a") == F.col("at"))
                 .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                         F.col("low").alias("b")).distinct())
        links = stored(links, "links")
        was, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
