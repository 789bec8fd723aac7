"""Connected components of a distributed graph, named by their smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blendstream.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (columns ``a`` and ``b``).

    Each round hangs every node's larger neighbours on its smallest neighbour,
    then its smaller ones; after a few rounds (their number grows with the logarithm
    of the graph) only stars around the smallest nodes are left.  Edges are
    rewritten, never multiplied, and no task holds a whole component.
    """
    pairs = written(edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .where(F.col("high") != F.col("low")).distinct(), "components")
    state = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("root"))
        larger = both.where(F.col("low") > F.col("high")).join(smallest, "high") \
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
        own = smallest.where(F.col("root") < F.col("high")).select("high", F.col("root").alias("low"))
        hung = larger.unionAll(own).distinct()
        roots = hung.groupBy("high").agg(F.min("low").alias("root"))
        smaller = hung.join(roots, "high").where(F.col("low") != F.col("root")) \
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
        pairs = written(smaller.unionAll(roots.select("high", F.col("root").alias("low"))).distinct(), "components")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")) \
        .unionAll(pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
