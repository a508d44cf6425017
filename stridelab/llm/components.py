"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelab.sources.storage import materialise



def _stars(edges: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest one, then every
    node's smaller neighbours: paths halve, and the components stay."""
    both = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = both.groupBy("node").agg(F.min("low").alias("least"))
    large = (both.where("low > node").join(least, "node")
             .select(F.col("low").alias("node"), F.least("least", "node").alias("low"))
             .where("node > low").distinct())
    least = large.groupBy("node").agg(F.min("low").alias("least"))
    return (large.join(least, "node").where("low > least")
            .select(F.col("low").alias("node"), F.col("least").alias("low"))
            .union(least.select("node", F.col("least").alias("low"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has two integer columns, in any order and with repeats; edges
    with a null end are ignored.  Returns ``node`` and ``component``.  The
    edges stay distributed; the number of passes grows with the logarithm of
    the longest path.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = materialise(edges.where(a != b)
                         .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct())
    seen = None
    while True:
        mark = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low")),
                         F.bit_xor(F.xxhash64("low", "node"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen, stars = mark, materialise(_stars(stars))
    return (stars.select("node", F.col("low").alias("component"))
            .union(stars.select("low", "low")).distinct())
