"""Connected components of a large link table, by alternating star contractions.

Each round replaces every node's links by links to its smallest neighbour, first
seen from the smaller and then from the larger end, until all nodes point to the
smallest node of their component. The number of rounds grows with the logarithm
of the longest chain. Only joins and minima per node are used, so a hub with very
many links is no single task's work and nothing is gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.llm.common import stored


def _settled(links: DataFrame) -> bool:
    """Whether every node either points to one root or is a root."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("points")).unionByName(links.select(F.col("b").alias("node"), F.lit(None).cast("int").alias("points")))
    # A pointing node has one row; a root has only null ones.
    return not ends.groupBy("node").agg(F.count("points").alias("points"), F.count(F.lit(1)).alias("rows")).where("points > 0 AND rows > 1").limit(1).count()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Links with a null end and links of a node to itself are ignored.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = stored(ordered.distinct(), "links")
    while not _settled(now):
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        outer = stored(both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b")), "links")
        least = outer.groupBy("a").agg(F.min("b").alias("m"))
        inner = outer.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = stored(inner.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
