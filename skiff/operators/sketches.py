"""Estimates and samples for capacity planning and review.

- distinct counts: distinct 64-bit hashes of the values, of all columns in one pass;
- quantiles: ``percentile_approx`` (Greenwald-Khanna summaries merged per group);
- heavy hitters: an exact grouped count (it combines map-side, so it is one
  pass whatever the skew) filtered at a share of all rows;
- stratified samples: the k lowest seeded hashes per group; no group is gathered whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def approx_distinct(columns: dict[str, DataFrame]) -> DataFrame:
    """One row with the number of distinct values per named single-column frame (nulls ignored).

    Values are compared by 64-bit hashes, so only those are shuffled, once for all frames.
    """
    hashed = [df.where(F.col(df.columns[0]).isNotNull()).select(F.lit(k).alias("name"), F.xxhash64(df.columns[0]).alias("hash")) for k, df in columns.items()]
    seen = reduce(DataFrame.unionByName, hashed).distinct()
    return seen.agg(*[F.count(F.when(F.col("name") == k, 1)).alias(k) for k in columns])


def size_quantiles(files: DataFrame, group: str = "mime_type", accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.col("size"), [0.5, 0.9, 0.99], accuracy)
    g = files.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return g.select(
        group,
        F.col("n").cast("bigint"),
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def heavy_hitters(values: DataFrame, column: str, share: float = 0.0075) -> DataFrame:
    """Values whose count is at least ``share`` of all rows, with exact counts."""
    counts = values.groupBy(column).agg(F.count(F.lit(1)).alias("count"))
    total = values.count()
    return counts.where(F.col("count") >= F.lit(share * total))


def stratified_sample(rows: DataFrame, group: str, key: str, k: int, seed: int) -> DataFrame:
    """Exactly min(k, n) rows of each group, uniformly without replacement, fixed by ``seed``.

    Spark keeps the first ``k`` rows of each group within every task before they are shuffled.
    """
    w = Window.partitionBy(group).orderBy("_r", key)
    scored = rows.withColumn("_r", F.xxhash64(F.lit(seed), F.col(key)))
    return scored.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= k).drop("_n", "_r")
