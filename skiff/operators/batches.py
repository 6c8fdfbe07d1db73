"""Balanced copy batches.

Files sharing a destination key must be copied by one task (the last one in
order wins), so the unit of assignment is the key.  Keys are sorted by their
bytes, largest first, numbered by many tasks and dealt
to batches in snake order (0..B-1, then B-1..0, ...), which keeps batch totals
within about one key's size of each other without any single-task step.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.operators.ordering import rank_within

TARGET_BATCH_BYTES = 256 * 1024 * 1024


def copy_batches(uploads: DataFrame, min_batches: int = 1, target_bytes: int = TARGET_BATCH_BYTES) -> DataFrame:
    """Assign each upload row a ``batch``; rows of one target_key share a batch."""
    spark = uploads.sparkSession
    per_key = uploads.groupBy("target_key").agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("key_bytes"),
        F.count(F.lit(1)).alias("key_files"),
    )
    total = per_key.agg(F.coalesce(F.sum("key_bytes"), F.lit(0)).alias("t"), F.count(F.lit(1)).alias("k")).first()
    if total["k"] == 0:
        return spark.createDataFrame(
            [],
            "batch int, target_key string, file_id string, path string, size bigint, key_bytes bigint, batch_bytes bigint",
        )
    b = max(min_batches, math.ceil(total["t"] / target_bytes), 1)
    b = min(b, total["k"])
    largest_first = per_key.select("target_key", "key_bytes", (-F.col("key_bytes")).alias("_order"), F.lit(0).alias("_all"))
    keys = rank_within(largest_first, "_all", ["_order", "target_key"]).withColumn("idx", F.col("rank") - 1)
    rnd = F.floor(F.col("idx") / b)
    pos = F.col("idx") % b
    keys = keys.withColumn("batch", F.when(rnd % 2 == 0, pos).otherwise(F.lit(b - 1) - pos).cast("int"))
    batch_bytes = keys.groupBy("batch").agg(F.sum("key_bytes").cast("bigint").alias("batch_bytes"))
    return (
        uploads.select("target_key", "file_id", "path", F.col("size").cast("bigint").alias("size"))
        .join(keys.select("target_key", "key_bytes", "batch"), "target_key")
        .join(batch_bytes, "batch")
        .select("batch", "target_key", "file_id", "path", "size", "key_bytes", "batch_bytes")
    )
