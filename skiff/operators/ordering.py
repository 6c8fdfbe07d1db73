"""Exact ranks within groups that may be very large.

``Window.partitionBy(key)`` sends a whole group to one task, so one key holding
a third of all rows becomes one task sorting a third of the data.  Instead:

1. range-partition on (key, order...) and sort within partitions: a large
   group is spread over consecutive partitions, each holding a contiguous run;
2. per partition, rank rows within each key run (over Arrow batches,
   carrying the running count across batches);
3. only keys that span several partitions need an offset (the rows of that key
   in earlier partitions); such keys are at most the first and last key of each
   partition, so the offset table has at most two rows per partition and is
   broadcast by construction.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiff.session import cut_lineage


def rank_within(df: DataFrame, key: str, order: Sequence[str], partitions: int | None = None, ties: Sequence[str] = ()) -> DataFrame:
    """Add ``rank`` (1-based, ascending ``order``) within each ``key`` group; ties broken by order only.

    ``order`` must make rows of one key distinct for the rank to be a total order. Long values, as whole texts, can be
    left to ``ties``: these columns order only what is equal so far, within tasks, and are then dropped.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order]).sortWithinPartitions(key, *order, *ties).drop(*ties)
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField("_pid", T.IntegerType()), T.StructField("_local", T.LongType())]
    )

    def local_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last_key, last_count = None, 0
        for b in batches:
            n = b.num_rows
            if not n:
                continue
            keys = b[key]
            new = np.ones(n, bool)
            new[1:] = pc.fill_null(pc.not_equal(keys[1:], keys[:-1]), True).to_numpy(zero_copy_only=False)
            start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
            local = np.arange(1, n + 1) - start
            if last_key is not None and keys[0].as_py() == last_key:
                local[start == 0] += last_count
            last_key, last_count = keys[n - 1].as_py(), int(local[-1])
            added = [pa.array(np.full(n, pid, np.int32)), pa.array(local)]
            yield pa.RecordBatch.from_arrays([*b.columns, *added], [*b.schema.names, "_pid", "_local"])

    # Materialised once, so the partition ids the offsets refer to stay fixed.
    ranked = cut_lineage(ranged.mapInArrow(local_ranks, schema))
    counts = ranked.groupBy("_pid", key).agg(F.max("_local").alias("_cnt"))
    spanning = counts.groupBy(key).agg(F.count(F.lit(1)).alias("_parts")).where(F.col("_parts") > 1)
    boundary = counts.join(spanning.select(key), key, "left_semi")
    w = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = boundary.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).select("_pid", key, "_offset")
    out = ranked.join(F.broadcast(offsets), ["_pid", key], "left")
    return out.withColumn("rank", (F.col("_local") + F.coalesce("_offset", F.lit(0))).cast("long")).drop(
        "_pid", "_local", "_offset"
    )
