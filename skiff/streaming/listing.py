"""Streams over listing records and log lines.

Every stream is checkpointed, so a restart resumes from the last committed
batch.  De-duplication uses Spark's state store with no watermark: repeats
may arrive arbitrarily late, so keys are kept for the life of the stream
(use the RocksDB state store provider for large key sets).  Aggregates whose
result is a small grid (root x hour, job x hour) are kept in complete mode and
published as a snapshot per batch, named by batch id, so a replayed batch
rewrites its own snapshot instead of adding a second one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skiff.functions.times import parse_rfc3339, utc_hour


def read_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and _is_file(path):
        # A dataset stored as one file: stream the folder that holds it, that file only.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(path: str) -> bool:
    from pyarrow import fs as pafs

    from skiff.sources.snapshots import _fs

    fs, base = _fs(path)
    return fs.get_file_info(base).type == pafs.FileType.File


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def epoch_snapshot_writer(root: str):
    """foreachBatch sink writing each batch's full result as ``<root>/epoch-<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/epoch-{epoch_id:020d}")

    return write


def latest_epoch(spark: SparkSession, root: str, schema: str) -> DataFrame:
    from pyarrow import fs as pafs

    from skiff.sources.snapshots import _fs

    fs, base = _fs(root)
    infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    names = sorted(i.base_name for i in infos if i.base_name.startswith("epoch-"))
    for n in reversed(names):
        if fs.get_file_info(f"{base}/{n}/_SUCCESS").type == pafs.FileType.File:
            return spark.read.parquet(f"{root}/{n}")
    return spark.createDataFrame([], schema)


def dedup_listing(stream: DataFrame) -> DataFrame:
    """Distinct listing rows: a row equal in (file_id, listed_at) to an earlier one is a repeat."""
    return stream.dropDuplicates(["file_id", "listed_at"])


def start_dedup(stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    w = (
        dedup_listing(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    w = w.trigger(availableNow=True) if available_now else w
    return w.start(out_path)


def activity_frames(stream: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows per root-hour over distinct rows, distinct items per root-hour) as streaming aggregates."""
    hour = utc_hour(F.col("listed_at")).alias("window_start")
    rows = (
        dedup_listing(stream)
        .groupBy("root_id", hour)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    items = (
        stream.select("root_id", hour, "file_id")
        .dropDuplicates(["root_id", "window_start", "file_id"])
        .groupBy("root_id", "window_start")
        .agg(F.count(F.lit(1)).alias("items"))
    )
    return rows, items


def start_complete(agg: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(epoch_snapshot_writer(root))
        .trigger(availableNow=True)
        .start()
    )


def log_line_hash(df: DataFrame) -> F.Column:
    """A digest of the whole line, so de-duplication state holds 64 characters per line."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in df.columns])), 256)


def monitor_frame(stream: DataFrame) -> DataFrame:
    lines = stream.withColumn("_line", log_line_hash(stream)).dropDuplicates(["_line"])
    files = lines.where(F.col("event").isin("file_result", "file_failed"))
    hour = utc_hour(parse_rfc3339(F.col("log_time"))).alias("hour")
    return files.groupBy("job_id", hour).agg(
        F.count(F.when((F.col("event") == "file_result") & (F.col("status") == "uploaded"), 1)).alias("uploads"),
        F.count(F.when((F.col("event") == "file_result") & ~F.col("status").eqNullSafe("uploaded"), 1)).alias("skips"),
        F.count(F.when(F.col("event") == "file_failed", 1)).alias("failures"),
    )
