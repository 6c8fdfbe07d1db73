"""Incremental ingestion as a stream.

Listing records of one job's root arrive as a stream.  Each micro-batch
(``foreachBatch``):

1. keeps the job's rows (not folders, not trashed, valid size, name passes the
   globs) and the newest row per file_id within the batch;
2. compares them with the state, which holds the newest ``listed_at`` ever
   accepted per file: older rows are ignored however late they arrive;
3. copies the accepted rows whose fingerprint (modified time, size) is new
   and whose file has exactly one distinct payload, to the flattened key
   (prefix + the name's last segment), overwriting;
4. adds its files' new state as a change set whose version is the batch id.

A batch reads the state of its own files only, as *earlier* batches left it, so replaying a batch
after a crash writes the same version again; object writes are idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.functions.globs import glob_filter
from skiff.functions.keys import key_flat
from skiff.operators import content
from skiff.plans.config import JobOptions
from skiff.session import cut_lineage
from skiff.sources.deltas import ChangeTable
from skiff.sources.listing import is_folder, parse_size, size_is_valid

STATE_SCHEMA = (
    "file_id string, modified_time string, size bigint, listed_at timestamp, target_key string, copied boolean"
)


def job_rows(stream: DataFrame, opts: JobOptions) -> DataFrame:
    return stream.where(
        (F.col("root_id") == opts.root_id)
        & ~is_folder()
        & ~F.col("trashed")
        & size_is_valid(F.col("size"))
        & glob_filter(F.col("name"), opts.include, opts.exclude)
    ).select(
        "file_id",
        "name",
        "modified_time",
        parse_size(F.col("size")).alias("size"),
        "listed_at",
    )


def _state(spark: SparkSession, state_root: str) -> ChangeTable:
    return ChangeTable(spark, state_root, STATE_SCHEMA, ["file_id"])


def batch_step(opts: JobOptions, payloads: DataFrame, store, state_root: str):
    def step(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = _state(spark, state_root)
        newest = cut_lineage(
            batch.groupBy("file_id").agg(F.max_by(F.struct("name", "modified_time", "size", "listed_at"), F.col("listed_at")).alias("r")).select("file_id", "r.*")
        )
        prev = state.read(before=epoch_id, among=newest).select(
            "file_id",
            F.col("listed_at").alias("_p_at"),
            F.col("modified_time").alias("_p_time"),
            F.col("size").alias("_p_size"),
            F.col("copied").alias("_p_copied"),
        )
        same_fp = (
            F.coalesce(F.col("_p_copied"), F.lit(False))
            & F.col("_p_time").eqNullSafe(F.col("modified_time"))
            & F.col("_p_size").eqNullSafe(F.col("size"))
        )
        accepted = cut_lineage(
            newest.join(prev, "file_id", "left")
            .where(F.col("_p_at").isNull() | (F.col("listed_at") > F.col("_p_at")))
            .select("file_id", "name", "modified_time", "size", "listed_at", key_flat(F.lit(opts.prefix), F.col("name")).alias("target_key"), same_fp.alias("copied"))
        )
        # Only payloads of new fingerprints are read: once for their digests, once more for the copy.
        due = accepted.where("NOT copied").select("*", F.col("name").alias("path"), F.lit(1).alias("depth"))
        due = cut_lineage(content.copy_checks(due, payloads))
        # One write per key: files of a batch that flatten to the same key share its outcome.
        winners = content.with_bytes(content.winners_per_key(due.where("copy_error IS NULL")), payloads)
        written = cut_lineage(content.write_objects(winners, store, opts.metadata_prefix, opts.encryption()))
        done = due.where("copy_error IS NULL").join(written.where("write_error IS NULL"), "target_key", "left_semi").select("file_id", F.lit(True).alias("_done"))
        changed = accepted.join(done, "file_id", "left").withColumn("copied", F.col("copied") | F.coalesce("_done", F.lit(False)))
        state.change(changed, version=epoch_id)

    return step


def start_sync_stream(stream: DataFrame, opts: JobOptions, payloads: DataFrame, store, state_root: str, checkpoint: str):
    return (
        job_rows(stream, opts)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_step(opts, payloads, store, state_root))
        .trigger(availableNow=True)
        .start()
    )


def ledger(spark: SparkSession, state_root: str) -> DataFrame:
    """The stream's ledger: counted files that were copied."""
    return _state(spark, state_root).read().where("copied").select("file_id", "modified_time", "size", "listed_at", "target_key")
