"""Make the bucket match a job's source: copy what is missing or changed, delete what the job no longer selects.

A run has two phases. The first copies, to every key that the job's files map to, the last of its files,
unless the object there already describes that very file. Only when all copies have ended does the second phase delete
objects that this job alone has in its ledger and that no file maps to any more. An object stays if a
file that it once came from could not be copied, so no file is ever without a copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators import content, ledger as ledger_ops
from skiff.operators.select import ORDER
from skiff.plans.config import JobOptions
from skiff.plans.sync import TARGET_BYTES_PER_TASK, job_files
from skiff.sources import snapshots


@dataclass
class MirrorOutput:
    """Where the run left its tables: an outcome per key, and the new ledger (none after a dry run).

    Outcomes are ``kept``, ``copied``, ``replaced`` and ``failed`` for wanted keys, ``deleted`` and ``retained`` for others.
    """

    outcomes: str
    ledger: str | None


def _same_text(a: str, b: str):
    """Equal, where nothing and an empty text are the same."""
    return F.nullif(F.col(a).cast("string"), F.lit("")).eqNullSafe(F.nullif(F.col(b).cast("string"), F.lit("")))


def wanted_objects(files: DataFrame, target: DataFrame) -> DataFrame:
    """For each key of ``files``: its owner (the last file), whether an object is there (``present``) and is the owner's (``kept``)."""
    fields = [*ORDER, "modified_time", "size"]
    owners = files.groupBy("target_key").agg(F.max(F.struct(*fields)).alias("o")).select("target_key", "o.*")
    objects = target.select(
        F.col("object_key").alias("target_key"), F.lit(True).alias("present"),
        *[F.col(f"meta.{c}").alias(f"meta_{c}") for c in ("file_id", "modified_time", "size")],
    )
    same = F.col("present") & _same_text("meta_file_id", "file_id") & _same_text("meta_modified_time", "modified_time") & _same_text("meta_size", "size")
    no = F.lit(False)
    return owners.join(objects, "target_key", "left").select("target_key", *fields, F.coalesce("present", no).alias("present"), F.coalesce(same, no).alias("kept"))


def surplus_objects(target: DataFrame, ledger: DataFrame, wanted: DataFrame, failed: DataFrame, job_id: str) -> DataFrame:
    """Objects that no file maps to and only this job has in its ledger: ``retained`` if a ``failed`` file was once copied there."""
    own = F.col("job_id") == job_id
    keys = ledger.groupBy("target_key").agg(F.bool_and(own).alias("alone")).where("alone").select("target_key")
    there = target.select(F.col("object_key").alias("target_key")).join(keys, "target_key", "left_semi").join(wanted, "target_key", "left_anti")
    needed = ledger.where(own).join(failed.select("file_id"), "file_id", "left_semi").select("target_key", F.lit("retained").alias("outcome")).distinct()
    return there.join(needed, "target_key", "left").select("target_key", F.coalesce("outcome", F.lit("deleted")).alias("outcome"))


def _delete(keys: DataFrame, store) -> DataFrame:
    """Delete ``keys`` in tasks; a key that can't be deleted is ``retained``."""

    def delete(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            outcomes = []
            for key in batch["target_key"]:
                try:
                    store.delete(key)
                    outcomes.append("deleted")
                except Exception:  # a failed deletion fails its key only; the outcome says so
                    outcomes.append("retained")
            yield pd.DataFrame({"target_key": batch["target_key"], "outcome": outcomes})

    return keys.select("target_key").mapInPandas(delete, "target_key string, outcome string")


def mirror_run(
    spark: SparkSession, catalog: DataFrame, ledger: DataFrame, target: DataFrame, payloads: DataFrame, opts: JobOptions, store,
    out_dir: str, ledger_root: str | None = None, walked: DataFrame | None = None,
) -> MirrorOutput:
    """One mirroring run of a job. Its limit and its options about existing and unchanged files don't apply.

    ``target`` is the bucket's inventory with the metadata of its objects (``object_key``, ``meta``). A dry run reports the same
    outcomes, as far as they don't depend on the writes, and changes nothing.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    wanted = kept(wanted_objects(job_files(catalog, opts, limit=None, walked=walked), target), "wanted")
    checked = kept(content.copy_checks(wanted.where("NOT kept"), payloads), "checked")
    due = checked.where("copy_error IS NULL")
    if opts.dry_run:
        written = due.select("target_key", F.lit(None).cast("string").alias("etag"), F.lit(None).cast("string").alias("write_error"))
    else:
        total = due.agg(F.coalesce(F.sum("content_bytes"), F.lit(0)).alias("b")).first()["b"]
        parts = max(opts.concurrency or 1, math.ceil(total / TARGET_BYTES_PER_TASK))
        copies = content.write_objects(content.with_bytes(due, payloads, parts), store, opts.metadata_prefix, opts.encryption())
        written = kept(copies, "written").select("target_key", "etag", "write_error")
    outcome = (
        F.when(F.coalesce("copy_error", "write_error").isNotNull(), F.lit("failed")).when(F.col("present"), F.lit("replaced")).otherwise(F.lit("copied"))
    )
    copied = kept(checked.join(written, "target_key", "left").withColumn("outcome", outcome), "copied")

    # All copies have ended: their outcomes are stored.
    surplus = kept(surplus_objects(target, ledger, wanted, copied.where("outcome = 'failed'"), opts.job_id), "surplus")
    if not opts.dry_run:
        surplus = kept(surplus.where("outcome = 'retained'").unionByName(_delete(surplus.where("outcome = 'deleted'"), store)), "deleted")
    rows = [wanted.where("kept").select("target_key", "file_id", F.lit("kept").alias("outcome")), copied.select("target_key", "file_id", "outcome")]
    every = rows[0].unionByName(rows[1]).unionByName(surplus.select("target_key", F.lit(None).cast("string").alias("file_id"), "outcome"))
    kept(every, "outcomes")
    published = None
    if ledger_root is not None and not opts.dry_run:
        done = copied.withColumn("status", F.when(F.col("outcome") != "failed", F.lit("uploaded")))
        gone = surplus.where("outcome = 'deleted'").select("target_key", F.lit(opts.job_id).alias("job_id"))
        entries = ledger_ops.uploaded_entries(done, opts.job_id)
        published = snapshots.publish(ledger_ops.upsert(ledger, entries).join(gone, ["job_id", "target_key"], "left_anti"), ledger_root)
    return MirrorOutput(f"{out_dir}/outcomes", published)
