"""Move the objects of moved or renamed files to the keys that their files have now.

A file that only moved keeps its content, so a sync skips it and its object stays at the old key. This run copies
such objects within the bucket, without reading the source. Old objects are deleted only when all copies have ended, and only if
no other ledger entry, of any job, names their key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators import ledger as ledger_ops
from skiff.operators.changes import detect_changes, first_per_key, job_ledger
from skiff.operators.select import ORDER, limit_files
from skiff.plans.config import JobOptions
from skiff.plans.sync import job_files
from skiff.session import cut_lineage
from skiff.sources import snapshots


@dataclass
class RelocationOutput:
    """Where the run left its tables: an outcome per file, and the new ledger (none after a dry run).

    Outcomes are ``moved``, ``blocked`` (the new key is taken), ``lost`` (the old key has no object of the file) and
    ``failed`` (the bucket refused the copy; the old object stays).
    """

    outcomes: str
    ledger: str | None


def displaced_files(files: DataFrame, ledger: DataFrame, limit: int | None = None) -> DataFrame:
    """Unchanged files whose object lies at none of their keys: ``old_key``, ``new_key`` and the first path.

    ``files`` are all files that a job selects. ``limit`` says how many of them, in the job's order, may move.
    """
    entries = ledger.select("file_id", F.col("target_key").alias("old_key"))
    unchanged = detect_changes(limit_files(files, limit), ledger).where("unchanged").groupBy("file_id").agg(
        F.min_by(F.struct("depth", "path", F.col("target_key").alias("new_key")), F.struct("depth", "path")).alias("first")
    )
    at_home = files.select("file_id", F.col("target_key").alias("old_key"))
    return unchanged.join(entries, "file_id").select("file_id", "old_key", "first.*").join(at_home, ["file_id", "old_key"], "left_anti")


def planned_moves(displaced: DataFrame, target: DataFrame) -> DataFrame:
    """Add ``outcome``. Of several files that would move to one key, the first in the job's order does."""
    objects = target.select(F.col("object_key").alias("old_key"), F.col("meta.file_id").alias("file_id"), F.lit(True).alias("found"))
    taken = target.select(F.col("object_key").alias("new_key"), F.lit(True).alias("taken"))
    rows = displaced.join(objects, ["old_key", "file_id"], "left").join(taken, "new_key", "left")
    rivals = first_per_key(rows.where("found"), "new_key")
    late = F.struct(*ORDER) != F.col("_first")
    outcome = F.when(F.col("found").isNull(), "lost").when(F.col("taken") | late, "blocked").otherwise("moved")
    return rows.join(rivals, "new_key", "left").select(*ORDER, "old_key", "new_key", outcome.alias("outcome"))


def _copied(moves: DataFrame, store) -> DataFrame:
    """Copy the objects in tasks; a copy that fails fails its file only."""

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            etags, outcomes = [], []
            for old, new in zip(batch["old_key"], batch["new_key"], strict=True):
                try:
                    etags.append(store.copy(old, new))
                    outcomes.append("moved")
                except FileNotFoundError:  # deleted since the inventory was taken
                    etags.append(None)
                    outcomes.append("lost")
                except Exception:  # the outcome says so, and the old object stays
                    etags.append(None)
                    outcomes.append("failed")
            yield batch[["file_id", "old_key", "new_key"]].assign(outcome=outcomes, etag=etags)

    rows = moves.select("file_id", "old_key", "new_key")
    return rows.mapInPandas(copy, "file_id string, old_key string, new_key string, outcome string, etag string")


def _delete(keys: DataFrame, store) -> None:
    def delete(rows) -> None:
        for row in rows:
            store.delete(row.old_key)

    keys.select("old_key").foreachPartition(delete)


def relocate_objects(
    spark: SparkSession, catalog: DataFrame, ledger: DataFrame, target: DataFrame, opts: JobOptions, store, out_dir: str, ledger_root: str
) -> RelocationOutput:
    """One relocating run of a job. A dry run reports what would move and changes nothing.

    ``target`` is the bucket's inventory with the metadata of its objects (``object_key``, ``meta``). The new ledger is published
    before old objects are deleted, so an entry always names an object that is there.
    """

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    own = job_ledger(ledger, opts.job_id)
    files = cut_lineage(job_files(catalog, opts, limit=None))
    plan = kept(planned_moves(displaced_files(files, own, opts.limit), target), "plan")
    columns = ["file_id", "old_key", "new_key", "outcome"]
    if opts.dry_run:
        kept(plan.select(*columns), "outcomes")
        return RelocationOutput(f"{out_dir}/outcomes", None)
    copied = kept(_copied(plan.where("outcome = 'moved'"), store), "copied")
    kept(plan.where("outcome != 'moved'").select(*columns).unionByName(copied.select(*columns)), "outcomes")

    # All copies have ended: their outcomes are stored.
    moved = copied.where("outcome = 'moved'")
    entries = own.drop("target_key", "etag").join(moved.select("file_id", F.col("new_key").alias("target_key"), "etag"), "file_id")
    after = ledger_ops.upsert(ledger, entries)
    published = snapshots.publish(after, ledger_root)
    named = spark.read.parquet(published).select(F.col("target_key").alias("old_key"))
    _delete(moved.join(named, "old_key", "left_anti"), store)
    return RelocationOutput(f"{out_dir}/outcomes", published)
