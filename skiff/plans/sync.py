"""A job's sync: selection, plan, preview and the copying run.

A run has three barriers, each a write to shared storage so that lazy
re-evaluation can never repeat a side effect:

1. the plan is written once, then read back (copying must not re-plan
   against a bucket it is changing);
2. copy outcomes are written once (a retried stage must not copy again
   through a recomputed lineage; each object write is itself atomic);
3. results, the one-row summary and a new ledger snapshot are published.

Dry runs stop after the plan: no objects, no ledger.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators import content, ledger as ledger_ops
from skiff.operators.changes import job_ledger, plan_actions
from skiff.operators.select import limit_files, select_files, with_target_keys
from skiff.operators.tree import walk, starts_frame
from skiff.plans.config import JobOptions
from skiff.session import cut_lineage
from skiff.sources import snapshots
from skiff.sources.deltas import ChangeTable
from skiff.sources.keyed import heads

STATUSES = ("uploaded", "skipped_unchanged", "skipped_exists", "dry_run", "failed")
RESULT_COLUMNS = ["file_id", "path", "depth", "target_key", "status", "modified_time", "size", "etag", "error"]
TARGET_BYTES_PER_TASK = 128 * 1024 * 1024


def job_walk(catalog: DataFrame, opts: JobOptions, walked: DataFrame | None = None) -> DataFrame:
    """The walk rows of the job's root.

    ``walked`` may hold rows of a walk from many roots at once (with
    ``start_id``), shared by several jobs; the job takes its root's rows.
    """
    if walked is None:
        spark = catalog.sparkSession
        return walk(catalog, starts_frame(spark, [opts.root_id]), opts.recursive).rows().drop("start_id")
    rows = walked.where(F.col("start_id") == opts.root_id)
    if not opts.recursive:
        rows = rows.where(F.col("depth") == 1)
    return rows.drop("start_id")


def job_selection(catalog: DataFrame, opts: JobOptions, walked: DataFrame | None = None) -> DataFrame:
    """select_files of the job: its walk, minus folders, kept by its globs."""
    return select_files(job_walk(catalog, opts, walked), opts.include, opts.exclude)


def job_files(
    catalog: DataFrame, opts: JobOptions, limit: int | None = ..., walked: DataFrame | None = None
) -> DataFrame:
    """The job's selected files after its limit, with destination keys."""
    n = opts.limit if limit is ... else limit
    return with_target_keys(limit_files(job_selection(catalog, opts, walked), n), opts.prefix, opts.preserve_path)


def shared_walk(catalog: DataFrame, jobs: list[JobOptions]) -> DataFrame:
    """One recursive walk from every root the jobs name, materialised once."""
    spark = catalog.sparkSession
    roots = sorted({j.root_id for j in jobs})
    return cut_lineage(walk(catalog, starts_frame(spark, roots), True).rows())


def sync_plan(
    catalog: DataFrame,
    ledger: DataFrame,
    target: DataFrame,
    opts: JobOptions,
    dry_run: bool | None = None,
    walked: DataFrame | None = None,
    files: DataFrame | None = None,
) -> DataFrame:
    """One action per selected (file_id, path), compared with the ledger as it was. ``files`` are the job's files, if they are known."""
    return plan_actions(
        job_files(catalog, opts, walked=walked) if files is None else files,
        job_ledger(ledger, opts.job_id),
        target,
        skip_if_unchanged=opts.skip_if_unchanged,
        keep_existing=opts.keep_existing,
        dry_run=opts.dry_run if dry_run is None else dry_run,
    )


def sync_preview(plan: DataFrame) -> DataFrame:
    """Files, distinct keys and bytes per action of a plan."""
    return plan.groupBy("action").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_distinct("target_key").alias("distinct_keys"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
    )


@dataclass
class RunOutput:
    """Where a run left its tables."""

    results: str
    summary: str
    plan: str
    ledger: str | None
    written: str | None
    uploads: str | None = None

    def read_results(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.results)


class RunFailed(RuntimeError):
    """Raised by a run with ``stop_on_error`` after its successes are committed."""


def _summary(results: DataFrame, job_id: str) -> DataFrame:
    return results.agg(
        F.count(F.lit(1)).alias("discovered"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failures"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES],
    ).select(F.lit(job_id).alias("job_id"), "*")


def copy_and_report(
    spark: SparkSession,
    plan: DataFrame,
    payloads: DataFrame,
    store,
    opts: JobOptions,
    out_dir: str,
) -> DataFrame:
    """Copy the plan's uploads and return one result row per plan row."""
    uploads_path = f"{out_dir}/uploads"
    content.copy_checks(plan.where(F.col("action") == "upload"), payloads).write.parquet(uploads_path)
    uploads = spark.read.parquet(uploads_path)  # digests are computed once
    winners = content.winners_per_key(uploads.where(F.col("copy_error").isNull()))
    total = winners.agg(F.coalesce(F.sum("content_bytes"), F.lit(0)).alias("b")).first()["b"]
    parts = max(opts.concurrency or 1, math.ceil(total / TARGET_BYTES_PER_TASK))
    written_path = f"{out_dir}/written"
    to_write = content.with_bytes(winners, payloads, parts)
    content.write_objects(to_write, store, opts.metadata_prefix, opts.encryption()).write.parquet(written_path)
    written = spark.read.parquet(written_path)
    return outcomes(plan, uploads, written)


def outcomes(plan: DataFrame, uploads: DataFrame, written: DataFrame, job: tuple[str, ...] = ()) -> DataFrame:
    """One result row per plan row, from the checks before the copy and the writes. ``job`` names the plan's job column, if it has one."""
    row = [*job, "file_id", "path"]
    own_etag = F.concat(F.lit('"'), F.col("content_md5"), F.lit('"'))
    # Files that share a key share the outcome of its one write.
    outcome = (
        uploads.select(*row, "target_key", "copy_error", own_etag.alias("_own_etag"))
        .join(written.select("target_key", "write_error", F.struct("file_id", "path").alias("_held"), "etag"), "target_key", "left")
        .withColumn("etag", F.when(F.col("_held") == F.struct("file_id", "path"), F.col("etag")))
        .drop("target_key", "_held")
    )
    j = plan.join(outcome, row, "left")
    is_up = F.col("action") == "upload"
    err = F.when(is_up, F.coalesce("copy_error", "write_error"))
    status = F.when(~is_up, F.col("action")).when(err.isNotNull(), F.lit("failed")).otherwise(F.lit("uploaded"))
    etag = F.when(is_up & err.isNull(), F.coalesce("etag", "_own_etag"))
    return j.select(
        *job,
        "file_id",
        "path",
        F.col("depth").cast("int").alias("depth"),
        "target_key",
        status.alias("status"),
        "modified_time",
        F.col("size").cast("bigint").alias("size"),
        etag.alias("etag"),
        err.alias("error"),
    )


def sync_run(
    spark: SparkSession,
    catalog: DataFrame,
    ledger: DataFrame,
    target: DataFrame,
    payloads: DataFrame,
    opts: JobOptions,
    store,
    out_dir: str,
    ledger_root: str | None = None,
    stop_on_error: bool = False,
    walked: DataFrame | None = None,
    known: DataFrame | None = None,
) -> RunOutput:
    """One complete run of one job (see the module docstring).

    ``ledger`` is the ledger of all jobs as it was before the run; the new
    snapshot published under ``ledger_root`` keeps other jobs' entries.
    ``known`` may hold the keys (``object_key``) in the bucket; without it, a store that can be listed is listed.
    """
    known, files = known_objects(spark, target, store, [opts]) if known is None else known, None
    if opts.keep_existing:  # the plan reads both twice: to compare each file, and to settle which one gets a free key
        files = cut_lineage(job_files(catalog, opts, walked=walked))
        if not hasattr(store, "listing"):  # ask for the job's own keys one by one
            there = heads(files.select(F.col("target_key").alias("key")).distinct(), store)
            known = target.select("object_key").unionByName(there.select("object_key")).distinct()
        known = cut_lineage(known.select("object_key"))
    plan = sync_plan(catalog, ledger, known, opts, walked=walked, files=files)
    return run_plan(spark, plan, ledger, payloads, opts, store, out_dir, ledger_root, stop_on_error)


#: Documents of these types have no bytes of their own.
NATIVE_TYPES = "application/vnd.google-apps."


def native_run(
    spark: SparkSession,
    catalog: DataFrame,
    ledger: DataFrame,
    target: DataFrame,
    exports: DataFrame,
    opts: JobOptions,
    store,
    out_dir: str,
    ledger_root: str | None = None,
) -> RunOutput:
    """A run over the job's native documents alone, which are copied as exported.

    ``exports`` holds ``file_id, extension, content``; a document's key ends in its export's extension.
    """
    kinds = exports.groupBy("file_id").agg(F.min("extension").alias("extension"))
    files = job_files(catalog, opts).where(F.col("mime_type").startswith(NATIVE_TYPES)).join(kinds, "file_id", "left")
    plan = plan_actions(
        files.withColumn("target_key", F.concat("target_key", F.coalesce(F.concat(F.lit("."), "extension"), F.lit("")))),
        job_ledger(ledger, opts.job_id),
        known_objects(spark, target, store, [opts]),
        skip_if_unchanged=opts.skip_if_unchanged,
        keep_existing=opts.keep_existing,
        dry_run=opts.dry_run,
    )
    return run_plan(spark, plan, ledger, exports, opts, store, out_dir, ledger_root)


def known_objects(spark: SparkSession, target: DataFrame, store, jobs: list[JobOptions]) -> DataFrame:
    """The inventory and, if any of the jobs keeps existing objects, also what earlier runs wrote or deleted since."""
    if not hasattr(store, "listing") or not any(o.keep_existing for o in jobs):
        return target
    keys = target.select("object_key")
    if hasattr(store, "deleted"):
        keys = keys.join(store.deleted(spark), "object_key", "left_anti")
    return keys.unionByName(store.listing(spark).select("object_key")).distinct()


def run_plan(
    spark: SparkSession,
    plan: DataFrame,
    ledger: DataFrame,
    payloads: DataFrame,
    opts: JobOptions,
    store,
    out_dir: str,
    ledger_root: str | None = None,
    stop_on_error: bool = False,
) -> RunOutput:
    """Carry out a plan: copy its uploads, then publish results, summary and ledger."""
    plan_path = f"{out_dir}/plan"
    plan.write.parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    results_path = f"{out_dir}/results"
    summary_path = f"{out_dir}/summary"
    if opts.dry_run:
        results = plan.select(
            "file_id", "path", F.col("depth").cast("int").alias("depth"), "target_key",
            F.col("action").alias("status"), "modified_time", F.col("size").cast("bigint").alias("size"),
            F.lit(None).cast("string").alias("etag"), F.lit(None).cast("string").alias("error"),
        )
        results.write.parquet(results_path)
        _summary(spark.read.parquet(results_path), opts.job_id).write.parquet(summary_path)
        return RunOutput(results_path, summary_path, plan_path, None, None)
    copy_and_report(spark, plan, payloads, store, opts, out_dir).write.parquet(results_path)
    results = spark.read.parquet(results_path)
    _summary(results, opts.job_id).write.parquet(summary_path)
    ledger_path = None
    if ledger_root is not None:
        entries = ledger_ops.uploaded_entries(results, opts.job_id)
        ledger_path = snapshots.publish(ledger_ops.upsert(ledger, entries), ledger_root)
    if stop_on_error:
        failed = results.where(F.col("status") == "failed").limit(1).count()
        if failed:
            raise RunFailed(f"job {opts.job_id}: copies failed; successes were committed")
    return RunOutput(results_path, summary_path, plan_path, ledger_path, f"{out_dir}/written", f"{out_dir}/uploads")


def continued_runs(
    spark: SparkSession,
    catalogs: list[DataFrame],
    ledger: DataFrame,
    target: DataFrame,
    payloads: DataFrame,
    opts: JobOptions,
    store,
    out_dir: str,
) -> list[RunOutput]:
    """Run a job once per catalog, in order. Each run starts from the ledger under ``out_dir`` (which begins with
    ``ledger``) and from what earlier runs left in the bucket, and writes only its own entries to the ledger.

    The bucket is listed once; after that, each run's own writes say which keys it added.
    """
    entries = ChangeTable(spark, f"{out_dir}/ledger", ledger_ops.LEDGER_SCHEMA, ["job_id", "file_id"])
    if not entries.versions():
        entries.change(ledger.dropDuplicates(["job_id", "file_id"]))
    runs, known = [], None
    if opts.keep_existing and hasattr(store, "listing"):
        known = cut_lineage(known_objects(spark, target, store, [opts]).select("object_key"))
    for n, catalog in enumerate(catalogs):
        runs.append(sync_run(spark, catalog, entries.read(), target, payloads, opts, store, f"{out_dir}/run-{n}", known=known))
        if known is not None and runs[-1].written:
            added = spark.read.parquet(runs[-1].written).where("write_error IS NULL").select(F.col("target_key").alias("object_key"))
            known = known.unionByName(added).distinct()
        if not opts.dry_run:
            entries.change(ledger_ops.uploaded_entries(runs[-1].read_results(spark), opts.job_id))
    return runs


def inventory_after(target: DataFrame, written: DataFrame, meta_prefix: str) -> DataFrame:
    """The inventory ``target`` brought up to date with the listing of the objects written since."""
    new = written.select(
        "object_key", "size", "etag",
        *[F.col("metadata").getItem(f"{meta_prefix}{c}").alias(f"meta_{c}") for c in ("file_id", "modified_time", "size")],
        F.lit(True).alias("written"),
    )
    old = target.select(
        "object_key", "size", "etag",
        *[F.col(f"meta.{c}").alias(f"meta_{c}") for c in ("file_id", "modified_time", "size")],
        F.lit(False).alias("written"),
    )
    return old.join(new.select("object_key"), "object_key", "left_anti").unionByName(new)
