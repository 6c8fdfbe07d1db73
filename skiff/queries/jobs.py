"""Reports and runs of configured sync jobs, each taking ``(spark, tables_dir)``.

Reports about one job take an optional ``job_id``; without one they use the
first valid job (by id).  Runs write under a fresh folder in the session's
shared checkpoint folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.functions.keys import normalize_prefix as normalize_prefix_expr
from skiff.functions.times import parse_rfc3339
from skiff.operators import audit, changes, content, parts
from skiff.operators import ledger as ledger_ops
from skiff.operators.audit import backlog_by_job
from skiff.operators.audit import refresh_backlog as refresh_backlog_op
from skiff.operators.batches import copy_batches as copy_batches_op
from skiff.operators.csvfiles import csv_records
from skiff.operators.select import limit_files as limit_op
from skiff.operators.tree import WALK_COLUMNS, starts_frame, walk
from skiff.plans import all_jobs, mirror, relocate
from skiff.plans import sync as sync_ops
from skiff.plans.config import InvalidJob, all_job_options, job_options, validate_jobs
from skiff.session import cut_lineage, work_dir
from skiff.sources.listing import catalog_as_of, catalog_snapshot
from skiff.sources.objectstore import FileObjectStore
from skiff.sources.tables import Tables


def _ctx(spark: SparkSession, tables_dir: str, job_id: str | None):
    t = Tables(spark, tables_dir)
    return t, job_options(t.sync_jobs, t.source_roots, job_id), catalog_snapshot(t.source_items)


def config_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return validate_jobs(t.sync_jobs, t.source_roots)


def normalize_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return t.sync_jobs.select("target_prefix").distinct().select(
        "target_prefix", normalize_prefix_expr(F.col("target_prefix")).alias("prefix")
    )


def select_files(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    _, opts, cat = _ctx(spark, tables_dir, job_id)
    return sync_ops.job_selection(cat, opts).select(
        "file_id", "path", F.col("depth").cast("int").alias("depth"), "name", "size"
    )


def limit_files(spark: SparkSession, tables_dir: str, job_id: str | None = None, n: int | None = ...) -> DataFrame:
    _, opts, cat = _ctx(spark, tables_dir, job_id)
    limit = opts.limit if n is ... else n
    return limit_op(sync_ops.job_selection(cat, opts), limit).select(
        "file_id", "path", F.col("depth").cast("int").alias("depth")
    )


def target_keys(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    _, opts, cat = _ctx(spark, tables_dir, job_id)
    return sync_ops.job_files(cat, opts, limit=None).select(
        "file_id", "path", "key_preserve", "key_flat", F.col("target_key").alias("key")
    )


def detect_changes(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    files = sync_ops.job_files(cat, opts)
    return changes.detect_changes(files, changes.job_ledger(t.sync_ledger, opts.job_id)).select(
        "file_id", "path", "in_ledger", "unchanged"
    )


def check_existing(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    files = sync_ops.job_files(cat, opts)
    return changes.check_existing(files, t.target_objects).select(
        "file_id", "path", F.col("target_key").alias("key"), "exists"
    )


def resolve_collisions(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    return changes.collisions(
        sync_ops.job_files(cat, opts),
        changes.job_ledger(t.sync_ledger, opts.job_id),
        t.target_objects,
        skip_if_unchanged=opts.skip_if_unchanged,
        keep_existing=opts.keep_existing,
    )


def sync_plan(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    plan = sync_ops.sync_plan(cat, t.sync_ledger, t.target_objects, opts)
    return plan.select(
        "file_id", "path", F.col("depth").cast("int").alias("depth"), "name", "size", "target_key", "action"
    )


def sync_preview(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    return sync_ops.sync_preview(sync_ops.sync_plan(cat, t.sync_ledger, t.target_objects, opts, dry_run=True))


def object_metadata(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    plan = sync_ops.sync_plan(cat, t.sync_ledger, t.target_objects, opts)
    return changes.object_metadata(plan.where(F.col("action") == "upload"), opts.metadata_prefix)


def target_scan(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    opts = job_options(t.sync_jobs, t.source_roots, job_id)
    return t.target_objects.where(F.col("object_key").startswith(F.lit(opts.prefix))).select(
        "object_key", "size", "etag"
    )


def fetch_content(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    files = sync_ops.job_selection(cat, opts).select("file_id", "path")
    return content.fetch_content(files, t.item_payloads).select(
        "file_id", "path", "content", "content_sha256", "readable"
    )


def content_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content.content_digest(Tables(spark, tables_dir).item_payloads)


def _run(spark: SparkSession, tables_dir: str, job_id: str | None, purpose: str):
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    out = work_dir(spark, purpose)
    store = FileObjectStore(f"{out}/bucket")
    run = sync_ops.sync_run(
        spark, cat, t.sync_ledger, t.target_objects, t.item_payloads, opts, store, out, ledger_root=f"{out}/ledger"
    )
    return t, opts, store, run


def sync_run(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    _, _, _, run = _run(spark, tables_dir, job_id, "sync-run")
    return run.read_results(spark).select(*sync_ops.RESULT_COLUMNS)


def sync_native_documents(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    """Copy the job's native documents in their exported format; length and MD5 of what was uploaded."""
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    out = work_dir(spark, "native-documents")
    run = sync_ops.native_run(
        spark, cat, t.sync_ledger, t.target_objects, t.item_exports, opts, FileObjectStore(f"{out}/bucket"), out, f"{out}/ledger"
    )
    results = run.read_results(spark).select("file_id", "path", "target_key", "status")
    if run.uploads is None:
        return results.select("*", F.lit(None).cast("bigint").alias("bytes"), F.lit(None).cast("string").alias("content_md5"))
    sent = spark.read.parquet(run.uploads).select("file_id", "path", "content_bytes", "content_md5")
    done = F.col("status") == "uploaded"
    return results.join(sent, ["file_id", "path"], "left").select(
        "file_id", "path", "target_key", "status",
        F.when(done, F.col("content_bytes")).alias("bytes"), F.when(done, F.col("content_md5")).alias("content_md5"),
    )


def write_objects(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    _, opts, store, run = _run(spark, tables_dir, job_id, "write-objects")
    if run.written is None:
        return spark.createDataFrame([], content.READBACK_SCHEMA)
    keys = spark.read.parquet(run.written).where(F.col("write_error").isNull()).select(F.col("target_key").alias("key"))
    return content.read_back(keys, store, opts.metadata_prefix)


def copy_in_parts(spark: SparkSession, tables_dir: str, job_id: str | None = None, part_size: int = parts.PART_SIZE) -> DataFrame:
    """Copy a job's uploads in parts that separate tasks handle; every part of every object that appeared."""
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    store = FileObjectStore(f"{work_dir(spark, 'parts')}/bucket")
    uploads = sync_ops.sync_plan(cat, t.sync_ledger, t.target_objects, opts).where("action = 'upload'")
    checked = cut_lineage(content.copy_checks(uploads, t.item_payloads))
    winners = cut_lineage(content.winners_per_key(checked.where("copy_error IS NULL")))
    payloads = content.with_bytes(winners.select("file_id").distinct(), t.item_payloads)
    copied = parts.copy_in_parts(winners, parts.payload_parts(payloads, part_size), store, opts.metadata_prefix, opts.encryption())
    return copied.where("error IS NULL").drop("error")


def ledger_upsert(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    _, opts, _, run = _run(spark, tables_dir, job_id, "ledger-upsert")
    if run.ledger is None:
        t = Tables(spark, tables_dir)
        return changes.job_ledger(t.sync_ledger, opts.job_id).select(*ledger_ops.LEDGER_COLUMNS)
    return spark.read.parquet(run.ledger).where(F.col("job_id") == opts.job_id).select(*ledger_ops.LEDGER_COLUMNS)


def target_after_run(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    """The bucket's inventory after a run of one job, to serve as the next run's target."""
    t, opts, store, _ = _run(spark, tables_dir, job_id, "target-after-run")
    return sync_ops.inventory_after(t.target_objects, store.listing(spark), opts.metadata_prefix)


def _series(spark: SparkSession, tables_dir: str, job_id: str | None, purpose: str, instants: list[str | None]) -> list[DataFrame]:
    """Results of runs at the given instants (None: the newest listing), each continuing from the one before."""
    t, opts, _ = _ctx(spark, tables_dir, job_id)
    out = work_dir(spark, purpose)
    catalogs = [catalog_snapshot(t.source_items, WALK_COLUMNS) if i is None else catalog_as_of(t.source_items, i, WALK_COLUMNS) for i in instants]
    runs = sync_ops.continued_runs(
        spark, catalogs, t.sync_ledger, t.target_objects, t.item_payloads, opts, FileObjectStore(f"{out}/bucket"), out
    )
    return [run.read_results(spark) for run in runs]


def sync_run_rerun(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    """Run a job twice over an unchanged source: what the second run does with each file."""
    first, second = _series(spark, tables_dir, job_id, "rerun", [None, None])
    again = second.select("file_id", "path", F.col("status").alias("second_status"))
    return first.withColumnRenamed("status", "first_status").join(again, ["file_id", "path"]).select(
        "file_id", "path", "target_key", "first_status", "second_status"
    )


def sync_series(
    spark: SparkSession,
    tables_dir: str,
    job_id: str | None = None,
    instants: tuple[str, ...] = ("2026-08-01T00:00:00Z", "2026-09-01T00:00:00Z", "2026-10-01T00:00:00Z"),
) -> DataFrame:
    """Scheduled runs of one job, each over the catalog of its time and the ledger and bucket left by the run before."""
    out = None
    for instant, results in zip(instants, _series(spark, tables_dir, job_id, "series", list(instants))):
        rows = results.select(parse_rfc3339(F.lit(instant)).alias("run_at"), "file_id", "path", "target_key", "status")
        out = rows if out is None else out.unionByName(rows)
    return out


def mirror_run(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    """Make the bucket match a job's source; what became of every key that the job wants or once filled."""
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    out = work_dir(spark, "mirror")
    run = mirror.mirror_run(
        spark, cat, t.sync_ledger, t.target_objects, t.item_payloads, opts, FileObjectStore(f"{out}/bucket"), out, f"{out}/ledger"
    )
    return spark.read.parquet(run.outcomes)


def load_csv_files(spark: SparkSession, tables_dir: str, job_id: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The records of all CSV files that a job copies. Unreadable files are listed with their reasons under ``out_dir``/quarantine."""
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    files = limit_op(sync_ops.job_selection(cat, opts), opts.limit).where(F.lower("name").endswith(".csv")).select("file_id").distinct()
    sound = cut_lineage(content.copy_checks(files, t.item_payloads).where("copy_error IS NULL").select("file_id"))
    out = out_dir or work_dir(spark, "csv-files")
    csv_records(content.with_bytes(sound, t.item_payloads)).write.parquet(f"{out}/parsed")
    parsed = spark.read.parquet(f"{out}/parsed")
    parsed.where("reason IS NOT NULL").select("file_id", "reason").write.parquet(f"{out}/quarantine")
    return parsed.where("reason IS NULL").drop("reason")


def relocate_objects(spark: SparkSession, tables_dir: str, store, job_id: str | None = None) -> DataFrame:
    """Move the objects of a job's moved or renamed files within the bucket ``store``; what became of each."""
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    out = work_dir(spark, "relocation")
    run = relocate.relocate_objects(spark, cat, t.sync_ledger, t.target_objects, opts, store, out, f"{out}/ledger")
    return spark.read.parquet(run.outcomes)


def _all_jobs(spark: SparkSession, tables_dir: str, out: str):
    """Run all valid jobs. Jobs that are not run are listed with their reasons under ``out``/invalid_jobs."""
    t = Tables(spark, tables_dir)
    jobs = all_job_options(t.sync_jobs, t.source_roots)
    validate_jobs(t.sync_jobs, t.source_roots).where("NOT valid").select("job_id", "reasons").write.parquet(f"{out}/invalid_jobs")
    if not jobs:
        raise InvalidJob("no valid job is configured")
    catalog, store = catalog_snapshot(t.source_items), FileObjectStore(f"{out}/bucket")
    return jobs, all_jobs.run_all_jobs(spark, catalog, t.sync_ledger, t.target_objects, t.item_payloads, jobs, store, out, f"{out}/ledger")


def sync_all_jobs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run every valid job once, all against the ledger and bucket as they are now; one summary row per job."""
    jobs, run = _all_jobs(spark, tables_dir, out_dir or work_dir(spark, "sync-all"))
    return all_jobs.summaries(spark.read.parquet(run.results), jobs)


def copy_all_jobs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy for all jobs in one go; for every key written, the job and file that got it."""
    _, run = _all_jobs(spark, tables_dir, out_dir or work_dir(spark, "copy-all"))
    done = spark.read.parquet(run.written).where("write_error IS NULL").select("target_key")
    return spark.read.parquet(run.claims).join(done, "target_key").select(
        "target_key", "claims", "job_id", "file_id", F.col("content_bytes").alias("bytes"), "content_md5"
    )


def verify_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the bucket holds every file that the valid jobs copy, with the content that the source has now."""
    t = Tables(spark, tables_dir)
    cat = catalog_snapshot(t.source_items)
    jobs = all_job_options(t.sync_jobs, t.source_roots)
    if not jobs:
        raise InvalidJob("no valid job is configured")
    walked = sync_ops.shared_walk(cat, jobs)
    files = [sync_ops.job_files(cat, o, walked=walked).select(F.lit(o.job_id).alias("job_id"), "file_id", "path", "target_key", "size") for o in jobs]
    return audit.verify_migration(reduce(DataFrame.unionByName, files), cat, t.target_objects)


def job_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every live file, the valid jobs whose selection contains it.

    One walk from all job roots at once, then each job's own globs; the job
    list is the configuration table, which is small by nature.
    """
    from skiff.functions.globs import glob_filter
    from skiff.sources.listing import is_folder, live_files

    t = Tables(spark, tables_dir)
    cat = catalog_snapshot(t.source_items)
    jobs = all_job_options(t.sync_jobs, t.source_roots)
    picked = None
    if jobs:
        roots = sorted({j.root_id for j in jobs})
        rows = walk(cat, starts_frame(spark, roots)).rows().where(~is_folder())
        cond = None
        for j in jobs:
            c = (F.col("start_id") == j.root_id) & glob_filter(F.col("name"), j.include, j.exclude)
            if not j.recursive:
                c = c & (F.col("depth") == 1)
            sel = F.when(c, F.lit(j.job_id))
            cond = [sel] if cond is None else cond + [sel]
        picked = (
            rows.select("file_id", F.explode(F.filter(F.array(*cond), lambda x: x.isNotNull())).alias("job_id"))
            .distinct()
            .groupBy("file_id")
            .agg(F.array_sort(F.collect_set("job_id")).alias("job_ids"))
        )
    files = live_files(cat).select("file_id")
    if picked is None:
        return files.select("file_id", F.lit(0).alias("jobs"), F.array().cast("array<string>").alias("job_ids"))
    j = files.join(picked, "file_id", "left")
    ids = F.coalesce("job_ids", F.array().cast("array<string>"))
    return j.select("file_id", F.size(ids).cast("int").alias("jobs"), ids.alias("job_ids"))


def _backlog(spark: SparkSession, tables_dir: str) -> tuple[list[str], DataFrame]:
    """The jobs that keep existing objects, and the changed files they will never refresh."""
    t = Tables(spark, tables_dir)
    cat = catalog_snapshot(t.source_items)
    out = None
    keeping = [o for o in all_job_options(t.sync_jobs, t.source_roots) if o.keep_existing]
    walked = sync_ops.shared_walk(cat, keeping) if keeping else None
    for opts in keeping:
        plan = sync_ops.sync_plan(cat, t.sync_ledger, t.target_objects, opts, walked=walked)
        if not opts.skip_if_unchanged:
            plan = changes.detect_changes(plan, changes.job_ledger(t.sync_ledger, opts.job_id))
        part = refresh_backlog_op(plan, opts.job_id)
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], "job_id string, file_id string, path string, target_key string, size bigint")
    return [o.job_id for o in keeping], out


def refresh_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _backlog(spark, tables_dir)[1].drop("size")


def refresh_backlog_by_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each job that keeps existing objects leaves stale, to decide which jobs should overwrite."""
    jobs, backlog = _backlog(spark, tables_dir)
    return backlog_by_job(cut_lineage(backlog), spark.createDataFrame([(j,) for j in jobs], "job_id string"))


def copy_batches(spark: SparkSession, tables_dir: str, job_id: str | None = None) -> DataFrame:
    t, opts, cat = _ctx(spark, tables_dir, job_id)
    plan = sync_ops.sync_plan(cat, t.sync_ledger, t.target_objects, opts, dry_run=False)
    return copy_batches_op(plan.where(F.col("action") == "upload"))

