"""All jobs in one go: one plan, one copy of every key.

Every job is planned against the ledger and the bucket as they were at the start, which are read once.
Where several jobs want a key, it is settled before anything is written who gets it: the
jobs that overwrite go before those that keep existing objects. Of the former the last by id wins, of the latter the first,
so each key holds what the jobs would leave if they ran one after another. Payloads are hashed once for
all jobs and each key is written once, so nothing depends on timing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators import content, ledger as ledger_ops
from skiff.operators.select import ORDER
from skiff.plans.config import JobOptions
from skiff.plans.sync import STATUSES, TARGET_BYTES_PER_TASK, known_objects, outcomes, shared_walk, sync_plan
from skiff.session import cut_lineage
from skiff.sources import snapshots

PLAN_COLUMNS = ["file_id", "path", "depth", "target_key", "action", "modified_time", "size"]


@dataclass
class AllJobsOutput:
    """Where the run left its tables: a result per job and planned file, a claim per key, and the writes."""

    results: str
    claims: str
    written: str
    ledger: str


def settle_claims(uploads: DataFrame, jobs: list[JobOptions]) -> DataFrame:
    """One row per key that a job can upload to: how many jobs claim it, and the job and file that get it.

    ``uploads`` are the checked uploads of all jobs, with ``job_id``. Both steps are aggregations, so a key that
    very many files share never gathers in one task.
    """
    file = F.struct(*ORDER, "modified_time", "size", "content_md5", "content_bytes")
    own = uploads.where("copy_error IS NULL").groupBy("target_key", "job_id").agg(F.max(file).alias("file"))
    overwrites = F.col("job_id").isin([o.job_id for o in jobs if not o.keep_existing])
    claim = F.struct("job_id", "file")
    last = F.max_by(F.when(overwrites, claim), F.when(overwrites, F.col("job_id")))
    won = own.groupBy("target_key").agg(F.count(F.lit(1)).cast("int").alias("claims"), F.coalesce(last, F.min_by(claim, "job_id")).alias("won"))
    return won.select("target_key", "claims", "won.job_id", "won.file.*")


def _write_claims(claims: DataFrame, payloads: DataFrame, jobs: list[JobOptions], store) -> DataFrame:
    """Write each key, with the metadata and encryption options of the job that got it."""
    total = claims.agg(F.coalesce(F.sum("content_bytes"), F.lit(0)).alias("b")).first()["b"]
    parts = max([math.ceil(total / TARGET_BYTES_PER_TASK), *[o.concurrency for o in jobs]])
    alike: dict[tuple, list[JobOptions]] = {}
    for o in jobs:
        alike.setdefault((o.metadata_prefix, *sorted(o.encryption().items())), []).append(o)
    writes = [
        content.write_objects(
            content.with_bytes(claims.where(F.col("job_id").isin([o.job_id for o in same])), payloads, parts), store, same[0].metadata_prefix, same[0].encryption()
        )
        for same in alike.values()
    ]
    return reduce(DataFrame.unionByName, writes)


def run_all_jobs(
    spark: SparkSession, catalog: DataFrame, ledger: DataFrame, target: DataFrame, payloads: DataFrame, jobs: list[JobOptions], store,
    out_dir: str, ledger_root: str,
) -> AllJobsOutput:
    """Run the given valid jobs (at least one) and publish one ledger snapshot with all their uploads."""
    walked = shared_walk(catalog, jobs)
    known = known_objects(spark, target, store, jobs)
    if known is not target:
        known = cut_lineage(known)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    plans = [sync_plan(catalog, ledger, known, o, walked=walked).select(F.lit(o.job_id).alias("job_id"), *PLAN_COLUMNS) for o in jobs]
    plan = kept(reduce(DataFrame.unionByName, plans), "plan")
    uploads = kept(content.copy_checks(plan.where("action = 'upload'"), payloads), "uploads")
    claims = kept(settle_claims(uploads, jobs), "claims")
    written = kept(_write_claims(claims, payloads, jobs, store), "written")
    results = kept(outcomes(plan, uploads, written, job=("job_id",)), "results")
    published = snapshots.publish(ledger_ops.upsert(ledger, ledger_ops.uploaded_entries(results)), ledger_root)
    return AllJobsOutput(f"{out_dir}/results", f"{out_dir}/claims", f"{out_dir}/written", published)


def summaries(results: DataFrame, jobs: list[JobOptions]) -> DataFrame:
    """One row per job: planned files, failures and a count per status, zero where there is none."""
    spark = results.sparkSession
    counted = results.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("discovered"), F.count(F.when(F.col("status") == "failed", 1)).alias("failures"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in STATUSES],
    )
    names = spark.createDataFrame([(o.job_id,) for o in jobs], "job_id string")
    return names.join(counted, "job_id", "left").fillna(0)
