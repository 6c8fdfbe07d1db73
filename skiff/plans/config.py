"""Job configuration: validation and effective options.

Job rows are written by users and checked before any run.  Validation is a
DataFrame job over the configuration table; only the options of a job about
to run (one row) come back to the driver, because they parameterise the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.functions.keys import normalize_prefix

BOOLEAN_OPTIONS = ("recursive", "preserve_path", "keep_existing", "skip_if_unchanged", "dry_run")


def validate_jobs(jobs: DataFrame, roots: DataFrame) -> DataFrame:
    """One row per distinct job_id with ``valid``, sorted ``reasons`` and effective options.

    A job_id configured twice is invalid with the single reason
    ``duplicate_job`` and null options.
    """
    counted = jobs.groupBy("job_id").agg(F.count(F.lit(1)).alias("copies"))
    known = roots.select(F.col("root_id").alias("known_root")).distinct()
    j = jobs.join(counted, "job_id").join(known, F.col("root_id") == F.col("known_root"), "left")
    checks = [
        (F.col("known_root").isNull(), "unknown_root"),
        (F.col("concurrency").isNull() | ~F.col("concurrency").between(1, 32), "bad_concurrency"),
        (F.col("page_size").isNull() | ~F.col("page_size").between(1, 1000), "bad_page_size"),
        (F.coalesce(F.col("max_files") < 0, F.lit(False)), "bad_max_files"),
        (F.greatest(*[F.col(b).isNull() for b in BOOLEAN_OPTIONS]), "missing_option"),
    ]
    reasons = F.array_sort(
        F.filter(F.array(*[F.when(cond, F.lit(code)) for cond, code in checks]), lambda x: x.isNotNull())
    )
    dup = F.col("copies") > 1
    return (
        j.select(
            "job_id",
            F.when(dup, F.array(F.lit("duplicate_job"))).otherwise(reasons).alias("reasons"),
            F.when(dup, F.lit(None)).otherwise(normalize_prefix(F.col("target_prefix"))).alias("prefix"),
            F.when(dup, F.lit(None)).otherwise(
                F.coalesce(F.col("include_globs"), F.array(F.lit("*")))
            ).alias("include"),
            F.when(dup, F.lit(None)).otherwise(
                F.coalesce(F.col("exclude_globs"), F.array().cast("array<string>"))
            ).alias("exclude"),
            F.when(dup | (F.col("max_files") == 0), F.lit(None).cast("bigint"))
            .otherwise(F.col("max_files"))
            .alias("limit"),
        )
        .dropDuplicates(["job_id"])
        .select(
            "job_id",
            (F.size("reasons") == 0).alias("valid"),
            "reasons",
            "prefix",
            "include",
            "exclude",
            "limit",
        )
    )


@dataclass
class JobOptions:
    """Effective options of one valid job."""

    job_id: str
    root_id: str
    include: list[str] = field(default_factory=lambda: ["*"])
    exclude: list[str] = field(default_factory=list)
    recursive: bool = True
    preserve_path: bool = True
    prefix: str = ""
    raw_prefix: str | None = ""
    keep_existing: bool = True
    skip_if_unchanged: bool = True
    dry_run: bool = False
    limit: int | None = None
    metadata_prefix: str = "drive_"
    concurrency: int = 4
    server_side_encryption: str | None = None
    kms_key_id: str | None = None

    def encryption(self) -> dict[str, str]:
        """The encryption options that are set, as the store's ``put`` takes them."""
        given = {"server_side_encryption": self.server_side_encryption, "kms_key_id": self.kms_key_id}
        return {k: v for k, v in given.items() if v}


class InvalidJob(ValueError):
    """Raised when a job's configuration does not validate."""


def load_job_options(jobs: DataFrame, roots: DataFrame) -> tuple[dict[str, JobOptions], dict[str, list[str]]]:
    """Effective options of every valid job and the reasons of every invalid one.

    One query over the configuration table (small by nature: one row per
    configured job), collected to the driver because options parameterise plans.
    """
    v = validate_jobs(jobs, roots)
    raw = jobs.dropDuplicates(["job_id"]).select(
        "job_id", "root_id", "recursive", "preserve_path", "target_prefix", "keep_existing",
        "skip_if_unchanged", "dry_run", "metadata_prefix", "concurrency",
    )
    valid: dict[str, JobOptions] = {}
    invalid: dict[str, list[str]] = {}
    for r in v.join(raw, "job_id").collect():
        if not r["valid"]:
            invalid[r["job_id"]] = list(r["reasons"])
            continue
        valid[r["job_id"]] = JobOptions(
            job_id=r["job_id"],
            root_id=r["root_id"],
            include=list(r["include"]),
            exclude=list(r["exclude"]),
            recursive=r["recursive"],
            preserve_path=r["preserve_path"],
            prefix=r["prefix"],
            raw_prefix=r["target_prefix"],
            keep_existing=r["keep_existing"],
            skip_if_unchanged=r["skip_if_unchanged"],
            dry_run=r["dry_run"],
            limit=r["limit"],
            metadata_prefix=r["metadata_prefix"] if r["metadata_prefix"] is not None else "",
            concurrency=r["concurrency"],
        )
    return valid, invalid


def job_options(jobs: DataFrame, roots: DataFrame, job_id: str | None = None) -> JobOptions:
    """Effective options of ``job_id`` (the first valid job when None).

    Raises :class:`InvalidJob` when the job is unknown or invalid.
    """
    valid, invalid = load_job_options(jobs, roots)
    if job_id is None:
        if not valid:
            raise InvalidJob("no valid job is configured")
        job_id = min(valid)
    if job_id in invalid:
        raise InvalidJob(f"job {job_id!r} is invalid: {', '.join(invalid[job_id])}")
    if job_id not in valid:
        raise InvalidJob(f"no job {job_id!r}")
    return valid[job_id]


def valid_job_ids(jobs: DataFrame, roots: DataFrame) -> list[str]:
    """Sorted ids of the valid jobs."""
    return sorted(load_job_options(jobs, roots)[0])


def all_job_options(jobs: DataFrame, roots: DataFrame) -> list[JobOptions]:
    valid, _ = load_job_options(jobs, roots)
    return [valid[j] for j in sorted(valid)]
