"""Run-log reports, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skiff.operators import runs
from skiff.sources import listing
from skiff.sources.tables import Tables


def _log(spark: SparkSession, tables_dir: str, distinct: bool = True) -> DataFrame:
    return runs.typed_log(Tables(spark, tables_dir).run_log, distinct=distinct)


def _results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_results(_log(spark, tables_dir, distinct=False))


def run_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _results(spark, tables_dir).drop("log_ts")


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_summary(_log(spark, tables_dir))


def error_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.error_classes(_log(spark, tables_dir))


def retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.retry_candidates(_results(spark, tables_dir))


def interrupted_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.interrupted_runs(_log(spark, tables_dir))


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_durations(_log(spark, tables_dir))


def job_daily_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.job_daily_outcomes(_results(spark, tables_dir))


def uploads_without_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.uploads_without_ledger(_results(spark, tables_dir), Tables(spark, tables_dir).sync_ledger)


def failure_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return runs.failure_by_type(_results(spark, tables_dir), listing.catalog_snapshot(t.source_items))


def run_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.run_consistency(_log(spark, tables_dir))


TRAIN_BEFORE = "2026-09-01T00:00:00Z"


def failure_risk(spark: SparkSession, tables_dir: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Risk in [0, 1] that copying each current non-folder item fails.

    Trained on outcomes of runs whose first line is before ``train_before``.
    """
    from pyspark.sql import functions as F

    from skiff.functions.times import parse_rfc3339
    from skiff.operators import risk

    t = Tables(spark, tables_dir)
    log = runs.typed_log(t.run_log, distinct=False)
    starts = log.groupBy("run_id").agg(F.min("log_ts").alias("run_start"))
    results = runs.run_results(log).join(starts, "run_id")
    cat = listing.catalog_snapshot(t.source_items)
    items = cat.select("file_id", "mime_type", "size", "name", "parents")
    labelled = (
        results.where(F.col("run_start") < parse_rfc3339(F.lit(train_before)))
        .select("file_id", F.coalesce(F.col("status") == "failed", F.lit(False)).cast("double").alias("label"))
        .join(items, "file_id")
    )
    model = risk.train(labelled)
    return risk.score(model, items.join(cat.where(~listing.is_folder()).select("file_id"), "file_id"))
