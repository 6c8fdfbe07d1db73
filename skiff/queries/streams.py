"""Streaming jobs run to completion over the current tables, each taking ``(spark, tables_dir)``.

Each call reads the table as a stream with ``trigger(availableNow=True)``, then
returns the stream's output read back as a batch frame.  Output and checkpoint are
kept in ``out_dir``; a later call with the same folder goes on where the last one
stopped.  Without one, a fresh folder in the shared checkpoint folder is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.plans.config import job_options
from skiff.session import work_dir
from skiff.sources.objectstore import FileObjectStore
from skiff.sources.tables import Tables
from skiff.streaming import listing as ls
from skiff.streaming import sync as ss


def listing_dedup_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = out_dir or work_dir(spark, "listing-dedup")
    stream = ls.read_stream(spark, t.path("source_items"), t.source_items.schema)
    ls._run(ls.start_dedup(stream, f"{out}/clean", f"{out}/checkpoint"))
    return spark.read.schema(t.source_items.schema).parquet(f"{out}/clean")


def listing_activity_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = out_dir or work_dir(spark, "listing-activity")
    stream = ls.read_stream(spark, t.path("source_items"), t.source_items.schema)
    rows, items = ls.activity_frames(stream)
    ls._run(ls.start_complete(rows, f"{out}/rows", f"{out}/cp-rows"))
    ls._run(ls.start_complete(items, f"{out}/items", f"{out}/cp-items"))
    r = ls.latest_epoch(spark, f"{out}/rows", "root_id string, window_start timestamp, rows bigint")
    i = ls.latest_epoch(spark, f"{out}/items", "root_id string, window_start timestamp, items bigint")
    j = r.join(i, r["root_id"].eqNullSafe(i["root_id"]) & (r["window_start"] == i["window_start"]), "full")
    return j.select(
        F.coalesce(r["root_id"], i["root_id"]).alias("root_id"),
        F.coalesce(r["window_start"], i["window_start"]).alias("window_start"),
        F.coalesce(r["rows"], F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(i["items"], F.lit(0)).cast("bigint").alias("items"),
    )


def run_log_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = out_dir or work_dir(spark, "run-log-monitor")
    stream = ls.read_stream(spark, t.path("run_log"), t.run_log.schema)
    ls._run(ls.start_complete(ls.monitor_frame(stream), f"{out}/counts", f"{out}/checkpoint"))
    return ls.latest_epoch(
        spark, f"{out}/counts", "job_id string, hour timestamp, uploads bigint, skips bigint, failures bigint"
    )


def sync_stream(spark: SparkSession, tables_dir: str, job_id: str | None = None, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    opts = job_options(t.sync_jobs, t.source_roots, job_id)
    out = out_dir or work_dir(spark, "sync-stream")
    stream = ls.read_stream(spark, t.path("source_items"), t.source_items.schema)
    store = FileObjectStore(f"{out}/bucket")
    ls._run(ss.start_sync_stream(stream, opts, t.item_payloads, store, f"{out}/state", f"{out}/checkpoint"))
    return ss.ledger(spark, f"{out}/state")
