"""Estimates, samples and forecasts, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators import forecast, history, sketches
from skiff.operators.inventory import extension
from skiff.sources import listing
from skiff.sources.tables import Tables

SAMPLE_SIZE = 50


def approx_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sketches.approx_distinct(
        {
            "names": t.source_items.select("name"),
            "checksums": t.source_items.select("md5_checksum"),
            "keys": t.sync_ledger.select("target_key"),
        }
    )


def approx_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = listing.live_files(listing.catalog_snapshot(Tables(spark, tables_dir).source_items))
    return sketches.size_quantiles(files.where(F.col("size").isNotNull()))


def approx_top_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = Tables(spark, tables_dir).source_items.select(extension(F.col("name")).alias("extension"))
    return sketches.heavy_hitters(names, "extension").select("extension", F.col("count").cast("bigint"))


def sample_files(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    files = listing.live_files(listing.catalog_snapshot(Tables(spark, tables_dir).source_items))
    rows = files.select("mime_type", "file_id", "name", "size")
    return sketches.stratified_sample(rows, "mime_type", "file_id", SAMPLE_SIZE, seed)


def growth_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    typed = listing.valid_listing(t.source_items)
    changed = history.listing_changes(typed).join(
        typed.dropDuplicates(["file_id", "listed_at"]).select("file_id", "listed_at", "root_id", "size"),
        ["file_id", "listed_at"],
    )
    return forecast.growth_forecast(changed, t.source_roots)
