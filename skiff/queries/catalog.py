"""Catalog, tree and inventory reports, each taking ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.operators import foldertree, history, inventory, tree
from skiff.plans.config import job_options
from skiff.session import work_dir
from skiff.sources import listing, snapshots
from skiff.sources.tables import Tables

CATALOG_OUT = listing.CATALOG_COLUMNS
AS_OF = "2026-08-15T00:00:00Z"
DIFF_FROM = "2026-08-01T00:00:00Z"
DIFF_TO = "2026-09-01T00:00:00Z"


def listing_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed valid listing rows; invalid rows are written to a quarantine table with a reason."""
    t = Tables(spark, tables_dir)
    valid, quarantine = listing.ingest_listing(t.source_items)
    out = out_dir or work_dir(spark, "listing-ingest")
    quarantine.write.parquet(f"{out}/quarantine")
    valid.write.parquet(f"{out}/listing")
    return spark.read.parquet(f"{out}/listing")


def catalog_snapshot(spark: SparkSession, tables_dir: str, snapshot_root: str | None = None) -> DataFrame:
    """The current catalog, published as a new atomic snapshot and read back."""
    t = Tables(spark, tables_dir)
    root = snapshot_root or f"{work_dir(spark, 'catalog')}"
    path = snapshots.publish(listing.catalog_snapshot(t.source_items), root)
    return spark.read.parquet(path).select(*CATALOG_OUT)


def catalog_as_of(spark: SparkSession, tables_dir: str, instant: str = AS_OF) -> DataFrame:
    return listing.catalog_as_of(Tables(spark, tables_dir).source_items, instant).select(*CATALOG_OUT)


def catalog_diff(spark: SparkSession, tables_dir: str, t1: str = DIFF_FROM, t2: str = DIFF_TO) -> DataFrame:
    raw = Tables(spark, tables_dir).source_items
    return history.catalog_diff(listing.catalog_as_of(raw, t1), listing.catalog_as_of(raw, t2))


def folder_changes(spark: SparkSession, tables_dir: str, t1: str = DIFF_FROM, t2: str = DIFF_TO) -> DataFrame:
    """Files added, removed and modified anywhere below each folder between two instants, so that reviews look only there."""
    t = Tables(spark, tables_dir)
    return foldertree.folder_changes(listing.catalog_as_of(t.source_items, t1), listing.catalog_as_of(t.source_items, t2), t.source_roots)


def item_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.item_history(listing.valid_listing(Tables(spark, tables_dir).source_items))


def listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.listing_changes(listing.valid_listing(Tables(spark, tables_dir).source_items))


def renamed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.renamed_items(item_history(spark, tables_dir))


def lookup_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    ids = t.sync_ledger.select("file_id").distinct()
    cur = listing.catalog_snapshot(t.source_items).select(
        "file_id", F.lit(True).alias("found"), "name", "mime_type", "modified_time", "size", "md5_checksum"
    )
    j = ids.join(cur, "file_id", "left")
    return j.select(
        "file_id", F.coalesce("found", F.lit(False)).alias("found"), "name", "mime_type", "modified_time", "size",
        "md5_checksum",
    )


def _default_root(t: Tables) -> str:
    return job_options(t.sync_jobs, t.source_roots).root_id


def list_children(spark: SparkSession, tables_dir: str, folder_id: str | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tree.list_children(listing.catalog_snapshot(t.source_items, tree.WALK_COLUMNS), folder_id or _default_root(t))


def walk_tree(spark: SparkSession, tables_dir: str, root_id: str | None = None, recursive: bool = True) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = tree.walk_tree(listing.catalog_snapshot(t.source_items, tree.WALK_COLUMNS), root_id or _default_root(t), recursive)
    return rows.select("file_id", "path", F.col("depth").cast("int").alias("depth"), "name", "mime_type", "size")


def _all_roots_walk(t: Tables, respect_trash: bool = True) -> tree.WalkResult:
    spark = t.spark
    cat = listing.catalog_snapshot(t.source_items, tree.WALK_COLUMNS)
    return tree.walk(cat, t.source_roots.select(F.col("root_id").alias("start_id")), True, respect_trash)


def folder_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    r = tree.folder_rollup(_all_roots_walk(Tables(spark, tables_dir)))
    return r.select(F.col("start_id").alias("root_id"), "folder_id", "path", "files", "bytes")


def depth_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _all_roots_walk(Tables(spark, tables_dir)).rows()
    p = tree.depth_profile(rows)
    return p.select(
        F.col("start_id").alias("root_id"), F.col("depth").cast("int").alias("depth"),
        F.col("folders").cast("bigint"), F.col("files").cast("bigint"),
    )


def hidden_by_trash(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    cat = listing.catalog_snapshot(t.source_items, tree.WALK_COLUMNS)
    starts = t.source_roots.select(F.col("root_id").alias("start_id"))
    everything = tree.reachable_ids(cat, starts, respect_trash=False)
    normal = tree.reachable_ids(cat, starts, respect_trash=True)
    hidden = everything.join(normal, "file_id", "left_anti")
    return (
        cat.where(~F.col("trashed"))
        .join(hidden, "file_id", "left_semi")
        .select("file_id", "name", "mime_type")
    )


def folder_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tree.folder_cycles(listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["name", "mime_type", "parents"]))


def root_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inventory.root_usage(listing.catalog_snapshot(t.source_items, ["mime_type", "size", "trashed", "root_id"]), t.source_roots)


def mime_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.mime_breakdown(listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["mime_type", "size", "trashed"]))


def extension_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.extension_breakdown(
        listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["name", "mime_type", "size", "trashed"])
    )


def top_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inventory.top_fanout(listing.catalog_snapshot(t.source_items, ["name", "mime_type", "parents", "trashed"]), t.source_roots)


def largest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.largest_files(
        listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["name", "mime_type", "size", "trashed"])
    )


def duplicate_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.duplicate_content(
        listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["mime_type", "size", "trashed", "md5_checksum"])
    )


def sibling_name_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.sibling_name_clashes(listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["name", "mime_type", "parents", "trashed"])).select(
        "parent_id", "name", "items", "file_ids"
    )


def multi_parent_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.multi_parent_items(listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["name", "mime_type", "parents", "trashed"]))


def orphan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return inventory.orphan_items(listing.catalog_snapshot(t.source_items, ["name", "mime_type", "parents", "trashed"]), t.source_roots)


def stale_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = Tables(spark, tables_dir).source_items
    latest = raw.agg(F.max("listed_at").alias("t")).first()["t"]
    return inventory.stale_files(listing.catalog_snapshot(raw), latest)


def name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.name_variants(listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["name", "mime_type", "parents", "trashed"]))


def size_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.size_outliers(listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["mime_type", "size", "trashed"]))


def modified_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inventory.modified_daily(
        listing.catalog_snapshot(Tables(spark, tables_dir).source_items, ["mime_type", "modified_time", "size", "trashed"])
    )
