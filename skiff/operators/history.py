"""Item history across listing passes.

Per-item ordering uses windows partitioned by file_id: an item is listed a
handful of times, so these partitions are small and spread evenly however the
catalog is skewed by folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ATTRIBUTES = ["name", "mime_type", "modified_time", "size", "parents", "trashed", "md5_checksum", "root_id"]
CONTENT = ["modified_time", "size", "md5_checksum"]
METADATA = ["name", "mime_type", "parents", "trashed", "root_id"]


def _differs(cols: list[str], prev_prefix: str = "_p_") -> F.Column:
    return F.greatest(*[~F.col(c).eqNullSafe(F.col(prev_prefix + c)) for c in cols]) if len(cols) > 1 else ~F.col(
        cols[0]
    ).eqNullSafe(F.col(prev_prefix + cols[0]))


def _with_previous(typed: DataFrame, cols: list[str]) -> DataFrame:
    w = Window.partitionBy("file_id").orderBy("listed_at")
    rows = typed.dropDuplicates(["file_id", "listed_at"])
    out = rows.withColumn("_has_prev", F.lag(F.lit(True)).over(w).isNotNull())
    for c in cols:
        out = out.withColumn("_p_" + c, F.lag(F.col(c)).over(w))
    return out


def item_history(typed: DataFrame) -> DataFrame:
    """One row per version of each item: consecutive rows with equal attributes
    (null equal to null, array order significant) form one version."""
    rows = _with_previous(typed, ATTRIBUTES)
    starts = rows.withColumn("_new", ~F.col("_has_prev") | _differs(ATTRIBUTES))
    w = Window.partitionBy("file_id").orderBy("listed_at")
    versioned = starts.withColumn(
        "version", F.sum(F.col("_new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).where(F.col("_new"))
    wv = Window.partitionBy("file_id").orderBy("version")
    return versioned.select(
        "file_id",
        F.col("version").cast("int").alias("version"),
        F.col("listed_at").alias("valid_from"),
        F.lead("listed_at").over(wv).alias("valid_to"),
        *ATTRIBUTES,
    )


def listing_changes(typed: DataFrame) -> DataFrame:
    """Each listing row against the previous row of the same item: new, content, metadata or same."""
    rows = _with_previous(typed, ATTRIBUTES)
    change = (
        F.when(~F.col("_has_prev"), F.lit("new"))
        .when(_differs(CONTENT), F.lit("content"))
        .when(_differs(METADATA), F.lit("metadata"))
        .otherwise(F.lit("same"))
    )
    return rows.select("file_id", "listed_at", change.alias("change"))


def renamed_items(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("file_id").orderBy("version")
    h = history.withColumn("old_name", F.lag("name").over(w)).withColumn("_has_prev", F.lag(F.lit(True)).over(w).isNotNull())
    return h.where(F.col("_has_prev") & ~F.col("old_name").eqNullSafe(F.col("name"))).select(
        "file_id", F.col("valid_from").alias("renamed_at"), "old_name", F.col("name").alias("new_name")
    )


def catalog_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Flags per item of ``after``: added, content_changed, renamed, moved, trashed."""
    a = before.select(
        "file_id",
        F.lit(True).alias("_in_a"),
        *[F.col(c).alias("_a_" + c) for c in ("name", "modified_time", "size", "md5_checksum", "trashed")],
        F.array_sort(F.array_distinct("parents")).alias("_a_parents"),
    )
    j = after.join(a, "file_id", "left")
    in_a = F.coalesce("_in_a", F.lit(False))
    content = in_a & F.greatest(*[~F.col(c).eqNullSafe(F.col("_a_" + c)) for c in CONTENT])
    renamed = in_a & ~F.col("name").eqNullSafe(F.col("_a_name"))
    moved = in_a & ~F.array_sort(F.array_distinct("parents")).eqNullSafe(F.col("_a_parents"))
    trashed = in_a & ~F.col("_a_trashed") & F.col("trashed")
    out = j.select(
        "file_id",
        (~in_a).alias("added"),
        content.alias("content_changed"),
        renamed.alias("renamed"),
        moved.alias("moved"),
        F.coalesce(trashed, F.lit(False)).alias("trashed"),
    )
    return out.where(F.col("added") | F.col("content_changed") | F.col("renamed") | F.col("moved") | F.col("trashed"))
