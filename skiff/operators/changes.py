"""The sync decision: change detection, existence checks, collisions, actions.

Deciding a file's action needs two lookups: its ledger entry and whether an
object already sits at its key.  Here both lookups are equi-joins over the
whole file set, and the collision rule is an aggregation per key, so a plan
is one Catalyst query: no per-file driver work, and no window over a possibly
hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.operators.ordering import rank_within
from skiff.operators.select import ORDER

SKIPPED_UNCHANGED = "skipped_unchanged"
SKIPPED_EXISTS = "skipped_exists"
DRY_RUN = "dry_run"
UPLOAD = "upload"


def job_ledger(ledger: DataFrame, job_id: str) -> DataFrame:
    """The job's ledger entries, one per file_id (rows equal in job and file are copies)."""
    return ledger.where(F.col("job_id") == job_id).dropDuplicates(["file_id"])


def detect_changes(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add ``in_ledger`` and ``unchanged``.

    Unchanged means the ledger has the file_id and both the modification time
    (as text) and the size are equal, null equal to null.  Paths, keys and
    content are not compared, so a moved file stays unchanged.
    """
    entries = ledger.select(
        "file_id",
        F.col("modified_time").alias("_l_time"),
        F.col("size").alias("_l_size"),
        F.lit(True).alias("in_ledger"),
    )
    joined = files.join(entries, "file_id", "left")
    in_ledger = F.coalesce(F.col("in_ledger"), F.lit(False))
    unchanged = (
        in_ledger
        & F.col("_l_time").eqNullSafe(F.col("modified_time"))
        & F.col("_l_size").eqNullSafe(F.col("size"))
    )
    return joined.withColumn("in_ledger", in_ledger).withColumn("unchanged", unchanged).drop("_l_time", "_l_size")


def check_existing(files: DataFrame, target: DataFrame, key: str = "target_key") -> DataFrame:
    """Add ``exists``: an object is stored at the row's key (exact, case-sensitive).

    ``target`` has one row per ``object_key``.
    """
    objects = target.select(F.col("object_key").alias("_obj_key"), F.lit(True).alias("_present"))
    joined = files.join(objects, F.col(key) == F.col("_obj_key"), "left")
    return joined.withColumn("exists", F.coalesce(F.col("_present"), F.lit(False))).drop("_obj_key", "_present")


def _order_struct():
    return F.struct(*[F.col(c) for c in ORDER])


def first_per_key(rows: DataFrame, key: str = "target_key") -> DataFrame:
    """(key, first) where first is the smallest (depth, path, file_id) per key.

    A hash aggregation: partial results merge map-side, so a key shared by a
    large share of all rows never lands whole in one task.
    """
    return rows.groupBy(key).agg(F.min(_order_struct()).alias("_first"))


def last_per_key(rows: DataFrame, key: str = "target_key") -> DataFrame:
    return rows.groupBy(key).agg(F.max(_order_struct()).alias("_last"))


def plan_actions(
    keyed: DataFrame,
    ledger: DataFrame,
    target: DataFrame,
    *,
    skip_if_unchanged: bool = True,
    keep_existing: bool = True,
    dry_run: bool = False,
) -> DataFrame:
    """Give each selected file one action, by the first rule that holds:

    1. skip_if_unchanged and unchanged          -> skipped_unchanged
    2. keep_existing and an object at the key   -> skipped_exists
    3. dry_run                                  -> dry_run
    4. keep_existing and an earlier pending file has the key -> skipped_exists
    5. otherwise                                -> upload

    Disabled checks add no join.  ``ledger`` is the job's ledger as it was
    before the run.
    """
    df = keyed
    if skip_if_unchanged:
        df = detect_changes(df, ledger)
        rule1 = F.col("unchanged")
    else:
        rule1 = F.lit(False)
    if keep_existing:
        df = check_existing(df, target)
        rule2 = F.col("exists")
    else:
        rule2 = F.lit(False)
    df = df.withColumn("_r1", rule1).withColumn("_r2", ~F.col("_r1") & rule2)
    if dry_run:
        action = (
            F.when(F.col("_r1"), F.lit(SKIPPED_UNCHANGED))
            .when(F.col("_r2"), F.lit(SKIPPED_EXISTS))
            .otherwise(F.lit(DRY_RUN))
        )
        return df.withColumn("action", action).drop("_r1", "_r2")
    if keep_existing:
        pending = df.where(~F.col("_r1") & ~F.col("_r2"))
        firsts = first_per_key(pending)
        df = df.join(firsts, "target_key", "left")
        lost = ~F.col("_r1") & ~F.col("_r2") & (_order_struct() != F.col("_first"))
    else:
        lost = F.lit(False)
    action = (
        F.when(F.col("_r1"), F.lit(SKIPPED_UNCHANGED))
        .when(F.col("_r2"), F.lit(SKIPPED_EXISTS))
        .when(lost, F.lit(SKIPPED_EXISTS))
        .otherwise(F.lit(UPLOAD))
    )
    return df.withColumn("action", action).drop("_r1", "_r2", "_first")


def collisions(
    keyed: DataFrame,
    ledger: DataFrame,
    target: DataFrame,
    *,
    skip_if_unchanged: bool = True,
    keep_existing: bool = True,
) -> DataFrame:
    """Pending files (not skipped by rules 1-2) whose key is shared, with rank and winner.

    The winner is the first in (depth, path, file_id) with keep_existing, the
    last without it.  Group sizes come from an aggregation; only files of
    shared keys are ranked, with :func:`rank_within`, so a key shared by a
    large share of all files is still ranked by many tasks.
    """
    df = keyed
    cond = F.lit(True)
    if skip_if_unchanged:
        df = detect_changes(df, ledger)
        cond = cond & ~F.col("unchanged")
    if keep_existing:
        df = check_existing(df, target)
        cond = cond & ~F.col("exists")
    pending = df.where(cond).select("target_key", "file_id", "path", "depth")
    shared = pending.groupBy("target_key").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    contested = pending.join(shared, "target_key")
    ranked = rank_within(contested, "target_key", ORDER)
    wins = (F.col("rank") == 1) if keep_existing else (F.col("rank") == F.col("_n"))
    return ranked.select(
        F.col("target_key").alias("key"), "file_id", "path", F.col("rank").cast("int").alias("rank"), wins.alias("wins")
    )


def object_metadata(rows: DataFrame, meta_prefix: str) -> DataFrame:
    """Provenance entries per uploaded row: file_id always, modified_time when
    non-empty, size as decimal text when not null (0 kept)."""
    m = F.lit(meta_prefix)
    entries = F.array(
        F.struct(F.concat(m, F.lit("file_id")).alias("k"), F.col("file_id").alias("v")),
        F.struct(F.concat(m, F.lit("modified_time")).alias("k"), F.nullif(F.col("modified_time"), F.lit("")).alias("v")),
        F.struct(F.concat(m, F.lit("size")).alias("k"), F.col("size").cast("string").alias("v")),
    )
    return rows.select(
        "file_id", "path", F.explode(F.filter(entries, lambda e: e["v"].isNotNull())).alias("e")
    ).select("file_id", "path", F.col("e.k").alias("meta_key"), F.col("e.v").alias("meta_value"))
