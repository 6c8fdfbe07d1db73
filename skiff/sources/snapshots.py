"""Atomic table snapshots.

A table that a job replaces (the ledger, the catalog, a report) is written as
a new snapshot folder next to the earlier ones; Spark's committer writes
``_SUCCESS`` last, and readers take the newest snapshot that has it.  A
snapshot is never overwritten, so a job can read the current snapshot while it
writes the next one, and a crash mid-write leaves the previous one current.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from skiff.sources.paths import open_filesystem


def _fs(root: str):
    return open_filesystem(root)


def publish(df: DataFrame, root: str) -> str:
    """Write ``df`` as the newest snapshot under ``root``; returns its folder."""
    name = f"snapshot-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return path


def latest(root: str) -> str | None:
    """Folder of the newest complete snapshot under ``root``, or None."""
    from pyarrow import fs as pafs

    fs, base = _fs(root)
    try:
        infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    except FileNotFoundError:
        return None
    names = sorted(
        (i.base_name for i in infos if i.type == pafs.FileType.Directory and i.base_name.startswith("snapshot-")),
        reverse=True,
    )
    for n in names:
        if fs.get_file_info(f"{base}/{n}/_SUCCESS").type == pafs.FileType.File:
            return f"{root.rstrip('/')}/{n}"
    return None


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest snapshot, or an empty frame of ``schema`` when there is none."""
    path = latest(root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)
