"""Selecting a job's files: folders out, globs, limit, destination keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.functions.globs import glob_filter
from skiff.functions.keys import key_flat, key_preserve
from skiff.sources.listing import is_folder

ORDER = ["depth", "path", "file_id"]


def drop_folders(rows: DataFrame) -> DataFrame:
    """Remove folder rows; every other MIME type stays, null included."""
    return rows.where(~is_folder())


def filter_globs(
    rows: DataFrame, include: Sequence[str] | None, exclude: Sequence[str] | None, column: str = "name"
) -> DataFrame:
    """Keep rows whose ``column`` matches an include pattern and no exclude pattern."""
    return rows.where(glob_filter(F.col(column), include, exclude))


def select_files(walked: DataFrame, include: Sequence[str] | None, exclude: Sequence[str] | None) -> DataFrame:
    """Non-folder walk rows kept by the globs, matched on the name only."""
    return filter_globs(drop_folders(walked), include, exclude)


def limit_files(selected: DataFrame, limit: int | None) -> DataFrame:
    """The first ``limit`` rows in (depth, path, file_id) order; all rows for None or 0.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``limit`` rows and only those reach the final merge.
    """
    if limit is None or limit == 0:
        return selected
    if limit < 0:
        raise ValueError(f"max_files must not be negative, got {limit}")
    return selected.orderBy(*ORDER).limit(limit)


def with_target_keys(rows: DataFrame, prefix: str, preserve_path: bool) -> DataFrame:
    """Add ``key_preserve``, ``key_flat`` and the job's ``target_key``."""
    p = F.lit(prefix)
    out = rows.withColumn("key_preserve", key_preserve(p, F.col("path"))).withColumn(
        "key_flat", key_flat(p, F.col("path"))
    )
    return out.withColumn("target_key", F.col("key_preserve") if preserve_path else F.col("key_flat"))
