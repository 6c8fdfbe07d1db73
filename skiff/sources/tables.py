"""Reading the input tables.

Every table is Parquet, one dataset per name under a base folder.  Reads are
lazy, so Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "source_roots",
    "sync_jobs",
    "source_items",
    "item_payloads",
    "sync_ledger",
    "target_objects",
    "run_log",
    "state_files",
    "item_exports",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessors for the tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.base, name)
