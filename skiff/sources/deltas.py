"""Keyed tables that a run changes by writing only its own rows.

A table is a list of change sets, oldest first; of rows with equal keys the one in the newest set counts. Each set is a
Parquet folder that never changes, dealt over files by a hash of the key. Which sets make up the table stands in one small file for each
version, written under another name and then renamed, so readers see a version whole or not at all.

After ``MOST_SETS`` changes, all sets are merged into one. The merged set replaces the list of the version it was
made from. If that stops half-way, the old list still stands and nothing has changed.

A table has one writer at a time. Writing a version again replaces it, which makes retried runs harmless.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.sources.paths import open_filesystem

#: Change sets that readers merge, at most.
MOST_SETS = 16


class ChangeTable:
    """The table under ``root`` with the given ``schema``; rows are told apart by ``keys``."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: list[str]):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, keys

    def versions(self) -> list[int]:
        import pyarrow.fs as pafs

        fs, base = open_filesystem(self.root)
        found = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
        return sorted(int(i.base_name[len("version-") : -len(".json")]) for i in found if i.base_name.startswith("version-") and i.base_name.endswith(".json"))

    def _sets(self, before: int | None = None) -> list[str]:
        known = [v for v in self.versions() if before is None or v < before]
        if not known:
            return []
        fs, base = open_filesystem(self.root)
        with fs.open_input_stream(f"{base}/version-{known[-1]:020d}.json") as f:
            return json.loads(f.read())

    def _publish(self, version: int, sets: list[str]) -> None:
        fs, base = open_filesystem(self.root)
        made = f"{base}/{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(made) as f:
            f.write(json.dumps(sets).encode())
        fs.move(made, f"{base}/version-{version:020d}.json")

    def read(self, before: int | None = None, among: DataFrame | None = None) -> DataFrame:
        """The newest version, or the newest one ``before`` another; only rows whose key is ``among`` the given ones, if there are any given.

        Those are picked out before the sets are merged, so looking up few keys moves few rows.
        """
        sets = self._sets(before)
        if not sets:
            return self.spark.createDataFrame([], self.schema)

        def rows(at: int) -> DataFrame:
            found = self.spark.read.schema(self.schema).parquet(f"{self.root}/{sets[at]}")
            return found if among is None else found.join(among.select(*self.keys), self.keys, "left_semi")

        if len(sets) == 1:
            return rows(0)
        every = reduce(DataFrame.unionByName, [rows(k).withColumn("_set", F.lit(k)) for k in range(len(sets))])
        columns = [c for c in every.columns if c != "_set"]
        newest = every.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), "_set").alias("_row"))
        return newest.select("_row.*")

    def change(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert or replace ``rows`` (one per key) on top of the newest earlier version; the new one is ``version``, or the next."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        earlier = self._sets(before=version)
        name = f"set-{uuid.uuid4().hex}"
        columns = [f.name for f in self.spark.createDataFrame([], self.schema).schema]
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rows.select(*columns).repartition(parts, *self.keys).write.parquet(f"{self.root}/{name}")
        self._publish(version, [*earlier, name])
        if len(earlier) + 1 > MOST_SETS:
            self.merge()

    def merge(self) -> None:
        """Write the newest version as a single set."""
        version, name = self.versions()[-1], f"set-{uuid.uuid4().hex}"
        self.read().write.parquet(f"{self.root}/{name}")
        self._publish(version, [name])
