"""A file-system tree as a Spark data source, for batches and streams.

After ``spark.dataSource.register(FileListing)``, ``spark.read.format("file_listing").load(folder)`` gives the rows of
``filesource.scan_catalog``. The planner looks only at as many directories as it needs to find enough to share out; tasks
list the rest. ``readStream`` gives new and changed files: each batch has those modified since the end of the
one before. A file that is moved in with an old time of modification is not noticed; a batch read finds it.

Options: ``root_id`` is the parent of top-level entries (default ``root``), ``tasks`` how many tasks should share the work
(default 32), ``settle`` for how many seconds a file must be left alone before a stream takes it (default 5).
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from skiff.sources.filesource import LISTING_SCHEMA, directory_lister

SCHEMA = LISTING_SCHEMA.removesuffix(", is_dir boolean")


@dataclass
class Directories(InputPartition):
    """Directories to list, each with all that lies below it if ``deep``; of their entries those modified in a stretch of time."""

    names: list[str]
    deep: bool
    after: str = ""
    until: str = ""


class _Tree:
    def __init__(self, options: dict):
        self.list_directory = directory_lister(options["path"], options.get("root_id", "root"))
        self.tasks = int(options.get("tasks", 32))
        self.settle = float(options.get("settle", 5))

    def shares(self, after: str = "", until: str = "") -> list[Directories]:
        """Go down level by level until there are enough directories to share out."""
        seen, level = [], [""]
        while level and len(level) < self.tasks:
            seen += level
            level = [child for name in level for child in self._entered(self.list_directory(name))]
        deep = [level[k :: self.tasks] for k in range(min(self.tasks, len(level)))]
        return [Directories(seen, False, after, until), *[Directories(names, True, after, until) for names in deep]]

    @staticmethod
    def _entered(found: pd.DataFrame) -> list[str]:
        return found.loc[found["is_dir"].astype(bool), "file_id"].tolist()

    def read(self, partition: Directories) -> Iterator[tuple]:
        waiting = list(partition.names)
        while waiting:
            found = self.list_directory(waiting.pop())
            if partition.deep:
                waiting += self._entered(found)
            for row in found.drop(columns="is_dir").to_dict("records"):
                at = row["modified_time"] or ""
                if not partition.until or partition.after < at <= partition.until:
                    yield tuple(None if not isinstance(v, list) and pd.isna(v) else int(v) if k == "size" else v for k, v in row.items())


class _Batch(_Tree, DataSourceReader):
    def partitions(self) -> list[Directories]:
        return self.shares()


class _Stream(_Tree, DataSourceStreamReader):
    """Offsets are times, as text in the form of ``modified_time``."""

    def initialOffset(self) -> dict:
        return {"until": ""}

    def latestOffset(self) -> dict:
        now = dt.datetime.fromtimestamp(time.time() - self.settle, tz=dt.timezone.utc)
        return {"until": now.strftime("%Y-%m-%dT%H:%M:%S.") + f"{now.microsecond // 1000:03d}Z"}

    def partitions(self, start: dict, end: dict) -> list[Directories]:
        return self.shares(start["until"], end["until"])


class FileListing(DataSource):
    """See the module docstring."""

    @classmethod
    def name(cls) -> str:
        return "file_listing"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Batch(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _Stream(self.options)
