"""A file-system tree as a sync source.

``scan_catalog`` lists a tree into the catalog shape the planner uses.  The
listing is distributed: each round, the directories found in the previous
round are spread over tasks and each task lists its directories (one
``pyarrow.fs`` handle per task), so a wide tree is listed by many executors.
Every entry is kept, including empty files and names starting with '_' or
'.', which Spark's ``binaryFile`` source would skip.

An item's id is its path relative to the root (so a rename is a new item),
its parent is the containing directory's id, or the root id for top-level
entries.  ``read_payloads`` reads the bytes of given files in tasks, for
``sync_run``'s ``payloads`` argument.
"""

from __future__ import annotations

import datetime as dt
import mimetypes
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff import FOLDER_MIME
from skiff.sources.paths import open_filesystem
from skiff.session import cut_lineage

LISTING_SCHEMA = (
    "file_id string, name string, mime_type string, modified_time string, size bigint, "
    "parents array<string>, trashed boolean, md5_checksum string, source_uri string, is_dir boolean"
)


def _open(uri: str):
    return open_filesystem(uri)


def _rfc3339(mtime) -> str | None:
    if mtime is None:
        return None
    if isinstance(mtime, (int, float)):
        mtime = dt.datetime.fromtimestamp(mtime / 1e9, tz=dt.timezone.utc)
    if mtime.tzinfo is None:
        mtime = mtime.replace(tzinfo=dt.timezone.utc)
    return mtime.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.") + f"{mtime.microsecond // 1000:03d}Z"


def _lister(root: str, root_id: str):
    def list_dirs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        fs, base = _open(root)
        base = base.rstrip("/")
        local = "://" not in root
        for b in batches:
            out = []
            for rel in b["rel"]:
                directory = base if rel == "" else f"{base}/{rel}"
                parent = root_id if rel == "" else rel
                for info in fs.get_file_info(pafs.FileSelector(directory, recursive=False)):
                    child = info.base_name if rel == "" else f"{rel}/{info.base_name}"
                    is_dir = info.type == pafs.FileType.Directory
                    mime = FOLDER_MIME if is_dir else (mimetypes.guess_type(info.base_name)[0] or "application/octet-stream")
                    # A linked directory is listed but not entered, so link loops end.
                    descend = is_dir and not (local and os.path.islink(f"{directory}/{info.base_name}"))
                    out.append(
                        {
                            "file_id": child,
                            "name": info.base_name,
                            "mime_type": mime,
                            "modified_time": _rfc3339(info.mtime),
                            "size": None if is_dir else info.size,
                            "parents": [parent],
                            "trashed": False,
                            "md5_checksum": None,
                            "source_uri": f"{directory}/{info.base_name}",
                            "is_dir": descend,
                        }
                    )
            yield pd.DataFrame(out, columns=[c.split()[0] for c in LISTING_SCHEMA.split(", ")])

    return list_dirs


def directory_lister(root: str, root_id: str = "root"):
    """A function that lists one directory, named relative to ``root``, as rows of ``LISTING_SCHEMA``."""
    list_dirs = _lister(root, root_id)
    return lambda rel: next(list_dirs(iter([pd.DataFrame({"rel": [rel]})])))


def scan_catalog(spark: SparkSession, root: str, root_id: str = "root") -> DataFrame:
    """Catalog rows for every entry under ``root`` (the root itself excluded)."""
    frontier = spark.createDataFrame([("",)], "rel string")
    levels = []
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    while True:
        n = frontier.count()
        if n == 0:
            break
        found = cut_lineage(
            frontier.repartition(min(most, n)).mapInPandas(_lister(root, root_id), LISTING_SCHEMA)
        )
        levels.append(found)
        frontier = found.where(F.col("is_dir")).select(F.col("file_id").alias("rel"))
    out = levels[0]
    for level in levels[1:]:
        out = out.unionByName(level)
    return out.drop("is_dir")


def read_payloads(files: DataFrame) -> DataFrame:
    """(file_id, content) for rows with a ``source_uri``, read inside tasks.

    A file that cannot be read gives no row, so the copy reports it failed.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        local = None
        for b in batches:
            ids, contents = [], []
            for fid, uri in zip(b["file_id"], b["source_uri"]):
                if uri is None:
                    continue
                try:
                    if "://" in uri:
                        fs, path = _open(uri)
                    else:
                        # Plain paths share one local handle for the whole task.
                        local = local or _open("/")[0]
                        fs, path = local, uri
                    with fs.open_input_stream(path) as f:
                        data = f.read()
                except OSError:  # unreadable source: no payload row
                    continue
                ids.append(fid)
                contents.append(data)
            yield pd.DataFrame({"file_id": ids, "content": contents})

    return (
        files.where(~F.col("mime_type").eqNullSafe(FOLDER_MIME))
        .select("file_id", "source_uri")
        .mapInPandas(read, "file_id string, content binary")
    )
