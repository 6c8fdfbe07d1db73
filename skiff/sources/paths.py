"""File systems for tasks that read or write files themselves.

Spark resolves a path without a scheme against the cluster's default file system.
``qualified`` does the same on the driver, so that tasks and Spark's own readers and
writers mean the same place.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host that Spark would use for it."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return as_uri(jvm_path.makeQualified(system.getUri(), system.getWorkingDirectory()).toString())


def as_uri(path: str) -> str:
    """``file:/x``, as Hadoop writes it, becomes ``file:///x``; a plain path is a local one."""
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path):
        return re.sub(r"^file:/+", "file:///", path)
    import os

    return "file://" + os.path.abspath(path)


def open_filesystem(path: str):
    """The PyArrow file system for ``path`` and the path within it."""
    import pyarrow.fs as pafs

    uri = as_uri(path)
    if uri.startswith("file:///"):  # the rest is a plain path, not percent-encoded
        return pafs.LocalFileSystem(), uri[len("file://") :]
    return pafs.FileSystem.from_uri(uri)
