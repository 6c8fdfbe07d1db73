"""Payload bytes: digests, attaching content to files, copying to a store.

Digests are JVM-side (``sha2``/``md5`` over the binary column).  Only the
copy runs Python: ``mapInPandas`` opens the store once per task and writes each
row's bytes.  Files that several rows would write to one key are resolved
before the copy (the last in (depth, path, file_id) order), so only one write
per key leaves the planner and no task has to order a hot key's files.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.operators.changes import last_per_key
from skiff.operators.select import ORDER


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """One row per distinct (file_id, content), with its SHA-256 and length.

    The digest is computed before the shuffle, so the de-duplication is keyed
    on (file_id, sha256) and compares 64 characters rather than the bytes.
    """
    hashed = payloads.select(
        "file_id", "content", F.sha2(F.col("content"), 256).alias("sha256")
    )
    return hashed.dropDuplicates(["file_id", "sha256"]).withColumn(
        "bytes", F.octet_length("content").cast("bigint")
    )


def content_digest(payloads: DataFrame) -> DataFrame:
    """One row per distinct (file_id, content): its SHA-256 and length. The bytes stay where they are read."""
    digest = F.sha2(F.col("content"), 256).alias("sha256")
    return payloads.select("file_id", digest, F.octet_length("content").cast("bigint").alias("bytes")).distinct()


def payload_stats(payloads: DataFrame) -> DataFrame:
    """Per file_id: the number of distinct contents and, for the first, its SHA-256 and MD5.

    Only digests (computed before the shuffle) move here, never bytes.
    """
    digests = payloads.select(
        "file_id", F.sha2(F.col("content"), 256).alias("sha256"), F.md5(F.col("content")).alias("md5"),
        F.octet_length("content").cast("bigint").alias("bytes"),
    ).dropDuplicates(["file_id", "sha256"])
    return digests.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("contents"),
        F.first("sha256").alias("content_sha256"),
        F.first("md5").alias("content_md5"),
        F.first("bytes").alias("content_bytes"),
    )


def fetch_content(files: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each file row once per distinct payload of its file_id; one unreadable row when none. Other files' payloads are not hashed or moved on."""
    needed = payloads.join(files.select("file_id").distinct(), "file_id", "left_semi")
    d = distinct_payloads(needed).select("file_id", "content", F.col("sha256").alias("content_sha256"))
    return files.join(d, "file_id", "left").withColumn("readable", F.col("content").isNotNull())


def copy_checks(rows: DataFrame, payloads: DataFrame) -> DataFrame:
    """Add ``copy_error`` (null when the file has exactly one distinct content), and
    ``content_md5`` and ``content_bytes`` of that content. Only payloads of these rows are hashed."""
    needed = payloads.join(rows.select("file_id").distinct(), "file_id", "left_semi")
    j = rows.join(payload_stats(needed), "file_id", "left")
    err = (
        F.when(F.col("contents").isNull(), F.lit("no readable content for this file"))
        .when(F.col("contents") > 1, F.concat(F.lit("file has "), F.col("contents").cast("string"), F.lit(" distinct payloads")))
    )
    return j.withColumn("copy_error", err).withColumn(
        "content_md5", F.when(err.isNull(), F.col("content_md5"))
    ).drop("contents", "content_sha256")


def with_bytes(rows: DataFrame, payloads: DataFrame, partitions: int | None = None) -> DataFrame:
    """Join the bytes of each row's file (files with one distinct content), in ``partitions`` tasks if given.

    Only payloads of the given files are shuffled, once, keyed by file_id.
    """
    ids = rows.select("file_id").distinct()
    one = payloads.join(ids, "file_id", "left_semi").select("file_id", "content")
    if partitions:
        rows, one = rows.repartition(partitions, "file_id"), one.repartition(partitions, "file_id")
    return rows.join(one.dropDuplicates(["file_id"]), "file_id", "left")


def winners_per_key(rows: DataFrame) -> DataFrame:
    """Rows that will hold their key: the last copyable row per target_key."""
    last = last_per_key(rows)
    return rows.join(last, "target_key").where(
        F.struct(*[F.col(c) for c in ORDER]) == F.col("_last")
    ).drop("_last")


WRITE_SCHEMA = "file_id string, path string, target_key string, etag string, write_error string"


def _writer(store, meta_prefix: str, encryption: dict[str, str]):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            etags, errors = [], []
            for fid, key, content, mtime, size in zip(
                b["file_id"], b["target_key"], b["content"], b["modified_time"], b["size"]
            ):
                meta = {f"{meta_prefix}file_id": fid}
                if isinstance(mtime, str) and mtime:
                    meta[f"{meta_prefix}modified_time"] = mtime
                if size is not None and not pd.isna(size):
                    meta[f"{meta_prefix}size"] = str(int(size))
                try:
                    etags.append(store.put(key, bytes(content), meta, **encryption))
                    errors.append(None)
                except Exception as e:  # a failed copy fails its row only
                    etags.append(None)
                    errors.append(f"{type(e).__name__}: {e}" or "copy failed")
            yield pd.DataFrame(
                {
                    "file_id": b["file_id"],
                    "path": b["path"],
                    "target_key": b["target_key"],
                    "etag": etags,
                    "write_error": errors,
                }
            )

    return write


def write_objects(to_write: DataFrame, store, meta_prefix: str, encryption: dict[str, str] | None = None) -> DataFrame:
    """Copy each row's ``content`` to its ``target_key``; one outcome row per input row.

    Every key appears at most once in the input, so rows need no co-location:
    they are written where the payload join left them.  Each task opens the
    store once and streams its rows.  The store gets encryption options only if there are any.
    """
    cols = to_write.select("file_id", "path", "target_key", "content", "modified_time", "size")
    return cols.mapInPandas(_writer(store, meta_prefix, encryption or {}), WRITE_SCHEMA)


READBACK_SCHEMA = "key string, bytes bigint, content_md5 string, meta_file_id string"


def read_back(keys: DataFrame, store, meta_prefix: str) -> DataFrame:
    """For each key: stored length, MD5 of the stored bytes and the stored file_id metadata."""
    import hashlib

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = {"key": [], "bytes": [], "content_md5": [], "meta_file_id": []}
            for key in b["key"]:
                data = store.get(key)
                head = store.head(key) or {}
                out["key"].append(key)
                out["bytes"].append(None if data is None else len(data))
                out["content_md5"].append(None if data is None else hashlib.md5(data).hexdigest())
                out["meta_file_id"].append((head.get("metadata") or {}).get(f"{meta_prefix}file_id"))
            yield pd.DataFrame(out).astype({"bytes": "Int64"})

    return keys.select("key").mapInPandas(read, READBACK_SCHEMA)
