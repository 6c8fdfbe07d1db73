"""Copy large objects in parts that separate tasks handle.

A part is a byte range of one file. Parts come from a table of payloads or straight from a file system, where each task
reads only its ranges, so no file has to fit a task. Every part is sent on its own; an object appears at its key when the
store has been told that all its parts are in. A part that fails costs only its own object.

The ETag shows that an object is complete: for one part the MD5 of the bytes, for several the MD5 of the parts' MD5
digests and the number of parts, as object services give it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.session import cut_lineage
from skiff.sources.paths import open_filesystem

PART_SIZE = 8 << 20
SENT = "target_key string, upload string, part int, start bigint, bytes bigint, part_md5 string, tag string, error string"


def _ranges(size, part_size: int):
    """The part numbers of ``size`` bytes. An empty file has one part."""
    return F.explode(F.sequence(F.lit(1), F.greatest(F.ceil(size / part_size), F.lit(1)).cast("int"))).alias("part")


def payload_parts(payloads: DataFrame, part_size: int = PART_SIZE) -> DataFrame:
    """``file_id, part, start, content`` of payloads that are in a table."""
    rows = payloads.select("file_id", "content", _ranges(F.octet_length("content"), part_size))
    start = (F.col("part").cast("bigint") - 1) * part_size
    return rows.select("file_id", "part", start.alias("start"), F.substring("content", (start + 1).cast("int"), F.lit(part_size)).alias("content"))


def file_parts(files: DataFrame, part_size: int = PART_SIZE, tasks: int | None = None) -> DataFrame:
    """``file_id, part, start, content`` of files named by ``source_uri``, with their ``size``. A part that can't be read in full has no content."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):  # one part in memory at a time
                content = None
                try:
                    fs, path = open_filesystem(row.source_uri)
                    with fs.open_input_file(path) as f:
                        f.seek(row.start)
                        content = f.read(row.length)
                except OSError:
                    pass  # reported with the part, which is then incomplete
                if content is not None and len(content) != row.length:
                    content = None
                yield pd.DataFrame({"file_id": [row.file_id], "part": [row.part], "start": [row.start], "content": [content]})

    rows = files.where("size IS NOT NULL").select("file_id", "source_uri", "size", _ranges(F.col("size"), part_size))
    start = (F.col("part").cast("bigint") - 1) * part_size
    rows = rows.select("file_id", "source_uri", "part", start.alias("start"), F.least(F.lit(part_size), F.col("size") - start).alias("length"))
    tasks = tasks or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, "file_id", "part").mapInPandas(read, "file_id string, part int, start bigint, content binary")


def _metadata(row, prefix: str) -> dict[str, str]:
    given = {"file_id": row.file_id, "modified_time": row.modified_time or None, "size": row.size_text}
    return {f"{prefix}{k}": v for k, v in given.items() if v is not None}


def copy_in_parts(winners: DataFrame, parts: DataFrame, store, meta_prefix: str, encryption: dict[str, str] | None = None) -> DataFrame:
    """Write each row of ``winners`` (one per ``target_key``) from the ``parts`` of its ``file_id``.

    One row per part: ``target_key, part, file_id, start, bytes, part_md5``, the object's ``etag``, and ``error`` for all
    parts of an object that did not appear. Each step is stored before the next, so nothing is sent twice.
    """
    encryption = encryption or {}

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uploads, errors = [], []
            for row in batch.itertuples(index=False):
                try:
                    uploads.append(store.begin(row.target_key, _metadata(row, meta_prefix), **encryption))
                    errors.append(None)
                except Exception as e:  # fails this object only
                    uploads.append(None)
                    errors.append(f"{type(e).__name__}: {e}")
            yield pd.DataFrame({"target_key": batch["target_key"], "file_id": batch["file_id"], "upload": uploads, "begin_error": errors})

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import hashlib

        for batch in batches:
            rows = []
            for r in batch.itertuples(index=False):
                tag = digest = error = None
                if r.content is None:
                    error = "this part could not be read"
                else:
                    digest = hashlib.md5(r.content).hexdigest()
                    try:
                        tag = store.put_part(r.target_key, r.upload, r.part, bytes(r.content))
                    except Exception as e:  # fails this object only
                        error = f"{type(e).__name__}: {e}"
                rows.append((r.target_key, r.upload, r.part, r.start, len(r.content or b""), digest, tag, error))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SENT.split(", ")])

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            etags, errors = [], []
            for row in batch.itertuples(index=False):
                etag, error = None, row.error
                if error is None:
                    try:
                        etag = store.finish(row.target_key, row.upload, [(p["part"], p["tag"], p["bytes"]) for p in row.parts], _metadata(row, meta_prefix))
                    except Exception as e:  # fails this object only
                        error = f"{type(e).__name__}: {e}"
                etags.append(etag)
                errors.append(error)
            yield pd.DataFrame({"target_key": batch["target_key"], "etag": etags, "error": errors})

    rows = winners.select("target_key", "file_id", "modified_time", F.col("size").cast("string").alias("size_text"))
    begun = cut_lineage(rows.mapInPandas(begin, "target_key string, file_id string, upload string, begin_error string"))
    due = begun.where("begin_error IS NULL").select("target_key", "file_id", "upload").join(parts, "file_id")
    tasks = int(winners.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = due.select("target_key", "upload", "part", "start", "content").repartition(tasks, "target_key", "part").mapInPandas(send, SENT)
    sent = cut_lineage(sent)
    whole = sent.groupBy("target_key", "upload").agg(F.array_sort(F.collect_list(F.struct("part", "tag", "bytes"))).alias("parts"), F.min("error").alias("error"))
    done = cut_lineage(rows.join(whole, "target_key").mapInPandas(finish, "target_key string, etag string, error string"))
    out = begun.join(sent.drop("upload", "tag", "error"), "target_key", "left").join(done, "target_key", "left")
    return out.select("target_key", "part", "file_id", "start", "bytes", "part_md5", "etag", F.coalesce("begin_error", "error").alias("error"))
