"""Buckets that hold every object at its own key, so that any other tool finds it there.

``PathObjectStore`` keeps objects as plain files below a folder that all tasks mount. Metadata are extended
attributes of the file, set before it moves to its key, so bytes and metadata appear together. A key that
a file system can't hold (``a//b``, ``..``, a name that is too long, ``a`` beside ``a/b``) fails alone.

``ClientObjectStore`` speaks to an object service through a client with the calls of the S3 API. The caller
says how to connect; each task opens its own client. Metadata and encryption are the service's own. An object
above ``part_size`` is sent in parts and appears when the last one is in.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.sources.filesource import scan_catalog
from skiff.sources.listing import is_folder
from skiff.sources.objectstore import quoted_md5

LISTING_SCHEMA = "object_key string, size bigint, etag string, metadata map<string,string>"


class PathObjectStore:
    """A bucket whose objects are files at ``root``/key (see the module docstring)."""

    #: Folder below the root for files on their way to their key.
    INCOMING = ".incoming"
    ETAG, META = "user.etag", "user.meta."

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, key: str) -> str:
        """Where ``key`` lies; raises ``ValueError`` for keys that name no file of their own."""
        steps = key.split("/")
        if not set(steps).isdisjoint({"", ".", ".."}) or "\0" in key or steps[0] == self.INCOMING:
            raise ValueError(f"a file system cannot hold the key {key!r}")
        return os.path.join(self.root, *steps)

    def put(self, key: str, data: bytes, metadata: dict[str, str], **encryption: str) -> str:
        if encryption:
            raise ValueError("server-side encryption is not supported by a file-system bucket")
        path, etag = self.path(key), quoted_md5(data)
        os.makedirs(os.path.join(self.root, self.INCOMING), exist_ok=True)
        incoming = os.path.join(self.root, self.INCOMING, uuid.uuid4().hex)
        try:
            with open(incoming, "xb") as f:
                f.write(data)
            os.setxattr(incoming, self.ETAG, etag.encode())
            for name, value in metadata.items():
                os.setxattr(incoming, self.META + name, value.encode())
            os.makedirs(os.path.dirname(path), exist_ok=True)
            os.replace(incoming, path)
        except BaseException:
            if os.path.exists(incoming):
                os.remove(incoming)  # made above
            raise
        return etag

    def get(self, key: str) -> bytes | None:
        try:
            with open(self.path(key), "rb") as f:
                return f.read()
        except (FileNotFoundError, NotADirectoryError, IsADirectoryError):
            return None

    def head(self, key: str) -> dict | None:
        """Size, ETag and metadata. Files that other tools put there have no ETag until they are written again."""
        path = self.path(key)
        if not os.path.isfile(path):
            return None
        names = os.listxattr(path)
        return {
            "object_key": key, "size": os.path.getsize(path), "etag": os.getxattr(path, self.ETAG).decode() if self.ETAG in names else None,
            "metadata": {n.removeprefix(self.META): os.getxattr(path, n).decode() for n in names if n.startswith(self.META)},
        }

    def listing(self, spark: SparkSession) -> DataFrame:
        """The bucket's inventory, read by many tasks: object_key, size, etag, metadata."""
        os.makedirs(self.root, exist_ok=True)
        files = scan_catalog(spark, self.root).where(~is_folder()).select(F.col("file_id").alias("key"))
        return heads(files.where(~F.col("key").startswith(f"{self.INCOMING}/")), self)


class ClientObjectStore:
    """A bucket of an object service (see the module docstring). ``connect`` returns a client and must be picklable."""

    NOT_FOUND = {"404", "NoSuchKey", "NotFound"}

    def __init__(self, bucket: str, connect: Callable, part_size: int = 64 << 20):
        self.bucket, self.connect, self.part_size = bucket, connect, part_size
        self._client = None

    def __getstate__(self):
        return {"bucket": self.bucket, "connect": self.connect, "part_size": self.part_size, "_client": None}

    def _at(self, key: str) -> dict[str, str]:
        if self._client is None:
            self._client = self.connect()
        return {"Bucket": self.bucket, "Key": key}

    def put(self, key: str, data: bytes, metadata: dict[str, str], **encryption: str) -> str:
        at = self._at(key)
        if len(data) <= self.part_size:
            return self._client.put_object(**at, Body=data, **self._options(metadata, **encryption))["ETag"]
        upload, parts = self.begin(key, metadata, **encryption), []
        try:
            for n, start in enumerate(range(0, len(data), self.part_size), 1):
                part = data[start : start + self.part_size]
                parts.append((n, self.put_part(key, upload, n, part), len(part)))
            return self.finish(key, upload, parts, metadata)
        except BaseException:
            self._client.abort_multipart_upload(**at, UploadId=upload)
            raise

    @staticmethod
    def _options(metadata: dict[str, str], server_side_encryption: str = "", kms_key_id: str = "") -> dict:
        given = {"ServerSideEncryption": server_side_encryption, "SSEKMSKeyId": kms_key_id}
        return {"Metadata": dict(metadata)} | {k: v for k, v in given.items() if v}

    def begin(self, key: str, metadata: dict[str, str], **encryption: str) -> str:
        at = self._at(key)
        return self._client.create_multipart_upload(**at, **self._options(metadata, **encryption))["UploadId"]

    def put_part(self, key: str, upload: str, part: int, data: bytes) -> str:
        at = self._at(key)
        return self._client.upload_part(**at, UploadId=upload, PartNumber=part, Body=data)["ETag"]

    def finish(self, key: str, upload: str, parts: list[tuple[int, str, int]], metadata: dict[str, str]) -> str:
        sent = {"Parts": [{"PartNumber": part, "ETag": tag} for part, tag, _ in parts]}
        at = self._at(key)
        return self._client.complete_multipart_upload(**at, UploadId=upload, MultipartUpload=sent)["ETag"]

    def _found(self, call: str, key: str) -> dict | None:
        """The answer, or None where the service says that there is no such key. Any other error is raised."""
        at = self._at(key)
        try:
            return getattr(self._client, call)(**at)
        except Exception as e:
            if str(getattr(e, "response", {}).get("Error", {}).get("Code")) in self.NOT_FOUND:
                return None
            raise

    def get(self, key: str) -> bytes | None:
        found = self._found("get_object", key)
        return None if found is None else found["Body"].read()

    def head(self, key: str) -> dict | None:
        found = self._found("head_object", key)
        return found and {"object_key": key, "size": found["ContentLength"], "etag": found["ETag"], "metadata": found.get("Metadata", {})}


def heads(keys: DataFrame, store) -> DataFrame:
    """Inventory rows of those of the distinct ``keys`` (column ``key``) that exist, looked up one by one in tasks.

    For few keys in a large bucket this is cheaper than listing it.
    """

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [h for h in map(store.head, batch["key"]) if h is not None]
            yield pd.DataFrame([[h["object_key"], h["size"], h["etag"], h["metadata"]] for h in found], columns=["object_key", "size", "etag", "metadata"])

    return keys.select("key").mapInPandas(look, LISTING_SCHEMA)
