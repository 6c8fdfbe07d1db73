"""Destination stores for copied objects.

A store is opened once per task: ``put`` writes one object whole
(or not at all) with its metadata and returns its ETag, ``get`` and ``head``
read back, and most stores can be listed as a DataFrame.  ``delete`` is for jobs that mirror their source.
Stores that keep objects at their own keys, for other tools to read, are in ``keyed``.

``FileObjectStore`` keeps a bucket in any file system that ``pyarrow.fs``
opens (a local or network path, HDFS, cloud storage).  Keys are stored
exactly: each object lives in a file named after the SHA-256 of its key, and a
JSON sidecar holds the key, metadata, size, ETag and that file's name.  So keys with '..', '//',
leading spaces or any length round-trip unchanged, and listing the bucket is a
distributed JSON read of the sidecars.  The ETag is the quoted MD5 of the
bytes, as an object store gives for a single-part upload.  Server-side
encryption is not available on a file system, so asking for it is an error
rather than being ignored.  Deleting a key replaces its sidecar by a tombstone, which also
hides an object of that key that an inventory from before still names.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from skiff.sources.paths import as_uri, open_filesystem


class ObjectStore(Protocol):
    def put(self, key: str, data: bytes, metadata: dict[str, str], **encryption: str) -> str: ...

    def get(self, key: str) -> bytes | None: ...

    def head(self, key: str) -> dict | None: ...


def quoted_md5(data: bytes) -> str:
    return '"' + hashlib.md5(data).hexdigest() + '"'


def etag_of_parts(digests: list[str]) -> str:
    """The ETag of an object that came in parts with these MD5 digests."""
    if len(digests) == 1:
        return f'"{digests[0]}"'
    return f'"{hashlib.md5(bytes.fromhex("".join(digests))).hexdigest()}-{len(digests)}"'


class FileObjectStore:
    """A bucket kept as files under ``root`` (see the module docstring)."""

    def __init__(
        self,
        root: str,
        server_side_encryption: str | None = None,
        kms_key_id: str | None = None,
    ):
        if server_side_encryption or kms_key_id:
            raise ValueError("server-side encryption is not supported by a file-system bucket")
        self.root = root.rstrip("/")
        self._fs = None
        self._base = None

    # pyarrow file systems are opened lazily in each task, never pickled.
    def __getstate__(self):
        return {"root": self.root}

    def __setstate__(self, state):
        self.root = state["root"]
        self._fs = None
        self._base = None

    def _open(self):
        if self._fs is None:
            self._fs, self._base = open_filesystem(self.root)
            self._fs.create_dir(f"{self._base}/objects", recursive=True)
            self._fs.create_dir(f"{self._base}/meta", recursive=True)
        return self._fs, self._base

    @staticmethod
    def _name(key: str) -> str:
        return hashlib.sha256(key.encode("utf-8")).hexdigest()

    def _write_atomic(self, path: str, data: bytes) -> None:
        fs, _ = self._open()
        tmp = f"{path}.{uuid.uuid4().hex}.tmp"
        with fs.open_output_stream(tmp) as out:
            out.write(data)
        fs.move(tmp, path)

    def put(self, key: str, data: bytes, metadata: dict[str, str], **encryption: str) -> str:
        if encryption:
            raise ValueError("server-side encryption is not supported by a file-system bucket")
        _, base = self._open()
        name = self._name(key)
        etag = quoted_md5(data)
        # The sidecar names the file with the bytes, so replacing it switches bytes and metadata together.
        version = f"{name}.{uuid.uuid4().hex}"
        self._write_atomic(f"{base}/objects/{version}", data)
        self._describe({"object_key": key, "size": len(data), "etag": etag, "metadata": dict(metadata), "data": version})
        return etag

    def _describe(self, sidecar: dict) -> None:
        _, base = self._open()
        self._write_atomic(f"{base}/meta/{self._name(sidecar['object_key'])}.json", json.dumps(sidecar, ensure_ascii=True).encode("ascii"))

    def copy(self, key: str, to: str) -> str:
        """Give the object at ``key`` a second key, with the same bytes and metadata; returns its ETag.

        The files with the bytes never change, so both descriptions can name them.
        """
        found = self.head(key)
        if found is None:
            raise FileNotFoundError(key)
        self._describe({**found, "object_key": to})
        return found["etag"]

    def delete(self, key: str) -> None:
        self._describe({"object_key": key, "deleted": True})

    # Objects that come in parts: each part is a file, and the sidecar that names them all comes last.
    def begin(self, key: str, metadata: dict[str, str], **encryption: str) -> str:
        if encryption:
            raise ValueError("server-side encryption is not supported by a file-system bucket")
        return f"{self._name(key)}.{uuid.uuid4().hex}"

    def put_part(self, key: str, upload: str, part: int, data: bytes) -> str:
        _, base = self._open()
        self._write_atomic(f"{base}/objects/{upload}.{part}", data)
        return hashlib.md5(data).hexdigest()

    def finish(self, key: str, upload: str, parts: list[tuple[int, str, int]], metadata: dict[str, str]) -> str:
        """Make the object appear. ``parts`` are its part numbers with the answers of ``put_part`` and their sizes, in order."""
        etag = etag_of_parts([tag for _, tag, _ in parts])
        names = [f"{upload}.{part}" for part, *_ in parts]
        self._describe({"object_key": key, "size": sum(n for *_, n in parts), "etag": etag, "metadata": dict(metadata), "data": names})
        return etag

    def get(self, key: str) -> bytes | None:
        fs, base = self._open()
        head = self.head(key)
        if head is None:
            return None
        data = []
        for name in [head["data"]] if isinstance(head["data"], str) else head["data"]:
            with fs.open_input_stream(f"{base}/objects/{name}") as f:
                data.append(f.read())
        return b"".join(data)

    def head(self, key: str) -> dict | None:
        fs, base = self._open()
        try:
            with fs.open_input_stream(f"{base}/meta/{self._name(key)}.json") as f:
                found = json.loads(f.read().decode("ascii"))
        except FileNotFoundError:
            return None
        return None if found.get("deleted") else found

    def _sidecars(self, spark: SparkSession) -> DataFrame:
        schema = "object_key string, size bigint, etag string, metadata map<string,string>, deleted boolean"
        self._open()  # makes the folders of an untouched bucket; any other fault is raised
        return spark.read.schema(schema).option("pathGlobFilter", "*.json").json(f"{as_uri(self.root)}/meta")

    def listing(self, spark: SparkSession) -> DataFrame:
        """The bucket's inventory: object_key, size, etag, metadata."""
        return self._sidecars(spark).where("deleted IS NULL").drop("deleted")

    def deleted(self, spark: SparkSession) -> DataFrame:
        """The keys (object_key) that were deleted and not written since."""
        return self._sidecars(spark).where("deleted").select("object_key")
