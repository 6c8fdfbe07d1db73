"""Write web pages as WARC archives, and read archives back even where they are damaged.

The reader checks every record: its compressed member, version line, headers, length and payload
digest. After a failed check it searches for the next member or version line that begins a valid
record, goes on from there, and reports the bytes in between as a gap. It reads at offsets, so a
file of any size needs memory for one record only.

Defined results: a null page is an empty payload. An empty table writes no file. An empty file has
no records; one that is not an archive is one gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.common import broadcast_if_small, stored
from skiff.session import work_dir
from skiff.sources.paths import open_filesystem, qualified
from skiff.sources.tables import read_table

#: Payloads of at least this many bytes are stored once; further ones refer to that record.
LEAST_SHARED = 1_000
#: A file is closed when it has this many bytes.
FILE_BYTES = 64 << 20
#: Bytes read at a time.
STEP = 1 << 20
BROADCAST_DIGESTS = 1_000_000
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PAGE = "urn:page:"
RECORDS = (
    "path string, start long, end long, gap string, record_type string, record_id string, refers_to string, uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


class Damaged(ValueError):
    """A record that fails a check."""


def encode_record(record_type: str, headers: dict[str, str], block: bytes, level: int | None = 3) -> bytes:
    """One WARC record, as a gzip member of its own unless ``level`` is None."""
    lines = {"WARC-Type": record_type, **headers, "Content-Length": str(len(block))}
    head = "".join(f"{k}: {re.sub(r'[\r\n]+', ' ', v)}\r\n" for k, v in lines.items())
    record = b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"
    if level is None:
        return record
    packer = zlib.compressobj(level, wbits=31)
    return packer.compress(record) + packer.flush()


def _writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = open_filesystem(folder)
        system.create_dir(base, recursive=True)
        path, out, size, count = "", None, 0, 0
        now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            for page, url, html, digest, first in zip(*(batch[c] for c in ("page", "url", "html", "digest", "first")), strict=True):
                if out is None:  # a repeated attempt of a task writes files of its own
                    path, size, count = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(path, compression=None)
                payload = (html or "").encode("utf-8", "replace")
                headers = {
                    "WARC-Record-ID": f"<{PAGE}{page or ''}>", "WARC-Date": now, "WARC-Target-URI": url or "",
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
                    "WARC-Payload-Length": str(len(payload)), "Content-Type": "application/http; msgtype=response",
                }
                revisit = first is not None and first != page
                if revisit:
                    headers |= {"WARC-Refers-To": f"<{PAGE}{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                record = encode_record("revisit" if revisit else "response", headers, HTTP if revisit else HTTP + payload)
                out.write(record)
                size, count = size + len(record), count + 1
                if size >= FILE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [count]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [count]})

    return write


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for each page into archives under ``folder``; returns ``path, records`` of the finished files.

    Of equal payloads of ``LEAST_SHARED`` bytes or more, the page with the largest id holds the payload.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("digest"))
    large = rows.where(F.octet_length("html") >= LEAST_SHARED)
    shared = large.groupBy("digest").agg(F.max("_id").cast("string").alias("first"), F.min("_id").cast("string").alias("last"))
    shared = stored(shared.where("first <> last").drop("last"), "shared-payloads")
    rows = rows.drop("_id").join(broadcast_if_small(shared, BROADCAST_DIGESTS), "digest", "left")
    return stored(rows.select("page", "url", "html", "digest", "first").mapInPandas(_writer(folder), "path string, records long"), "archives")


class Archive:
    """Records of one file, found by offset."""

    def __init__(self, source, size: int):
        self.source, self.size = source, size
        self._at, self._held = 0, b""

    def read(self, at: int, n: int) -> bytes:
        """``n`` bytes from ``at``, fewer at the end."""
        if not (self._at <= at and at + n <= self._at + len(self._held)):
            self.source.seek(at)
            self._at, self._held = at, self.source.read(max(n, STEP))
        return self._held[at - self._at : at - self._at + n]

    def _member(self, at: int) -> tuple[bytes, int]:
        """The content of the gzip member at ``at``, and where it ends."""
        unpack, parts, here = zlib.decompressobj(31), [], at
        while not unpack.eof:
            piece = self.read(here, 1 << 16)
            if not piece:
                raise Damaged("truncated member")
            try:
                parts.append(unpack.decompress(piece))
            except zlib.error:
                raise Damaged("broken member") from None
            here += len(piece)
        return b"".join(parts), here - len(unpack.unused_data)

    def record(self, at: int) -> tuple[dict, int]:
        """The record that begins at ``at``, and where it ends."""
        if self.read(at, 3) == b"\x1f\x8b\x08":
            content, end = self._member(at)
            found, length = parse_record(content)
            if length != len(content):
                raise Damaged("bytes after the record")
            return found, end
        if self.read(at, 7) != b"WARC/1.":
            raise Damaged("no record")
        n = 1 << 13
        while (split := self.read(at, n).find(b"\r\n\r\n")) < 0:
            if n > 1 << 20 or at + n >= self.size:
                raise Damaged("endless headers")
            n *= 2
        stated = re.search(rb"\r\nContent-Length:[ \t]*(\d{1,18})[ \t]*\r\n", self.read(at, split + 2), re.I)
        if not stated or at + split + 8 + int(stated[1]) > self.size:
            raise Damaged("wrong length")
        found, length = parse_record(self.read(at, split + 8 + int(stated[1])))
        return found, at + length

    def next_start(self, at: int) -> int:
        """The next place from ``at`` on that looks like a member or version line; the file's end if there is none."""
        while at < self.size:
            piece = self.read(at, STEP)
            places = [p for p in (piece.find(b"\x1f\x8b\x08"), piece.find(b"WARC/1.")) if p >= 0]
            if places:
                return at + min(places)
            at += max(1, len(piece) - 6)
        return self.size

    def __iter__(self) -> Iterator[tuple[int, int, dict | str]]:
        """Start, end, and the record, or why these bytes were passed over."""
        at, gap, why = 0, None, ""
        while at < self.size:
            try:
                found, end = self.record(at)
            except Damaged as e:
                if gap is None:
                    gap, why = at, str(e)
                at = self.next_start(at + 1)
                continue
            if gap is not None:
                yield gap, at, why
                gap = None
            yield at, end, found
            at = end
        if gap is not None:
            yield gap, self.size, why


def parse_record(content: bytes) -> tuple[dict, int]:
    """A checked record and its length in bytes."""
    head, gap, _ = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    if not gap or not re.fullmatch(r"WARC/1\.\d+", version):
        raise Damaged("no version line")
    headers = {k.strip().lower(): v.strip() for k, colon, v in (line.partition(":") for line in lines) if colon}
    if not headers.get("content-length", "").isdecimal() or "warc-type" not in headers:
        raise Damaged("missing headers")
    start, n = len(head) + 4, int(headers["content-length"])
    block = content[start : start + n]
    if len(block) < n or content[start + n : start + n + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    payload = block.partition(b"\r\n\r\n")[2] if headers.get("content-type", "").startswith("application/http") else block
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    if re.fullmatch("[A-Z2-7]{32}", digest):
        digest = base64.b32decode(digest).hex()
    own = headers["warc-type"] != "revisit"
    if own and re.fullmatch("[0-9a-f]{40}", digest) and hashlib.sha1(payload).hexdigest() != digest:
        raise Damaged("wrong digest")
    named = headers.get("warc-payload-length", "")
    return {
        "record_type": headers["warc-type"], "record_id": headers.get("warc-record-id", "").strip("<>") or None,
        "refers_to": headers.get("warc-refers-to", "").strip("<>") or None, "uri": headers.get("warc-target-uri"),
        "payload_digest": digest or hashlib.sha1(payload).hexdigest(),
        "payload_bytes": len(payload) if own else int(named) if named.isdecimal() else None,
        "payload": payload if own else None,
    }, start + n + 4


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """The records (and gaps, with the reason in ``gap``) of the archives in ``files(path)``, with the columns of ``RECORDS``."""
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, plain = open_filesystem(path)
                with system.open_input_file(plain) as source:
                    rows, held = [], 0
                    for start, end, found in Archive(source, source.size()):
                        row = {"path": path, "start": start, "end": end, **(found if isinstance(found, dict) else {"gap": found})}
                        if not payloads:
                            row.pop("payload", None)
                        rows.append(row)
                        held += 500 + len(row.get("payload") or b"")
                        if held > 16 << 20:
                            yield pd.DataFrame(rows, columns=names, dtype=object)
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names, dtype=object)

    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path").repartition(n).mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page, written to archives in the shared folder and read back from there."""
    folder = qualified(spark, work_dir(spark, "warc"))
    records = read_archives(write_archives(read_table(spark, tables_dir, "pages"), folder), payloads=False)

    def page(name: str):
        return F.expr(f"try_cast(substring({name}, {len(PAGE) + 1}) AS bigint)")

    return records.where("gap IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
