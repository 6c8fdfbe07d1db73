"""Objects that are copied in parts arrive whole or not at all. Files and contents are made up."""

import hashlib
import os
from collections import defaultdict

from skiff.operators.parts import copy_in_parts, file_parts, payload_parts
from skiff.queries import jobs
from skiff.sources.filesource import scan_catalog
from skiff.sources.objectstore import FileObjectStore
from skiff.sources.tables import Tables

WINNERS = "target_key string, file_id string, modified_time string, size bigint"


class Flaky(FileObjectStore):
    """A bucket that refuses the second part of one object, and to begin another."""

    def begin(self, key, metadata, **encryption):
        if key == "k/never":
            raise OSError("refused")
        return super().begin(key, metadata, **encryption)

    def put_part(self, key, upload, part, data):
        if key == "k/torn" and part == 2:
            raise OSError("refused")
        return super().put_part(key, upload, part, data)


def test_files_are_read_in_ranges(spark, scratch):
    data = {"big": bytes(range(256)) * 40, "even": b"x" * 2000, "torn": b"y" * 3000, "never": b"z", "empty": b"", "cut": b"w" * 1500}
    os.makedirs(f"{scratch}/src")
    for name, content in data.items():
        with open(f"{scratch}/src/{name}", "wb") as f:
            f.write(content)
    files = scan_catalog(spark, f"{scratch}/src")
    with open(f"{scratch}/src/cut", "wb") as f:
        f.write(b"w")  # shorter than when it was listed
    winners = spark.createDataFrame([(f"k/{n}", n, "2026-01-01", len(c)) for n, c in data.items()], WINNERS)
    store = Flaky(f"{scratch}/bucket")
    rows = defaultdict(list)
    for r in copy_in_parts(winners, file_parts(files, 1000), store, "m_").collect():
        rows[r.file_id].append(r)
    for name in ("big", "even", "empty"):
        got = sorted(rows[name], key=lambda r: r.part)
        pieces = [data[name][k : k + 1000] for k in range(0, len(data[name]), 1000)] or [b""]
        assert [(r.part, r.start, r.bytes, r.part_md5) for r in got] == [(k + 1, 1000 * k, len(p), hashlib.md5(p).hexdigest()) for k, p in enumerate(pieces)]
        assert store.get(f"k/{name}") == data[name] and store.head(f"k/{name}")["size"] == len(data[name])
        assert {r.etag for r in got} == {store.head(f"k/{name}")["etag"]} and not any(r.error for r in got)
    assert store.head("k/big")["metadata"] == {"m_file_id": "big", "m_modified_time": "2026-01-01", "m_size": "10240"}
    for name in ("torn", "never", "cut"):
        assert all(r.error and not r.etag for r in rows[name]) and rows[name] and store.get(f"k/{name}") is None


def test_parts_of_a_table_of_payloads(spark):
    table = spark.createDataFrame([("a", b"12345"), ("b", b""), ("c", b"123456")], "file_id string, content binary")
    got = {(r.file_id, r.part): (r.start, bytes(r.content)) for r in payload_parts(table, 3).collect()}
    assert got == {("a", 1): (0, b"123"), ("a", 2): (3, b"45"), ("b", 1): (0, b""), ("c", 1): (0, b"123"), ("c", 2): (3, b"456")}


def test_parts_of_a_job_are_what_its_run_writes(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    contents = {r.file_id: bytes(r.content) for r in Tables(spark, base).item_payloads.collect()}
    wanted = {r.key: (r.meta_file_id, r.content_md5) for r in jobs.write_objects(spark, base).collect()}
    found = defaultdict(list)
    for r in jobs.copy_in_parts(spark, base, part_size=1000).collect():
        found[r.target_key].append(r)
    assert found.keys() == wanted.keys()
    for key, rows in found.items():
        data = contents[rows[0].file_id]
        assert (rows[0].file_id, hashlib.md5(data).hexdigest()) == wanted[key]
        pieces = [data[k : k + 1000] for k in range(0, len(data), 1000)] or [b""]
        digests = [hashlib.md5(p) for p in pieces]
        etag = digests[0].hexdigest() if len(pieces) == 1 else f"{hashlib.md5(b''.join(d.digest() for d in digests)).hexdigest()}-{len(pieces)}"
        assert sorted((r.part, r.start, r.bytes, r.part_md5, r.etag) for r in rows) == [
            (k + 1, 1000 * k, len(p), d.hexdigest(), f'"{etag}"') for k, (p, d) in enumerate(zip(pieces, digests))]
