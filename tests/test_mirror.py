"""Mirroring runs: every outcome, and on the tables against plain Python. Catalogs and buckets are made up."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from skiff.plans.config import job_options
from skiff.plans.mirror import mirror_run
from skiff.queries import jobs
from skiff.sources.objectstore import FileObjectStore
from skiff.sources.tables import Tables

OBJECTS = "object_key string, meta struct<file_id: string, modified_time: string, size: string>"


class Watchful(FileObjectStore):
    """A bucket that refuses to delete before the last expected object is there, and never deletes some keys."""

    expected = ("out/dir/bin.dat", "out/dir/same.txt")

    def delete(self, key):
        if "locked" in key or any(self.head(k) is None for k in self.expected):
            raise OSError("refused")
        super().delete(key)


WANTED = {
    "out/same.txt": ("f1", "kept"), "out/dir/same.txt": ("f2", "replaced"), "out/nobytes.txt": ("f3", "failed"), "out/two.txt": ("f4", "failed"),
    "out/dir/empty.txt": ("f5", "copied"), "out/dir/bin.dat": ("f6", "copied"),
    "out/old.txt": (None, "deleted"), "out/locked.txt": (None, "retained"), "out/was/nobytes.txt": (None, "retained"),
}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_mirror_of_a_table_equals_plain_python(spark, data_root, name):
    base = os.path.join(data_root, name)
    t = Tables(spark, base)
    opts_ = job_options(t.sync_jobs, t.source_roots)
    keys = {(r.file_id, r.path): r.key for r in jobs.target_keys(spark, base).collect()}
    current = {r.file_id: r for r in jobs.catalog_snapshot(t.source_items).select("file_id", "modified_time", "size").collect()}
    owner = {}
    for r in jobs.select_files(spark, base).collect():
        key = keys[r.file_id, r.path]
        owner[key] = max(owner.get(key, (0,)), (r.depth, r.path.encode(), r.file_id))
    contents = defaultdict(set)
    for r in t.item_payloads.select("file_id", F.sha2("content", 256).alias("d")).collect():
        contents[r.file_id].add(r.d)
    objects = {r.object_key: r.meta for r in t.target_objects.collect()}
    wanted, failed = {}, set()
    for key, (*_, file_id) in owner.items():
        now, meta = current[file_id], objects.get(key)
        size = None if now["size"] is None else str(now["size"])
        if meta and (meta.file_id, meta.modified_time or None, meta["size"] or None) == (file_id, now.modified_time or None, size):
            wanted[key] = (file_id, "kept")
        elif len(contents[file_id]) != 1:
            wanted[key] = (file_id, "failed")
            failed.add(file_id)
        else:
            wanted[key] = (file_id, "replaced" if key in objects else "copied")
    holders, came_from = defaultdict(set), defaultdict(set)
    for r in t.sync_ledger.collect():
        holders[r.target_key].add(r.job_id)
        if r.job_id == opts_.job_id:
            came_from[r.target_key].add(r.file_id)
    for key in objects.keys() - owner.keys():
        if holders[key] == {opts_.job_id}:
            wanted[key] = (None, "retained" if came_from[key] & failed else "deleted")
    got = jobs.mirror_run(spark, base).collect()
    assert len(got) == len(wanted) and {r.target_key: (r.file_id, r.outcome) for r in got} == wanted
