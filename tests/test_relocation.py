"""Objects follow files that moved. The small catalog, its bucket and its ledger are made up."""

import os

import pytest
from pyspark.sql import functions as F

from skiff.operators import changes
from skiff.plans import relocate, sync
from skiff.plans.config import all_job_options
from skiff.queries import jobs
from skiff.sources.objectstore import FileObjectStore
from skiff.sources.tables import Tables

OBJECTS = "object_key string, meta struct<file_id: string>"
FINGERPRINTS = {"f1": ("2026-01-01T00:00:00Z", 3), "f2": ("2026-01-02T00:00:00Z", 4), "f3": (None, None), "f4": ("2026-01-01T00:00:00Z", 1),
                "f5": ("2026-01-01T00:00:00Z", 0), "f6": ("2026-01-01T00:00:00Z", 3)}
OLD = {"f1": "out/was/same.txt", "f2": "out/was/b", "f3": "out/was/lost", "f4": "out/two.txt", "f5": "out/was/e", "f6": "out/was/bin.dat"}
EXPECTED = {
    ("f1", "out/was/same.txt", "out/same.txt", "moved"), ("f2", "out/was/b", "out/dir/same.txt", "moved"),
    ("f3", "out/was/lost", "out/nobytes.txt", "lost"), ("f6", "out/was/bin.dat", "out/dir/bin.dat", "blocked"),
}


class Watchful(FileObjectStore):
    """A bucket that refuses to delete before all copies are there."""

    def delete(self, key):
        if any(self.head(k) is None for k in ("out/same.txt", "out/dir/same.txt")):
            raise OSError("refused")
        super().delete(key)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_moves_of_the_tables_equal_plain_python(spark, data_root, name):
    base = os.path.join(data_root, name)
    t = Tables(spark, base)
    objects = {r.object_key: r.f for r in t.target_objects.select("object_key", F.col("meta.file_id").alias("f")).collect()}
    found = 0
    for o in all_job_options(t.sync_jobs, t.source_roots)[:3]:
        own, first = {}, {}
        for r in jobs.target_keys(spark, base, o.job_id).collect():
            own.setdefault(r.file_id, set()).add(r.key)
        keys = {(r.file_id, r.path): r.key for r in jobs.target_keys(spark, base, o.job_id).collect()}
        for r in jobs.limit_files(spark, base, o.job_id).collect():
            at = (r.depth, r.path.encode(), r.file_id)
            first[r.file_id] = min(first.get(r.file_id, (at, keys[r.file_id, r.path])), (at, keys[r.file_id, r.path]))
        old = {r.file_id: r.target_key for r in t.sync_ledger.where(F.col("job_id") == o.job_id).collect()}
        unchanged = {r.file_id for r in jobs.detect_changes(spark, base, o.job_id).where("unchanged").collect()}
        wanted, used = set(), set()
        for file_id in sorted(unchanged, key=lambda f: first[f][0]):
            before, new = old[file_id], first[file_id][1]
            if before in own[file_id]:
                continue
            lost = before not in objects or objects[before] != file_id
            outcome = "lost" if lost else "blocked" if new in objects or new in used else "moved"
            if not lost:
                used.add(new)
            wanted.add((file_id, before, new, outcome))
        files = sync.job_files(jobs.catalog_snapshot(t.source_items), o, limit=None)
        rows = relocate.planned_moves(relocate.displaced_files(files, changes.job_ledger(t.sync_ledger, o.job_id), o.limit), t.target_objects)
        got = [tuple(r) for r in rows.select("file_id", "old_key", "new_key", "outcome").collect()]
        assert len(got) == len(wanted) and set(got) == wanted
        found += len(got)
    assert found or name == "odd"
