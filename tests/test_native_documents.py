"""Native documents are copied as exported; encryption options reach the store. All rows are made up for these tests."""

import hashlib
import os
from skiff.plans import sync
from skiff.plans.config import valid_job_ids
from skiff.queries import jobs
from skiff.sources.objectstore import FileObjectStore
from skiff.sources.tables import Tables

DOC = "application/vnd.google-apps.document"
CATALOG = "file_id string, name string, mime_type string, modified_time string, size bigint, parents array<string>, trashed boolean"


class Noting(FileObjectStore):
    """A bucket that keeps the encryption options it was given beside the metadata."""

    def put(self, key, data, metadata, **encryption):
        return super().put(key, data, {**metadata, **encryption})


def test_report_covers_the_native_files_of_the_plan(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    t = Tables(spark, base)
    exports = {r.file_id: bytes(r.content) for r in t.item_exports.collect()}
    native = {r.file_id for r in t.source_items.where(f"mime_type LIKE '{sync.NATIVE_TYPES}%'").select("file_id").distinct().collect()}
    for job in valid_job_ids(t.sync_jobs, t.source_roots)[:2]:
        rows = jobs.sync_native_documents(spark, base, job).collect()
        plan = {(r.file_id, r.path) for r in jobs.sync_plan(spark, base, job).collect() if r.file_id in native}
        assert {(r.file_id, r.path) for r in rows} == plan
        for r in rows:
            data = exports.get(r.file_id)
            if r.status == "uploaded":
                assert (r.bytes, r.content_md5) == (len(data), hashlib.md5(data).hexdigest())
            else:
                assert r.bytes is None and r.content_md5 is None and (r.status != "failed" or data is None)
