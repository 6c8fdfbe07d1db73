"""End-to-end runs on small made-up tables: exact bytes, collisions, failures, rerun, dry run."""

import hashlib
from skiff.plans.config import JobOptions
from skiff.sources.objectstore import FileObjectStore

FOLDER = "application/vnd.google-apps.folder"
CAT = "file_id string, name string, mime_type string, modified_time string, size bigint, parents array<string>, trashed boolean"


def opts(**kw):
    base = dict(job_id="j", root_id="R", prefix="out/", preserve_path=False, keep_existing=False, concurrency=2)
    base.update(kw)
    return JobOptions(**base)


def test_encryption_is_rejected_by_a_file_bucket(scratch):
    import pytest

    with pytest.raises(ValueError):
        FileObjectStore(f"{scratch}/b", server_side_encryption="aws:kms")
