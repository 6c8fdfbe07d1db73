"""What proves that a file has arrived. Files and objects are made up."""

import os
from skiff.plans.config import valid_job_ids
from skiff.queries import jobs
from skiff.sources.tables import Tables

A, B = "a" * 32, "b" * 32


def test_all_files_of_all_jobs(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    got = jobs.verify_migration(spark, base).collect()
    for job_id in valid_job_ids(t.sync_jobs, t.source_roots)[:3]:
        assert sorted((r.file_id, r.path) for r in got if r.job_id == job_id) == sorted((r.file_id, r.path) for r in jobs.limit_files(spark, base, job_id).collect())
    keys = {r.object_key for r in t.target_objects.collect()}
    assert all((r.state == "missing") == (r.target_key not in keys) for r in got) and len({r.state for r in got}) > 2
