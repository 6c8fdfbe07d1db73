"""All jobs at once: each as on its own against the state at the start, and each key written once."""

import hashlib
import os
from collections import Counter, defaultdict

from skiff.plans.all_jobs import run_all_jobs, summaries
from skiff.plans.config import all_job_options
from skiff.queries import jobs
from skiff.sources.objectstore import FileObjectStore
from skiff.sources.tables import Tables


class Counting(FileObjectStore):
    """A bucket that notes every write in a file."""

    def put(self, key, data, metadata):
        with open(f"{self.root}.log", "a") as f:
            f.write(f"{key}\n")
        return super().put(key, data, metadata)


def test_all_jobs_agree_with_single_runs(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    t = Tables(spark, base)
    options = {o.job_id: o for o in all_job_options(t.sync_jobs, t.source_roots)}
    summary = {r.job_id: r.asDict() for r in jobs.sync_all_jobs(spark, base, f"{scratch}/all").collect()}
    assert summary.keys() == options.keys()
    left_out = spark.read.parquet(f"{scratch}/all/invalid_jobs").collect()
    assert left_out and all(r.reasons and r.job_id not in options for r in left_out)
    claims = defaultdict(dict)
    for job_id in options:
        rows = jobs.sync_run(spark, base, job_id).collect()
        counts = Counter(r.status for r in rows)
        row = summary[job_id]
        assert row["discovered"] == sum(counts.values()) and row["failures"] == counts["failed"]
        for status in ("uploaded", "skipped_unchanged", "skipped_exists", "dry_run", "failed"):
            assert row[status] == counts[status], (job_id, status)
        for r in sorted((r for r in rows if r.status == "uploaded"), key=lambda r: (r.depth, r.path.encode(), r.file_id)):
            claims[r.target_key][job_id] = r.file_id
    contents = {r.file_id: bytes(r.content) for r in t.item_payloads.collect()}
    wanted = set()
    for key, found in claims.items():
        winner = max((j for j in found if not options[j].keep_existing), default=min(found))
        data = contents[found[winner]]
        wanted.add((key, len(found), winner, found[winner], len(data), hashlib.md5(data).hexdigest()))
    got = jobs.copy_all_jobs(spark, base).collect()
    assert len(got) == len(wanted) and {tuple(r) for r in got} == wanted
