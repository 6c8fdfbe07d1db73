"""sync_plan of every valid job against a plain-Python planner over the same tables."""

import fnmatch
import os
from collections import deque

import pytest

from skiff.plans.config import valid_job_ids
from skiff.queries import jobs
from skiff.queries.oracles import CATALOG_SNAPSHOT_SQL, CONFIG_VALIDATE_SQL
from skiff.sources.tables import Tables

from .compare import duck

FOLDER = "application/vnd.google-apps.folder"


def python_plan(base, job_id, dry_run=None):
    cols, cat = duck(base, CATALOG_SNAPSHOT_SQL)
    cat = [dict(zip(cols, r)) for r in cat]
    vcols, conf = duck(base, CONFIG_VALIDATE_SQL)
    conf = {r[0]: dict(zip(vcols, r)) for r in conf}[job_id]
    jcols, jrows = duck(base, f"SELECT * FROM sync_jobs WHERE job_id = '{job_id}'")
    job = dict(zip(jcols, jrows[0]))
    kids = {}
    for it in cat:
        if it["trashed"]:
            continue
        for p in set(it["parents"]):
            kids.setdefault(p, []).append(it)
    seen = {}
    q = deque([(job["root_id"], "", 0, (job["root_id"],))])
    while q:
        node, path, depth, route = q.popleft()
        for it in kids.get(node, []):
            if it["file_id"] in route:
                continue
            p = it["name"] if depth == 0 else f"{path}/{it['name']}"
            seen.setdefault((it["file_id"], p), (depth + 1, it))
            if job["recursive"] and it["mime_type"] == FOLDER:
                q.append((it["file_id"], p, depth + 1, route + (it["file_id"],)))
    inc, exc = conf["include"], conf["exclude"]
    files = []
    for (fid, path), (depth, it) in seen.items():
        if it["mime_type"] == FOLDER:
            continue
        name = it["name"]
        if inc and not any(fnmatch.fnmatchcase(name, p) for p in inc):
            continue
        if exc and any(fnmatch.fnmatchcase(name, p) for p in exc):
            continue
        files.append((depth, path, fid, it))
    files.sort(key=lambda x: (x[0], x[1].encode("utf-8"), x[2].encode("utf-8")))
    if conf["limit"]:
        files = files[: conf["limit"]]
    prefix = conf["prefix"]
    lcols, lrows = duck(base, f"SELECT file_id, modified_time, size FROM sync_ledger WHERE job_id = '{job_id}'")
    ledger = {r[0]: (r[1], r[2]) for r in lrows}
    _, objs = duck(base, "SELECT object_key FROM target_objects")
    objects = {r[0] for r in objs}
    dry = job["dry_run"] if dry_run is None else dry_run
    out, claimed = [], set()
    for depth, path, fid, it in files:
        key = prefix + (path.lstrip("/") if job["preserve_path"] else path.rsplit("/", 1)[-1])
        if job["skip_if_unchanged"] and fid in ledger and ledger[fid] == (it["modified_time"], it["size"]):
            action = "skipped_unchanged"
        elif job["keep_existing"] and key in objects:
            action = "skipped_exists"
        elif dry:
            action = "dry_run"
        elif job["keep_existing"] and key in claimed:
            action = "skipped_exists"
        else:
            action = "upload"
            claimed.add(key)
        out.append((fid, path, depth, it["name"], it["size"], key, action))
    return out


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_every_valid_job_plans_like_the_python_planner(spark, base):
    t = Tables(spark, base)
    ids = valid_job_ids(t.sync_jobs, t.source_roots)
    assert ids
    for job_id in ids:
        got = sorted(tuple(r) for r in jobs.sync_plan(spark, base, job_id).collect())
        want = sorted(python_plan(base, job_id))
        assert got == want, (job_id, len(got), len(want))


def test_preview_counts(spark, base):
    t = Tables(spark, base)
    job_id = valid_job_ids(t.sync_jobs, t.source_roots)[0]
    plan = python_plan(base, job_id, dry_run=True)
    want = {}
    for _, _, _, _, size, key, action in plan:
        f, keys, b = want.get(action, (0, set(), 0))
        want[action] = (f + 1, keys | {key}, b + (size or 0))
    got = {r.action: (r.files, r.distinct_keys, r.bytes) for r in jobs.sync_preview(spark, base, job_id).collect()}
    assert got == {a: (f, len(k), b) for a, (f, k, b) in want.items()}


def test_collisions_of_every_job(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    t = Tables(spark, base)
    checked = 0
    for job_id in valid_job_ids(t.sync_jobs, t.source_roots):
        _, jrows = duck(base, f"SELECT keep_existing FROM sync_jobs WHERE job_id = '{job_id}'")
        keep = jrows[0][0]
        pending = [r for r in python_plan(base, job_id, dry_run=True) if r[6] == "dry_run"]
        by_key = {}
        for fid, path, depth, _, _, key, _ in pending:
            by_key.setdefault(key, []).append((depth, path.encode("utf-8"), fid.encode("utf-8"), fid, path))
        want = set()
        for key, items in by_key.items():
            if len(items) < 2:
                continue
            items.sort()
            for i, (_, _, _, fid, path) in enumerate(items):
                want.add((key, fid, path, i + 1, (i == 0) if keep else (i == len(items) - 1)))
        got = {tuple(r) for r in jobs.resolve_collisions(spark, base, job_id).collect()}
        assert got == want, job_id
        checked += len(want)
    assert checked > 0
