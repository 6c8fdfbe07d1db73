"""Streams resume from their checkpoint and give the batch answer, whatever the batching."""

import fnmatch
import os
from collections import Counter

import pytest

from skiff.plans.config import job_options
from skiff.queries import streams
from skiff.sources.objectstore import FileObjectStore
from skiff.sources.tables import Tables
from skiff.streaming import listing as ls
from skiff.streaming import sync as ss

from .compare import duck


def split_listing(spark, base, folder, parts=3):
    """Write source_items as several files; the last part repeats some earlier rows."""
    src = spark.read.parquet(os.path.join(base, "source_items.parquet"))
    pieces = src.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, p in enumerate(pieces):
        if i == parts - 1:
            p = p.unionByName(pieces[0].limit(50))
        path = f"{folder}/part-{i}"
        p.coalesce(1).write.parquet(path)
        paths.append(path)
    return src.schema, paths


def stream_in(spark, files, inbox):
    import shutil

    for path in files:
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(path, f), os.path.join(inbox, os.path.basename(path) + ".parquet"))


def test_dedup_stream_restarts_without_duplicates(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    schema, parts = split_listing(spark, base, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    stream_in(spark, parts[:1], inbox)
    ls._run(ls.start_dedup(ls.read_stream(spark, inbox, schema, max_files=1), f"{scratch}/clean", f"{scratch}/cp"))
    stream_in(spark, parts[1:], inbox)
    ls._run(ls.start_dedup(ls.read_stream(spark, inbox, schema, max_files=1), f"{scratch}/clean", f"{scratch}/cp"))
    got = spark.read.schema(schema).parquet(f"{scratch}/clean")
    want = spark.read.parquet(os.path.join(base, "source_items.parquet")).distinct()
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def expected_stream_ledger(base, opts):
    cols, rows = duck(base, f"""
        SELECT file_id, name, modified_time, CAST(trim(size) AS BIGINT) AS size, listed_at
        FROM source_items
        WHERE root_id = '{opts.root_id}' AND mime_type IS DISTINCT FROM 'application/vnd.google-apps.folder'
          AND NOT trashed AND (size IS NULL OR regexp_full_match(size, '[\\t\\n\\f\\r\\x0B ]*[+-]?[0-9]+[\\t\\n\\f\\r\\x0B ]*'))""")
    best = {}
    for fid, name, mt, size, at in rows:
        if opts.include and not any(fnmatch.fnmatchcase(name, p) for p in opts.include):
            continue
        if opts.exclude and any(fnmatch.fnmatchcase(name, p) for p in opts.exclude):
            continue
        if fid not in best or at > best[fid][3]:
            best[fid] = (name, mt, size, at)
    _, pay = duck(base, "SELECT file_id FROM item_payloads GROUP BY file_id HAVING count(DISTINCT content) = 1")
    single = {r[0] for r in pay}
    return {
        (fid, mt, size, opts.prefix + name.rsplit("/", 1)[-1])
        for fid, (name, mt, size, at) in best.items()
        if fid in single
    }


def test_sync_stream_restart_gives_the_batch_ledger(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.01")
    t = Tables(spark, base)
    opts = job_options(t.sync_jobs, t.source_roots, "job_ops_archive")
    schema, parts = split_listing(spark, base, f"{scratch}/parts")
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    store = FileObjectStore(f"{scratch}/bucket")
    stream_in(spark, parts[:1], inbox)
    q = ss.start_sync_stream(ls.read_stream(spark, inbox, schema, max_files=1), opts, t.item_payloads, store,
                             f"{scratch}/state", f"{scratch}/cp")
    ls._run(q)
    stream_in(spark, parts[1:], inbox)
    q = ss.start_sync_stream(ls.read_stream(spark, inbox, schema, max_files=1), opts, t.item_payloads, store,
                             f"{scratch}/state", f"{scratch}/cp")
    ls._run(q)
    got = {(r.file_id, r.modified_time, r.size, r.target_key) for r in ss.ledger(spark, f"{scratch}/state").collect()}
    assert got == expected_stream_ledger(base, opts)
    some = next(iter(got))
    assert store.get(some[3]) is not None


@pytest.mark.parametrize("name", ["listing_dedup_stream", "listing_activity_stream", "run_log_monitor", "sync_stream"])
def test_a_second_call_goes_on_from_the_first(spark, data_root, scratch, name):
    base = os.path.join(data_root, "sf0.001")
    rows = [Counter(map(str, getattr(streams, name)(spark, base, out_dir=scratch).collect())) for _ in range(2)]
    assert rows[0] == rows[1]
    assert rows[0] or name == "sync_stream"
