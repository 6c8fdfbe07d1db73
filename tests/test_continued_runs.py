"""Runs that continue from earlier ones, and ledgers rebuilt from other records."""

import datetime as dt
import os
from dataclasses import replace

import pytest
from skiff.plans.config import all_job_options
from skiff.plans.sync import continued_runs
from skiff.queries import jobs
from skiff.sources.objectstore import FileObjectStore
from skiff.sources.statefiles import newest_entries, parse_state_files, state_entries
from skiff.sources.tables import Tables

DAY = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("content, reason", [
    ("", "not_json"), (None, "not_json"), ('{"files": {', "not_json"), ('{"files": {}} x', "not_json"), ('{"a": NaN}', "not_json"),
    ("[]", "not_an_object"), ('{"files": []}', "files_not_an_object"), ('{"files": null}', "files_not_an_object"), ("{}", None),
])
def test_unusable_state_files_give_a_reason(content, reason):
    assert state_entries(content) == (reason, [])


def test_newest_state_file_gives_the_whole_entry(spark):
    # State files made up for this test.
    old = '{"files": {"a": {"size": 1, "s3_key": "k1", "etag": "e"}, "b": {"size": 1.5}}}'
    new = '{"files": {"a": {"size": 9}, "a": {"modified_time": " T\\u00e9 ", "size": 2, "s3_key": "k2", "x": 1}}}'
    files = spark.createDataFrame(
        [("p1", "j", DAY, old), ("p3", "j", DAY, new), ("p2", "j", DAY, old), ("p9", "j", DAY, "{"), ("p0", "i", DAY, old)],
        "state_path string, job_id string, saved_at timestamp, content string",
    )
    parsed = parse_state_files(files)
    assert [r.state_path for r in parsed.where("reason IS NOT NULL").collect()] == ["p9"]
    got = {(r.job_id, r.file_id): (r.modified_time, r.size, r.target_key, r.etag) for r in newest_entries(parsed).collect()}
    assert got == {
        ("j", "a"): (" Té ", 2, "k2", None), ("j", "b"): (None,) * 4,
        ("i", "a"): (None, 1, "k1", "e"), ("i", "b"): (None,) * 4,
    }


def test_second_run_follows_from_the_first(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = Tables(spark, base)
    for opts in all_job_options(t.sync_jobs, t.source_roots)[:4]:
        rows = jobs.sync_run_rerun(spark, base, opts.job_id).collect()
        copied = {r.file_id for r in rows if r.first_status == "uploaded"}
        for r in rows:
            want = r.first_status
            if want == "uploaded":
                want = "skipped_unchanged" if opts.skip_if_unchanged else "skipped_exists" if opts.keep_existing else "uploaded"
            elif want == "skipped_exists" and opts.skip_if_unchanged and r.file_id in copied:
                want = "skipped_unchanged"
            assert r.second_status == want, (opts, r)


def test_inventory_after_a_run_keeps_every_key(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    old = {r.object_key: r for r in Tables(spark, base).target_objects.collect()}
    rows = jobs.target_after_run(spark, base, "job_ops_archive").collect()
    now = {r.object_key: r for r in rows}
    assert len(now) == len(rows) and set(old) <= set(now)
    written = {r.target_key for r in jobs.sync_run(spark, base, "job_ops_archive").where("status = 'uploaded'").collect()}
    assert written == {k for k, r in now.items() if r.written}
    assert all(now[k].etag == r.etag for k, r in old.items() if k not in written)


def test_series_lists_its_bucket_once(spark, data_root, scratch, monkeypatch):
    """Later runs know the keys that earlier ones wrote without listing the whole bucket again."""
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    opts = replace(all_job_options(t.sync_jobs, t.source_roots)[0], include=None, exclude=None, limit=None, keep_existing=True, skip_if_unchanged=False, dry_run=False)
    schema = "file_id string, name string, mime_type string, modified_time string, size bigint, parents array<string>, trashed boolean"
    catalogs = [
        spark.createDataFrame([(f, f"{f}.txt", "text/plain", "2026-01-01T00:00:00Z", 1, [opts.root_id], False) for f in found], schema)
        for found in ("a", "ab", "ab")
    ]
    payloads = spark.createDataFrame([(f, f.encode()) for f in "ab"], "file_id string, content binary")
    listed, listing = [], FileObjectStore.listing
    monkeypatch.setattr(FileObjectStore, "listing", lambda store, session: listed.append(store) or listing(store, session))
    runs = continued_runs(spark, catalogs, t.sync_ledger.limit(0), t.target_objects.limit(0), payloads, opts, FileObjectStore(f"{scratch}/bucket"), scratch)
    got = [{r.file_id: r.status for r in run.read_results(spark).collect()} for run in runs]
    assert got == [{"a": "uploaded"}, {"a": "skipped_exists", "b": "uploaded"}, {"a": "skipped_exists", "b": "skipped_exists"}]
    assert len(listed) == 1
