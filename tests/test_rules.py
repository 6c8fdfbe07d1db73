"""The five plan rules under every option combination, on made-up rows with the odd cases."""

import itertools

import pytest

from skiff.operators.changes import detect_changes, plan_actions
from skiff.operators.select import limit_files

FILES = "file_id string, path string, depth int, name string, modified_time string, size bigint, target_key string"
LEDGER = "file_id string, modified_time string, size bigint"

# Made-up files: an unchanged file, a file moved since upload (unchanged), a new
# all-null file (changed), a known all-null file (unchanged), the same instant
# spelt differently (changed), a key that already exists, and two pending files
# sharing one key.
ROWS = [
    ("same", "a/same.txt", 2, "same.txt", "2026-01-01T00:00:00Z", 5, "k/same"),
    ("moved", "b/moved.txt", 2, "moved.txt", "2026-01-01T00:00:00Z", 7, "k/moved-new"),
    ("newnull", "newnull", 1, "newnull", None, None, "k/newnull"),
    ("oldnull", "oldnull", 1, "oldnull", None, None, "k/oldnull"),
    ("respelt", "respelt", 1, "respelt", "2026-01-01T00:00:00.000Z", 3, "k/respelt"),
    ("exists", "exists", 1, "exists", "2026-02-01T00:00:00Z", 1, "k/exists"),
    ("c2", "z/c", 2, "c", "2026-02-01T00:00:00Z", 1, "k/c"),
    ("c1", "c", 1, "c", "2026-02-01T00:00:00Z", 1, "k/c"),
]
LEDGER_ROWS = [
    ("same", "2026-01-01T00:00:00Z", 5),
    ("moved", "2026-01-01T00:00:00Z", 7),
    ("oldnull", None, None),
    ("respelt", "2026-01-01T00:00:00Z", 3),
]
OBJECTS = ["k/exists", "k/oldnull"]


def expected(skip, keep, dry):
    ledger = {f: (t, s) for f, t, s in LEDGER_ROWS}
    out, claimed = {}, set()
    for fid, path, depth, _, mt, size, key in sorted(ROWS, key=lambda r: (r[2], r[1], r[0])):
        if skip and fid in ledger and ledger[fid] == (mt, size):
            out[fid] = "skipped_unchanged"
        elif keep and key in OBJECTS:
            out[fid] = "skipped_exists"
        elif dry:
            out[fid] = "dry_run"
        elif keep and key in claimed:
            out[fid] = "skipped_exists"
        else:
            out[fid] = "upload"
            claimed.add(key)
    return out


@pytest.mark.parametrize("skip,keep,dry", list(itertools.product([True, False], repeat=3)))
def test_rules(spark, skip, keep, dry):
    files = spark.createDataFrame(ROWS, FILES)
    ledger = spark.createDataFrame(LEDGER_ROWS, LEDGER)
    target = spark.createDataFrame([(k,) for k in OBJECTS], "object_key string")
    got = plan_actions(files, ledger, target, skip_if_unchanged=skip, keep_existing=keep, dry_run=dry)
    assert {r.file_id: r.action for r in got.collect()} == expected(skip, keep, dry)


def test_change_detection_cases(spark):
    files = spark.createDataFrame(ROWS, FILES)
    ledger = spark.createDataFrame(LEDGER_ROWS, LEDGER)
    got = {r.file_id: (r.in_ledger, r.unchanged) for r in detect_changes(files, ledger).collect()}
    assert got["moved"] == (True, True)
    assert got["newnull"] == (False, False)
    assert got["oldnull"] == (True, True)
    assert got["respelt"] == (True, False)


def test_limit_rules(spark):
    files = spark.createDataFrame(ROWS, FILES)
    assert limit_files(files, None).count() == len(ROWS)
    assert limit_files(files, 0).count() == len(ROWS)
    assert [r.file_id for r in limit_files(files, 1).collect()] == ["c1"]
    assert limit_files(files, 100).count() == len(ROWS)
    with pytest.raises(ValueError):
        limit_files(files, -1)
