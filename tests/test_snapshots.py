"""Snapshots: the newest complete one is current; an unfinished one is ignored."""

import os

from skiff.sources import snapshots


def test_newest_complete_snapshot_wins(spark, scratch):
    root = f"{scratch}/ledger"
    assert snapshots.latest(root) is None
    assert snapshots.read_latest(spark, root, "x int").count() == 0
    first = snapshots.publish(spark.createDataFrame([(1,)], "x int"), root)
    second = snapshots.publish(spark.createDataFrame([(2,), (3,)], "x int"), root)
    assert snapshots.latest(root) == second != first
    # A crashed writer leaves a folder without _SUCCESS; readers skip it.
    os.makedirs(f"{root}/snapshot-99999999999999999999-crashed")
    assert snapshots.latest(root) == second
    assert sorted(r.x for r in snapshots.read_latest(spark, root, "x int").collect()) == [2, 3]
