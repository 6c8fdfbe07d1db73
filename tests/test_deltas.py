"""Tables that change by sets of rows: newest row wins, versions are whole, merging changes nothing. Rows are made up."""

import glob

import pytest

from skiff.sources import deltas


def _rows(table, **options):
    return {(r.job, r.file): r.value for r in table.read(**options).collect()}


@pytest.fixture
def table(spark, scratch):
    return deltas.ChangeTable(spark, f"{scratch}/t", "job string, file string, value long", ["job", "file"])


def _frame(spark, rows):
    return spark.createDataFrame([(*k, v) for k, v in rows.items()], "job string, file string, value long")


def test_changes_replace_rows_and_write_no_others(spark, table):
    assert _rows(table) == {} and table.versions() == []
    table.change(_frame(spark, {("j", "a"): 1, ("j", "b"): 2, ("k", "a"): 3}))
    table.change(_frame(spark, {("j", "b"): 20, ("j", "c"): 4}))
    table.change(_frame(spark, {("j", "b"): None}))
    assert _rows(table) == {("j", "a"): 1, ("j", "b"): None, ("k", "a"): 3, ("j", "c"): 4}
    assert _rows(table, before=2) == {("j", "a"): 1, ("j", "b"): 20, ("k", "a"): 3, ("j", "c"): 4}
    assert _rows(table, among=_frame(spark, {("j", "b"): 0, ("x", "a"): 0})) == {("j", "b"): None}
    written = spark.read.parquet(*glob.glob(f"{table.root}/set-*")).count()
    assert written == 3 + 2 + 1
    table.change(_frame(spark, {("j", "d"): 5}), version=1)  # written again after a failure, on top of version 0
    assert _rows(table, before=2) == {("j", "a"): 1, ("j", "b"): 2, ("k", "a"): 3, ("j", "d"): 5}


def test_merging_keeps_the_rows_also_when_it_stops_half_way(spark, table, monkeypatch):
    monkeypatch.setattr(deltas, "MOST_SETS", 3)
    wanted = {}
    for n in range(4):
        new = {("j", str(k)): n for k in range(n, 5)}
        wanted |= new
        if n == 3:
            publish = table._publish

            def stopped(version, sets):
                if len(sets) == 1:
                    raise OSError("stopped")  # after the merged set was written, before it counts
                publish(version, sets)

            monkeypatch.setattr(table, "_publish", stopped)
            with pytest.raises(OSError):
                table.change(_frame(spark, new))
            assert _rows(table) == wanted and len(table._sets()) == 4
            monkeypatch.setattr(table, "_publish", publish)
            table.merge()
        else:
            table.change(_frame(spark, new))
    assert _rows(table) == wanted and len(table._sets()) == 1
