"""Changes below every folder against a plain search of both catalogs."""

import os

import pytest

from skiff.operators.foldertree import folder_changes
from skiff.queries import catalog
from skiff.sources.listing import catalog_as_of
from skiff.sources.tables import Tables
from tests.test_tree import FOLDER, ITEMS, SCHEMA, item


def _below(rows, roots):
    """For each root and live folder the files below it, with what shows a change."""
    live = {r["file_id"]: r for r in rows if not r["trashed"]}
    children = {}
    for r in live.values():
        for parent in set(r["parents"] or []):
            children.setdefault(parent, []).append(r)
    out = {}
    for start in {*roots, *(k for k, r in live.items() if r["mime_type"] == FOLDER)}:
        files, seen, waiting = {}, {start}, [start]
        while waiting:
            for r in children.get(waiting.pop(), []):
                if r["mime_type"] != FOLDER:
                    files[r["file_id"]] = (r["modified_time"], r["size"], r["md5_checksum"])
                elif r["file_id"] not in seen:
                    seen.add(r["file_id"])
                    waiting.append(r["file_id"])
        out[start] = files
    return out


def _expected(before, after, roots):
    old, new = _below(before, roots), _below(after, roots)
    for folder in old.keys() | new.keys():
        a, b = old.get(folder, {}), new.get(folder, {})
        counts = len(b.keys() - a.keys()), len(a.keys() - b.keys()), sum(a[k] != b[k] for k in a.keys() & b.keys())
        if any(counts):
            yield folder, *counts


def test_moves_changes_and_cycles(spark):
    """Made-up changes of a made-up tree: files move, a folder moves, one is trashed, a file changes, the cycle is cut."""
    moved = {"f1": item("f1", "x.txt", ["b"]), "b": item("b", "B", ["s"], folder=True), "f5": item("f5", "", ["s"], size=9), "c1": item("c1", "C1", ["c2"], folder=True)}
    moved["a"] = next(i for i in ITEMS if i[0].lower() == "a")[:-1] + (True,)
    after = [moved.get(i[0], i) for i in ITEMS if i[0] != "f4"] + [item("f9", "new", ["c2", "l"])]
    schema = SCHEMA + ", md5_checksum string"
    tables = [spark.createDataFrame([(*i, None) for i in rows], schema) for rows in (ITEMS, after)]
    roots = spark.createDataFrame([("R",)], "root_id string")
    for one, two in (tables, tables[::-1], tables[:1] * 2):
        got = {tuple(r) for r in folder_changes(one, two, roots).collect()}
        assert got == set(_expected(one.collect(), two.collect(), ["R"]))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_changes_of_a_month(spark, data_root, name):
    base = os.path.join(data_root, name)
    t = Tables(spark, base)
    rows = [catalog_as_of(t.source_items, i).collect() for i in (catalog.DIFF_FROM, catalog.DIFF_TO)]
    wanted = set(_expected(*rows, [r.root_id for r in t.source_roots.collect()]))
    got = [tuple(r) for r in catalog.folder_changes(spark, base).collect()]
    assert len(got) == len(wanted) > 0 and set(got) == wanted
