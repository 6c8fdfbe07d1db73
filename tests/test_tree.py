"""The walk against a brute-force breadth-first walk in Python on odd trees."""

from collections import deque

import pytest

from skiff.operators import tree

FOLDER = "application/vnd.google-apps.folder"
SCHEMA = "file_id string, name string, mime_type string, modified_time string, size bigint, parents array<string>, trashed boolean"


def item(fid, name, parents, folder=False, trashed=False, size=1):
    return (fid, name, FOLDER if folder else "text/plain", None, None if folder else size, parents, trashed)


# Made-up tree: a cycle (c1 <-> c2), a file in two folders, a trashed folder with a
# live child, same-named siblings, a name holding '/', an empty name, a self-loop.
ITEMS = [
    item("a", "A", ["R"], folder=True),
    item("b", "B", ["R"], folder=True),
    item("f1", "x.txt", ["a", "b"]),
    item("f2", "x.txt", ["a"]),
    item("t", "Trash", ["a"], folder=True, trashed=True),
    item("f3", "under-trash", ["t"]),
    item("c1", "C1", ["b", "c2"], folder=True),
    item("c2", "C2", ["c1"], folder=True),
    item("f4", "deep", ["c2"]),
    item("s", "a/b", ["R"], folder=True),
    item("f5", "", ["s"]),
    item("l", "L", ["l", "R"], folder=True),
    item("n", "no-parent", []),
]


def brute(items, root, recursive=True):
    kids = {}
    for fid, name, mime, _, size, parents, trashed in items:
        if trashed:
            continue
        for p in set(parents):
            kids.setdefault(p, []).append((fid, name, mime))
    out = {}
    q = deque([(root, "", 0, (root,))])
    while q:
        node, path, depth, route = q.popleft()
        for fid, name, mime in kids.get(node, []):
            if fid in route:
                continue
            p = name if depth == 0 else f"{path}/{name}"
            out.setdefault((fid, p), depth + 1)
            if recursive and mime == FOLDER:
                q.append((fid, p, depth + 1, route + (fid,)))
    return {(k[0], k[1], v) for k, v in out.items()}


@pytest.mark.parametrize("search_first", [0, tree.SEARCH_FIRST])
def test_walk_matches_brute_force(spark, monkeypatch, search_first):
    monkeypatch.setattr(tree, "SEARCH_FIRST", search_first)
    cat = spark.createDataFrame(ITEMS, SCHEMA)
    for start in ("A", "c1"):
        assert {(r.file_id, r.path, r.depth) for r in tree.walk_tree(cat, start).collect()} == brute(ITEMS, start)
    got = {(r.file_id, r.path, r.depth) for r in tree.walk_tree(cat, "R").collect()}
    assert got == brute(ITEMS, "R")
    assert ("f3", "A/Trash/under-trash", 3) not in got


def test_walk_non_recursive(spark):
    cat = spark.createDataFrame(ITEMS, SCHEMA)
    got = {(r.file_id, r.path, r.depth) for r in tree.walk_tree(cat, "R", recursive=False).collect()}
    assert got == brute(ITEMS, "R", recursive=False)


def test_walk_of_unknown_root_is_empty(spark):
    cat = spark.createDataFrame(ITEMS, SCHEMA)
    assert tree.walk_tree(cat, "nope").count() == 0


def test_folder_rollup_counts_along_routes(spark):
    cat = spark.createDataFrame(ITEMS, SCHEMA)
    res = tree.walk(cat, tree.starts_frame(spark, ["R"]))
    got = {(r.folder_id, r.path): (r.files, r.bytes) for r in tree.folder_rollup(res).collect()}
    assert got[("a", "A")] == (2, 2)
    assert got[("s", "a/b")] == (1, 1)
    assert got[("c2", "B/C1/C2")] == (1, 1)


def test_cycles(spark):
    cat = spark.createDataFrame(ITEMS, SCHEMA)
    got = {(r.file_id, r.cycle_min) for r in tree.folder_cycles(cat).collect()}
    assert got == {("c1", "c1"), ("c2", "c1"), ("l", "l")}


def test_reachable_ignores_trash_when_asked(spark):
    cat = spark.createDataFrame(ITEMS, SCHEMA)
    starts = tree.starts_frame(spark, ["R"])
    normal = {r.file_id for r in tree.reachable_ids(cat, starts, True).collect()}
    everything = {r.file_id for r in tree.reachable_ids(cat, starts, False).collect()}
    assert everything - normal == {"t", "f3"}


def test_long_chains_and_cycles_below_them(spark):
    chain = [item(f"d{k:02}", f"D{k}", [f"d{k - 1:02}" if k else "R"], folder=True) for k in range(21)]
    # A cycle of three below the chain, a folder between it and a second cycle, and a file below them.
    ring = [item("r1", "r", ["r3", "d20"], folder=True), item("r2", "r", ["r1"], folder=True), item("r3", "r", ["r2"], folder=True)]
    rest = [item("m", "m", ["r2"], folder=True), item("q2", "q", ["q1", "m"], folder=True), item("q1", "q", ["q2"], folder=True), item("end", "e", ["q1"])]
    cat = spark.createDataFrame(chain + ring + rest, SCHEMA)
    assert {(r.file_id, r.cycle_min) for r in tree.folder_cycles(cat).collect()} == {(r, "r1") for r in ("r1", "r2", "r3")} | {("q1", "q1"), ("q2", "q1")}
    assert tree.folder_cycles(spark.createDataFrame(chain, SCHEMA)).count() == 0
    below = [r.file_id for r in tree.reachable_ids(cat, tree.starts_frame(spark, ["R", "d03"])).collect()]
    assert sorted(below) == sorted(i[0] for i in chain + ring + rest if i[0] != "d03")


def test_rollup_counts_equal_paths_once(spark):
    # Two same-named folders hold one file; two more hold one folder, which holds another file.
    items = [item("top", "T", ["R"], folder=True)] + [item(i, "same", ["top"], folder=True) for i in ("s1", "s2")]
    items += [item("both", "f", ["s1", "s2"], size=5), item("in", "in", ["s1", "s2"], folder=True), item("deep", "g", ["in"], size=7), item("one", "h", ["s1"], size=None)]
    res = tree.walk(spark.createDataFrame(items, SCHEMA), tree.starts_frame(spark, ["R"]))
    got = {(r.folder_id, r.path): (r.files, r.bytes) for r in tree.folder_rollup(res).collect()}
    assert got == {("top", "T"): (3, 12), ("s1", "T/same"): (3, 12), ("s2", "T/same"): (2, 12), ("in", "T/same/in"): (1, 7)}
