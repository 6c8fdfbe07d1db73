"""rank_within against ranks computed in Python, with one very hot key."""

from skiff.operators.ordering import rank_within


def test_rank_within_matches_python_with_a_hot_key(spark):
    rows = [("hot", i % 7, f"p{i:05d}", f"f{i}") for i in range(3000)]
    rows += [(f"k{i % 50}", i % 3, f"q{i:05d}", f"g{i}") for i in range(500)]
    rows += [("solo", 1, "x", "y")]
    df = spark.createDataFrame(rows, "key string, depth int, path string, file_id string")
    got = {(r.key, r.file_id): r.rank for r in rank_within(df, "key", ["depth", "path", "file_id"], partitions=16).collect()}
    want = {}
    by_key = {}
    for k, d, p, f in rows:
        by_key.setdefault(k, []).append((d, p, f))
    for k, items in by_key.items():
        for i, (d, p, f) in enumerate(sorted(items)):
            want[(k, f)] = i + 1
    assert got == want
