"""Copy batches: all files of a key together, and even batches. File sizes are made up."""

import random
from collections import defaultdict

from skiff.operators.batches import copy_batches


def test_batches_are_even_and_keep_keys_together(spark):
    rng = random.Random(2)
    rows = [(f"k{rng.randrange(400)}", f"f{k}", f"p{k}", rng.choice([None, 0, rng.randrange(10_000)])) for k in range(1000)]
    uploads = spark.createDataFrame(rows, "target_key string, file_id string, path string, size long")
    got = copy_batches(uploads, target_bytes=200_000).collect()
    sizes, batches = defaultdict(int), defaultdict(set)
    for r in got:
        batches[r.target_key].add(r.batch)
        sizes[r.batch] += r["size"] or 0
    total = sum(r[3] or 0 for r in rows)
    assert {(r.target_key, r.file_id, r.path, r["size"]) for r in got} == set(rows) and len(got) == len(rows)
    assert all(len(b) == 1 for b in batches.values()) and set(sizes) == set(range(-(-total // 200_000)))
    assert all(r.batch_bytes == sizes[r.batch] for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= max(r.key_bytes for r in got)
    assert copy_batches(uploads.limit(0)).count() == 0
