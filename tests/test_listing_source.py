"""The listing source gives what a scan gives, as a batch and as a stream. The files are made up."""

import os
import time

from skiff.sources.filesource import scan_catalog
from skiff.sources.listingsource import FileListing
from tests.test_filesource import make_tree


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_batches_and_streams_of_a_tree(spark, scratch):
    spark.dataSource.register(FileListing)
    root = f"{scratch}/src"
    make_tree(root)
    os.symlink(root, f"{root}/a/loop")
    wanted = _sorted(scan_catalog(spark, root, "R"))
    for tasks in (1, 3, 100):
        got = spark.read.format("file_listing").option("root_id", "R").option("tasks", tasks).load(root)
        assert got.columns == scan_catalog(spark, root).columns and _sorted(got) == wanted
    os.makedirs(f"{scratch}/empty")
    assert spark.read.format("file_listing").load(f"{scratch}/empty").count() == 0

    def run():
        stream = spark.readStream.format("file_listing").option("settle", 0).load(root).where("size IS NOT NULL")
        out = stream.writeStream.format("parquet").option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/cp")
        out.trigger(availableNow=True).start().awaitTermination(120)
        return sorted(r.file_id for r in spark.read.parquet(f"{scratch}/out").collect())

    first = run()
    assert first == sorted(r[0] for r in wanted if r[4] is not None)
    time.sleep(0.05)
    for name in ("new.txt", "bin/raw.dat"):
        with open(f"{root}/{name}", "wb") as f:
            f.write(b"later")
    time.sleep(0.05)
    assert run() == sorted([*first, "new.txt", "bin/raw.dat"])  # only what is new or changed is added
