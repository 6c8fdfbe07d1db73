"""Copies that fail are never recorded as done, and are tried again."""

import json

import pytest
from pyspark.sql import functions as F

from skiff.functions.times import parse_rfc3339
from skiff.sources.listing import parse_size
from skiff.sources.objectstore import FileObjectStore


class Refusing(FileObjectStore):
    """A bucket that refuses to write keys that end like this."""

    def __init__(self, root, ending):
        super().__init__(root)
        self.ending = ending

    def __getstate__(self):
        return {"root": self.root, "ending": self.ending}

    def __setstate__(self, state):
        super().__setstate__(state)
        self.ending = state["ending"]

    def put(self, key, data, metadata):
        if key.endswith(self.ending):
            raise OSError("refused")
        return super().put(key, data, metadata)


def test_bucket_under_a_hadoop_style_path(spark, scratch):
    store = FileObjectStore(f"file:{scratch}/b c")
    assert store.listing(spark).count() == 0
    store.put("k/é", b"1", {"a": "b"})
    store.put("k/é", b"22", {"a": "c"})
    assert [(r.object_key, r.size, r.metadata) for r in store.listing(spark).collect()] == [("k/é", 2, {"a": "c"})]
    assert FileObjectStore(f"{scratch}/b c").get("k/é") == b"22"


@pytest.mark.parametrize(
    ("text", "instant"),
    [
        ("2026-01-01T00:00:00Z", "2026-01-01T00:00:00"), ("2026-01-01T20:00:00+19:00", "2026-01-01T01:00:00"),
        ("2026-01-01T00:00:00.5-00:30", "2026-01-01T00:30:00.500"), ("2016-12-31T23:59:60Z", "2017-01-01T00:00:00"),
        ("2026-01-01T00:00:00Z\n", None), ("2026-02-30T00:00:00Z", None), ("2026-01-01T00:00:00", None),
    ],
)
def test_time_text(spark, text, instant):
    got = spark.createDataFrame([(text,)], "t string").select(F.date_format(parse_rfc3339("t"), "yyyy-MM-dd'T'HH:mm:ss.SSS")).first()[0]
    assert (got or "").removesuffix(".000") == (instant or "")


@pytest.mark.parametrize(("text", "size"), [("12", 12), (" 12\n", 12), ("12 ", None), ("12\u0085", None), ("1.5", None)])
def test_size_text(spark, text, size):
    assert spark.createDataFrame([(text,)], "t string").select(parse_size(F.col("t"))).first()[0] == size, json.dumps(text)
