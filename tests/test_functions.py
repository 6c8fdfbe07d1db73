import fnmatch

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skiff.functions.globs import globs_to_regex
from skiff.functions.keys import key_flat, key_preserve, normalize_prefix
from skiff.functions.times import parse_rfc3339, utc_date


def one(spark, expr, schema, rows):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


PREFIXES = [("", ""), ("/", ""), ("raw", "raw/"), ("raw/", "raw/"), ("/raw/", "raw/"), ("///", ""),
            ("//a//b/", "a//b/"), (None, ""), (" raw/x ", " raw/x /"), ("a/\n", "a/\n/")]


def test_normalize_prefix_vectors(spark):
    got = one(spark, normalize_prefix(F.col("p")), "p string", [(p,) for p, _ in PREFIXES])
    assert got == [e for _, e in PREFIXES]


def test_normalize_prefix_is_idempotent(spark):
    df = spark.createDataFrame([(p,) for p, _ in PREFIXES], "p string")
    once = df.select(normalize_prefix(F.col("p")).alias("q"))
    twice = once.select(normalize_prefix(F.col("q")).alias("r"), "q")
    assert all(r["q"] == r["r"] for r in twice.collect())


KEYS = [("", "a/b.txt", "a/b.txt", "b.txt"), ("raw/", "a/b.txt", "raw/a/b.txt", "raw/b.txt"),
        ("raw", "/a/b.txt", "raw/a/b.txt", "raw/b.txt"), ("p", "a/b/", "p/a/b/", "p/"),
        ("p", "../x", "p/../x", "p/x"), ("p", "a//b", "p/a//b", "p/b"), ("p", "name", "p/name", "p/name")]


def test_keys(spark):
    df = spark.createDataFrame([k[:2] for k in KEYS], "prefix string, path string")
    got = df.select(key_preserve(F.col("prefix"), F.col("path")), key_flat(F.col("prefix"), F.col("path"))).collect()
    assert [tuple(r) for r in got] == [k[2:] for k in KEYS]


GLOB_PATTERNS = ["*", "*.txt", "doc_1?.*", "[!a]*", "[z-a]", "[!z-a]x", "a{b,c}", "[", "[^a]", "[]a]", "[!]]",
                 "a\\b", "*.[tT][xX][tT]", "[a-c-e]", "[a--c]", ".*", "~$*", "data_[0-9]*", "[-a]", "[a-]", "**x"]
GLOB_NAMES = ["a.txt", "A.TXT", "doc_12.csv", ".hidden", "x", "é.txt", "é", "a{b,c}", "[", "^", "b", "]", "a\\b",
              "a\nb.txt", "abc.txt\n", "-", "e", "c", "~$lock", "data_1", "ax", "z", ""]


def test_glob_translation_matches_fnmatch_on_odd_cases(spark):
    rows = [(p, n, fnmatch.fnmatchcase(n, p), globs_to_regex([p])) for p in GLOB_PATTERNS for n in GLOB_NAMES]
    df = spark.createDataFrame(rows, "p string, n string, expected boolean, rx string")
    bad = df.where(F.expr("n rlike rx") != F.col("expected")).collect()
    assert not bad, bad[:5]


alphabet = st.sampled_from(list("ab.-!^]*?[\\/é\n "))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet, max_size=6), st.text(alphabet, max_size=6)), min_size=1, max_size=20))
def test_glob_translation_property(spark, pairs):
    rows = [(p, n, fnmatch.fnmatchcase(n, p), globs_to_regex([p])) for p, n in pairs]
    df = spark.createDataFrame(rows, "p string, n string, expected boolean, rx string")
    bad = df.where(F.expr("n rlike rx") != F.col("expected")).collect()
    assert not bad, bad[:3]


def test_time_parsing(spark):
    rows = [("2026-04-17T23:38:29.376Z",), ("2024-05-24T23:15:43+05:30",), ("2024-02-30T00:00:00Z",),
            ("2024-05-24 18:15:43Z",), (None,), ("junk",), ("2024-05-24T18:15:43.123456Z",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(utc_date(parse_rfc3339("t"))).collect()]
    assert [str(g) if g else None for g in got] == ["2026-04-17", "2024-05-24", None, None, None, None, "2024-05-24"]
