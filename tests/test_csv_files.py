"""CSV files become records. All texts are made up for the tests, the broken ones too."""

import random

import pytest

from skiff.operators.csvfiles import Unreadable, csv_records, records
from skiff.queries import jobs


def plain_records(text):
    """The same rules, character by character. None if the text is no CSV."""
    out, fields, value, state, at = [], [], "", "start", 0
    while at <= len(text):
        c = text[at] if at < len(text) else None
        step = 1
        if state == "quoted":
            if c is None:
                return None
            if c == '"' and text[at + 1 : at + 2] == '"':
                value, step = value + '"', 2
            elif c == '"':
                state = "closed"
            else:
                value += c
        elif c == '"' and state == "start":
            state = "quoted"
        elif c == ",":
            fields, value, state = [*fields, value], "", "start"
        elif c is None or c == "\n" or text[at : at + 2] == "\r\n":
            step = 2 if c == "\r" else 1
            if fields or state != "start":
                out.append([*fields, value])
            fields, value, state = [], "", "start"
        elif state == "closed":
            return None
        else:
            value, state = value + c, "plain"
        at += step
    return out


def test_random_texts_equal_a_character_by_character_parser():
    rng, broken = random.Random(5), 0
    for _ in range(20_000):
        text = "".join(rng.choice('ab ,,"""\n\n\r') for _ in range(rng.randrange(14)))
        try:
            got = list(records(text))
        except Unreadable:
            got, broken = None, broken + 1
        assert got == plain_records(text), repr(text)
    assert 0 < broken < 20_000


def test_long_quoted_values():
    value = 'a"\n' * 200_000
    assert list(records("x\n\"" + value.replace('"', '""') + '"')) == [["x"], [value]]


def test_files_with_odd_contents(spark):
    files = {
        "bom": b"\xef\xbb\xbf\"a\",b\r\n\r\n 1 ,\n2\n3,4,5", "empty": b"", "header": b"a,b\n",
        "bytes": b"a\n\xff", "open": b'a\n"b', "after": b'a\n"b"c',
    }
    rows = csv_records(spark.createDataFrame(list(files.items()), "file_id string, content binary")).collect()
    assert sorted((r.file_id, r.record, r.fields, r.ragged) for r in rows if r.reason is None) == [
        ("bom", 1, [" 1 ", ""], False), ("bom", 2, ["2"], True), ("bom", 3, ["3", "4", "5"], True)]
    assert {r.file_id: r.reason for r in rows if r.reason} == {
        "bytes": "invalid UTF-8", "open": "unclosed quote", "after": "text after a closing quote"}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_files_of_a_job(spark, data_root, scratch, name):
    base = f"{data_root}/{name}"
    got = {}
    for r in jobs.load_csv_files(spark, base, out_dir=f"{scratch}/csv").collect():
        got.setdefault(r.file_id, {})[r.record] = (r.fields, r.ragged)
    names = {r.file_id: r.name for r in jobs.select_files(spark, base).collect()}
    wanted, bad, contents = {}, set(), {}
    allowed = {r.file_id for r in jobs.limit_files(spark, base).collect() if names[r.file_id].lower().endswith(".csv")}
    for r in jobs.Tables(spark, base).item_payloads.collect():
        if r.file_id in allowed:
            contents.setdefault(r.file_id, set()).add(bytes(r.content))
    for file_id, versions in contents.items():
        if len(versions) > 1:
            continue
        try:
            found = plain_records(versions.pop().decode("utf-8").removeprefix("\ufeff"))
        except UnicodeDecodeError:
            found = None
        if found is None:
            bad.add(file_id)
        elif found[1:]:
            wanted[file_id] = {k: (f, len(f) != len(found[0])) for k, f in enumerate(found[1:], 1)}
    assert got == wanted
    assert {r.file_id for r in spark.read.parquet(f"{scratch}/csv/quarantine").collect()} == bad
    assert wanted and bad
