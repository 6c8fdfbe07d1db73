"""Document operators against plain Python, on small tables that hold odd rows.

All texts are made up for these tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

from skiff.llm import substrings
from skiff.llm.common import stored
from skiff.llm.decontaminate import find_overlaps
from skiff.llm.jaccard_join import near_duplicates
from skiff.llm.language import identify_languages, learn_profiles
from skiff.llm.mixing import mixed_documents, schedule_documents, targets
from skiff.llm.outliers import judge_quality
from skiff.llm.sharding import shard_documents
from skiff.llm.substrings import remove_repeats
from skiff.llm.wordpiece import END, PieceCounter, count_tokens

SCHEMA = "doc_id long, text string, lang string, source string, size string, Shard int"


def _rows():
    """Copies, near copies, a shared passage, nulls, blanks, repeated rows, a long text; columns whose names clash."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(900)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    rows = []
    for k in range(120):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(1, 150)))
        if k % 6 == 1:
            text = rows[-1][1]
        if k % 6 == 2:
            found = rows[-1][1].split(" ")
            found[rng.randrange(len(found))] = "changed"
            text = " ".join(found)
        if k % 10 == 9:
            text = f"{text}\n{passage} {text[::-1]}"
        rows.append((k, text, "en", ["a", "b", None][k % 3], "own", 7))
    rows += [(200, None, None, "a", None, None), (201, "", "en", None, None, None), (202, " \t\n", None, "z", None, None), (203, "One two", "en", "a", None, None)]
    rows += [(204, "ONE\vtwo ", None, "a", None, None), (205, "w " * 40_000, "en", "a", None, None)]
    return [*rows, rows[3], rows[3]], passage


@pytest.fixture(scope="module")
def made():
    return _rows()


@pytest.fixture(scope="module")
def docs(spark, made):
    return spark.createDataFrame(made[0], SCHEMA)


def _empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_components_equal_brute_force(spark, docs, made):
    sets = {r[0]: _shingles(r[1]) for r in made[0]}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = near_duplicates(docs).collect()
    assert len(got) == len(made[0])
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(k, len(s), group[k]) for k, s in sets.items()}
    assert near_duplicates(_empty(spark)).count() == 0


def test_shards_are_even_gapless_and_keep_copies_together(spark, docs, made):
    out = shard_documents(docs, shards=3)
    assert {"doc_id", "text", "lang", "source", "size", "shard", "slot", "text_crc32"} == set(out.columns)
    got = out.collect()
    assert len(got) == len(made[0])
    for r in got:
        assert r.size == len((r.text or "").encode()) + 1
        assert r.text_crc32 == (None if r.text is None else zlib.crc32(r.text.encode()))
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    small = spark.createDataFrame([(k, f"text {k // 2} " + "x" * (k // 2 % 50)) for k in range(3000)], "doc_id long, text string")
    sizes, shards = Counter(), {}
    for r in shard_documents(small, shards=3).collect():
        sizes[r.shard] += r.size
        shards.setdefault(r.text, set()).add(r.shard)
    assert max(sizes.values()) < 1.02 * min(sizes.values()) and all(len(s) == 1 for s in shards.values())
    assert shard_documents(_empty(spark)).count() == 0


def test_only_copies_above_a_shard_are_divided(spark):
    copies = {f"text {k} ": 1 + k % 15 for k in range(100)} | {"tenth ": 220, "third ": 700}
    rows = [(text * 20,) for text, n in copies.items() for _ in range(n)] + [(f"single {k} " * 9,) for k in range(900)]
    docs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "doc_id long, text string")
    sizes, shards, slots = Counter(), {}, {}
    for r in shard_documents(docs, shards=8).collect():
        sizes[r.shard] += r.size
        shards.setdefault(r.text, set()).add(r.shard)
        slots.setdefault(r.shard, []).append(r.slot)
    assert [text[:5] for text, found in shards.items() if len(found) > 1] == ["third"]
    assert len(sizes) == 8 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_meets_its_targets(spark, docs, made):
    assert targets([100, 100, 0, 10], [5, 2, 1, 5]) == [200.0, 95.0, 0.0, 20.0]
    got = schedule_documents(docs).collect()
    assert len(got) == len(made[0])
    largest = max(r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * len(r.positions) for r in own) - own[0].target) <= largest
    stream = [r.position for r in mixed_documents(docs).collect()]
    assert stream == sorted(stream) and len(stream) == sum(len(r.positions) for r in got)
    assert schedule_documents(_empty(spark)).count() == 0


def test_positions_are_the_words_before(spark):
    rng = random.Random(7)
    rows = [(k, "w " * rng.randint(0, 30), rng.choice("aaaabbc") if k % 50 else None) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for schedules in (((1.0, 1.0, 1.0), (3.0, 2.0, 1.0), (1.0, 2.0, 3.0)), ((1.0, 0.0), (0.0, 1.0, 5.0, 0.0))):
        before = 0
        for r in mixed_documents(docs, schedules=schedules).collect():
            size = len((r.text or "").split())
            assert abs(before + size / 2 - r.position) <= 4 * 30  # a document of each source
            before += size


def test_benchmark_passages_and_their_offsets(spark, docs, made):
    _, passage = made
    item = " ".join(passage.split(" ")[10:30])
    items = spark.createDataFrame([(1, item.upper().replace("É", "é")), (1, item), (2, "One, TWO!"), (None, None), (3, "...")], "item_id long, text string")
    got = {r.doc_id: r for r in find_overlaps(docs, items).collect()}
    for r in made[0]:
        found = got[r[0]]
        if r[1] and item in r[1]:
            assert found["items"] == ["1"] and found.n_hit == 20
            assert [r[1][s.start : s.end] for s in found.spans] == [item]
        elif r[0] % 6 != 2:  # one changed word may lie in the passage
            assert found.n_hit == (2 if r[0] in (203, 204) else 0)
    assert find_overlaps(_empty(spark), items).count() == 0
    assert find_overlaps(docs, items.limit(0)).where("n_hit > 0").count() == 0


def test_languages_on_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"x": ["the", "and", "ing", "th"], "y": ["ß", "sch", "ei", "und"]}
    rows = [(k, " ".join("".join(rng.choices(parts["xy"[k % 2]], k=3)) for _ in range(30)), "xy"[k % 2]) for k in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = learn_profiles(table.where("doc_id < 40"))
    odd = spark.createDataFrame([(-1, None, None), (-2, "12 3!", None), (-3, "", "x")], table.schema)
    got = identify_languages(table.where("doc_id >= 40").unionByName(odd), profiles).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id >= 0 else "und") and 0 <= r.score <= 1 for r in got) and len(got) == 43
    assert {r.lang_pred for r in identify_languages(table, learn_profiles(table.limit(0))).collect()} == {"und"}


def test_repeated_passages_stay_once(spark, docs, made):
    rows, passage = made
    got = {r.doc_id: r for r in remove_repeats(docs).collect()}
    middle = " ".join(passage.split(" ")[20:40])
    assert sum(middle in (r.text or "") for r in got.values()) == 1
    unique = [r for r in rows if r[0] % 6 in (3, 4) and r[0] % 10 != 9 and r[0] < 120]
    assert all(got[r[0]].text == r[1] and not got[r[0]].shared_bytes for r in unique)
    assert got[200].text is None and got[205].text == "w " * 40_000
    assert remove_repeats(_empty(spark)).count() == 0


def test_every_shared_passage_goes_to_its_exact_ends(spark):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 8))) for _ in range(n))

    rows, left = [], {}
    for k in range(0, 600, 2):
        passage, a, b = prose(20 + k % 40)[: 100 + k % 200], prose(k % 30), prose(k % 50)
        rows += [(k, f"{prose(k % 20)}<{passage}>{prose(9)}"), (k + 1, f"{a}[{passage}]{b}")]
        if len(passage.encode()) >= 100:
            left[k + 1] = (f"{a}[]{b}", len(passage.encode()))
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), shortest=100).collect()}
    assert len(left) > 250
    assert {k: (got[k].text, got[k].removed_bytes) for k in left} == left
    assert all(got[k - 1].shared_bytes == n and not got[k - 1].removed_bytes for k, (_, n) in left.items())


def test_repeats_equal_a_comparison_of_all_stretches(spark):
    rng, least = random.Random(4), 100
    source = "".join(rng.choices("abc é", k=3000)) + "=" * 300
    rows = [(900, None), (901, ""), (None, source), (902, source[:700]), (903, source[:700]), (902, source[:700])]
    for k in range(150):  # overlapping passages of one source between letters of their own
        parts = []
        for _ in range(rng.randint(0, 4)):
            at = rng.randrange(len(source))
            parts += [source[at : at + rng.randint(40, 260)], "".join(rng.choices("xyzü", k=rng.randint(0, 60)))]
        rows.append((k, "".join(parts)))
    owners = {}
    for k, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - least + 1) if k is not None else ():
            owners.setdefault(raw[i : i + least], set()).add(k)
    got = {(r.doc_id, r.shared_bytes, r.removed_bytes, r.text) for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), shortest=least).collect()}
    want = set()
    for k, text in rows:
        raw = (text or "").encode()
        shared, gone = set(), set()
        for i in range(len(raw) - least + 1) if k is not None else ():
            others = owners[raw[i : i + least]]
            shared |= set(range(i, i + least)) if len(others) > 1 else set()
            gone |= set(range(i, i + least)) if min(others) < k else set()
        for i in range(1, len(raw)):  # a character is removed whole or not at all
            if raw[i] & 0xC0 == 0x80 and (i in gone) != (i - 1 in gone):
                gone -= {i - 1, i}
        want.add((k, len(shared), len(gone), None if text is None else bytes(b for i, b in enumerate(raw) if i not in gone).decode()))
    assert got == want and sum(r[2] > 0 for r in want) > 50


def test_chunks_of_texts_move_once(spark, monkeypatch, capsys):
    rng, plans = random.Random(6), {}

    def letters(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    def explained(df, purpose):
        df.explain()
        plans[purpose] = capsys.readouterr().out
        return stored(df, purpose)

    monkeypatch.setattr(substrings, "stored", explained)
    passages = [letters(300) for _ in range(20)]
    rows = [(k, "{1}{0}<{3}>{0}{2}".format("xyz"[k // 20], letters(90), letters(400), passages[k % 20])) for k in range(60)]
    for k in range(60, 68, 2):  # a long text has the passage twice
        passage = letters(300)
        rows += [(k, f"{letters(90)}x<{passage}>x"), (k + 1, f"y<{passage}>y{letters(270_000)}y<{passage}>y")]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    want = {k: (302, 302 if k >= 20 else 0) for k in range(60)} | {k: (604, 604) if k % 2 else (302, 0) for k in range(60, 68)}
    try:
        for n in ("3", before):  # few rows at once: most digests go on in the next batch
            spark.conf.set(size, n)
            docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
            assert {r.doc_id: (r.shared_bytes, r.removed_bytes) for r in remove_repeats(docs).collect()} == want
    finally:
        spark.conf.set(size, before)
    assert plans["repeated-chunks"].count("ExistingRDD") == 1


def test_quality_statistics_and_outliers(spark, docs, made):
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    for k, text, *_ in made[0]:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        often = Counter(windows)
        again = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        r = got[k]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(again))
        assert r.base_failed == (len(found) < 50 or 100 * len(again) > 50 * len(found))
    rng = random.Random(2)
    plain = [(k, " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 8))) for _ in range(80)), "en", "a", None, None) for k in range(200)]
    noisy = [(1000 + k, " ".join(w + "$$$" for w in plain[k][1].split()), "en", "a", None, None) for k in range(10)]
    kept = {r.doc_id for r in judge_quality(spark.createDataFrame(plain + noisy, SCHEMA)).where("kept").collect()}
    assert kept == set(range(200))
    assert judge_quality(_empty(spark)).count() == 0


def test_piece_counts_equal_greedy_splitting(spark):
    rng = random.Random(1)
    pieces = {(ord(c),) for c in "abc"} | {(ord(c), END) for c in "ab"}
    pieces |= {tuple(rng.choices(b"abc", k=rng.randint(2, 5))) + ((END,) if rng.random() < 0.5 else ()) for _ in range(60)}
    counter = PieceCounter(sorted(pieces))

    def greedy(word):
        rest, n = (*word.encode(), END), 0
        while rest:
            k = next((k for k in range(len(rest), 0, -1) if rest[:k] in pieces), 0)
            if not k:
                return n if rest == (END,) else 1
            rest, n = rest[k:], n + 1
        return n

    for _ in range(3000):
        word = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        assert counter.count(word) == greedy(word)
    assert counter.count("axb") == 1
    spelled = [(b,) for b in "ciónue".encode()] + [(b, END) for b in "ciónue".encode()]
    assert PieceCounter([*spelled, tuple("ción".encode()), tuple(b"ue")]).count("ciónue") == 2  # neither piece has the end mark
    table = spark.createDataFrame([(1, "Ab ab1"), (2, None), (3, " ")], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(table, sorted(pieces)).collect()}
    assert got == {1: (3, 2 * greedy("ab") + 1), 2: (0, 0), 3: (0, 0)}


def test_component_digest_is_stable(docs):
    first, second = (hashlib.md5(str(sorted(map(tuple, near_duplicates(docs.repartition(n)).collect()))).encode()).digest() for n in (1, 7))
    assert first == second
