"""The filter audit against one that applies the filters in every order, document by document. All texts are made up."""

import random
import re
from itertools import permutations

from skiff.llm.filter_orders import COUNTS, audit_orders, failure_cells

SCHEMA = "doc_id long, text string, lang string, mask string, N int"


def _rows():
    rng = random.Random(6)
    vocabulary = ["".join(rng.choices("abcdé", k=rng.randint(2, 9))) for _ in range(400)]
    rows = []
    for k in range(150):
        found = rng.choices(vocabulary[: rng.choice([60, 400])], k=rng.choice([3, 99, 100, 101, 160]))
        text = rng.choice([" ", "\n", "\xa0 "]).join(found)
        text = text.upper() if rng.random() < 0.3 else text
        text += rng.choice(["", "", " #", "|", " ü"])
        rows.append((k, rows[rng.randrange(len(rows))][1] if rows and rng.random() < 0.3 else text, rng.choice(["en", "de", None, ""]), "x", 1))
    rows += [(500, None, "en", None, None), (501, "", "fr", None, None), (None, rows[3][1], "en", "x", 1), (None, "", "en", "x", 1)]
    rng.shuffle(rows)
    return [*rows, (7, *rows[0][1:]), rows[5], rows[5]]


def _failures(rows):
    least = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    for doc_id, text, *_ in rows:
        text = text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        yield {
            "A": len(found) < 100, "B": 100 * len(set(found)) < 80 * len(found), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and least[text] < doc_id,
        }


def test_audit_equals_brute_force(spark):
    rows = _rows()
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 150, 3)] + [(3, 0, None), (None, 1, 1), (900, 1, 1)]
    good, toxic = {k for k, q, _ in labels if q and k is not None}, {k for k, _, t in labels if t and k is not None}
    wanted = {}
    for (doc_id, _, lang, *_), fails in zip(rows, _failures(rows)):
        for order in map("".join, permutations("ABCDE")):
            there = True
            for step, letter in enumerate(order, 1):
                counts = wanted.setdefault((lang or "", order, step), dict.fromkeys(COUNTS, 0))
                out = there and fails[letter]
                counts["kept"] += there and not fails[letter]
                counts["removed"] += out
                counts["redundant"] += fails[letter] and not there
                counts["unique_fails"] += fails[letter] and sum(fails.values()) == 1
                counts["good_lost"] += out and doc_id in good
                counts["toxic_lost"] += out and doc_id in toxic
                there = there and not fails[letter]
    shapley = {}
    for (part, order, step), counts in wanted.items():
        key = part, order[step - 1]
        shapley[key] = shapley.get(key, 0) + counts["removed"]

    docs = spark.createDataFrame(rows, SCHEMA)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = audit_orders(failure_cells(docs, marks)).collect()
    assert len(got) == len(wanted)
    for r in got:
        assert {k: r[k] for k in COUNTS} == wanted[r.part, r.filter_order, r.step]
        assert r.shapley == shapley[r.part, r.filter_order[r.step - 1]]
    assert audit_orders(failure_cells(docs.limit(0), marks)).count() == 0
    assert audit_orders(failure_cells(docs, marks.limit(0))).where("good_lost + toxic_lost > 0").count() == 0
