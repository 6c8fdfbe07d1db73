"""The pipeline on the small tables: every stage keeps the documents' columns, and its decisions take effect."""

import os

import corpus_pipeline
from skiff.llm.common import documents, stored
from skiff.llm.mixing import mixed_documents


def test_stages_follow_each_other(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    docs = documents(spark, base)
    out = corpus_pipeline.run(spark, base)
    assert set(docs.columns) < set(out.columns) and {"shard", "slot"} < set(out.columns)
    ids = {r.doc_id for r in out.select("doc_id").collect()}
    assert ids and ids < {r.doc_id for r in docs.select("doc_id").collect()}


def test_places_in_shards_follow_the_training_order(spark, scratch):
    rows = [(k, f"text {k} " + "word " * (k % 40), "en", "abc"[k % 3], 0) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    due = {}
    for r in mixed_documents(docs).collect():
        due.setdefault(r.doc_id, []).append(r.position)
    out = corpus_pipeline.sharded(spark, stored(corpus_pipeline.mixed_sources(spark, docs, scratch), "mix"), scratch).collect()
    assert len(out) == sum(map(len, due.values())) and any(len(x) > 1 for x in due.values())
    for shard in {r.shard for r in out}:
        own = sorted((r for r in out if r.shard == shard), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        turns = {k: iter(sorted(x)) for k, x in due.items()}
        positions = [next(turns[r.doc_id]) for r in own]
        assert positions == sorted(positions)


def test_texts_in_a_script_of_no_known_language_go(spark, scratch):
    rows = [(k, ("the cat and the dog " if k % 2 else "der hund und die katze ") * 5, ["de", "en"][k % 2]) for k in range(20)]
    docs = spark.createDataFrame([*rows, (50, "საქართველო არის ქვეყანა", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch).collect()} == set(range(20))
