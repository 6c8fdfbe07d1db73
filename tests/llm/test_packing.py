"""Packed sequences: every token exactly once, in place, with next to no padding. All texts are made up."""

import os
import random
import zlib

import numpy as np
import pytest

from skiff.llm.packing import Packer, TokenEncoder, pack_documents, packed_documents
from skiff.sources.tables import read_table


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(vocabulary)


def _check_windows(windows, sizes, length):
    """No window is too long or padded, and the pieces of each document are all its tokens, in order."""
    pieces = {}
    for window in windows:
        n = sum(len(ids) for _, _, ids, _ in window)
        assert n == length or n & (n - 1) == 0 and n < length
        for document, start, ids, total in window:
            assert len(ids) and total == sizes[document]
            pieces.setdefault(document, []).append((start, ids))
    for document, size in sizes.items():
        found = np.concatenate([ids for _, ids in sorted(pieces.get(document, [(0, np.zeros(0, int))]), key=lambda p: p[0])])
        assert (found == np.arange(size) + document).all() and len(found) == size
    return pieces


@pytest.mark.parametrize("sizes, most_cut", [
    (lambda rng: rng.randint(1, 40), 0.05), (lambda rng: 40, 1.0), (lambda rng: rng.choice([1, 63, 64, 65, 700]), 1.0), (lambda rng: 33, 1.0),
])
def test_windows_fill_and_lose_nothing(sizes, most_cut):
    rng = random.Random(4)
    packer, wanted, windows = Packer(64, most_open=50), {}, []
    for k in range(3000):
        wanted[k] = sizes(rng)
        windows += packer.add(k, np.arange(wanted[k]) + k)
        assert packer.open <= 51
    pieces = _check_windows([*windows, *packer.finish()], wanted, 64)
    assert sum(len(p) > 1 for p in pieces.values()) <= most_cut * len(wanted)
    assert not packer.open and not list(Packer().finish())


def test_encoder_equals_the_tokenizer(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr("skiff.llm.packing.PART", 50)
    encoder = TokenEncoder(vocabulary)
    odd = ["", " ", "It's  two\n \n lines ", "漢字とかな " * 40, "a\x1c b\x85 c d " * 9, "<|endoftext|> is a mark", "x" * 500, " " * 300 + "end", "naïve 12,5% 😀 don't" * 20]
    rng = random.Random(1)
    odd += ["".join(rng.choices("ab é\n'\t.1", k=400)) for _ in range(50)]
    for text in odd:
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    monkeypatch.setattr("skiff.llm.packing.PART", 10**7)
    assert encoder.encode(" \n" * 600_000).tolist() == tokenizer.encode(" \n" * 600_000, add_special_tokens=False).ids


def test_pieces_of_odd_rows(spark, vocabulary, tokenizer):
    rows = [(1, "one two three", "x"), (1, "one two three", "x"), (2, None, "x"), (3, "", None), (None, "no id", "x"), (4, "word " * 5000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `Offset` string")
    got = pack_documents(docs.coalesce(1), vocabulary).collect()
    for doc_id, text, _ in set(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted((r for r in got if r.doc_id == doc_id), key=lambda r: r.start)
        assert all(r.doc_tokens == len(ids) and np.frombuffer(r.ids, "<u4").tolist() == ids[r.start : r.start + r.length] for r in own)
        assert sum(r.length for r in own) == len(ids) * rows.count((doc_id, text, _))
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def test_whole_table_is_packed_in_place(spark, data_root, tokenizer):
    base = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in read_table(spark, base, "documents").collect()}
    ids = {k: [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for k, text in texts.items()}
    got = packed_documents(spark, base).collect()
    covered, sequences = dict.fromkeys(ids, 0), {}
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == covered[r.doc_id] and r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id] += r.length
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert covered == {k: len(x) for k, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == 1024 or end < 1024 and end & (end - 1) == 0
