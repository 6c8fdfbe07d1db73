"""Find passages of benchmark questions and answers in documents.

Every window of ten consecutive words of a benchmark item (or the whole item, if it is
shorter) becomes a pattern of one Aho-Corasick automaton. Each document is normalised like
the items and scanned once; matches are mapped back to offsets in the original text.

Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased.

Defined results: a null or empty text has no words and no matches; an item without words
matches nothing; an item without an id marks words but is not listed; items that repeat are
listed once. Columns called like those added are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skiff.llm.common import documents, stored, text_slices
from skiff.sources.tables import read_table

WINDOW = 10
#: Bytes of patterns in one automaton. Items beyond that go into further ones, scanned one after the other.
AUTOMATON_BYTES = 8 << 20

_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32
_word = np.ones(256, dtype=bool)
_word[0x00:0x30] = _word[0x3A:0x61] = _word[0x7B:0x80] = False
_word[ord("A") : ord("Z") + 1] = True

ADDED = T.StructType(
    [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(T.StringType())),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))),
    ]
)


def item_windows(text: str | None) -> set[str]:
    """Patterns of one item: a space before, between and after the words."""
    plain = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain)
    return {f" {' '.join(found[k : k + WINDOW])} " for k in range(max(1, len(found) - WINDOW + 1))} if found else set()


def _scan(windows: dict[str, list[str]], given: bool):
    """A function that appends the columns of ``ADDED`` to batches of (text, kept columns...)."""
    ready: list[ahocorasick.Automaton] = []

    def automaton() -> ahocorasick.Automaton:
        if not ready:
            made = ahocorasick.Automaton()
            for pattern, items in windows.items():
                # One character for each UTF-8 byte, as in the documents.
                made.add_word(pattern.encode().decode("latin-1"), (pattern.count(" ") - 1, items))
            if windows:
                made.make_automaton()
            ready.append(made)
        return ready[0]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = automaton().iter if windows else lambda text: ()
        for batch in batches:
            n_words, n_hit, items, spans = [], [], [], []
            before = batch.column("_found").to_pylist() if given else None
            for first, _, offsets, data in text_slices(batch.column("_text")):
                inside = _word[data]
                follows = np.zeros(data.size + 1, dtype=bool)
                follows[1:] = inside
                follows[offsets] = False
                places = np.flatnonzero(inside | follows[:-1])
                plain = np.where(inside[places], _lower[data[places]], 32).astype(np.uint8)
                at = np.searchsorted(places, offsets)
                starts = np.flatnonzero(inside & ~follows[:-1])
                word_at = np.searchsorted(starts, offsets)
                for k in range(len(offsets) - 1):
                    text = f" {plain[at[k] : at[k + 1]].tobytes().decode('latin-1')} "
                    matches = list(find(text))
                    old = before[first + k] if given else None
                    n_words.append(int(word_at[k + 1] - word_at[k]))
                    if not matches and not (old and old["n_hit"]):
                        n_hit.append(0)
                        items.append([])
                        spans.append([])
                        continue
                    raw = data[offsets[k] : offsets[k + 1]]
                    begin = starts[word_at[k] : word_at[k + 1]] - offsets[k]
                    close = np.flatnonzero(np.append(_word[raw], False)[:-1] & ~np.append(_word[raw], False)[1:]) + 1
                    characters = np.concatenate(([0], np.cumsum((raw & 0xC0) != 0x80)))
                    begin, close = characters[begin], characters[close]
                    hit = np.zeros(begin.size + 1, dtype=np.int64)
                    spaces = np.cumsum(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
                    found: set[str] = set()
                    for end, (length, names) in matches:
                        last = int(spaces[end]) - 1  # words before this space
                        hit[last - length] += 1
                        hit[last] -= 1
                        found.update(names)
                    marked = np.cumsum(hit)[:-1] > 0
                    if old:
                        found.update(old["items"])
                        for span in old["spans"]:
                            marked |= (begin >= span["start"]) & (begin < span["end"])
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], marked, [0]))))
                    n_hit.append(int(marked.sum()))
                    items.append(sorted(found))
                    spans.append([{"start": int(begin[a]), "end": int(close[b - 1])} for a, b in zip(edges[::2], edges[1::2], strict=True)])
            from pyspark.sql.pandas.types import to_arrow_type

            found = [pa.array(v, to_arrow_type(f.dataType)) for v, f in zip((n_words, n_hit, items, spans), ADDED, strict=True)]
            kept = [c for c in batch.schema.names if c != "_found"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.StructArray.from_arrays(found, names=ADDED.names)], names=[*kept, "_found"]
            )

    return scan


def _pattern_sets(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[dict[str, list[str]]]:
    """The benchmark's patterns with the items that have them, in sets of bounded size."""
    now: dict[str, list[str]] = {}
    size = 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), F.col(text_col).cast("string")).distinct().toLocalIterator():
        for pattern in item_windows(text):
            size += len(pattern.encode()) if pattern not in now else 0
            now.setdefault(pattern, []).extend([item] if item is not None else [])
        if size > AUTOMATON_BYTES:
            yield now
            now, size = {}, 0
    yield now


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``n_words``, ``n_hit`` (words in matches), ``items`` and ``spans``.

    ``spans`` are the matched stretches, as character offsets in the original text.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in ADDED.names]
    now = docs.select(F.col(text_col).cast("string").alias("_text"), *[docs[c].alias(f"c{k}") for k, c in enumerate(kept) if c != text_col])
    for k, windows in enumerate(_pattern_sets(benchmark, item_col, item_text_col)):
        now = stored(now, "overlaps") if k else now
        schema = T.StructType([f for f in now.schema.fields if f.name != "_found"] + [T.StructField("_found", ADDED)])
        now = now.mapInArrow(_scan(windows, given=k > 0), schema)
    old = [F.col("_text" if c == text_col else f"c{k}").cast(docs.schema[c].dataType).alias(c) for k, c in enumerate(kept)]
    return now.select(*old, *[F.col("_found")[c].alias(c) for c in ADDED.names])


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in benchmark passages, and of which items."""
    found = find_overlaps(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
