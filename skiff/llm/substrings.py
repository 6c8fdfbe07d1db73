"""Remove passages that repeat across documents, found by content-defined chunks.

A gear hash rolls over every text. Where it is the smallest of its neighbourhood a chunk begins, and
the next such place after a least length ends it, so an insertion moves chunks but changes few. Any
passage of ``shortest`` bytes holds a whole chunk that every text with the passage cuts alike. Digests
of chunks therefore tell where texts can share a passage. There, stretches of ``shortest`` bytes are compared with those of all
other texts: first in groups of neighbours, by a digest of what all of them cover and one of what any covers, and one by one only
where texts agree in the first and differ in the second. The result is exact to the byte: a byte
is shared if it lies in such a stretch that another document has too, and is removed if an earlier one
(of smaller id) has it. Copies of a whole text count as one text in all this.

Defined results: a null text stays null; a text below the shortest length has no passage. Repeats
within one document alone are left. Rows of equal id are one document. Documents without an id are
left as they are. A removed passage ends at whole characters. Columns called like those added are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.common import documents, shuffles_freed, stored

#: The fewest bytes of a repeated passage; fifty words have more.
SHORTEST = 200
#: Bytes that the gear hash sees, the least length of a chunk, and bytes of a long text that are hashed at once.
GEAR, CHUNK, PIECE = 16, 32, 1 << 18
#: Parts that the rows of one digest are dealt to.
SALTS = 16

_random = np.random.default_rng(65_537)
_gear = _random.integers(0, 2**16, 256, dtype=np.uint16)
_value = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


@cache
def _powers(n: int) -> tuple[np.ndarray, ...]:
    """Powers of the base and of its inverse, modulo 2**64."""
    one = np.ones(1, np.uint64)
    return tuple(np.cumprod(np.concatenate([one, np.full(n, base, np.uint64)])) for base in (_BASE, pow(_BASE, -1, 2**64)))


def _digests(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Digests of stretches of ``data``, each the same wherever it stands."""
    up, down = _powers(PIECE * 2)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_value[data] * up[: data.size])])
    return ((sums[ends] - sums[starts]) * down[starts]).view(np.int64)


def _over_window(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    have = 1
    while have < width:
        step = min(have, width - have)
        values = best(values[:-step], values[step:])
        have += step
    return values


def _reach(shortest: int) -> int:
    """Places among which one begins a chunk, so that ``shortest`` bytes always hold a chunk with its neighbourhoods."""
    return (shortest - CHUNK - GEAR) // 4


def chunks(data: np.ndarray, shortest: int = SHORTEST) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks of a text start and end. They overlap."""
    hashes, reach = _gear[data], _reach(shortest)
    for k in (1, 2, 4, 8):
        hashes = (hashes[:-k] << k) + hashes[k:]
    least = _over_window(hashes, reach, np.minimum).astype(np.int32)
    at = np.flatnonzero(_over_window(np.pad(least, reach - 1, constant_values=-1), reach, np.maximum) == hashes)
    end = np.searchsorted(at, at + CHUNK)
    whole = end < at.size
    return at[whole], at[end[whole]]


def _pieces(text: bytes, shortest: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces of a text that overlap, so that every stretch of ``shortest`` bytes lies in one."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, max(1, data.size - shortest + 1), PIECE):
        yield at, data[at : at + PIECE + shortest - 1]


def _batch(names: list[str], columns: list[list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *c])) for c in columns], names=names)


def _gathered(batches: Iterator[pa.RecordBatch], find: Callable, names: list[str], shortest: int) -> Iterator[pa.RecordBatch]:
    """The columns that ``find`` gives for one text after the other, in batches of 65,536 rows or more."""
    held: list[list[np.ndarray]] = [[] for _ in names]
    rows = 0
    for columns in find(batches, shortest):
        for column, values in zip(held, columns, strict=True):
            column.append(values)
        rows += columns[0].size
        if rows >= 1 << 16:
            yield _batch(names, held)
            held, rows = [[] for _ in names], 0
    yield _batch(names, held)


def _found(texts: DataFrame, find: Callable, names: list[str], shortest: int) -> DataFrame:
    return texts.mapInArrow(partial(_gathered, find=find, names=names, shortest=shortest), ", ".join(f"{n} long" for n in names))


def _chunked(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[pa.RecordBatch]:
    """Digests of the chunks of every text; copies in one batch count once.

    Of some hundred texts, the first two with a digest stand for all others with it; these are marked as ``more``.
    """
    for batch in batches:
        once, at = np.unique(batch.column(0).to_numpy(), return_index=True)
        for k in range(0, at.size, 256):
            owners, found = [], [np.zeros(0, np.int64)]
            for owner, row in zip(once[k : k + 256], at[k : k + 256].tolist(), strict=True):
                pieces = _pieces(batch.column(1)[row].as_buffer(), shortest)
                found.append(np.unique(np.concatenate([_digests(data, *chunks(data, shortest)) for _, data in pieces])))
                owners.append(np.full(found[-1].size, owner))
            digests = np.concatenate(found)
            order = np.argsort(digests, kind="stable")
            more = np.zeros(digests.size, np.int64)
            more[order[2:]] = digests[order[2:]] == digests[order[:-2]]
            yield _batch(["owner", "digest", "more"], [owners, [digests], [more]])


def _with_several_owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose digest has several owners. They come sorted by digest and owner.

    The first and last digest of a batch may go on outside it, so they always stay. A digest too many
    costs some comparisons later and changes no result.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        owner, digest, more = (c.to_numpy() for c in batch.columns)
        first = np.flatnonzero(np.append(True, digest[1:] != digest[:-1]))
        n = np.diff(np.append(first, digest.size))
        several = owner[first] != owner[first + n - 1]
        several[[0, -1]] = True
        yield batch.select(["owner", "digest"]).filter(pa.array(np.repeat(several, n) | (more > 0)))


def _repeated_chunks(texts: DataFrame, shortest: int) -> DataFrame:
    """Digests of chunks that several texts have, with each of these texts. Every text is hashed once, and every chunk moves once."""
    found = texts.select("owner", "text").mapInArrow(partial(_chunked, shortest=shortest), "owner long, digest long, more long")
    met = found.repartition(F.when(F.col("more") > 0, F.col("owner")).otherwise(F.col("digest")))
    return met.sortWithinPartitions("digest", "owner").mapInArrow(_with_several_owners, "owner long, digest long")


def _groups(data: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Groups of up to ``_reach`` successive stretches, told apart by their place before a chunk that all texts with the stretch cut alike.

    Gives the first and last stretch of each group, where what all of its stretches cover starts and ends, and its chunk.
    """
    start, end = chunks(data, shortest)
    width = _reach(shortest)
    home = start - width + 1  # the last stretch that belongs to each chunk; the others lie before it
    first, last = np.maximum(np.concatenate([[0], home[:-1] + 1])[: start.size], 0), np.minimum(home, data.size - shortest)
    far, near = (home - first) // width, (home - last) // width
    n = np.where(first <= last, far - near + 1, 0)
    chunk = np.repeat(np.arange(start.size), n)
    until = home[chunk] - width * (far[chunk] - np.arange(chunk.size) + np.repeat(np.cumsum(n) - n, n))
    since = until - width + 1
    return np.maximum(since, first[chunk]), np.minimum(until, last[chunk]), until, since + shortest, chunk, start, end


def _contexts(data: np.ndarray, first: np.ndarray, last: np.ndarray, until: np.ndarray, shortest: int) -> np.ndarray:
    """Digests of all that the stretches of each group cover. Where they are equal, all stretches are."""
    return _digests(data, first, last + shortest) * 31 + (until - first)


def _surroundings(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[list[np.ndarray]]:
    """Groups of stretches that hold repeated chunks only: digests of what all stretches cover, and of what any covers."""
    for batch in batches:
        for k in range(batch.num_rows):
            owner, doc, text, repeated = (c[k] for c in batch.columns)
            found, again = [], repeated.values.to_numpy()
            for _, data in _pieces(text.as_buffer(), shortest):
                first, last, core, core_end, chunk, start, end = _groups(data, shortest)
                new = np.concatenate([[0], np.cumsum(~np.isin(_digests(data, start, end), again))])
                sure = np.searchsorted(end, core_end - GEAR - _reach(shortest) + 1, side="right")
                likely = new[np.maximum(sure, chunk + 1)] == new[chunk]
                first, last, core, core_end = (c[likely] for c in (first, last, core, core_end))
                found.append(np.stack([_digests(data, core, core_end), _contexts(data, first, last, core, shortest)]))
            rows = np.concatenate(found, axis=1)
            rows = rows[:, np.unique(rows[1], return_index=True)[1]]  # equal contexts have equal cores
            same = [np.full(rows.shape[1], x.as_py()) for x in (owner, doc)]
            yield [*same, *rows]


#: What is known of a group of stretches: its core has other contexts too; other documents have this one; an earlier one has.
MIXED, SHARED, EARLIER = 1, 2, 4


def _judged(data: np.ndarray, contexts: np.ndarray, known: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretches that other texts may have, and what is known of each. ``contexts`` are sorted."""
    first, last, core, *_ = _groups(data, shortest)
    own = _contexts(data, first, last, core, shortest)
    place = np.minimum(np.searchsorted(contexts, own), contexts.size - 1)
    flags = np.where(contexts[place] == own, known[place], 0)
    first, n, flags = (c[flags > 0] for c in (first, last - first + 1, flags))
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum()), np.repeat(flags, n)


def _merged(contexts: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contexts in order, each once with all that is known of it."""
    order = np.argsort(contexts)
    contexts, first = np.unique(contexts[order], return_index=True)
    return contexts, np.bitwise_or.reduceat(known[order], first)


def _stretches(batches: Iterator[pa.RecordBatch], shortest: int) -> Iterator[list[np.ndarray]]:
    """The stretches that have to be compared: those of mixed groups, from the first document with each context."""
    for batch in batches:
        for k in range(batch.num_rows):
            owner, doc, text, *lists = (c[k] for c in batch.columns)
            lists = _merged(*(c.values.to_numpy() for c in lists))
            if not (lists[1] & (MIXED | EARLIER) == MIXED).any():
                continue
            for first, data in _pieces(text.as_buffer(), shortest):
                at, flags = _judged(data, *lists, shortest)
                due = flags & (MIXED | EARLIER) == MIXED
                at, others = at[due], (flags[due] & SHARED) // SHARED
                if at.size:
                    same = [np.full(at.size, x.as_py()) for x in (owner, doc)]
                    yield [*same, others, at + first, _digests(data, at, at + shortest)]


def _repeated(found: DataFrame, least: str, most: Column | None = None) -> DataFrame:
    """``found`` where its digest has several values of ``least``, with the smallest as ``first``; ``most`` replaces it for the largest.

    Rows of a frequent digest are dealt to several tasks.
    """
    salt = F.pmod(F.xxhash64("owner", F.lit(7)), F.lit(SALTS)).cast("int")
    several = found.groupBy("digest").agg(
        F.min(least).alias("first"), F.max(F.col(least) if most is None else most).alias("last"), F.bit_or(F.call_function("shiftleft", F.lit(1), salt)).alias("salts")
    )
    used = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda k: F.call_function("getbit", F.col("salts"), k) == 1)
    several = several.where("first < last").select("digest", "first", F.explode(used).alias("salt"))
    return found.withColumn("salt", salt).join(several, ["digest", "salt"])


def _spans(marks: np.ndarray, shortest: int) -> list[tuple[int, int]]:
    """Stretches that start at ``marks`` (sorted), joined where they meet."""
    if not marks.size:
        return []
    gaps = np.flatnonzero(np.diff(marks) > shortest)
    return list(zip(marks[np.r_[0, gaps + 1]].tolist(), (marks[np.r_[gaps, marks.size - 1]] + shortest).tolist(), strict=True))


#: What a text with passages is: the only one of its kind, or a copy.
ONLY, FIRST, LATER = 1, 2, 3


def _cleaned(texts: pd.Series, copies: pd.Series, contexts: pd.Series, known: pd.Series, places: pd.Series, shortest: int) -> pd.DataFrame:
    rows = []
    for text, copy, *lists, blocks in zip(texts, copies, contexts, known, places, strict=True):
        if text is None or not copy:
            rows.append((text, 0, 0))
            continue
        raw = text.encode()
        if copy == LATER:
            rows.append(("", len(raw), len(raw)))
            continue
        sure: list[list[np.ndarray]] = [[], []]
        if lists[0] is not None:
            lists = _merged(*(np.asarray(c, np.int64) for c in lists))
            for first, data in _pieces(raw, shortest):
                at, flags = _judged(data, *lists, shortest)
                for some, flag in zip(sure, (SHARED, EARLIER), strict=True):
                    some.append(at[flags & flag > 0] + first)
        spans = []
        for kind, some in zip(("shared", "earlier"), sure, strict=True):
            found = sorted((b["block"], b[kind]) for b in (() if blocks is None else blocks))
            bits = np.unpackbits(np.array([m for _, m in found], np.int64).view(np.uint8), bitorder="little")
            base = np.repeat(np.array([b for b, _ in found], np.int64) * 64, 64) + np.tile(np.arange(64), len(found))
            spans.append(_spans(np.unique(np.concatenate([base[bits == 1], *some])), shortest))
        kept, at, removed = [], 0, 0
        for a, b in spans[1]:
            while a < b and raw[a] & 0xC0 == 0x80:
                a += 1
            while a < b < len(raw) and raw[b] & 0xC0 == 0x80:
                b -= 1
            kept.append(raw[at:a])
            at, removed = b, removed + b - a
        shared = len(raw) if copy == FIRST else sum(b - a for a, b in spans[0])
        rows.append((b"".join([*kept, raw[at:]]).decode() if removed else text, shared, removed))
    return pd.DataFrame(rows, columns=["text", "shared_bytes", "removed_bytes"])


def _passages(texts: DataFrame, shortest: int) -> DataFrame:
    """What is known of each text that has copies or repeated passages, stored."""
    firsts = texts.groupBy("owner").agg(F.min("doc").alias("doc"), (F.min("doc") < F.max("doc")).alias("copied"))
    firsts = stored(firsts, "first-copies")

    lists = _repeated_chunks(texts, shortest).groupBy("owner").agg(F.collect_set("digest").alias("repeated"))
    lists = stored(lists.join(firsts, "owner").select("owner", "doc", "repeated"), "repeated-chunks")
    likely = texts.join(lists, ["owner", "doc"]).select("owner", "doc", "text", "repeated")
    around = stored(_found(likely, _surroundings, ["owner", "doc", "digest", "context"], shortest), "contexts")
    mixed = _repeated(around, "context").select("owner", "doc", "context", F.lit(MIXED).alias("known"))
    flags = F.when(F.col("first") < F.col("doc"), SHARED | EARLIER).otherwise(SHARED)
    shared = _repeated(around.select("owner", "doc", F.col("context").alias("digest")), "doc").select("owner", "doc", F.col("digest").alias("context"), flags.alias("known"))
    known = mixed.unionByName(shared).groupBy("owner", "doc").agg(F.collect_list(F.struct("context", F.col("known").cast("long").alias("known"))).alias("c"))
    known = stored(known.select("owner", "doc", F.col("c.context").alias("contexts"), F.col("c.known").alias("known")), "known-contexts")
    likely = texts.join(known, ["owner", "doc"]).select("owner", "doc", "text", "contexts", "known")
    stretches = stored(_found(likely, _stretches, ["owner", "doc", "others", "start", "digest"], shortest), "likely-passages")

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("start") % 64).cast("int"))
    blocks = _repeated(stretches, "doc", F.col("doc") + F.col("others")).groupBy("owner", F.floor(F.col("start") / 64).alias("block"))
    blocks = blocks.agg(F.bit_or(bit).alias("shared"), F.bit_or(F.when(F.col("first") < F.col("doc"), bit).otherwise(F.lit(0))).alias("earlier"))
    places = blocks.groupBy("owner").agg(F.collect_list(F.struct("block", "shared", "earlier")).alias("_places"))
    places = firsts.join(known.drop("doc"), "owner", "left").join(places, "owner", "left").where("copied or known is not null")
    return stored(places.select(F.col("owner").alias("_owner"), F.col("doc").alias("_first"), F.col("copied").alias("_copied"), F.col("contexts").alias("_contexts"), F.col("known").alias("_known"), "_places"), "repeated-passages")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``docs`` without repeated passages, with ``shared_bytes`` (in passages that other documents have too) and ``removed_bytes``."""
    text, own = F.col(text_col).cast("string"), F.col(id_col).cast("long")
    owner = F.when(own.isNotNull() & (F.octet_length(text) >= shortest), F.xxhash64(text, F.octet_length(text)))
    texts = docs.select(own.alias("doc"), owner.alias("owner"), text.cast("binary").alias("text")).where("owner is not null")
    with shuffles_freed(docs.sparkSession):
        places = _passages(texts, shortest)

    kept = [c for c in docs.columns if c.lower() not in ("shared_bytes", "removed_bytes")]
    joined = docs.select(*kept, owner.alias("_own")).join(places, F.col("_own") == F.col("_owner"), "left")

    copy = F.when(F.col("_first").isNull(), 0).when(F.col("_first") < own, LATER).when(F.col("_copied"), FIRST).otherwise(ONLY)

    def clean(texts: pd.Series, copies: pd.Series, contexts: pd.Series, known: pd.Series, places: pd.Series) -> pd.DataFrame:
        return _cleaned(texts, copies, contexts, known, places, shortest)

    cleaned = F.pandas_udf(clean, "text string, shared_bytes long, removed_bytes long")
    joined = joined.withColumn("_clean", cleaned(text, copy, "_contexts", "_known", "_places"))
    out = [F.col("_clean.text").alias(c) if c == text_col else F.col(c) for c in kept]
    return joined.select(*out, "_clean.shared_bytes", "_clean.removed_bytes")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document already has."""
    return remove_repeats(documents(spark, tables_dir).select("doc_id", "text")).withColumn("has_repeat", F.col("shared_bytes") > 0)
