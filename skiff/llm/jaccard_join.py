"""Near-duplicate documents: an exact Jaccard join of word-shingle sets, and its components.

1. Each text becomes its set of hashed five-word shingles. Texts with equal sets form a
   class; its smallest id represents it, so copies are never expanded into pairs.
2. Tiles bring similar sets together. A set lies in 48 tiles, each keyed by the smallest
   hashes under four random permutations. Two sets with similarity 0.8 agree on one such key
   with probability 0.41, so they miss each other in all tiles once in 10**11 pairs.
3. Sets that share two or more keys with one of four leading sets of their tiles form clusters; each is
   compared in blocks of bounded size, so that no pair becomes a row. Large clusters are cut by size
   band first: a band spans a factor of 1.25, so only the same and the next band can hold a partner.
   Sets that share a key but no cluster are rare; those are compared pair by pair.
4. A comparison starts with hashed bitmaps. Bits of one set that the other lacks bound the
   overlap from above; only pairs that pass get the exact intersection of the sorted hashes.
   Pairs that are connected already are passed over.

Defined results: a null, empty or blank text has an empty set and is linked with nothing. Rows
with equal texts are in one component, repeated ids included; an id that holds several texts
joins the groups of all of them. A row without an id is linked like any other but cannot name
a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiff.llm.common import broadcast_if_small, documents, stored
from skiff.llm.components import connected_components
from skiff.llm.shingles import mixed, shingle_sets

TILES, PER_KEY = 48, 4
#: Two sets link when SHARE[1] * intersection >= SHARE[0] * union.
SHARE = (4, 5)
#: Bits in a bitmap for each element, at least.
BITS = 8
#: Sets compared with one leading set in one task.
TILE_ROWS = 2_000
#: Hashes in one block of a cluster; a task holds two blocks at a time.
BLOCK = 500_000
#: Ids up to this number (8 bytes each) are sent to every task instead of shuffling the texts.
BROADCAST_IDS = 4_000_000

_random = np.random.default_rng(31_337)
_permute = _random.integers(0, 2**31, (TILES * PER_KEY, 1), dtype=np.uint32) * 2 + 1
_weigh = _random.integers(0, 2**63, PER_KEY, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_number = np.arange(TILES, dtype=np.uint64)


def tile_keys(found: np.ndarray) -> np.ndarray:
    """The keys of a set's tiles: hashes of its smallest elements under random permutations."""
    high = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(TILES * PER_KEY, 0xFFFFFFFF, dtype=np.uint32)
    for k in range(0, high.size, 1 << 13):
        np.minimum(least, (high[None, k : k + (1 << 13)] * _permute).min(axis=1), out=least)
    groups = least.reshape(TILES, PER_KEY).astype(np.uint64)
    return mixed((groups * _weigh).sum(axis=1, dtype=np.uint64) + _number)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, keys = [], [], [], []
        for found in shingle_sets(batch.column(1)):
            sizes.append(found.size)
            first.append(int(found.sum(dtype=np.uint64)))
            second.append(int(mixed(found).sum(dtype=np.uint64)))
            keys.append(tile_keys(found) if found.size else np.zeros(0, np.uint64))
        ends = np.cumsum([0, *map(len, keys)]).astype(np.int32)
        flat = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(first, np.uint64).view(np.int64)),
                pa.array(np.array(second, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64))),
            ],
            names=["id", "n", "set_a", "set_b", "tiles"],
        )


def bitmap(found: np.ndarray) -> np.ndarray:
    """A bit per hash, in a table whose width (a power of two) follows the set's size."""
    width = 1 << max(6, int(BITS * found.size - 1).bit_length())
    bits = np.zeros(width, dtype=np.uint8)
    bits[(found & np.uint64(width - 1)).astype(np.int64)] = 1
    return np.packbits(bits)


def overlap_bound(a: np.ndarray, bits_a: np.ndarray, b: np.ndarray, bits_b: np.ndarray) -> int:
    """The intersection has at most this many elements: each bit that the other set lacks is one missing element at least."""
    while bits_a.size > bits_b.size:
        bits_a = bits_a[: bits_a.size // 2] | bits_a[bits_a.size // 2 :]
    while bits_b.size > bits_a.size:
        bits_b = bits_b[: bits_b.size // 2] | bits_b[bits_b.size // 2 :]
    alone_a = int(np.bitwise_count(bits_a & ~bits_b).sum(dtype=np.int64))
    alone_b = int(np.bitwise_count(bits_b & ~bits_a).sum(dtype=np.int64))
    return min(a.size - alone_a, b.size - alone_b)


def linked(a: np.ndarray, bits_a: np.ndarray, b: np.ndarray, bits_b: np.ndarray) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches the threshold."""

    most = overlap_bound(a, bits_a, b, bits_b)
    return SHARE[1] * most >= SHARE[0] * (a.size + b.size - most) and _enough(a, b)


def _enough(a: np.ndarray, b: np.ndarray) -> bool:
    """The exact test: equal neighbours in the merged sorted hashes are the intersection."""
    merged = np.sort(np.concatenate((a, b)))
    shared = int(np.count_nonzero(merged[1:] == merged[:-1]))
    return SHARE[1] * shared >= SHARE[0] * (a.size + b.size - shared)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [x.tobytes() for x in shingle_sets(batch.column(1))]
        for k in range(0, len(found), 2_000):
            part = found[k : k + 2_000]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, len(part)), pa.array(part, pa.binary())], names=["id", "hashes"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by (lead, part), the leading set first; only that set is held (several, if its id has several texts)."""
    now, leads = None, []
    for batch in batches:
        left, right = [], []
        for key, part, member, hashes in zip(*(batch.column(c).to_pylist() for c in ("lead", "part", "id", "hashes")), strict=True):
            found = np.frombuffer(hashes, dtype=np.uint64)
            if member is None:
                leads = [*leads, (found, bitmap(found))] if now == (key, part) else [(found, bitmap(found))]
                now = (key, part)
            elif now == (key, part) and any(linked(found, bitmap(found), *x) for x in leads):
                left.append(member)
                right.append(key)
        yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])


def spanning_links(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """For each set of a block that is linked with others: its id and the smallest id that links within the block reach."""
    width = 1 << max(6, int(BITS * max(s.size for s in sets) - 1).bit_length())
    bits = np.zeros((len(sets), width // 64), dtype=np.uint64)
    for row, found in zip(bits, sets, strict=True):
        low = found & np.uint64(width - 1)
        np.bitwise_or.at(row, (low >> np.uint64(6)).astype(np.int64), np.uint64(1) << (low & np.uint64(63)))
    sizes = np.array([s.size for s in sets])
    group = np.arange(len(sets))
    for k in range(1, len(sets)):
        other = np.flatnonzero(group[:k] != group[k])
        small, large = np.minimum(sizes[other], sizes[k]), np.maximum(sizes[other], sizes[k])
        other = other[SHARE[1] * small >= SHARE[0] * large]
        if not other.size:
            continue
        alone = np.bitwise_count(bits[k] & ~bits[other]).sum(axis=1, dtype=np.int64)
        back = np.bitwise_count(bits[other] & ~bits[k]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[k] - alone, sizes[other] - back)
        close = SHARE[1] * most >= SHARE[0] * (sizes[k] + sizes[other] - most)
        other, most = other[close], most[close]
        for j in other[np.argsort(-most, kind="stable")].tolist():
            if group[j] != group[k] and _enough(sets[k], sets[j]):
                group[group == group[j]] = group[k]
    least: dict[int, int] = {}
    for one, number in zip(ids, group.tolist(), strict=True):
        least[number] = min(one, least.get(number, one))
    return [(one, least[number]) for one, number in zip(ids, group.tolist(), strict=True) if one != least[number]]


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by block; one block is held at a time."""

    def links() -> pa.RecordBatch:
        found = spanning_links(ids, sets) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    now, ids, sets = None, [], []
    for batch in batches:
        for block, one, hashes in zip(*(batch.column(c).to_pylist() for c in ("block", "id", "hashes")), strict=True):
            if block != now:
                yield links()
                now, ids, sets = block, [], []
            ids.append(one)
            sets.append(np.frombuffer(hashes, dtype=np.uint64))
    yield links()


def size_band(n: Column) -> Column:
    """Sets that can link are in the same band or in adjoining ones."""
    return F.floor(F.log(n.cast("double")) / F.log(F.lit(SHARE[1] / SHARE[0])) + 1e-9).cast("int")


def _compared(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the sets of each cluster, from ``clusters(id, n, cluster)``."""
    whole = clusters.groupBy("cluster").agg(F.sum("n").alias("all"))
    banded = clusters.join(whole, "cluster").withColumn("band", F.when(F.col("all") <= 2 * BLOCK, F.lit(-9)).otherwise(size_band(F.col("n"))))
    bands = banded.groupBy("cluster", "band").agg(F.when(F.col("band") == -9, F.lit(1)).otherwise(F.ceil(F.sum("n") / BLOCK)).cast("int").alias("parts"))
    order = Window.partitionBy("cluster").orderBy("band")
    above = F.when(F.lead("band").over(order) == F.col("band") + 1, F.lead("parts").over(order)).otherwise(0)
    below = F.when(F.lag("band").over(order) == F.col("band") - 1, F.lag("parts").over(order)).otherwise(0)
    bands = bands.select("*", above.alias("above"), below.alias("below"))
    placed = banded.join(bands, ["cluster", "band"]).withColumn("part", F.expr("pmod(xxhash64(id), parts)").cast("int"))
    own, band = F.col("part"), F.col("band")

    def blocks(count: str, low: Column, a, high: Column, b) -> Column:
        numbers = F.filter(F.sequence(F.lit(0), F.col(count)), lambda k: k < F.col(count))
        return F.transform(numbers, lambda k: F.xxhash64("cluster", low, a(k), high, b(k)))

    same = blocks("parts", band, lambda k: F.least(own, k), band, lambda k: F.greatest(own, k))
    above = blocks("above", band, lambda k: own, band + 1, lambda k: k)
    below = blocks("below", band - 1, lambda k: k, band, lambda k: own)
    dealt = placed.select("id", F.explode(F.concat(same, above, below)).alias("block"))
    n = int(clusters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = sets.join(dealt, "id").repartition(n, "block").sortWithinPartitions("block", "id")
    return rows.select("block", "id", "hashes").mapInArrow(_compare_blocks, "a long, b long")


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``pairs(id, lead)`` whose sets are similar enough, as links ``a, b``.

    Sets to be compared with the same leading set go to one task, or to several with a copy of it.
    """
    counts = pairs.groupBy("lead").agg(F.count(F.lit(1)).alias("members"))
    parts = counts.select("lead", F.ceil(F.col("members") / TILE_ROWS).cast("int").alias("parts"))
    dealt = pairs.join(parts, "lead").select("id", "lead", F.expr("pmod(xxhash64(id), parts)").cast("int").alias("part"))
    leads = parts.select(F.col("lead").alias("id"), "lead", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    roles = dealt.withColumn("member", F.col("id")).unionByName(leads.withColumn("member", F.lit(None).cast("long")))
    rows = sets.join(roles, "id").select("lead", "part", F.col("member").alias("id"), "hashes")
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartition(n, "lead", "part").sortWithinPartitions("lead", "part", F.col("id").asc_nulls_first())
    return rows.mapInArrow(_compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id`` for every row; ids are integers.

    The component is the smallest id that a chain of links reaches, the row's own included.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketch, "id long, n long, set_a long, set_b long, tiles array<long>"), "sketches")

    classes = sketches.where("n > 0 AND id IS NOT NULL").groupBy("set_a", "set_b").agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("copies"))
    classes = stored(classes, "classes")
    leads = sketches.where("n > 0").join(classes, ["set_a", "set_b"]).where(F.col("id") == F.col("lead"))
    tiles = leads.select("id", "n", F.explode("tiles").alias("tile"))
    mark = F.xxhash64("id")
    leading = F.array(F.min("id"), F.max("id"), F.min_by("id", mark), F.max_by("id", mark))
    shared = tiles.groupBy("tile").agg(leading.alias("leading")).where("leading[0] < leading[1]")
    tiles = stored(tiles.join(shared, "tile"), "tiles")

    members = stored(tiles.select("id").distinct(), "members")
    held = texts.join(broadcast_if_small(members, BROADCAST_IDS), "id", "left_semi")
    sets = held.mapInArrow(_sets, "id long, hashes binary").distinct()
    sets = stored(sets, "sets")

    led = tiles.select("id", F.explode(F.array_distinct("leading")).alias("lead")).where("id <> lead").groupBy("id", "lead").count()
    clusters = connected_components(led.where("count > 1").select(F.col("id").alias("a"), F.col("lead").alias("b")))
    grouped = tiles.join(clusters, F.col("id") == F.col("node"), "left")
    grouped = stored(grouped.select("tile", "id", "n", F.coalesce("component", "id").alias("cluster")), "clusters")
    links = _compared(grouped.select("id", "n", "cluster").distinct(), sets)

    mixed_tiles = grouped.groupBy("tile").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high")).where("low < high").select("tile")
    rest = stored(grouped.join(mixed_tiles, "tile", "left_semi").withColumn("band", size_band(F.col("n"))), "rest")
    larger = rest.select("tile", F.col("id").alias("lead"), F.col("n").alias("m"), F.col("cluster").alias("other"), F.explode(F.array(F.col("band"), F.col("band") - 1)).alias("band"))
    close = (F.col("m") >= F.col("n")) & (SHARE[1] * F.col("n") >= SHARE[0] * F.col("m"))
    apart = (F.col("cluster") != F.col("other")) & ((F.col("m") > F.col("n")) | (F.col("id") < F.col("lead")))
    pairs = stored(rest.join(larger, ["tile", "band"]).where(close & apart).select("id", "lead").distinct(), "pairs")
    more = links.unionByName(_verified(pairs, sets))
    groups = connected_components(more)

    named = classes.join(groups, F.col("lead") == F.col("node"), "left").where("copies > 1 OR component IS NOT NULL")
    named = named.select("set_a", "set_b", F.coalesce("component", "lead").alias("component"))
    out = sketches.drop("tiles").join(named, ["set_a", "set_b"], "left")
    alone = F.col("n") == 0
    return out.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(alone, F.col("id")).otherwise(F.coalesce("component", "id")).alias("component_id"),
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: every document with its shingle count and component."""
    return near_duplicates(documents(spark, tables_dir))
