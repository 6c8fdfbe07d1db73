"""Put documents into shards of nearly equal bytes.

Documents are ordered by a hash of their text, then of their id, and the order is
cut into shards. Sampled splitters divide the work (see ``ranges``). Equal texts
stay in one shard: groups of copies too large for one range are dealt to the
emptiest shards first, and the rest fills the room that these leave. Only copies
that together exceed a whole shard are divided.
Places within a shard follow the same order, or one that the caller gives, such
as the order of training.

Defined results: a null text has size 1, as an empty one has, and no checksum.
An empty table gives no rows. Rows repeated in full are all kept. A column that
is already called ``size``, ``text_crc32``, ``shard`` or ``slot`` is replaced.
"""

from __future__ import annotations

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.common import documents, fresh_name, stored
from skiff.llm.ranges import LEAST_LONG, place_among, range_count, sampled_ranges

SHARDS = 8
#: Ranges for each shard at least; what a range holds bounds how uneven shards can be.
RANGES_PER_SHARD = 64


def _order(text: str, doc_id: str) -> dict:
    return {"a": F.xxhash64(text), "b": F.xxhash64(doc_id, F.lit(1))}


def stored_order() -> tuple[Column, Column]:
    """The order in which the rows of a Parquet table were written: the number of their file, and the row in it."""
    name = F.col("_metadata.file_name")
    part, more = (F.coalesce(F.regexp_extract(name, found, 1).try_cast("long"), F.lit(0)) for found in (r"^part-(\d+)", r"-c(\d+)\."))
    return part * 2**16 + more, F.col("_metadata.row_index")


def _dealt(sizes: dict[int, int], shards: int) -> tuple[dict[int, int], list[int]]:
    """A shard for each large group, the emptiest first, and what each shard then holds."""
    held, out = [0] * shards, {}
    for group, size in sorted(sizes.items(), key=lambda g: (-g[1], g[0])):
        out[group] = held.index(min(held))
        held[out[group]] += size
    return out, held


def _room(held: list[int], more: int) -> list[float]:
    """How much of ``more`` each shard takes to make all as even as can be."""
    for n in range(len(held), 0, -1):
        lowest = sorted(held)[:n]
        level = (sum(lowest) + more) / n
        if level >= lowest[-1]:
            break
    return [max(0.0, level - h) for h in held]


def _looked_up(values: list, at: Column, kind: str) -> Column:
    return F.element_at(F.from_json(F.lit(json.dumps(values)), f"array<{kind}>"), at)


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
    order: tuple[Column, Column] | None = None,
) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``size``, ``text_crc32``, ``shard`` and ``slot``, gapless within the shard.

    Slots follow ``order``, if given: two whole numbers, the first from 0 to below 2**48.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1
    hashes = _order(text_col, id_col)
    given = (F.shiftrightunsigned(hashes["a"], 16), hashes["b"]) if order is None else order
    places = [c.cast("long").alias(k) for k, c in zip(("_first", "_second"), given, strict=True)]
    keys = stored(docs.select(*[c.alias(k) for k, c in hashes.items()], size.alias("size"), *places), "shard-keys")
    count = range_count(docs, RANGES_PER_SHARD * shards)
    ranges = sampled_ranges(keys, count)

    # Copies that fill more than a range: there are fewer such groups than ranges.
    large = keys.where(F.col("a").isin(sorted(ranges.divided()))).groupBy("a").agg(F.sum("size").alias("size"))
    sizes = {r["a"]: r["size"] for r in large.collect()}
    dealt, held = _dealt({a: n for a, n in sizes.items() if n * shards <= ranges.total}, shards)
    rest = keys
    if dealt:
        rest = keys.where(~F.col("a").isin(sorted(dealt)))
        ranges = sampled_ranges(rest, count)

    # Where each shard starts in the order of the rest: groups of copies go by their middle.
    divided = F.col("a").isin([a for a in sizes if a not in dealt])
    groups = ranges.running(rest, "a", "b", "size", "before", "rank").groupBy("a", F.when(divided, F.col("b")).otherwise(F.lit(LEAST_LONG)).alias("b"))
    groups = groups.agg(F.min("before").alias("before"), F.sum("size").alias("size"))
    cuts = F.lit(json.dumps(list(accumulate(_room(held, ranges.total)))[:-1]))
    passed = F.size(F.filter(F.from_json(cuts, "array<double>"), lambda cut: cut <= F.col("before") + F.col("size") / 2))
    starts = sorted(groups.groupBy(passed.alias("shard")).agg(F.min(F.struct("a", "b")).alias("key")).collect(), key=lambda r: r["shard"])

    def shard(a: str, b: str) -> Column:
        key = F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
        found = _looked_up([r["shard"] for r in starts] or [0], F.greatest(place_among([tuple(r["key"]) for r in starts], key), F.lit(1)), "int")
        if not dealt:
            return found
        own = sorted(dealt)
        at = F.greatest(place_among([(group, LEAST_LONG) for group in own], key), F.lit(1))
        return F.when(_looked_up(own, at, "bigint") == F.col(a), _looked_up([dealt[group] for group in own], at, "int")).otherwise(found)

    # Places: by shard, then in the order wanted.
    numbered = stored(keys.select(shard("a", "b").alias("shard"), "_first", "_second", "size"), "shard-places")
    rows = {r["shard"]: r["count"] for r in numbered.groupBy("shard").count().collect()}
    before = [0, *accumulate(rows.get(k, 0) for k in range(shards))]
    first = F.col("shard").cast("long") * 2**48 + F.col("_first")
    ranges = sampled_ranges(numbered.select(first.alias("a"), F.col("_second").alias("b"), "size"), count)

    kept = docs.select("*" if keep is None else keep)
    row = fresh_name(kept, "row")
    wide = docs.select(
        F.struct(*[docs[c] for c in kept.columns]).alias(row),
        F.crc32(text_col).alias("_crc"), size.alias("_size"), *[c.alias(f"_{k}") for k, c in hashes.items()], *places,
    )
    wide = wide.withColumn("_shard", shard("_a", "_b")).withColumn("_first", F.col("_shard").cast("long") * 2**48 + F.col("_first"))
    wide = ranges.running(wide, "_first", "_second", "_size", "_before", "_rank")
    slot = F.col("_rank") - _looked_up(before, F.col("_shard") + 1, "bigint")
    added = {"size": F.col("_size"), "text_crc32": F.col("_crc"), "shard": F.col("_shard"), "slot": slot}
    old = [F.col(row)[c].alias(c) for c in kept.columns if c.lower() not in added]
    return wide.select(*old, *[c.alias(k) for k, c in added.items()])


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard, and the place within it, of every document: eight shards with nearly equal bytes."""
    out = shard_documents(documents(spark, tables_dir), keep=["doc_id"])
    return out.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
