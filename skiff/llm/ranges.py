"""Sampled splitters: cut a table, in the order of a two-part key, into many ranges of similar size.

Only column expressions are used. A sample weighted by size gives quantile
boundaries; each range's real size is then measured, and ranges far above the
mean are divided again. With the sizes and row counts of all ranges known, a
window within each range yields every row's exact place in the whole order,
though no task sees more than its ranges.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skiff.llm.common import let

#: Sampled keys for each range; more make the first boundaries more even.
SAMPLE_PER_RANGE = 16
#: A range above this many times the mean size is divided again.
OVERFULL = 3
LEAST_LONG = -(2**63)


def place_among(bounds: list[tuple[int, int]], key: Column) -> Column:
    """How many of the sorted ``bounds`` are at or below ``key``, a struct of two longs: a binary search."""
    if not bounds:
        return F.lit(0)
    n = len(bounds)
    table = F.from_json(F.lit(json.dumps([{"a": a, "b": b} for a, b in bounds])), "array<struct<a:bigint,b:bigint>>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(n.bit_length()))])

    def search(k: Column) -> Column:
        def step(at: Column, by: Column) -> Column:
            fits = (at + by <= n) & (F.element_at(table, F.least(at + by, F.lit(n))) <= k)
            return F.when(fits, at + by).otherwise(at)

        return F.aggregate(steps, F.lit(0), step)

    return let(key, search)


@dataclass
class Ranges:
    """Sorted boundaries, and what lies before each range (one entry more than ranges)."""

    bounds: list[tuple[int, int]]
    size_before: list[int]
    rows_before: list[int]

    @property
    def total(self) -> int:
        return self.size_before[-1]

    def index(self, a: Column, b: Column) -> Column:
        return place_among(self.bounds, F.struct(a.alias("a"), b.alias("b")))

    def divided(self) -> set[int]:
        """First key parts that a boundary divides: each holds more than a whole range."""
        return {a for a, b in self.bounds if b != LEAST_LONG}

    def running(self, df: DataFrame, a: str, b: str, size: str, before: str, rank: str) -> DataFrame:
        """Add the size of all rows before each row (``before``) and its rank from 0, in key order."""
        within = Window.partitionBy("_range").orderBy(a, b)
        earlier = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)

        def at(values: list[int]) -> Column:
            return F.element_at(F.from_json(F.lit(json.dumps(values)), "array<bigint>"), F.col("_range") + 1)

        out = df.withColumn("_range", self.index(F.col(a), F.col(b)))
        out = out.withColumns({before: F.sum(size).over(earlier) - F.col(size), rank: F.row_number().over(within) - 1})
        return out.withColumns({before: F.col(before) + at(self.size_before), rank: F.col(rank) + at(self.rows_before)}).drop("_range")


def _sample(keys: DataFrame, n: int, turn: int) -> list[tuple[int, int]]:
    """``n`` keys, drawn without replacement with chances in proportion to size; the same for the same rows."""
    chance = (F.shiftrightunsigned(F.xxhash64("a", "b", F.lit(turn)), 11).cast("double") + 1) / float(2**53 + 1)
    rows = keys.where("size > 0").orderBy(-F.log(chance) / F.col("size"), "a", "b").select("a", "b").limit(n).collect()
    return sorted((r.a, r.b) for r in rows)


def _boundaries(sample: list[tuple[int, int]], each: int) -> list[tuple[int, int]]:
    """Every ``each``-th key. A boundary moves to the start of its first part unless that part spans several."""
    out: list[tuple[int, int]] = []
    for a, b in sample[each::each]:
        out.append((a, b) if out and out[-1][0] == a else (a, LEAST_LONG))
    return out


def sampled_ranges(keys: DataFrame, ranges: int) -> Ranges:
    """Ranges of similar size over ``keys(a, b, size)``, which is read several times: store it first."""
    bounds = _boundaries(_sample(keys, SAMPLE_PER_RANGE * ranges, 0), SAMPLE_PER_RANGE)
    turn = 0
    while True:
        turn += 1
        place = place_among(bounds, F.struct("a", "b"))
        key = F.struct("a", "b")
        found = keys.groupBy(place.alias("at")).agg(
            F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"), F.min(key).alias("low"), F.max(key).alias("high")
        )
        measured = {r["at"]: r for r in found.collect()}
        total = sum(r["size"] for r in measured.values())
        full = [r for r in measured.values() if r["size"] * ranges > OVERFULL * total and r["low"] != r["high"]]
        if not full:
            break
        wanted = sum(-(-r["size"] * ranges // total) for r in full)
        inside = place_among(bounds, key).isin([r["at"] for r in full])
        more = _sample(keys.where(inside), SAMPLE_PER_RANGE * wanted, turn)
        fresh = set(_boundaries(more, SAMPLE_PER_RANGE)) | {tuple(r["high"]) for r in full}
        if fresh <= set(bounds):
            break
        bounds = sorted({*bounds, *fresh})
    each = [measured.get(k) for k in range(len(bounds) + 1)]
    return Ranges(
        bounds,
        [0, *accumulate(r["size"] if r else 0 for r in each)],
        [0, *accumulate(r["rows"] if r else 0 for r in each)],
    )


def range_count(df: DataFrame, least: int) -> int:
    """Ranges enough for every shuffle partition to hold several."""
    return max(least, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
