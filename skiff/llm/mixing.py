"""Mix sources to target weights along a curriculum.

Each source has a weight and a schedule that says how its weight changes during
training. Integrating the schedule gives the share of the source's words that is
due by any moment; inverting that integral gives each document the moment at
which its words are due. What all sources together have delivered by then is the document's
position in words, and documents are sorted by it.

A source's documents are taken in a random but fixed order until their words
reach its target, from the start again where the target exceeds what there is.

Defined results: a null or blank text has size 0 and is never repeated. A null
source is a source of its own, the last. Documents of equal id keep all their
rows. Columns called like those added are replaced.
"""

from __future__ import annotations

from itertools import accumulate, cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.common import documents, fresh_name, stored
from skiff.llm.ranges import range_count, sampled_ranges

WEIGHTS = (5.0, 2.0, 1.0)
#: Words to take, as a share of all words, and the most often that a document is taken.
SHARE, MOST = 1.5, 2
#: Relative weight at equal steps of the training: steady, fading and growing sources in turn.
SCHEDULES = ((1.0, 1.0, 1.0), (3.0, 2.0, 1.0), (1.0, 2.0, 3.0))


def targets(sizes: list[int], weights: list[float], share: float = SHARE, most: int = MOST) -> list[float]:
    """Words to take of each source: in proportion to weight, at most ``most`` times its size; the excess goes to the others."""
    out, left = [0.0] * len(sizes), share * sum(sizes)
    open_ = [k for k, n in enumerate(sizes) if n]
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if weights[k] * unit >= most * sizes[k]]
        for k in full or open_:
            out[k] = float(most * sizes[k]) if full else weights[k] * unit
        left -= sum(out[k] for k in full)
        open_ = [k for k in open_ if k not in set(full)] if full else []
    return out


def due(done, schedule):
    """The moment, from 0 to 1, at which the share ``done`` of a source's words is due under its schedule.

    ``schedule`` is an array column of weights at equal steps, linear in between. The weights' integral
    up to a moment is quadratic within a step, so its inverse there is a root.
    """
    steps = F.size(schedule) - 1
    areas = F.transform(F.sequence(F.lit(1), steps), lambda k: (F.element_at(schedule, k) + F.element_at(schedule, k + 1)) / 2)
    asked = done * F.aggregate(areas, F.lit(0.0), lambda x, y: x + y)
    none = F.struct(F.lit(0.0).alias("before"), F.lit(None).cast("double").alias("at"), F.lit(1).alias("k"))

    def walk(state, area):
        low, high = F.element_at(schedule, state["k"]), F.element_at(schedule, state["k"] + 1)
        rest = asked - state["before"]
        root = 2 * rest / (low + F.sqrt(F.greatest(low * low + 2 * (high - low) * rest, F.lit(0.0))))
        here = state["at"].isNull() & ((rest <= area) | (state["k"] == steps)) & (area > 0)
        moment = F.when(here, (state["k"] - 1 + F.least(root, F.lit(1.0))) / steps).otherwise(state["at"])
        return F.struct((state["before"] + area).alias("before"), moment.alias("at"), (state["k"] + 1).alias("k"))

    return F.aggregate(areas, none, walk, lambda s: F.coalesce(s["at"], F.lit(1.0)))


def delivered(moment, schedule):
    """The share of a source's words that is due by ``moment``: the weights' integral up to there. The inverse of ``due``."""
    steps = len(schedule) - 1
    total, sums = sum(schedule) - (schedule[0] + schedule[-1]) / 2, F.lit(0.0)
    for k, (low, high) in enumerate(zip(schedule, schedule[1:])):
        part = F.greatest(F.least(moment * steps - k, F.lit(1.0)), F.lit(0.0))
        sums = sums + part * low + part * part * ((high - low) / 2)
    return sums / total


def schedule_documents(
    docs: DataFrame, weights=WEIGHTS, schedules=SCHEDULES, share: float = SHARE, most: int = MOST,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``size``, ``source_size``, ``target`` and ``positions``.

    ``positions`` has one entry, in words from the start of the training, for each time that the document is taken.
    ``weights`` and ``schedules`` are given to the sources in order of name, and repeat. The table of sources
    (a row each) is gathered on the driver.
    """
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    order = F.xxhash64(id_col, F.lit(2))
    slim = stored(docs.select(F.col(source_col).cast("string").alias("source"), order.alias("b"), size.alias("size")), "mix-sizes")
    sources = sorted(slim.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    sizes = [r["size"] for r in sources]
    wanted = targets(sizes, [w for w, _ in zip(cycle(weights), sizes)], share, most)
    rows = [
        (k, r["source"], r["size"], before, target, list(map(float, plan)))
        for k, (r, before, target, plan) in enumerate(zip(sources, accumulate([0, *sizes]), wanted, cycle(schedules)))
    ]
    table = docs.sparkSession.createDataFrame(rows, "a long, _name string, _source_size long, _start long, _target double, _plan array<double>")
    if len(rows) <= 100_000:
        table = F.broadcast(table)

    keys = slim.join(table, slim["source"].eqNullSafe(F.col("_name"))).select("a", "b", "size")
    ranges = sampled_ranges(keys, range_count(docs, 64))
    kept = docs.select("*" if keep is None else keep)
    row = fresh_name(kept, "row")
    wide = docs.select(F.struct(*[docs[c] for c in kept.columns]).alias(row), F.col(source_col).cast("string").alias("_source"), order.alias("_b"), size.alias("_size"))
    wide = wide.join(table, F.col("_source").eqNullSafe(F.col("_name")))
    wide = ranges.running(wide, "a", "_b", "_size", "_before", "_rank")
    middle = F.col("_before") - F.col("_start") + F.col("_size") / 2
    turns = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: middle + k * F.col("_source_size"))
    taken = F.filter(turns, lambda at: at < F.col("_target"))
    # The words of all sources that are due by a document's moment lie before it.
    demand = [(sum(wanted[k :: len(schedules)]), plan) for k, plan in enumerate(schedules)]

    def words_before(moment):
        return sum((F.lit(words) * delivered(moment, plan) for words, plan in demand if words), F.lit(0.0))

    positions = F.transform(F.transform(taken, lambda at: due(at / F.col("_target"), F.col("_plan"))), words_before)
    added = {"size": F.col("_size"), "source_size": F.col("_source_size"), "target": F.col("_target"), "positions": positions}
    old = [F.col(row)[c].alias(c) for c in kept.columns if c.lower() not in added]
    return wide.select(*old, *[c.alias(k) for k, c in added.items()])


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The training stream: a row for each time that a document is taken, range-sorted by ``position``."""
    planned = schedule_documents(docs, **options).drop("size", "source_size", "target")
    return planned.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, and where in the training, in order of first position."""
    plan = schedule_documents(documents(spark, tables_dir), keep=["doc_id"])
    taken = F.col("size") * F.size("positions")
    return plan.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
