"""Audit how quality filters interact: what each removes, at every place in every order of applying them.

Which filters a text fails does not depend on their order. So the documents are counted once,
by part of the corpus and set of failed filters (a mask). Each such cell is then folded over the array of all orders:
a running state says whether its documents are still there, and every step of every order gives a
struct of counts, weighted with the cell's documents. Cells of a part are merged by adding up these structs.

The filters, by letter: A few words, B repeated words, C capitals, D signs of markup or code, E copies of a
text that a smaller id has.

Defined results: a null text is an empty one, and a null language is the part with the empty name. Rows that repeat
an id are all counted, and none is a copy of the other. A document without an id is no copy, and nothing is a copy of it.
Labels that repeat an id count if any of them says so. An empty table has no parts and gives no rows.
"""

from __future__ import annotations

import json
from itertools import permutations
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiff.llm.common import documents, let, stored, words
from skiff.sources.tables import read_table

FILTERS = "ABCDE"
COPY = FILTERS.index("E")
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_failures(text: Column) -> Column:
    """The filters A to D that a text fails, as bits of a number from the lowest up."""
    few_or_repeated = let(words(text), lambda found: let(F.size(found), lambda n: (
        F.when(n < 100, F.lit(1)).otherwise(F.lit(0)) + F.when(100 * F.size(F.array_distinct(found)) < 80 * n, F.lit(2)).otherwise(F.lit(0)))))
    capitals = F.length(text) - F.length(F.translate(text, ascii_uppercase, ""))
    return (
        few_or_repeated
        + F.when(100 * capitals.cast("long") > 10 * F.length(text).cast("long"), F.lit(4)).otherwise(F.lit(0))
        + F.when(text.rlike(r"[#$%&*|]"), F.lit(8)).otherwise(F.lit(0))
    )


def failure_cells(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents, good ones and toxic ones for each ``part`` and ``mask`` of failed filters."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    judged = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        text_failures(text).alias("mask"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"),
    )
    says = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.expr("quality <=> 1")).alias("good"), F.max(F.expr("toxic <=> 1")).alias("toxic"))
    no = F.lit(False)
    judged = judged.join(says, "id", "left").withColumns({"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)})
    kinds = ["part", "mask", "good", "toxic"]
    rows = stored(judged.groupBy("a", "b", "id", *kinds).agg(F.count(F.lit(1)).alias("n")), "judged-texts")

    # All rows with an id count as copies; then those of each text's smallest id are put right.
    own = rows.where("id IS NOT NULL").groupBy("a", "b", "id").agg(F.collect_list(F.struct(*kinds, "n")).alias("rows"))
    first = own.groupBy("a", "b").agg(F.min(F.struct("id", "rows"))["rows"].alias("rows")).select(F.inline("rows"))
    copy = F.col("mask") + F.when(F.col("id").isNull(), F.lit(0)).otherwise(F.lit(1 << COPY))
    every = rows.select("part", copy.alias("mask"), "good", "toxic", "n")
    back = first.withColumn("mask", F.col("mask") + (1 << COPY)).withColumn("n", -F.col("n"))
    counted = every.unionByName(first).unionByName(back).groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(k), F.col("n")).otherwise(F.lit(0))).alias(k) for k in ("good", "toxic")])
    return counted.where("n > 0")


def fold_orders(orders: Column) -> Column:
    """For each step of each order, in turn, a struct of ``COUNTS`` for the cell ``(mask, n, good, toxic)``."""
    shape = ", ".join(f"{name}: bigint" for name in COUNTS)

    def weighted(holds: Column, weight: str = "n") -> Column:
        return F.when(holds, F.col(weight)).otherwise(F.lit(0)).cast("bigint")

    def step(state: Column, which: Column) -> Column:
        there, fails = state["there"], F.getbit("mask", which) == 1
        out = there & fails
        counts = F.struct(
            weighted(there & ~fails), weighted(out), weighted(~there & fails), weighted(fails & (F.bit_count("mask") == 1)),
            weighted(out, "good"), weighted(out, "toxic"),
        ).cast(f"struct<{shape}>")
        return F.struct((there & ~fails).alias("there"), F.concat(state["steps"], F.array(counts)).alias("steps"))

    start = F.struct(F.lit(True).alias("there"), F.array().cast(f"array<struct<{shape}>>").alias("steps"))
    return F.flatten(F.transform(orders, lambda order: F.aggregate(order, start, step, lambda state: state["steps"])))


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """A row per part, order and step: its ``COUNTS``, and what the step's filter removes over all orders (``shapley``)."""
    orders = list(permutations(range(len(filters))))
    table = F.from_json(F.lit(json.dumps(orders)), "array<array<int>>")
    names = F.from_json(F.lit(json.dumps(["".join(filters[k] for k in order) for order in orders])), "array<string>")
    steps = cells.select("part", F.posexplode(fold_orders(table)).alias("at", "counts"))
    merged = steps.groupBy("part", "at").agg(*[F.sum(F.col("counts")[name]).alias(name) for name in COUNTS])
    step = (F.col("at") % len(filters) + 1).cast("int")
    out = merged.select("part", F.element_at(names, F.floor(F.col("at") / len(filters)).cast("int") + 1).alias("filter_order"), step.alias("step"), *COUNTS)
    same = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return out.withColumn("shapley", F.sum("removed").over(same))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all five filters over all documents, by language."""
    return audit_orders(failure_cells(documents(spark, tables_dir), read_table(spark, tables_dir, "labels")))
