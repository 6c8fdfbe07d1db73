"""What changed below each folder between two catalogs.

Every folder gets a digest of all folders above it. A file whose own fields, parents and digests of parents are the same in both
catalogs can't have changed for any folder, so only the others are looked at further: they are compared for each folder above
them. After a quiet month that is a small part of all files, however deep the tree is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.operators.tree import edges, twice_as_far
from skiff.session import cut_lineage
from skiff.sources.listing import is_folder


def folders_above(catalog: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs (node, top) of each live folder or root with itself and with everything it hangs below, by walk rules."""
    live = catalog.where(is_folder() & ~F.col("trashed")).select(F.col("file_id").alias("node"))
    ids = live.unionByName(roots.select(F.col("root_id").alias("node"))).distinct().select("node", F.col("node").alias("top"))
    links = edges(catalog).where(is_folder()).select(F.col("file_id").alias("node"), F.col("parent_id").alias("top"))
    pairs = cut_lineage(links.join(ids.select("top"), "top", "left_semi").select("node", "top").unionByName(ids).distinct())
    size = pairs.count()
    while True:  # each round reaches twice as far up
        pairs = cut_lineage(twice_as_far(pairs, pairs))
        grown = pairs.count()
        if grown == size:
            return pairs
        size = grown


def _placed_files(catalog: DataFrame, above: DataFrame) -> DataFrame:
    """Live files below any folder: ``fields`` stands for what a change of content shows in, ``places`` for all folders above."""
    digests = above.groupBy(F.col("node").alias("parent_id")).agg(F.expr("bit_xor(xxhash64(top))").alias("digest"))
    links = catalog.where(~F.col("trashed") & ~is_folder()).select(
        "file_id", F.struct("modified_time", "size", "md5_checksum").alias("fields"), F.explode(F.array_distinct("parents")).alias("parent_id"))
    return links.join(digests, "parent_id").groupBy("file_id").agg(
        F.first("fields").alias("fields"), F.sort_array(F.collect_list(F.struct("parent_id", "digest"))).alias("places"))


def folder_changes(before: DataFrame, after: DataFrame, roots: DataFrame) -> DataFrame:
    """For each folder and root with any: files ``added``, ``removed`` and ``modified`` anywhere below it.

    A file counts once per folder. One that moves between two folders is removed in one and added in the other, and neither
    in the folders above both.
    """
    sides = []
    for catalog in (before, after):
        above = folders_above(catalog, roots)
        sides.append((above, _placed_files(catalog, above)))
    (above_1, old), (above_2, new) = sides
    both = old.select("file_id", F.col("fields").alias("f1"), F.col("places").alias("p1")).join(
        new.select("file_id", F.col("fields").alias("f2"), F.col("places").alias("p2")), "file_id", "full")
    differs = cut_lineage(both.where(~F.col("f1").eqNullSafe(F.col("f2")) | ~F.col("p1").eqNullSafe(F.col("p2"))))

    def below(above: DataFrame, places: str, side: str) -> DataFrame:
        files = differs.select("file_id", F.explode(f"{places}.parent_id").alias("node"), (~F.col("f1").eqNullSafe(F.col("f2"))).alias("changed"))
        return files.join(above, "node").select(F.col("top").alias("folder_id"), "file_id", "changed", F.lit(side).alias("side"))

    seen = below(above_1, "p1", "before").unionByName(below(above_2, "p2", "after")).groupBy("folder_id", "file_id").agg(
        F.bool_or(F.col("side") == "before").alias("was"), F.bool_or(F.col("side") == "after").alias("now"), F.first("changed").alias("changed"))
    counts = {"added": ~F.col("was"), "removed": ~F.col("now"), "modified": F.col("was") & F.col("now") & F.col("changed")}
    out = seen.groupBy("folder_id").agg(*[F.count(F.when(c, 1)).alias(k) for k, c in counts.items()])
    return out.where("added + removed + modified > 0")
