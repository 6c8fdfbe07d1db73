"""Folder-tree operators over the catalog's parent links.

The catalog is an adjacency list: every item names its parent ids.  A walk
enumerates every simple route from a start id down to each reachable item.
Instead of one dependent join per tree level, routes are found by path
doubling over folder-to-parent links (see :func:`walk`): about log2(depth)
rounds, each a pair of equi-joins keyed by folder id and checkpointed to the
shared folder, then one join attaching every item to its parents' routes.
Only folder links take part in the doubling; the full link table is scanned
once, at the end.

Paths are built from names as stored; since a name may contain '/', ancestry
is carried as id arrays and path-length cuts, never recovered from path text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.session import cut_lineage
from skiff.sources.listing import is_folder


#: With more folders than this, a walk first finds those below its starts, by ids alone, and builds paths for them only.
#: With fewer, the search would take longer than it saves.
SEARCH_FIRST = 1_000_000
#: The catalog columns, besides ``file_id``, that a walk reads.
WALK_COLUMNS = ["name", "mime_type", "modified_time", "size", "parents", "trashed"]


def edges(catalog: DataFrame, respect_trash: bool = True) -> DataFrame:
    """One row per (parent_id, child) link of current items.

    Trashed items are dropped when ``respect_trash`` is set, which hides a
    trashed folder's whole subtree from any walk.  A parent id repeated within
    one item's list gives one link.
    """
    items = catalog if not respect_trash else catalog.where(~F.col("trashed"))
    return items.select(
        F.explode(F.array_distinct(F.col("parents"))).alias("parent_id"),
        "file_id",
        "name",
        "mime_type",
        "size",
        "modified_time",
        (F.size(F.array_distinct(F.col("parents"))) > 1).alias("other_parents"),
    ).where(F.col("parent_id").isNotNull())


def list_children(catalog: DataFrame, folder_id: str) -> DataFrame:
    """Direct, non-trashed children of one folder or root (exact id match)."""
    return catalog.where(F.array_contains(F.col("parents"), folder_id) & ~F.col("trashed")).select(
        "file_id", "name", "mime_type", "size"
    )


@dataclass
class WalkResult:
    """Route-level rows of a walk.

    ``routes`` has one row per distinct (start_id, file_id, path, route):
    ``route`` holds the ids on the way from the start (start first, the item
    last) and ``cuts`` the length of each ancestor folder's path, so
    ``substring(path, 1, cuts[i])`` is the path of ``route[i + 1]``.
    ``other_parents`` tells whether the item is filed in more than one folder.
    """

    routes: DataFrame

    def rows(self) -> DataFrame:
        """One row per (start_id, file_id, path), at its shallowest depth."""
        return (
            self.routes.groupBy("start_id", "file_id", "path")
            .agg(
                F.min("depth").alias("depth"),
                F.first("name").alias("name"),
                F.first("mime_type").alias("mime_type"),
                F.first("size").alias("size"),
                F.first("modified_time").alias("modified_time"),
            )
        )


def walk(
    catalog: DataFrame,
    starts: DataFrame,
    recursive: bool = True,
    respect_trash: bool = True,
) -> WalkResult:
    """Every route from an id in ``starts`` (a one-column ``start_id`` frame) down
    to every reachable item, the start itself excluded.

    Descends only into folders; a route never passes the same id twice, so
    cycles end; ``recursive=False`` keeps depth 1.

    Routes are found by path doubling rather than level by level.  An *up
    entry* is a simple upward path from a folder ``node`` to an ancestor
    ``top``, with the ids and names below ``top`` in downward order.  Round k
    joins the entries of exactly 2^k hops with themselves (giving 2^(k+1)
    hops) and with the entries already ending at a start (giving every
    complete route up to 2^(k+1) hops).  So a tree of depth d needs about
    log2(d) + 1 rounds, each a pair of equi-joins keyed by folder id, instead
    of d dependent joins.  Each round is checkpointed to shared storage.
    Finally every item joins the complete routes of its parents once.
    """
    links = edges(catalog, respect_trash)
    start_ids = starts.select("start_id").distinct()
    if recursive:
        links, start_ids = cut_lineage(links), cut_lineage(start_ids)
        if links.where(is_folder()).limit(SEARCH_FIRST + 1).count() > SEARCH_FIRST:
            below = _reached_folders(links.where(is_folder()), start_ids).select(F.col("node").alias("parent_id"))
            links = links.join(below, "parent_id", "left_semi")
    # A start is the top of its own empty route.
    anchors = start_ids.select(
        F.col("start_id").alias("node"),
        F.col("start_id").alias("top"),
        F.array().cast("array<string>").alias("ids"),
        F.array().cast("array<string>").alias("names"),
    )
    if recursive:
        anchors = anchors.unionByName(_complete_routes(links, start_ids))
    rows = (
        links.join(anchors, links["parent_id"] == anchors["node"])
        .where(~F.array_contains(F.col("ids"), F.col("file_id")) & (F.col("file_id") != F.col("top")))
        .select(
            F.col("top").alias("start_id"),
            "file_id",
            "name",
            "mime_type",
            "size",
            "modified_time",
            "other_parents",
            F.concat(F.col("ids"), F.array(F.col("file_id"))).alias("_ids"),
            F.concat(F.col("names"), F.array(F.col("name"))).alias("_names"),
        )
    )
    out = rows.select(
        "start_id",
        "file_id",
        F.array_join(F.col("_names"), "/").alias("path"),
        F.size("_names").alias("depth"),
        "name",
        "mime_type",
        "size",
        "modified_time",
        "other_parents",
        F.concat(F.array(F.col("start_id")), F.col("_ids")).alias("route"),
        F.transform(
            F.sequence(F.lit(1), F.size("_names") - 1),
            lambda i: F.length(F.array_join(F.slice(F.col("_names"), 1, i), "/")),
        ).alias("cuts"),
    )
    return WalkResult(out)


def _extend(lower: DataFrame, upper: DataFrame) -> DataFrame:
    """Join lower entries (lo_*) ending at ``a`` with upper entries starting at ``a``,
    keeping only concatenations that repeat no id."""
    up = upper.select(*[F.col(c).alias("up_" + c) for c in ("node", "top", "ids", "names")])
    return (
        lower.join(up, F.col("lo_top") == F.col("up_node"))
        .where(~F.arrays_overlap(F.col("lo_ids"), F.col("up_ids")) & ~F.array_contains(F.col("lo_ids"), F.col("up_top")))
        .select(
            F.col("lo_node").alias("node"),
            F.col("up_top").alias("top"),
            F.concat(F.col("up_ids"), F.col("lo_ids")).alias("ids"),
            F.concat(F.col("up_names"), F.col("lo_names")).alias("names"),
        )
    )


def _complete_routes(links: DataFrame, start_ids: DataFrame) -> DataFrame:
    """Up entries (node, top, ids, names) of every simple route from a folder up to a start."""
    folder_links = links.where(is_folder())
    level = cut_lineage(
        folder_links.select(
            F.col("file_id").alias("node"),
            F.col("parent_id").alias("top"),
            F.array(F.col("file_id")).alias("ids"),
            F.array(F.col("name")).alias("names"),
        ).where(F.col("node") != F.col("top"))
    )
    is_start = start_ids.select(F.col("start_id").alias("top"))
    pieces = [cut_lineage(level.join(is_start, "top", "left_semi").select("node", "top", "ids", "names"))]
    while level.limit(1).count() > 0:
        complete = _union(pieces)
        lower = level.select(*[F.col(c).alias("lo_" + c) for c in ("node", "top", "ids", "names")])
        # Both outputs of a round are written together, as one tagged checkpoint.
        both = cut_lineage(
            _extend(lower, complete).withColumn("_longer", F.lit(True)).unionByName(
                _extend(lower, level).withColumn("_longer", F.lit(False))
            )
        )
        pieces.append(both.where(F.col("_longer")).drop("_longer"))
        level = both.where(~F.col("_longer")).drop("_longer")
    return _union(pieces)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def walk_tree(catalog: DataFrame, root_id: str, recursive: bool = True) -> DataFrame:
    """Every folder and file reachable from ``root_id``, one row per (file_id, path)."""
    spark = catalog.sparkSession
    starts = spark.createDataFrame([(root_id,)], "start_id string")
    return walk(catalog, starts, recursive).rows().drop("start_id")


def folder_rollup(result: WalkResult) -> DataFrame:
    """Files and bytes under every walked folder, counted along routes.

    A file reached through a folder by two different paths counts twice; a
    file whose only routes to one (folder, path) give the same file path counts
    once.  Empty folders get zeros.

    Files are first added up per folder that holds them, and only these
    subtotals go to the folders above.  Same-named folders can give one file two
    routes with the same path.  The folder that holds it is then the same on
    both, so its subtotal is kept once, unless the file has several parents:
    such files go up one by one.
    """
    files = result.routes.where(~is_folder() & (F.col("depth") > 1)).select(
        "start_id",
        F.slice("route", 2, F.size("route") - 2).alias("above"),
        "cuts",
        F.expr("substring(path, 1, element_at(cuts, -1))").alias("held_at"),
        F.when(F.col("other_parents"), F.struct("file_id", "path")).alias("alone"),
        F.coalesce("size", F.lit(0)).alias("size"),
    )
    # One row per route to a folder with files; ``held_at`` is that folder's path.
    held = files.groupBy("start_id", "above", "cuts", "held_at", "alone").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))
    spread = held.select(
        "start_id",
        F.when(F.col("alone").isNull(), F.struct(F.element_at("above", -1).alias("file_id"), F.col("held_at").alias("path"))).alias("holder"),
        "alone",
        "held_at",
        "files",
        "bytes",
        F.explode(F.arrays_zip("above", "cuts")).alias("up"),
    ).select("start_id", F.col("up.above").alias("folder_id"), F.expr("substring(held_at, 1, up.cuts)").alias("folder_path"), "holder", "alone", "files", "bytes")
    contrib = (
        spread.dropDuplicates(["start_id", "folder_id", "folder_path", "holder", "alone"])
        .groupBy("start_id", "folder_id", "folder_path")
        .agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    )
    folders = (
        result.rows()
        .where(is_folder())
        .select("start_id", F.col("file_id").alias("folder_id"), F.col("path").alias("folder_path"))
    )
    return (
        folders.join(contrib, ["start_id", "folder_id", "folder_path"], "left")
        .select(
            "start_id",
            "folder_id",
            F.col("folder_path").alias("path"),
            F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
            F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def depth_profile(rows: DataFrame) -> DataFrame:
    """Folders and files per (start_id, depth) of walk rows."""
    folder = is_folder()
    return rows.groupBy("start_id", "depth").agg(
        F.count(F.when(folder, 1)).alias("folders"),
        F.count(F.when(~folder, 1)).alias("files"),
    )


def twice_as_far(lower: DataFrame, upper: DataFrame) -> DataFrame:
    """Pairs (node, top) of ``lower``, led on from their top by the pairs of ``upper``."""
    up = upper.select(F.col("node").alias("top"), F.col("top").alias("_next"))
    return lower.join(up, "top").select("node", F.col("_next").alias("top")).distinct()


def _reached_folders(links: DataFrame, start_ids: DataFrame) -> DataFrame:
    """The starts and all folders below them (one column ``node``), along the links of folders to their parents.

    Each round joins the known folders with pairs of a folder and its ancestors 2^k links up, which finds every
    folder less than 2^(k+1) links below a start; when a round finds none, there are none further down.
    """
    reached = start_ids.select(F.col("start_id").alias("node"))
    far = links.select(F.col("file_id").alias("node"), F.col("parent_id").alias("top"))
    far = cut_lineage(far.join(reached, "node", "left_anti"))
    while True:
        found = cut_lineage(far.join(reached.select(F.col("node").alias("top")), "top", "left_semi").select("node").distinct())
        if found.isEmpty():
            return reached
        reached = reached.unionByName(found)
        far = cut_lineage(twice_as_far(far.join(found, "node", "left_anti"), far))


def reachable_ids(catalog: DataFrame, starts: DataFrame, respect_trash: bool = True) -> DataFrame:
    """Distinct ids below ``starts`` by walk rules (one column ``file_id``), the starts themselves left out.

    Only ids are searched, not routes.  With ``respect_trash=False`` trashed items are treated as live.
    """
    links = cut_lineage(edges(catalog, respect_trash).select("parent_id", "file_id", is_folder().alias("folder")))
    start_ids = cut_lineage(starts.select("start_id").distinct())
    reached = _reached_folders(links.where("folder"), start_ids)
    below = links.join(reached.select(F.col("node").alias("parent_id")), "parent_id", "left_semi").select("file_id").distinct()
    return below.join(start_ids.select(F.col("start_id").alias("file_id")), "file_id", "left_anti")


def _endless(links: DataFrame) -> DataFrame:
    """The links (node, top) between folders from which one can go up, and also down, without end.

    These are the folders on cycles and those between two cycles.  Round k knows which
    folders have routes of 2^k links up or down.  A round that rules out no folder ends the search:
    had some folder a longest route of 2^k links or more, one on that route would have been ruled out.
    """
    far, before = links, None
    while True:
        ends = far.agg(F.count_distinct("node"), F.count_distinct("top")).first()
        if ends == before or not ends[0]:
            break
        before = ends
        far = cut_lineage(twice_as_far(far, far))
    both = cut_lineage(far.select("node").intersect(far.select(F.col("top").alias("node"))))
    return links.join(both, "node", "left_semi").join(both.select(F.col("node").alias("top")), "top", "left_semi").select("node", "top")


def folder_cycles(catalog: DataFrame) -> DataFrame:
    """Folders that are their own ancestor, with the smallest id of their cycle set.

    Trashed folders count.  All folders that cannot be on a cycle are ruled out first (see
    :func:`_endless`).  Among the few left, the ancestor relation is built by squaring.  A folder
    is on a cycle when it is its own ancestor; the folders it reaches and that reach it form
    its strongly connected set, whose smallest id is ``cycle_min``.
    """
    folders = catalog.where(is_folder()).select("file_id", "name", "parents")
    ids = folders.select(F.col("file_id").alias("top"))
    links = folders.select(F.col("file_id").alias("node"), F.explode(F.array_distinct("parents")).alias("top"))
    closure = cut_lineage(_endless(cut_lineage(links.join(ids, "top", "left_semi").select("node", "top"))))
    size = closure.count()
    while size:
        closure = cut_lineage(closure.unionByName(twice_as_far(closure, closure)).distinct())
        grown = closure.count()
        if grown == size:
            break
        size = grown
    back = closure.select(F.col("top").alias("node"), F.col("node").alias("top"))
    cycles = closure.join(back, ["node", "top"], "left_semi").groupBy(F.col("node").alias("file_id")).agg(F.min("top").alias("cycle_min"))
    return folders.join(cycles, "file_id").select("file_id", "name", "cycle_min")


def starts_frame(spark, ids: Sequence[str]) -> DataFrame:
    return spark.createDataFrame([(i,) for i in ids], "start_id string")
