"""Listing records: typing, validation and catalog snapshots.

``source_items`` holds one row per item per listing pass.  Ingest types each
row and quarantines rows that cannot be typed; the catalog at an instant is the
latest valid row of each item up to that instant.

The latest-row pick is a hash aggregation with ``max_by`` rather than a
window: it combines map-side, so an item listed many times (or a hot root)
never has to be gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skiff import FOLDER_MIME
from skiff.functions.times import is_rfc3339, parse_rfc3339

# A byte count is an optional sign and ASCII digits, allowing ASCII white space around.
SIZE_PATTERN = r"^[ \t\n\r\f\x0B]*[+-]?[0-9]+[ \t\n\r\f\x0B]*\z"

CATALOG_COLUMNS = [
    "file_id",
    "name",
    "mime_type",
    "modified_time",
    "size",
    "parents",
    "trashed",
    "md5_checksum",
    "root_id",
    "listed_at",
]


def size_is_valid(size_text: Column) -> Column:
    return size_text.isNull() | size_text.rlike(SIZE_PATTERN)


def parse_size(size_text: Column) -> Column:
    """Byte count as bigint; null for null or junk text."""
    trimmed = F.regexp_replace(size_text, r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+\z", "")
    return F.when(size_text.rlike(SIZE_PATTERN), trimmed.try_cast("bigint"))


def invalid_reason(raw: DataFrame) -> Column:
    bad_size = ~size_is_valid(F.col("size"))
    bad_time = F.col("modified_time").isNotNull() & ~F.coalesce(is_rfc3339(F.col("modified_time")), F.lit(False))
    return (
        F.when(bad_size & bad_time, F.lit("bad_size,bad_modified_time"))
        .when(bad_size, F.lit("bad_size"))
        .when(bad_time, F.lit("bad_modified_time"))
    )


def _typed(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_id",
        "name",
        "mime_type",
        "modified_time",
        parse_rfc3339(F.col("modified_time")).alias("modified_ts"),
        parse_size(F.col("size")).alias("size"),
        F.coalesce(F.col("parents"), F.array().cast("array<string>")).alias("parents"),
        "trashed",
        "md5_checksum",
        "root_id",
        "listed_at",
    )


def ingest_listing(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw listing rows into (typed valid rows, quarantined rows with a reason).

    Exact repeats (overlapping pages) are kept once.  Rows equal in
    ``(file_id, listed_at)`` are copies, so the distinct is keyed on those two
    columns, which keeps the shuffle narrow.
    """
    distinct = raw.dropDuplicates(["file_id", "listed_at"])
    flagged = distinct.withColumn("reason", invalid_reason(distinct))
    valid = _typed(flagged.where(F.col("reason").isNull()))
    quarantine = flagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def valid_listing(raw: DataFrame) -> DataFrame:
    """Typed valid listing rows, without the de-duplication shuffle.

    Suitable where the consumer aggregates per item anyway (snapshots,
    history): repeats are equal rows and collapse in that aggregation.
    """
    flagged = raw.where(size_is_valid(F.col("size")))
    flagged = flagged.where(
        F.col("modified_time").isNull() | F.coalesce(is_rfc3339(F.col("modified_time")), F.lit(False))
    )
    return _typed(flagged)


def latest_per_item(typed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per file_id: the row with the greatest listed_at."""
    cols = columns or [c for c in CATALOG_COLUMNS if c != "file_id"]
    picked = typed.groupBy("file_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("listed_at")).alias("r")
    )
    return picked.select("file_id", *[F.col(f"r.{c}").alias(c) for c in cols])


def catalog_snapshot(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current catalog: the latest valid listing row of each item.

    ``columns`` limits the carried columns; the aggregation packs them into one
    struct, which Catalyst cannot prune, so reports name what they need and
    the scan reads only those (plus the two columns validity depends on).
    """
    cols = [c for c in (columns or CATALOG_COLUMNS) if c not in ("file_id", "listed_at")] + ["listed_at"]
    return latest_per_item(valid_listing(raw), cols)


def catalog_as_of(raw: DataFrame, instant: dt.datetime | str, columns: list[str] | None = None) -> DataFrame:
    """The catalog as it stood at ``instant`` (rows listed at or before it); ``columns`` as for :func:`catalog_snapshot`."""
    if isinstance(instant, str):
        bound = parse_rfc3339(F.lit(instant))
    else:
        bound = F.lit(instant)
    return catalog_snapshot(raw.where(F.col("listed_at") <= bound), columns)


def live_files(catalog: DataFrame) -> DataFrame:
    """Current items that are neither trashed nor folders."""
    return catalog.where(~F.col("trashed") & ~F.col("mime_type").eqNullSafe(FOLDER_MIME))


def is_folder(mime: Column | str = "mime_type") -> Column:
    c = F.col(mime) if isinstance(mime, str) else mime
    return c.eqNullSafe(FOLDER_MIME)
