"""Forecast of bytes to copy per root, from listing history.

Bytes to copy in a week are the sizes of listing rows that bring a new
fingerprint (a new item or changed content), by the week they were listed.
Each root gets a least-squares trend over its weekly totals
(``regr_slope``/``regr_intercept``, plain aggregates), which is extended a few
weeks ahead and floored at zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.functions.times import MICROS_PER_DAY

WEEK_MICROS = 7 * MICROS_PER_DAY
# Weeks start on Monday: 1970-01-05 was a Monday, 4 days after the epoch.
WEEK_OFFSET_MICROS = 4 * MICROS_PER_DAY


def week_index(ts) -> F.Column:
    return F.floor((F.unix_micros(ts) - F.lit(WEEK_OFFSET_MICROS)) / F.lit(WEEK_MICROS)).cast("bigint")


def week_start(idx) -> F.Column:
    return F.timestamp_micros(idx * F.lit(WEEK_MICROS) + F.lit(WEEK_OFFSET_MICROS))


def growth_forecast(changes: DataFrame, roots: DataFrame, weeks_ahead: int = 4) -> DataFrame:
    """``changes``: (root_id, listed_at, size, change) rows of listing changes."""
    copying = changes.where(F.col("change").isin("new", "content") & F.col("root_id").isNotNull())
    weekly = copying.groupBy("root_id", week_index(F.col("listed_at")).alias("week")).agg(
        F.coalesce(F.sum("size"), F.lit(0)).cast("double").alias("bytes")
    )
    # Every root is followed to the week of the latest listing; weeks that brought nothing count as 0.
    latest = changes.agg(F.max(week_index(F.col("listed_at"))).alias("last_week"))
    weeks = weekly.groupBy("root_id").agg(F.min("week").alias("first_week")).join(F.broadcast(latest))  # one row
    every = weeks.select("root_id", "last_week", F.explode(F.sequence("first_week", "last_week")).alias("week"))
    filled = every.join(weekly, ["root_id", "week"], "left").fillna(0.0, ["bytes"])
    fit = filled.groupBy("root_id").agg(
        F.regr_slope("bytes", "week").alias("slope"),
        F.regr_intercept("bytes", "week").alias("intercept"),
        F.max("last_week").alias("last_week"),
        F.avg("bytes").alias("mean"),
    )
    fc = fit.select(
        "root_id", "slope", "intercept", "mean", "last_week", F.explode(F.sequence(F.lit(1), F.lit(weeks_ahead))).alias("ahead")
    ).withColumn("week", F.col("last_week") + F.col("ahead"))
    value = F.coalesce(F.col("intercept") + F.col("slope") * F.col("week"), F.col("mean"))
    fc = fc.select(
        "root_id", "week", F.greatest(value, F.lit(0.0)).cast("bigint").alias("forecast_bytes")
    )
    hist = weekly.select("root_id", "week", F.col("bytes").cast("bigint").alias("bytes"))
    out = hist.join(fc, ["root_id", "week"], "full")
    named = out.join(roots.select("root_id", "name"), "root_id", "left")
    return named.select(
        "root_id",
        "name",
        week_start(F.col("week")).alias("week_start"),
        "bytes",
        "forecast_bytes",
        F.when(F.col("forecast_bytes").isNotNull(), F.lit("forecast")).otherwise(F.lit("history")).alias("kind"),
    )
