"""Quality rules: base limits, then robust multivariate outliers per language and source.

Every text gets a few statistics. Texts that pass the base limits are judged as vectors of
transformed statistics: for each language and source, the centre and covariance of the most
compact three quarters of its texts (the minimum covariance determinant, approached by
repeated concentration steps) say what is usual there, and a text too far from it by
Mahalanobis distance is rejected. Groups with few texts are judged with all small groups of their
language. Everything is a column expression or an aggregate.

Defined results: a null or blank text has zero statistics and fails the base limits. Null languages
and sources are groups of their own. Groups of fewer than ``LEAST`` texts even when pooled reject nothing.
Columns called like those added are replaced.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skiff.llm.common import documents, let, stored, words

STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Share of a group's texts that the estimate rests on, and concentration steps.
CORE, STEPS = 0.75, 3
#: Fewest texts of a group of its own.
LEAST = 50
#: Squared distance beyond which a text is rejected: the 0.99999 quantile of chi-square with four degrees of freedom.
FARTHEST = 28.47
#: Median of chi-square with four degrees of freedom.
MEDIAN = 3.357
#: Standard deviations below which a statistic's spread is not told from none, in the order of ``features``.
FLOOR = (0.08, 0.25, 0.15, 0.15)


def repeated_words(found: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the array."""
    count = F.size(found)
    windows = F.transform(F.sequence(F.lit(1), count - 2), lambda k: F.struct(
        F.xxhash64(F.element_at(found, k), F.lit(" "), F.element_at(found, k + 1), F.lit(" "), F.element_at(found, k + 2)).alias("h"), k.alias("k")))

    def starts(ordered: Column) -> Column:
        last = F.size(ordered)

        def again(one: Column, at: Column) -> Column:  # ``at`` counts from 0
            before = F.element_at(ordered, F.greatest(at, F.lit(1)))["h"] == one["h"]
            after = F.element_at(ordered, F.least(at + 2, last))["h"] == one["h"]
            return ((at > 0) & before) | ((at + 1 < last) & after)

        return F.sort_array(F.transform(F.filter(ordered, again), lambda one: one["k"]))

    def covered(places: Column) -> Column:
        def step(state: Column, k: Column) -> Column:
            return F.struct((state["n"] + F.least(F.lit(3), k + 3 - state["end"])).alias("n"), (k + 3).alias("end"))

        return F.aggregate(places, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("end")), step, lambda state: state["n"])

    return F.when(count < 4, F.lit(0)).otherwise(let(let(F.sort_array(windows), starts), covered)).cast("long")


def text_stats(text: Column) -> Column:
    """A struct of ``STATS``."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    dup_lines = let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    return let(
        words(text),
        lambda found: F.struct(
            F.size(found).cast("long").alias("n_words"),
            F.aggregate(found, F.lit(0), lambda n, w: n + F.length(w)).cast("long").alias("word_chars"),
            F.coalesce(symbols, F.lit(0)).cast("long").alias("n_symbols"),
            F.coalesce(dup_lines, F.lit(0)).cast("long").alias("n_dup_lines"),
            repeated_words(found).alias("n_repeat_words"),
        ),
    )


def features() -> list[Column]:
    """The transformed statistics: word length, symbols, repeated lines and repeated words, each for the text's length."""
    n = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    return [
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / n),
        F.log1p(20 * F.col("n_symbols") / n),
        F.log1p(20 * F.col("n_dup_lines") / n),
        F.log1p(2 * F.col("n_repeat_words") / n),
    ]


D = len(FLOOR)
PAIRS = list(combinations_with_replacement(range(D), 2))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x0...`` from ``m0...`` under the Cholesky factor ``l00...``."""
    parts: list[Column] = []
    for i in range(D):
        rest = F.col(f"x{i}") - F.col(f"m{i}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * parts[j]
        parts.append(rest / F.col(f"l{i}{i}"))
    return sum((p * p for p in parts[1:]), parts[0] * parts[0])


def _factored(estimates: DataFrame) -> DataFrame:
    """Replace covariances ``c00, c01...`` by their Cholesky factor; variances get the floor added."""
    out = estimates
    for i in range(D):
        for j in range(i + 1):
            value = F.coalesce(F.col(f"c{j}{i}"), F.lit(0.0)) + (FLOOR[i] ** 2 if i == j else 0.0)
            for k in range(j):
                value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(FLOOR[i] ** 2 / 4))) if i == j else value / F.col(f"l{j}{j}"))
    return out.select("key", *[f"m{i}" for i in range(D)], *[f"l{i}{j}" for i in range(D) for j in range(i + 1)])


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """For each ``key`` of ``vectors(key, x0...)``: centre, Cholesky factor and ``scale`` of squared distances."""
    medians = vectors.groupBy("key").agg(*[F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"m{i}") for i in range(D)])
    away = vectors.join(medians, "key").groupBy("key", *[f"m{i}" for i in range(D)])
    spread = away.agg(*[F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"m{i}")), 0.5, 1000).alias(f"d{i}") for i in range(D)])
    now = _factored(spread.select("*", *[(F.pow(F.col(f"d{i}") * 1.4826, 2) if i == j else F.lit(0.0)).alias(f"c{i}{j}") for i, j in PAIRS]))
    for _ in range(STEPS):
        now = stored(now, "estimates")
        far = vectors.join(now, "key").withColumn("far", _distance())
        limits = far.groupBy("key").agg(F.percentile_approx("far", CORE, 1000).alias("limit"))
        core = far.join(limits, "key").where(F.col("far") <= F.col("limit"))
        moments = core.groupBy("key").agg(
            *[F.avg(f"x{i}").alias(f"m{i}") for i in range(D)], *[F.covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}") for i, j in PAIRS]
        )
        now = _factored(moments)
    now = stored(now, "estimates")
    far = vectors.join(now, "key").groupBy("key").agg(F.percentile_approx(_distance(), 0.5, 1000).alias("half"))
    return now.join(far.select("key", F.greatest(F.col("half") / MEDIAN, F.lit(1.0)).alias("scale")), "key")


def judge_quality(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` (or its columns ``keep``) with the statistics, ``base_failed``, ``distance`` and ``kept``."""
    added = (*STATS, "base_failed", "distance", "kept")
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in added]
    measured = docs.select(
        F.struct(*[docs[c] for c in kept]).alias("_row"), F.col(lang_col).cast("string").alias("_lang"), F.col(source_col).cast("string").alias("_source"),
        text_stats(F.col(text_col).cast("string")).alias("_stats"),
    ).select("_row", "_lang", "_source", "_stats.*")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measured.withColumn("base_failed", failed), "text-stats")

    passed = measured.where(~F.col("base_failed")).groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("texts"))
    small = F.col("texts") < LEAST
    keys = passed.select("_lang", "_source", F.when(small, F.xxhash64("_lang")).otherwise(F.xxhash64("_lang", "_source", F.lit(1))).alias("key"), "texts")
    enough = keys.groupBy("key").agg(F.sum("texts").alias("all")).where(F.col("all") >= LEAST).select("key")
    keys = stored(keys.join(enough, "key").select(F.col("_lang").alias("_l"), F.col("_source").alias("_s"), "key"), "quality-groups")

    in_group = F.col("_lang").eqNullSafe(F.col("_l")) & F.col("_source").eqNullSafe(F.col("_s"))
    x = [c.alias(f"x{i}") for i, c in enumerate(features())]
    vectors = measured.where(~F.col("base_failed")).join(keys, in_group).select("key", *x)
    estimates = robust_estimates(stored(vectors, "quality-vectors"))
    judged = measured.join(keys, in_group, "left").select("*", *x).join(estimates, "key", "left")
    judged = judged.withColumn("distance", F.when(~F.col("base_failed"), _distance() / F.col("scale")))
    verdict = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)
    return judged.select(*[F.col("_row")[c].alias(c) for c in kept], *STATS, "base_failed", "distance", verdict.alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document."""
    return judge_quality(documents(spark, tables_dir), keep=["doc_id"])
