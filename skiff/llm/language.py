"""Language identification with rank-order profiles of character n-grams.

A profile lists the most frequent one- to three-letter sequences of a language, with word
ends marked. A document's own list is compared with each profile by the out-of-place
distance: how far each n-gram's rank is from its rank there. The nearest language wins.

Profiles are learned from a bounded sample: about ``PER_LANGUAGE`` texts for each language,
picked by a hash of the id. Prediction uses every whole text and nothing else.

Defined results: a null text, one without letters, or any text when nothing could be learned
is ``und`` with score 0. Of equally near languages the first by name wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skiff.llm.common import documents

PROFILE = 400
PER_LANGUAGE = 2_000
UNKNOWN = "und"
_END = 1  # marks both ends of a word
_BITS = 21  # enough for any code point


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(k).isalpha() for k in range(0x110000)), dtype=bool, count=0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of a text, packed into integers, and their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.int64)
    letter = _letters()[points]
    keep = letter | np.concatenate(([False], letter[:-1]))  # letters, and one gap after each word
    line = np.concatenate(([_END], np.where(letter, points, _END)[keep], [_END]))
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs = line[:-1] << _BITS | line[1:]
    triples = pairs[:-1] << _BITS | line[2:]
    whole = line[1:-1] != _END  # no triple spans two words
    found = np.concatenate((line[line != _END], pairs[(line[:-1] != _END) | (line[1:] != _END)], triples[whole]))
    return np.unique(found, return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams first; ties by value."""
    return grams[np.argsort(-counts, kind="stable")[:PROFILE]]


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            found = [ngrams(t) for t in texts]
            grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
            total = np.bincount(place, weights=np.concatenate([c for _, c in found]), minlength=grams.size)
            yield pd.DataFrame({"lang": lang, "gram": grams, "count": total.astype(np.int64)})


def learn_profiles(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, list[int]]:
    """The profile of each language in ``labelled``; rows without a language, an id or a text teach nothing."""
    rows = labelled.select(F.xxhash64(id_col).alias("pick"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col(id_col).isNotNull())
    sizes = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    rows = rows.join(F.broadcast(sizes), "lang")
    chosen = rows.where(F.pmod("pick", F.lit(1_000_003)) * F.col("rows") < F.lit(PER_LANGUAGE * 1_000_003)).select("lang", "text")
    counts = chosen.mapInPandas(_counted, "lang string, gram long, count long").groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PROFILE).collect()
    out: dict[str, list[int]] = {}
    for r in sorted(top, key=lambda r: (r["lang"], r["rank"])):
        out.setdefault(r["lang"], []).append(r["gram"])
    return out


def _predictor(profiles: dict[str, list[int]]):
    names = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names])) if names else np.zeros(0, np.int64)
    ranks = np.full((known.size + 1, len(names)), PROFILE, dtype=np.int64)  # the last row: in no profile
    for k, name in enumerate(names):
        ranks[np.searchsorted(known, profiles[name]), k] = np.arange(len(profiles[name]))

    def predict(text: str | None) -> tuple[str, float]:
        own = ranked(*ngrams(text))
        if not own.size or not names:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(known, own), known.size - 1)
        rows = ranks[np.where(known[at] == own, at, known.size)]
        away = np.where(rows == PROFILE, PROFILE, np.abs(rows - np.arange(own.size)[:, None])).sum(axis=0)
        best = int(np.argmin(away))
        return names[best], float(1 - away[best] / (PROFILE * own.size))

    return predict


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (1: ranks equal to the profile's)."""
    predict = _predictor(profiles)

    @F.pandas_udf("lang string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([predict(t) for t in texts], columns=["lang", "score"])

    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(*kept, guess(F.col(text_col).cast("string")).alias("_guess"))
    return found.select(*kept, F.col("_guess.lang").alias("lang_pred"), F.col("_guess.score").alias("score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document. A quarter of the documents, by a checksum of their id, is held out from learning."""
    docs = documents(spark, tables_dir).withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)))
    found = identify_languages(docs.select("doc_id", "text", "held_out"), learn_profiles(docs.where(~F.col("held_out"))))
    return found.select("doc_id", "held_out", "lang_pred", "score")
