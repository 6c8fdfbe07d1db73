"""Copy-failure risk model.

Labels are logged outcomes (failed or not) joined to the file's current
catalog row.  Features use only the item's content type, size, name and
parents; types and extensions are hashed to a fixed width, however many there are.  The model is a Spark ML logistic regression, trained and applied
as distributed DataFrame stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skiff.operators.inventory import extension

#: Width of the hashed content types and extensions.
KINDS = 1 << 12


def features(items: DataFrame) -> DataFrame:
    """Numeric and categorical features of catalog rows."""
    return items.select(
        "*",
        F.coalesce("mime_type", F.lit("(none)")).alias("_mime"),
        F.concat(F.lit("."), F.coalesce(extension(F.col("name")), F.lit(""))).alias("_ext"),
        F.col("size").isNull().cast("double").alias("_no_size"),
        F.log(F.greatest(F.coalesce(F.col("size"), F.lit(0)), F.lit(0)).cast("double") + F.lit(1.0)).alias("_log_size"),
        F.size(F.coalesce("parents", F.array().cast("array<string>"))).cast("double").alias("_parents"),
        F.coalesce(F.length("name"), F.lit(0)).cast("double").alias("_name_len"),
        F.coalesce(F.col("name").rlike("[^\\x00-\\x7F]"), F.lit(False)).cast("double").alias("_non_ascii"),
    )


def pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=["_mime", "_ext"], outputCol="_kinds", numFeatures=KINDS),
            VectorAssembler(
                inputCols=["_kinds", "_no_size", "_log_size", "_parents", "_name_len", "_non_ascii"],
                outputCol="_features",
            ),
            LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def train(labelled: DataFrame):
    """Fit on (catalog columns..., label) rows."""
    return pipeline().fit(features(labelled))


def score(model, items: DataFrame) -> DataFrame:
    scored = model.transform(features(items))
    return scored.select("file_id", vector_to_array("probability")[1].alias("risk"))
