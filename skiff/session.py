"""Session helpers: shared work folder and lineage cuts.

Iterative jobs (the tree walk) and jobs with side effects (the sync run) cut
lineage by writing to the folder the cluster names in ``spark.checkpoint.dir``.
That folder must be shared by all executors (HDFS, S3, a network mount); it is
read from the session and never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session has none."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # In local mode the one machine is the whole cluster, so a scratch folder is shared.
        import tempfile

        path = tempfile.mkdtemp(prefix="skiff-checkpoints-")
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/skiff-{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably (survives executor loss) and drop its lineage."""
    shared_dir(spark_of(df))
    return df.checkpoint(eager=True)


def spark_of(df: DataFrame) -> SparkSession:
    return df.sparkSession
