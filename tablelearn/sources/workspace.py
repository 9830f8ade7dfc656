"""Fresh output folders on the cluster's shared storage.

Jobs that write intermediate or result tables put them under the folder
named by `spark.checkpoint.dir`, which a cluster points at shared storage.
When the setting is missing and Spark runs in local mode (tests, a laptop),
a local folder is created once and registered as the checkpoint folder.
On a cluster without the setting the job stops rather than write to a
machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablelearn-"))
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, unique to this call."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df, label: str):
    """Write `df` as a Parquet table in a new shared folder and return it read back.

    This cuts the lineage like a checkpoint, but the result is a columnar
    table: later reads prune columns and push filters down to the scan.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.parquet(path)
