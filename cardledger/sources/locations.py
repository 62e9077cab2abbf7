"""Where jobs put the files they write.

On a cluster every executor must see the same folder, so jobs write under the
shared folder the cluster names in ``spark.checkpoint.dir``; it is read from
the session and never replaced by a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, without a trailing slash."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder shared by the cluster")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the shared root for one run of one job."""
    return f"{shared_root(spark)}/cardledger/{purpose}-{uuid.uuid4().hex[:12]}"


def write_and_reread(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared root and return the stored table.

    The stored copy cuts the lineage, survives a lost executor and has a known size,
    by which Spark decides whether a later join may broadcast it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
