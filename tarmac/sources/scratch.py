"""Shared folders for intermediate data.

Intermediate results (checkpoints, published reports made for a check, stream
state) must live where every executor and the driver can see them, never in a
machine-local temporary folder. The cluster names that place in
``spark.checkpoint.dir``; this module only reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``.

    Raises when it is unset, since falling back to a local folder would break
    on a cluster.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named sub-folder path under the shared folder.

    Nothing is created; writers create it. Each call gives a new path so runs
    never overwrite one another.
    """
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the shared checkpoint folder, when the
    session names one; otherwise ``df`` unchanged, to be computed by each action.

    Meant for small intermediate results that several actions read.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return df


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read only the columns they need, and losing an executor loses nothing of it.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
