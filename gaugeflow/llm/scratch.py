"""Intermediate tables in the cluster's shared folder, and column names that clash with nothing."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gaugeflow.sources.lake import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that no other run uses.

    The folder is the one in ``spark.checkpoint.dir``; a session without one
    (a local test) gets a temporary folder as its checkpoint folder.
    """
    try:
        base = shared_folder(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeflow-"))
        base = shared_folder(spark)
    return f"{base}/gaugeflow-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Cuts the lineage at a copy that survives lost executors, so later steps
    neither recompute the rows nor see generated ids change.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, wish: str) -> str:
    """``wish``, with underscores added until ``df`` has no such column in any case."""
    taken = {c.lower() for c in df.columns}
    while wish.lower() in taken:
        wish += "_"
    return wish
