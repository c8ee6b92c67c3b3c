"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines of the cluster share, from ``spark.checkpoint.dir`` or the context's own setting."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return folder


def stored(df: DataFrame) -> DataFrame:
    """``df`` as a table written once, so that every later step reads the same rows in the same partitions."""
    spark = df.sparkSession
    application = f"intermediate-{spark.sparkContext.applicationId}"
    path = os.path.join(shared_folder(spark), application, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
