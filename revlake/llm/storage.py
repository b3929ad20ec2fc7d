"""Folders for intermediate tables and output files on the cluster's storage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from revlake.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, in the folder all executors share."""
    return f"{shared_dir(spark)}/revlake/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to shared storage and read back.

    Later steps then read the files instead of computing the rows again, also
    after an executor is lost.
    """
    folder = new_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
