"""Writing tables and publishing them for SQL.

Tables are folders of Parquet files replaced as a whole on every write, so
rerunning a job, or running it again after it stopped part way, leaves the
same table as one clean run. Spark writes a ``_SUCCESS`` marker last; a
folder without it is an interrupted write and is never read.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                fmt: str = "parquet") -> str:
    """Replace the table at ``path`` with ``df``; returns the path.

    A task sorts its rows by ``partition_by``, so these are first dealt to tasks of even, moderate size.
    Parquet is compressed with zstd, which halves hashed keys; snappy leaves them as long as they are.
    """
    writer = (df.hint("rebalance") if partition_by else df).write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A table written by ``write_table``."""
    return spark.read.format(fmt).load(path)


def store_tables(spark: SparkSession, frames: dict[str, DataFrame], folder: str,
                 parallel_writes: int = 4) -> dict[str, DataFrame]:
    """Write independent tables under ``folder`` by name and return them as stored.

    Submitting the writes from a few threads lets their stages share the
    cluster instead of running one by one.
    """
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        paths = pool.map(lambda item: write_table(item[1], f"{folder}/{item[0]}"), frames.items())
        return {name: read_table(spark, path) for name, path in zip(frames, paths)}


def table_complete(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a finished write (its ``_SUCCESS`` marker exists)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "_SUCCESS"))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish_views(tables: dict[str, DataFrame]) -> list[str]:
    """Expose DataFrames to SQL as temporary views named by their keys."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def replace_table(spark: SparkSession, df: DataFrame, path: str, staging_path: str) -> DataFrame:
    """Replace the table at ``path`` through a complete copy at ``staging_path``.

    ``df`` may read ``path`` itself: it is first written whole to the staging
    folder, and only that copy is then written over ``path``. A run stopped
    while writing the staging copy leaves ``path`` untouched; one stopped
    while writing ``path`` leaves a complete staging copy, from which
    ``recover_table`` restores it.
    """
    write_table(df, staging_path)
    return read_table(spark, write_table(read_table(spark, staging_path), path))


def recover_table(spark: SparkSession, path: str, staging_path: str) -> bool:
    """Finish an interrupted ``replace_table``; True when ``path`` is complete."""
    if table_complete(spark, staging_path) and not table_complete(spark, path):
        write_table(read_table(spark, staging_path), path)
    return table_complete(spark, path)
