"""Tables and exports are written in pieces that one task can hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from revlake.sources import csv_load, schemas
from revlake.sources.sinks import write_table


@pytest.fixture
def small_partitions(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "16k")
    yield
    spark.conf.set(name, before)


def test_partitioned_tables_are_sorted_in_small_pieces(spark, tmp_path, small_partitions):
    rows = spark.range(1_000_000, numPartitions=1).select(F.xxhash64("id").alias("x"), F.lit("valid").alias("outcome"))
    stored = spark.read.parquet(write_table(rows, f"{tmp_path}/t", partition_by=["outcome"]))
    assert len(stored.inputFiles()) > 4
    assert stored.select("x", "outcome").exceptAll(rows).count() == 0 and stored.count() == 1_000_000


def test_exports_are_split_into_small_files(spark, tmp_path):
    """Accounts made up for the test; one name holds a line break."""
    accounts = spark.range(100, numPartitions=1).select(*[
        (F.format_string("a%d\nb", "id") if f.name == "account_name" else F.col("id").cast("string") if f.name == "account_id"
         else F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.ALL_SOURCES["accounts"]])
    path = csv_load.export_csv(accounts, f"{tmp_path}/accounts", rows_per_file=10)
    loaded = csv_load.read_csv_table(spark, path, "accounts")
    assert len(loaded.inputFiles()) == 10
    assert loaded.drop(csv_load.CORRUPT).exceptAll(accounts).count() == 0 and loaded.count() == 100


def test_hashed_keys_take_half_their_length(spark, tmp_path):
    keys = spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("key")).coalesce(1)
    write_table(keys, str(tmp_path / "keys"))
    assert sum(p.stat().st_size for p in (tmp_path / "keys").glob("part-*")) < 20_000 * 24
