"""Exact duplicates against the reference SQL and on odd rows."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from revlake.llm import exact_copies
from tests.conftest import assert_same_rows, table_dir

SQL = exact_copies.EXACT_COPIES_SQL


def expected(rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", rows)
    return con.sql(SQL).fetchall()


@pytest.mark.parametrize("capacity", [1_000_000, 3])
def test_small_rows(spark, capacity):
    texts = ["a b", "a  b", "a\n\tb", " a b", None, "", " ", "\n\n", "é b", "a b", "x" * 50_000] + [f"text {k}" for k in range(40)]
    rows = [(k, t) for k, t in enumerate(texts + texts[:7] + ["a b"] * 200)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("heavy", F.lit(2))
    assert_same_rows([tuple(r) for r in exact_copies.copies(frame, capacity).collect()], expected(rows))
    kept = exact_copies.drop_copies(frame, capacity)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in expected(rows) if r[3]}


def test_heavy_texts(spark):
    rows = [(k, "same" if k % 3 else f"own {k}") for k in range(6000)]
    found = exact_copies.copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert_same_rows([tuple(r) for r in found.collect()], expected(rows))


def test_chained_texts_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_copies.F, "xxhash64", lambda *c: F.lit(7).cast("long"))
    rows = [(1, "a"), (2, "b"), (3, "a"), (4, "c")]
    found = exact_copies.copies(spark.createDataFrame(rows, "doc_id long, text string"), capacity=2)
    assert_same_rows([tuple(r) for r in found.collect()], expected(rows))


def test_buckets_hold_no_more_than_their_capacity(spark):
    frame = spark.range(500).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    sizes = exact_copies.build_index(frame, 60).groupBy("bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 500 and len(sizes) > 8 and all(r["count"] <= 60 for r in sizes)


def test_every_bucket_is_one_file_and_hot_texts_are_split(spark):
    rows = [(k, "same" if k % 3 else f"own {k}") for k in range(3000)]
    index = exact_copies.build_index(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), 50)
    files = index.select("bucket", F.col("_metadata.file_path").alias("file")).distinct().collect()
    assert len(files) == len({r.bucket for r in files}) > 16
    assert [(r.keep_id, r.group_size) for r in index.where("group_size > 1").collect()] == [(1, 2000)]


def test_crowded_ranges_get_deeper(spark):
    """Keys made up for the test: 40 start with the same bits, 3 lie elsewhere."""
    keys = spark.createDataFrame([(k << 55,) for k in range(40)] + [(-1,), (-2,), (1 << 62,)], "key long")
    depths = exact_copies.directory(keys, 10)
    sizes = keys.groupBy(exact_copies.bucket_of(F.col("key"), depths).alias("bucket")).count().collect()
    assert {r.bucket: r["count"] for r in sizes}[0b11] == 2 and max(r["count"] for r in sizes) <= 10
    assert len(set(depths)) > 2


def test_empty_table(spark):
    assert exact_copies.copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents(spark):
    path = f"{table_dir('sf0.01')}/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    found = exact_copies.exact_copies(spark, table_dir("sf0.01"))
    assert_same_rows([tuple(r) for r in found.collect()], con.sql(SQL).fetchall())
