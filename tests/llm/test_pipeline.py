"""The corpus pipeline on a small table and on an empty one."""

from __future__ import annotations

import corpus_pipeline
from revlake.llm.storage import new_folder
from tests.conftest import table_dir
from tests.llm.test_packing import check_sequences


def test_stages_keep_columns_and_drop_what_they_should(spark):
    """The planted rows are made up for this test."""
    folder = table_dir("sf0.01")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    text = documents.where("length(text) > 2000").orderBy("doc_id").first().text
    planted = {-1: None, -2: "123 !!", -3: text + " ", -4: text.replace("\n", "\n\n"), -5: text + " tail"}
    docs = documents.unionByName(spark.createDataFrame([(k, t, None, "s", 0) for k, t in planted.items()], documents.schema)).cache()
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == documents.columns
        docs = docs.cache()
        left, before = {r.doc_id for r in docs.select("doc_id").collect()}, docs.count()
        if name == "language":
            assert not left & {-1, -2} and before == 1003
        if name == "exact copies":
            assert -4 in left and -5 in left
    assert -5 in left and not left & {-4, -3}
    pieces = [r.asDict() for r in corpus_pipeline.pack(spark, docs, folder).drop("ids").collect()]
    check_sequences(pieces, 4096)
    assert {p["doc_id"] for p in pieces} == left


def test_empty_table(spark):
    folder = new_folder(spark, "none")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{table_dir('sf0.001')}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
