"""Token files: exact round trip through the written files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revlake.llm.storage import new_folder
from revlake.llm.token_files import SequenceReader, read_token_files, write_token_files


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_round_trip(spark, library):
    texts = ["Two words", None, "", "a" * 5000, "line\nline", "日本", "Two words"] * 9
    rows = [(3 * i % 63 if i else -5, t, "x", "y") for i, t in enumerate(texts)]
    folder = new_folder(spark, "test")
    frame = spark.createDataFrame(rows, "doc_id long, text string, file string, start string").repartition(5)
    write_token_files(frame, folder, sequence_length=16, batch_sequences=3)
    found = [tuple(r) for r in read_token_files(spark, folder).orderBy("start").collect()]
    assert [r[0] for r in found] == sorted(r[0] for r in rows)
    at, left = 0, sorted(rows, key=lambda r: r[0])
    texts_of = {}
    for r in left:
        texts_of.setdefault(r[0], []).append(library.encode(r[1] or "", add_special_tokens=False).ids + [0])
    for doc_id, start, count, ids in found:
        ids = np.frombuffer(ids, "<u4").tolist()
        assert (start, count) == (at, len(ids)) and ids in texts_of[doc_id]
        texts_of[doc_id].remove(ids)
        at += count


def test_sequences_are_views_of_the_file(spark):
    folder = new_folder(spark, "test")
    write_token_files(spark.createDataFrame([(1, "one two three")], "doc_id long, text string"), folder,
                      sequence_length=8, batch_sequences=2)
    name = spark.read.parquet(f"{folder}/index").first().file
    batch = SequenceReader(f"{folder}/tokens", name).file.get_batch(0)
    assert batch.schema.field("input_ids").type == pa.list_(pa.uint16(), 8)
    assert batch.column("mask").to_pylist() == [[True] * 4 + [False] * 4]
    assert not batch.column(0).flatten().to_numpy(zero_copy_only=True).flags.owndata


def test_empty_table(spark):
    folder = new_folder(spark, "test")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder)
    assert read_token_files(spark, folder).count() == 0


def test_checksums(spark, library):
    folder = new_folder(spark, "test")
    write_token_files(spark.createDataFrame([(7, "Über alles")], "doc_id long, text string"), folder)
    want = zlib.crc32(np.array(library.encode("Über alles").ids + [0], "<u4").tobytes())
    assert read_token_files(spark, folder).select(F.crc32("ids")).first()[0] == want
