"""Language detection: held-out accuracy, unknown words and odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlake.llm.language import detect_languages, document_languages, drop_unknown_languages, fit_languages
from tests.conftest import table_dir


def test_held_out_accuracy(spark):
    rows = (document_languages(spark, table_dir("sf0.01"))
            .join(spark.read.parquet(f"{table_dir('sf0.01')}/documents.parquet"), "doc_id").where("held_out").collect())
    assert len(rows) > 250
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


@pytest.fixture(scope="module")
def model(spark):
    texts = [("en", "the house and the garden"), ("de", "das haus und der garten"), ("el", "το σπίτι και ο κήπος"), (None, "x"), ("fr", None)]
    return fit_languages(spark.createDataFrame(texts * 3, "lang string, text string"))


def test_words_first_then_ngrams_and_odd_rows(spark, model):
    texts = {1: "THE garden", 2: "gärten häuser und", 3: "κήποι", 4: None, 5: "", 6: "12 $$ 🙂", 7: "das " * 30_000, 8: "the🙂", 9: "хорошо", 10: "½ ² ① Ⅳ"}
    frame = spark.createDataFrame([(k, t, "??", 1) for k, t in texts.items()], "doc_id long, text string, lang string, score int")
    found = {r.doc_id: r.lang_pred for r in detect_languages(frame, model).collect()}
    assert found.pop(9) in {"de", "el", "en"}
    assert found == {1: "en", 2: "de", 3: "el", 4: "und", 5: "und", 6: "und", 7: "de", 8: "en", 10: "und"}
    kept = drop_unknown_languages(frame, model)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == {1, 2, 3, 7, 8, 9}


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, text string")
    model = fit_languages(none)
    assert detect_languages(none, model).count() == 0
    row = detect_languages(none.sparkSession.range(1).select(F.col("id").alias("doc_id"), F.lit("a").alias("text")), model).first()
    assert tuple(row) == (0, "und", 0.0)
