"""Toxicity: held-out accuracy, features and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from revlake.llm.toxicity import document_toxicity, drop_toxic, fit_toxicity, learn_lexicon, text_features
from tests.conftest import table_dir


def test_held_out_accuracy(spark):
    labels = spark.read.parquet(f"{table_dir('sf0.1')}/labels.parquet")
    texts = spark.read.parquet(f"{table_dir('sf0.1')}/documents.parquet").select("doc_id", "text", "lang")
    rows = document_toxicity(spark, table_dir("sf0.1")).join(labels, "doc_id").join(texts, "doc_id").where("held_out").collect()
    toxic, clean = ([r for r in rows if r.toxic == k] for k in (1, 0))
    assert len(toxic) > 100
    insults = {"idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless", "clown", "disgusting"}
    marked = [r for r in toxic if insults & set((r.text or "").lower().replace(".", " ").replace(",", " ").split())]
    assert len(marked) > 60 and sum(r.predicted for r in marked) >= 0.97 * len(marked)
    assert sum(r.predicted for r in clean) <= 0.002 * len(clean)
    for lang in ("de", "en", "es", "fr"):
        found = [r.predicted for r in toxic if r.lang == lang]
        assert len(found) > 10 and sum(found) >= 0.85 * len(found), lang
    assert all(0 <= r.score <= 1 for r in rows)


def test_words_of_a_small_language_enter_the_lexicon(spark):
    """The texts are made up for this test; one toxic text in forty is in the second language."""
    rows = [(f"nasty thing {k}", 1) for k in range(312)] + [("böses ding", 1)] * 8 + [("fine thing", 0)] * 900 + [("gutes ding", 0)] * 50
    rows += [("rare", 1)] * 3 + [("even", 1)] * 5 + [("even", 0)] * 5
    assert learn_lexicon(spark.createDataFrame(rows, "text string, toxic int")) == ["böses", "nasty"]


def test_features():
    texts = ["You bad man", "BAD! " + "word " * 20 + "you", "b4d b@d a$", None, "", "日本 bad"]
    found = text_features(pa.array(texts, pa.string()), pa.array(["bad"], pa.large_string()))
    assert np.allclose(found[0], [1 / 3, np.log(2), 1 / 3, 1 / 9, 0, 0, 0])
    assert found[1][2] == 0 and found[1][4] > 0 and found[2][6] > 0 and not found[3:5].any() and found[5][0] == 0.5


def test_odd_rows(spark):
    """The texts and labels are made up for this test."""
    rows = [(k, f"you nasty thing {k}" if k % 3 == 0 else f"a fine thing {k}", k % 3 == 0) for k in range(300)]
    frame = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(t)) for k, _, t in rows] + [(9999, 1), (0, None)], "doc_id long, toxic int")
    model = fit_toxicity(frame, labels)
    odd = [(1, None, 1, "x"), (2, "", 1, "x"), (3, "you nasty thing", 1, "x"), (3, "you nasty thing", 1, "x"), (4, "fine " * 40_000, 1, "x")]
    odd = spark.createDataFrame(odd, "doc_id long, text string, score int, features string")
    kept = drop_toxic(odd, model)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2, 4]
    clean = fit_toxicity(frame, labels.where("toxic = 0"))
    assert {r.score for r in clean.score(frame).collect()} == {0.0}
    assert model.score(frame.where(F.lit(False))).count() == 0
