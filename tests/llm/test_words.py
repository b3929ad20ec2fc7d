"""Words of texts, and models that workers keep."""

from __future__ import annotations

import pyarrow as pa

from revlake.llm.words import word_column
from revlake.llm.workers import held


def words_of(*texts):
    words, counts = word_column(pa.array(texts, pa.string()))
    return words.to_pylist(), counts.tolist()


def test_same_words_beside_any_text():
    text = "\u00bd \u00b2 12 \u2460 na\u00efve"
    alone = words_of("\u00bd \u00b2 12 na\u00efve")
    assert alone == (["na\u00efve"], [1])
    assert words_of(text, "\u6c34") == (["na\u00efve", "\u6c34"], [1, 1])


def test_marks_stay_in_words():
    assert words_of("\u0939\u093f\u0928\u094d\u0926\u0940 e\u0301a") == (["\u0939\u093f\u0928\u094d\u0926\u0940", "e\u0301a"], [2])


def test_spellings_are_one_word():
    words, _ = word_column(pa.array(["Oak oak OAK", "elm Oak"]))
    assert words.dictionary.to_pylist() == ["oak", "elm"] and words.to_pylist() == ["oak"] * 3 + ["elm", "oak"]


def test_worker_holds_one_model():
    loaded = []
    load = lambda name: loaded.append(name) or [name]
    first = held(load, "a")
    assert held(load, "a") is first and held(load, "b") == ["b"] and held(load, "a") is not first
    assert loaded == ["a", "b", "a"]
