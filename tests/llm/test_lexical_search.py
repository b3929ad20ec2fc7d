"""Ranked search against a plain scorer that looks at every document."""

from __future__ import annotations

import math
import random
import re

import pytest

from revlake.llm import lexical_search as module
from revlake.llm.lexical_search import ranked_documents, terms_of

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(documents, items, k):
    docs = [(doc_id, plain_terms(text)) for doc_id, text in documents]
    docs = [(doc_id, terms) for doc_id, terms in docs if terms]
    total = sum(len(terms) for _, terms in docs)
    found = set()
    for item_id, text in items:
        weights = [(t, math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * sum(t in own for _, own in docs) + 1))))
                   for t in plain_terms(text)]
        scores = []
        for doc_id, terms in docs:
            m = 100 - 75 + 75 * len(terms) * len(docs) // total
            score = sum(w * (1_000_000_000 * terms.count(t) // (1000 * terms.count(t) + 8 * m)) for t, w in weights)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("small", [False, True])
def test_same_as_plain_scorer(spark, monkeypatch, small):
    if small:
        monkeypatch.setattr(module, "TWIG", 3)
        monkeypatch.setattr(module, "DOCUMENTS", 70)
        monkeypatch.setattr(module, "ITEM_BYTES", 300)
    rng = random.Random(4)
    words = [*"the of and to a in is it".split() * 6, *(f"term{k}" for k in range(60)), "Élan", "水", "naïve", "B2B", "x-y", "don't", "50%"]
    items = [(k, " ".join(rng.choices(words, k=12))) for k in range(25)] + [(90, None), (91, ""), (92, "unheard word"), (93, "term1 term1")]
    documents = [(k, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(0, 600, 2)]
    documents += [(k + 1, text) for k, text in documents[:40]]
    documents += [(k + 2001, f"{items[k][1]} {documents[k][1]}") for k in range(20)]
    documents += [(3000, None), (3001, ""), (3002, "?!"), (3003, "the term3 " * 20_000), (None, "term1 term1 term2")]
    frame = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, doc_id int")
    found = [tuple(r) for r in ranked_documents(frame, asked, 7).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_ranking(documents, items, 7)


def test_terms():
    text = "Ab-c\x7fÀB9 don't\u00a0x[^_`]{|}"
    assert [t.decode() for t in terms_of(text)] == plain_terms(text)


def test_empty_tables(spark):
    documents, items = "doc_id long, text string", "item_id long, text string"
    some = lambda schema: spark.createDataFrame([(1, "a word")], schema)
    none = lambda schema: spark.createDataFrame([], schema)
    assert ranked_documents(none(documents), some(items)).count() == 0
    assert ranked_documents(some(documents), none(items)).count() == 0
