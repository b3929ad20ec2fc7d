"""Near duplicates against brute force over all pairs."""

from __future__ import annotations

import random
import re

import pytest

from revlake.llm import ngram_links
from revlake.llm.joins import components
from revlake.llm.ngram_links import drop_near_copies, near_copies


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {k: shingles(t) for k, t in rows}
    top = {k: k for k in sets}

    def root(k):
        while top[k] != k:
            k = top[k]
        return k

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                top[high] = low
    return {k: (len(s), root(k)) for k, s in sets.items()}


def made_up_rows(seed):
    """Texts made up for this test: edited copies, a shared passage, short and empty texts."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(40))
    passage = [word() for _ in range(60)]
    texts = [None, "", " \n ", "one", "One", "one two three four", "ONE two\tthree  four", "one two three four five",
             "É a b c d", "é a b c d", "x " * 30_000]
    for _ in range(12):
        base = [word() for _ in range(rng.randrange(5, 120))]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(rng.choice([" ", "  ", "\n"]).join(copy))
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(1, 60))]) for _ in range(60)]
    texts += texts[-5:] + texts[3:9]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


@pytest.mark.parametrize("seed, block", [(1, 1_000_000), (2, 6000)])
def test_same_components_as_brute_force(spark, monkeypatch, seed, block):
    monkeypatch.setattr(ngram_links, "BLOCK", block)
    rows = made_up_rows(seed)
    frame = spark.createDataFrame([(k, t, 0, "s") for k, t in rows], "doc_id long, text string, n int, key string")
    want = brute_force(rows)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(frame.repartition(5)).collect()}
    assert found == want
    if seed == 1:
        kept = drop_near_copies(frame)
        assert kept.columns == frame.columns
        assert {r.doc_id for r in kept.collect()} == {k for k, (_, root) in want.items() if k == root}


def test_long_chains(spark):
    links = [(k, k + 1) for k in range(200, 300)] + [(7, 5), (5, 9), (4, 4)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 200 for k in range(200, 301)} | {5: 5, 7: 5, 9: 5}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
