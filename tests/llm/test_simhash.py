"""SimHash groups against a plain version that looks at every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from revlake.llm import simhash as module
from revlake.llm.simhash import GrayIndex, fingerprint_groups, finer, roots


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids, codes, differing):
    root = dict(zip(ids, ids))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, a in enumerate(codes):
        for m in range(k):
            if (a ^ codes[m]).bit_count() <= differing:
                low, high = sorted((top(ids[k]), top(ids[m])))
                root[high] = low
    return {x: top(x) for x in ids}


@pytest.mark.parametrize("largest", [16_000, 20])
def test_same_as_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(module, "LARGEST", largest)
    monkeypatch.setattr(module, "BLOCK", 40)
    monkeypatch.setattr(module, "HEAVY", 4)
    rng = random.Random(5)
    words = "ash birch cedar elm fir hazel larch maple oak pine Rowan STRASSE Élan ünder 水".split()
    base = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(12)]
    texts = {900: None, 901: "", 902: " \t\n", 903: "Oak", 904: "oak", 905: "oak  PINE", 906: "oak\u00a0pine", 907: "oak pine ash",
             908: "word " * 30_000, 909: "word " * 30_001}
    for k in range(150):
        text = base[k % len(base)].split(" ")
        for _ in range(rng.choice([0, 0, 1, 2, 6])):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts[1000 - 7 * k if k % 2 else 2000 + k] = " ".join(text)
    rows = [(k, t, 0) for k, t in texts.items()]
    frame = spark.createDataFrame(rows, "doc_id long, text string, code int").repartition(3)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprint_groups(frame).collect()}
    codes = {k: plain_fingerprint(t) for k, t in texts.items()}
    groups = plain_components(list(codes), list(codes.values()), 3)
    assert found == {k: (f"{code:016x}", groups[k]) for k, code in codes.items()}
    assert 20 < len(set(groups.values())) < len(set(codes.values()))


@pytest.mark.parametrize("pairs", [1 << 16, 50])
def test_index_finds_every_close_pair(monkeypatch, pairs):
    monkeypatch.setattr(module, "PAIRS", pairs)
    rng = np.random.default_rng(2)
    centres = rng.integers(1 << 63, size=6, dtype=np.uint64)
    codes = np.unique(centres[rng.integers(6, size=700)] ^ (np.uint64(1) << rng.integers(64, size=700, dtype=np.uint64))
                      ^ (np.uint64(1) << rng.integers(64, size=700, dtype=np.uint64)))
    group = rng.integers(3, size=len(codes))
    index = GrayIndex(codes, group)
    found = {tuple(sorted(index.order[list(x)])) for a, b in index.links(3) for x in zip(a, b)}
    near = (np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 3) & (group[:, None] == group[None, :])
    assert found == {(a, b) for a, b in zip(*np.nonzero(near)) if a < b} and found


def test_finer_masks_cover_all_bits():
    masks = finer(0, 4)
    assert [m.bit_count() for m in masks] == [16] * 4 and sum(masks) == (1 << 64) - 1
    assert [m.bit_count() for m in finer(masks[1], 4)] == [28] * 4


def test_roots_join_chains():
    assert roots(6, iter([(np.array([3, 1]), np.array([4, 2])), (np.array([2]), np.array([3]))])).tolist() == [0, 1, 1, 1, 1, 5]


def test_empty_table(spark):
    assert fingerprint_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows(spark):
    frame = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert [r.component_id for r in fingerprint_groups(frame).collect()] == [4] * 3
