"""Packing: every id once, sequences full, proportions held."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from revlake.llm.packing import Rounds, pack_documents


def check_sequences(pieces, length):
    """Gapless sequences, full but for powers of two at the end; returns their sizes by id."""
    by_sequence = defaultdict(list)
    for p in pieces:
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    sizes = {}
    for number, own in by_sequence.items():
        at = 0
        for offset, n in sorted(own):
            assert offset == at and n > 0
            at += n
        sizes[number] = at
        assert at == length or at < length and at & (at - 1) == 0
    assert sorted(sizes) == list(range(len(sizes)))
    return sizes


@pytest.mark.parametrize("mixture", [None, {"a": 0.5, "b": 0.5}, {"c": 0.9}])
def test_every_id_once(spark, mixture):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [("a", "one two three four " * 30), ("b", "Über 12"), ("a", None), (None, ""), ("c", "x " * 500), ("b", "日本 a")]
    rows = [(k, *texts[k % 6], 1, "z") for k in range(90)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string, offset int, task string").repartition(7)
    pieces = [r.asDict() for r in pack_documents(frame, mixture, length=64).collect()]
    check_sequences(pieces, 64)
    own = defaultdict(list)
    for p in pieces:
        own[p["doc_id"]].append(p)
    assert sorted(own) == [r[0] for r in rows]
    for doc_id, _, text, *_ in rows:
        ids = []
        for p in sorted(own[doc_id], key=lambda p: p["start"]):
            assert p["start"] == len(ids)
            ids += np.frombuffer(p["ids"], "<u4").tolist()
            assert p["length"] == len(p["ids"]) // 4
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [2]
        assert {p["doc_tokens"] for p in own[doc_id]} == {len(ids)}


def test_proportions_hold_in_every_sequence_until_a_source_runs_dry():
    rounds = Rounds([50_000, 30_000, 3_000], [0.6, 0.3, 0.1], 1024)
    mix: dict[int, Counter] = defaultdict(Counter)
    for queue, size in enumerate([50_000, 30_000, 3_000]):
        found = rounds.pieces(np.array([queue]), np.array([0]), np.array([size]))
        assert found["length"].sum() == size
        for number, n in zip(found["sequence_id"], found["length"]):
            mix[int(number)][queue] += int(n)
    for number in range(29):
        assert [mix[number][q] for q in range(3)] == pytest.approx([614, 307, 102], abs=3)
    assert all(sum(x.values()) == 1024 for number, x in mix.items() if number < 83_000 // 1024)


def test_more_sources_than_queues(spark, monkeypatch):
    monkeypatch.setattr("revlake.llm.packing.OWN_QUEUES", 3)
    frame = spark.createDataFrame([(k, f"s{k % 11}", "word " * (k + 1)) for k in range(60)],
                                  "doc_id long, source string, text string").repartition(4)
    pieces = [r.asDict() for r in pack_documents(frame, length=32).collect()]
    check_sequences(pieces, 32)
    assert sum(p["length"] for p in pieces) == sum(k + 2 for k in range(60))


def test_sources_of_the_shared_queue_are_interleaved(spark, monkeypatch):
    monkeypatch.setattr("revlake.llm.packing.OWN_QUEUES", 1)
    monkeypatch.setattr("revlake.llm.packing.STRETCHES", 4)
    rows = [(k, f"s{k % 10}", "word " * 15) for k in range(600)] + [(1000 + k, "large", "word " * 15) for k in range(200)]
    frame = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    pieces = [r.asDict() for r in pack_documents(frame, {"s3": 0.5}, length=256).collect()]
    sizes = check_sequences(pieces, 256)
    assert sum(p["length"] for p in pieces) == 800 * 16
    share = lambda source, low, high: sum(p["length"] for p in pieces if p["source"] == source and low <= p["sequence_id"] < high)
    # s3 has a share of 0.5 beside 0.25 and 0.675 of the others.
    assert share("s3", 0, 4) == pytest.approx(1024 * 0.5 / 1.425, abs=8)
    half = len(sizes) // 2
    for k in set(range(10)) - {3}:
        assert 0.25 < share(f"s{k}", 0, half) / 960 < 0.65


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
