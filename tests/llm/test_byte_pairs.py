"""Byte-pair merging against the tokenizers library, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from revlake.llm.byte_pairs import BytePairs, decode_documents, encode_documents, codec
from revlake.llm.encoding import tokenizer_text
from revlake.llm.token_counts import count_tokens
from tests.llm.test_encoding import ODD

NAME = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_str(tokenizer_text(None, NAME))


def random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    letters = [chr(c) for c in range(0x300)] + list("日本🙂é") + list(" the and ing 's \n\n") * 60
    return ["".join(rng.choices(letters, k=rng.randrange(80))) for _ in range(n)]


def test_same_ids_and_texts_as_the_library(library):
    encoder, pairs = codec(tokenizer_text(None, NAME))
    texts = [x or "" for x in ODD] + random_texts(3000)
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    decoded = pairs.decode(ids, counts).to_pylist()
    at = 0
    for text, n, back in zip(texts, counts, decoded):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids[at:at + n].tolist() == want, repr(text)
        assert back == library.decode(want, skip_special_tokens=False) == text
        at += n


def test_both_ways_of_merging_agree():
    pairs, rng = BytePairs(tokenizer_text(None, NAME)), random.Random(1)
    for n in (1, 2, 3, 50, 900):
        for letters in (b"a", b"ab", b"the in", bytes(range(256))):
            word = bytes(rng.choices(letters, k=n))
            assert pairs.merge_short(word) == pairs.merge_long(word)


def test_very_long_word(library):
    text = "ab" * 40_000
    encoder, _ = codec(tokenizer_text(None, NAME))
    assert encoder.encode(pa.array([text]))[0].tolist() == library.encode(text).ids


def test_broken_characters_are_replaced(library):
    pairs = codec(tokenizer_text(None, NAME))[1]
    ids = library.encode("🙂 日").ids[:-1]
    assert pairs.decode(np.array(ids), np.array([len(ids)])).to_pylist() == [library.decode(ids)]


def test_frames(spark, library):
    rows = [(k, t, 1) for k, t in enumerate(ODD * 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(4)
    encoded = encode_documents(frame)
    back = {r.doc_id: r.text for r in decode_documents(encoded).collect()}
    assert back == {k: t or "" for k, t, _ in rows}
    want = {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for k, t, _ in rows}
    assert {r.doc_id: r.n_tokens for r in encoded.collect()} == {k: n for k, (_, n) in want.items()}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(frame).collect()} == want
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_documents(empty).count() == count_tokens(empty).count() == 0
