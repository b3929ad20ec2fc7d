"""Ids of the column-wise encoder against the tokenizers library itself."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from revlake.llm.encoding import PretokenIds, TextEncoder, tokenizer_text

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
ODD = ["", " ", "  ", "\n", " \n ", "a", " a", "  a", "a  b", "a \n b\n\n", "it's", "IT'S", "they'll we've I'm you'd", "'s", " 's",
       "''s", "'s's'", "'ll'", "'l", "'re've", "a'b", "1'd2", "12 345a6", "x y", "  y", "x\u0085 y", "  ", "é'tè ß ² ½",
       "İstanbul", "é a", "日本語 text", "emoji 🙂 's", "a<|endoftext|>b", "<|", "<|startoftext|> x", "\x00 \x1c\x1f", "ŒUVRE Ǆ ŉ",
       "$$$ *** a--b", "a" * 3000, "ab " * 2000, "\t\t\tx", "\r\n\r\nx", None]


@pytest.mark.parametrize("name", FILES)
def test_same_ids_as_the_library(name):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    encoder = TextEncoder(tokenizer_text(None, name))
    assert encoder.spaced is (name == FILES[0])
    rng = random.Random(3)
    letters = [chr(c) for c in range(0x300)] + list(" '  'stmdrevl \n\n   ") * 30
    texts = ODD + ["".join(rng.choices(letters, k=rng.randrange(60))) for _ in range(6000)]
    for batch in (texts, [x for x in texts if x is None or max(x, default="") < "İ" and "<|" not in x]):
        ids, counts = encoder.encode(pa.array(batch, pa.string()))
        at = 0
        for text, n in zip(batch, counts):
            assert ids[at:at + n].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)
            at += n
        assert at == len(ids)


def test_a_full_memory_starts_afresh():
    table = PretokenIds(lambda words: [[len(w)] * len(w) for w in words], limit=3)
    for words in (["a", "bb"], ["bb", "ccc", "dddd"], ["a", "b", "c", "d", "ee"], ["ee"]):
        found = table.find(pa.array([w.encode() for w in words], pa.large_binary()))
        assert table.counts[found].tolist() == [len(w) for w in words]


def test_no_rows():
    ids, counts = TextEncoder(tokenizer_text(None, FILES[0])).encode(pa.array([], pa.string()))
    assert len(ids) == len(counts) == 0
