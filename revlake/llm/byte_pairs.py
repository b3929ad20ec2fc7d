"""Byte-pair encoding and decoding of whole texts.

A word starts as single bytes; the adjacent pair with the lowest merge rank is
joined, again and again, until no pair has a rank. Words are short, so the parts
are held in two flat lists, the boundaries and the rank of each adjacent pair:
scan for the minimum, delete a boundary, look up the two ranks beside it again.
The scan costs time in proportion to the word's length, so words over
``SHORT`` bytes take their minimum from a heap instead. Each worker merges a
distinct pre-token once and remembers its ids.

Ids equal those of the tokenizers library for the same file. A null text counts
as empty; special-token texts get their ids; empty tables give no rows; repeated
rows and further columns change nothing.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm.encoding import TextEncoder, gather, tokenizer_text
from revlake.llm.workers import held

SHORT = 200
NO_RANK = 1 << 60
#: Rows that are decoded and returned at once.
DECODED_ROWS = 500


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are written as the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairs:
    """Merge ranks and token ids of one vocabulary."""

    def __init__(self, tokenizer_json: str):
        config, bytes_of = json.loads(tokenizer_json), byte_of_char()
        as_bytes = lambda token: bytes(bytes_of[c] for c in token)
        self.special = {x["content"]: x["id"] for x in config["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in config["model"]["vocab"].items() if t not in self.special}
        self.ranks = {tuple(map(as_bytes, pair)): k for k, pair in enumerate(config["model"]["merges"])}
        pieces = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.sizes = np.array([len(pieces.get(i, b"")) for i in range(max(pieces) + 1)], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(pieces[i] for i in sorted(pieces)), np.uint8)

    def merge(self, word: bytes) -> list[int]:
        """The ids of one pre-token."""
        if (own := self.ids.get(word)) is not None and self.whole_word(own, word):
            return [own]
        return self.merge_short(word) if len(word) <= SHORT else self.merge_long(word)

    @functools.cache
    def whole_word(self, own: int, word: bytes) -> bool:
        """Whether merging this vocabulary entry's bytes leads to the entry itself."""
        return self.merge_short(word) == [own]

    def merge_short(self, word: bytes) -> list[int]:
        bounds = list(range(len(word) + 1))
        rank = lambda i: self.ranks.get((word[bounds[i]:bounds[i + 1]], word[bounds[i + 1]:bounds[i + 2]]), NO_RANK)
        ranks = [rank(i) for i in range(len(word) - 1)]
        while ranks and (low := min(ranks)) < NO_RANK:
            i = ranks.index(low)
            del bounds[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(i - 1)
            if i < len(ranks):
                ranks[i] = rank(i)
        return [self.ids[word[a:b]] for a, b in zip(bounds, bounds[1:])]

    def merge_long(self, word: bytes) -> list[int]:
        n = len(word)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and (middle := after[i]) < n:
                end = after[middle]
                if (low := self.ranks.get((word[i:middle], word[middle:end]))) is not None:
                    heapq.heappush(heap, (low, i, middle, end))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, middle, end = heapq.heappop(heap)
            if after[i] != middle or after[middle] != end:
                continue  # one of the two parts has changed since
            after[i], after[middle] = end, -1
            if end < n:
                before[end] = i
            offer(before[i])
            offer(i)
        ids, i = [], 0
        while i < n:
            ids.append(self.ids[word[i:after[i]]])
            i = after[i]
        return ids

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of consecutive documents with ``counts`` ids each; broken characters become U+FFFD."""
        raw = gather(self.bytes, self.starts[ids], self.sizes[ids])
        ends = np.concatenate([[0], np.cumsum(self.sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        texts = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(raw)])
        try:
            return texts.cast(pa.large_string())
        except pa.ArrowInvalid:
            return pa.array([x.decode("utf-8", "replace") for x in texts.to_pylist()], pa.large_string())


def codec(tokenizer_json: str) -> tuple[TextEncoder, BytePairs]:
    """An encoder and its vocabulary."""
    from tokenizers import Tokenizer

    pairs = BytePairs(tokenizer_json)
    splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
    marks = re.compile("(" + "|".join(map(re.escape, pairs.special)) + ")")
    bytes_of = byte_of_char()

    def whole(text: str) -> list[int]:
        ids: list[int] = []
        for part in marks.split(text) if pairs.special else [text]:
            if part in pairs.special:
                ids.append(pairs.special[part])
            else:
                for word, _ in splitter.pre_tokenize_str(part):
                    ids += pairs.merge(bytes(bytes_of[c] for c in word))
        return ids

    return TextEncoder(tokenizer_json, lambda words: [pairs.merge(w.encode()) for w in words], whole), pairs


def encode_documents(documents: DataFrame, tokenizer_path: str | None = None, decoded: bool = False) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers) of every document.

    With ``decoded``, a further column of that name holds the text that the ids
    decode to, from the same pass over the data.
    """
    tokenizer = tokenizer_text(tokenizer_path, "byte_bpe_50k.json")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, pairs = held(codec, tokenizer)
        for whole in batches:
            for batch in (whole.slice(k, DECODED_ROWS * 8) for k in range(0, len(whole), DECODED_ROWS * 8)):
                ids, counts = encoder.encode(batch.column(1))
                ends = np.concatenate([[0], np.cumsum(counts)])
                for a in range(0, len(batch), DECODED_ROWS):
                    b = min(len(batch), a + DECODED_ROWS)
                    own = np.ascontiguousarray(ids[ends[a]:ends[b]], "<u4")
                    columns = {"doc_id": batch.column(0)[a:b], "n_tokens": pa.array(counts[a:b]),
                               "ids": pa.Array.from_buffers(pa.large_binary(), b - a, [
                                   None, pa.py_buffer((ends[a:b + 1] - ends[a]) * 4), pa.py_buffer(own)]).cast(pa.binary())}
                    if decoded:
                        columns["decoded"] = pairs.decode(own, counts[a:b]).cast(pa.string())
                    yield pa.RecordBatch.from_pydict(columns)

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary" + ", decoded string" * decoded)


def decode_documents(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of documents given as ``doc_id`` and ``ids``; null ids give an empty text."""
    tokenizer = tokenizer_text(tokenizer_path, "byte_bpe_50k.json")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = held(codec, tokenizer)[1]
        for whole in batches:
            for batch in (whole.slice(k, DECODED_ROWS) for k in range(0, len(whole), DECODED_ROWS)):
                rows = [x or b"" for x in batch.column(1).to_pylist()]
                texts = pairs.decode(np.frombuffer(b"".join(rows), "<u4"), np.array([len(x) // 4 for x in rows], np.int64))
                yield pa.record_batch([batch.column(0), texts.cast(pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def encoding_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the decoded text."""
    rows = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), decoded=True)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
