"""Token counts of whole texts, without encoding the texts.

A text's token count is the sum over its pre-tokens, and few distinct
pre-tokens make up most of any corpus. So counts are looked up in two tiers on
the map side: a compact table of frequent pre-tokens that every task receives,
then a memory that each worker fills itself, asking the tokenizer only for
pre-tokens it has never met. No pre-token is shuffled.

The table of frequent pre-tokens is the tokenizer's vocabulary: it lists the
commonest words of a large corpus by construction, has a fixed size and needs
no pass over the data. It decides how fast a count is found, never its value.

A null text counts as empty (0 bytes, 0 tokens); repeated rows are counted each
for itself; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm import pretokens
from revlake.llm.byte_pairs import byte_of_char
from revlake.llm.encoding import LOOKUP_BYTES, REMEMBERED, TextEncoder, pretoken_column, row_blocks, tokenizer_text
from revlake.llm.workers import held


def frequent_lengths(tokenizer_json: str) -> tuple[bytes, np.ndarray]:
    """Pre-tokens of the vocabulary as an Arrow stream, and the token count of each."""
    encoder, bytes_of = TextEncoder(tokenizer_json), byte_of_char()
    words = []
    for token in json.loads(tokenizer_json)["model"]["vocab"]:
        if all(c in bytes_of for c in token):
            try:
                words.append(bytes(bytes_of[c] for c in token).decode())
            except UnicodeDecodeError:
                continue
    raw, bounds = pretokens.text_bytes(pa.array(words, pa.string()))
    simple = pretokens.simple_rows(raw, bounds, encoder.special)
    table = pa.array([w for w, ok in zip(words, simple) if ok], pa.string())
    alone = pretoken_column(*pretokens.text_bytes(table), encoder.spaced)[1] == 1
    table = table.filter(pa.array(alone))
    counts = encoder.encode(table)[1]
    batch = pa.record_batch([table.cast(pa.large_string()).cast(pa.large_binary())], names=["word"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes(), counts.astype(np.uint8)


class TokenCounter:
    """Counts tokens by the two tiers; texts outside their scope are encoded whole."""

    def __init__(self, tokenizer_json: str, words: bytes, lengths: np.ndarray, limit: int = REMEMBERED):
        self.encoder, self.limit = TextEncoder(tokenizer_json), limit
        self.frequent = pa.ipc.open_stream(words).read_next_batch().column(0)
        self.frequent_lengths = lengths
        self.met, self.met_lengths = pa.array([], pa.large_binary()), np.empty(0, np.int32)

    def lengths(self, words: pa.Array) -> np.ndarray:
        """Token counts of distinct pre-tokens."""
        found = np.zeros(len(words), np.int64)
        left = np.arange(len(words))
        for table, lengths in ((self.frequent, self.frequent_lengths), (self.met, self.met_lengths)):
            at = pc.index_in(words, value_set=table)
            hit = at.is_valid().to_numpy(zero_copy_only=False)
            found[left[hit]] = lengths[at.drop_null().to_numpy()]
            words, left = words.filter(at.is_null()), left[~hit]
        if len(words):
            ids = self.encoder.known.encode(words.cast(pa.large_string()).to_pylist())
            found[left] = new = np.fromiter(map(len, ids), np.int32, len(ids))
            if len(self.met) + len(words) > self.limit:
                self.met, self.met_lengths = words, new
            else:
                self.met = pa.concat_arrays([self.met, words])
                self.met_lengths = np.concatenate([self.met_lengths, new])
        return found

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes and tokens of each text."""
        raw, bounds = pretokens.text_bytes(texts.fill_null(""))
        counts = np.zeros(len(texts), np.int64)
        for a, b in row_blocks(bounds, LOOKUP_BYTES):
            part, own = raw[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]
            simple = (pretokens.simple_rows(part, own, self.encoder.special) if self.encoder.spaced is not None
                      else np.zeros(b - a, bool))
            words, of_row = pretoken_column(part, own, bool(self.encoder.spaced))
            if not simple.all():
                words = words.filter(pa.array(np.repeat(simple, of_row)))
                of_row = np.where(simple, of_row, 0)
            distinct = words.dictionary_encode()
            lengths = self.lengths(distinct.dictionary)[distinct.indices.to_numpy()]
            ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(of_row)])]
            counts[a:b] = np.diff(ends)
            for i in np.flatnonzero(~simple):
                counts[a + i] = len(self.encoder.whole(part[own[i]:own[i + 1]].tobytes().decode()))
        return np.diff(bounds), counts


def _counter(tokenizer_json: str, words: bytes, lengths: bytes) -> TokenCounter:
    return TokenCounter(tokenizer_json, words, np.frombuffer(lengths, np.uint8))


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document (doc_id, text)."""
    tokenizer = tokenizer_text(tokenizer_path, "byte_bpe_50k.json")
    words, lengths = frequent_lengths(tokenizer)
    shared = documents.sparkSession.sparkContext.broadcast((tokenizer, words, lengths.tobytes()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = held(_counter, *shared.value)
        for batch in batches:
            sizes, tokens = counter.count(batch.column(1))
            yield pa.record_batch([batch.column(0), pa.array(sizes), pa.array(tokens)],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 1024 tokens."""
    counts = count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
