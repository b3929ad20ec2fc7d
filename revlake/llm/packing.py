"""Packing of documents into training sequences with a steady mixture of sources.

Every source has a queue of documents. Deficit round-robin serves the queues: in
each round a queue earns its target share of one sequence, is served the whole
tokens of what it has earned, and carries the fraction (its deficit) over to the
next round. Rounds follow one another without a gap and are cut into sequences of
``SEQUENCE_LENGTH`` tokens, so each sequence holds the target proportions. A
drained queue earns nothing more and the others fill its place.

What a queue has been served after ``r`` rounds is a plain function of ``r`` and
its share. So the place of any token follows from its position in its own queue,
and deficits carry across tasks without any task waiting for another: documents
are encoded once, positions come from per-task totals, and the pieces are cut
where the documents' ids lie.

Sources without a queue of their own share one. Its documents are ordered by how far into
their source they stand, so each stretch of the queue holds all these sources in proportion.

No id is dropped or repeated. The tokens left after the last full sequence go into
sequences whose lengths are powers of two, so nothing is ever padded. Null texts
count as empty and yield one end id; null sources share one queue; repeated rows
are packed each for itself; an empty table gives no pieces; further columns are
ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlake.llm.encoding import tokenizer_text, worker_encoder
from revlake.llm.storage import stored

SEQUENCE_LENGTH = 4096
#: Sources with a queue of their own, largest first, besides those named in a mixture; all others share one more.
OWN_QUEUES = 255
#: Stretches of the shared queue, each about a sequence long, whose places one task adds up.
STRETCHES = 1024
#: Documents whose pieces are returned at once.
ROWS = 1000


class Rounds:
    """Where the tokens of each queue go; ``sizes`` and ``shares`` by queue."""

    def __init__(self, sizes: list[int], shares: list[float], length: int):
        self.sizes, self.length = np.array(sizes, np.int64), length
        self.earned = np.array(shares, np.float64) / sum(shares) * length
        full, rest = divmod(int(self.sizes.sum()), length)
        powers = [1 << k for k in range(length.bit_length(), -1, -1) if rest >> k & 1]
        #: Ends of the sequences from the last full one on.
        self.tail, self.full = full * length + np.cumsum([0, *powers]), full

    def served(self, rounds: np.ndarray, queue: int | np.ndarray) -> np.ndarray:
        """Tokens that a queue has been served after so many rounds."""
        return np.minimum(np.floor(rounds * self.earned[queue]).astype(np.int64), self.sizes[queue])

    def round_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The round that serves the token at a position of a queue."""
        found = np.floor(position / self.earned[queue]).astype(np.int64)
        while (late := self.served(found, queue) > position).any():
            found -= late
        while (early := self.served(found + 1, queue) <= position).any():
            found += early
        return found

    def before(self, rounds: np.ndarray, queue: np.ndarray) -> np.ndarray:
        """Tokens of all queues that come before a queue's turn in a round."""
        total = np.zeros(len(rounds), np.int64)
        for other in range(len(self.sizes)):
            total += self.served(rounds + (other < queue), other)
        return total

    def sequence(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sequence that holds a place in the stream, its start and its end."""
        late = np.searchsorted(self.tail, at, side="right")
        own, last = at // self.length, len(self.tail) - 1
        start = np.where(late > 0, self.tail[np.maximum(late - 1, 0)], own * self.length)
        end = np.where(late > 0, self.tail[np.minimum(late, last)], (own + 1) * self.length)
        return np.where(late > 0, self.full + late - 1, own), start, end

    def pieces(self, queue: np.ndarray, low: np.ndarray, size: np.ndarray) -> dict[str, np.ndarray]:
        """Cut documents at ``low`` in their queues; ``document`` is each piece's row."""
        first, last = self.round_of(queue, low), self.round_of(queue, low + size - 1)
        turns = last - first + 1
        document = np.repeat(np.arange(len(low)), turns)
        rounds = np.arange(turns.sum()) - np.repeat(np.cumsum(turns) - turns - first, turns)
        own = queue[document]
        base = self.served(rounds, own)
        start = np.maximum(base, low[document])
        end = np.minimum(self.served(rounds + 1, own), (low + size)[document])
        document, own, base, rounds, start, end = (x[end > start] for x in (document, own, base, rounds, start, end))
        at, start, left = self.before(rounds, own) + start - base, start - low[document], end - start
        found: dict[str, list[np.ndarray]] = defaultdict(list)
        while len(left):  # a turn may run over the ends of sequences
            number, begin, stop = self.sequence(at)
            length = np.minimum(left, stop - at)
            for name, x in (("document", document), ("start", start), ("length", length), ("sequence_id", number),
                            ("offset", at - begin)):
                found[name].append(x)
            more = left > length
            document, at, start, left = (x[more] for x in (document, at + length, start + length, left - length))
        return {name: np.concatenate(x) for name, x in found.items()}


def encode_queues(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Every document's ids, with its place among those of its source that the same task encodes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ends, task = worker_encoder(tokenizer), defaultdict(int), TaskContext.get().partitionId()
        for whole in batches:
            for batch in (whole.slice(k, ROWS) for k in range(0, len(whole), ROWS)):
                ids, counts = encoder.encode(batch.column(2))
                ids, counts = np.insert(ids, np.cumsum(counts), end_id).astype("<u4"), counts + 1
                bounds = np.concatenate([[0], np.cumsum(counts)])
                starts = []
                for source, n in zip(batch.column(1).to_pylist(), counts.tolist()):
                    starts.append(ends[source])
                    ends[source] += n
                rows = pa.Array.from_buffers(pa.large_binary(), len(batch),
                                             [None, pa.py_buffer(bounds * 4), pa.py_buffer(ids)])
                yield pa.record_batch(
                    [batch.column(0), batch.column(1), pa.array([task] * len(batch), pa.int64()),
                     pa.array(starts, pa.int64()), pa.array(counts), rows.cast(pa.binary())],
                    names=["doc_id", "source", "task", "task_start", "doc_tokens", "ids"])

    return documents.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text").mapInArrow(
        encode, "doc_id long, source string, task long, task_start long, doc_tokens long, ids binary")


def shared_places(encoded: DataFrame, parts: DataFrame, size: int, length: int) -> DataFrame:
    """Places in the shared queue for its ``parts`` (source, task, base, source_size), as ``places`` (first, base).

    A document stands at its ``task_start`` plus the base of the last place whose ``first`` isn't after that.
    """
    stretches = -(-size // length)
    # Sources begin at different points, or those with one document would all meet in the middle.
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    reached = (F.col("base") + F.col("task_start") + shift * F.col("doc_tokens")) / F.col("source_size")
    groups = stored(encoded.select("source", "task", "task_start", "doc_tokens").join(parts, ["source", "task"])
                    .withColumn("stretch", F.least(F.floor(reached * stretches), F.lit(stretches - 1)))
                    .groupBy("source", "task", "stretch").agg(F.min("task_start").alias("first"), F.sum("doc_tokens").alias("size"))
                    .withColumn("block", F.floor(F.col("stretch") / STRETCHES)), "shared-stretches")
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    blocks = groups.groupBy("block").agg(F.sum("size").alias("size")).select("block", before(Window.orderBy("block")).alias("block_base"))
    within = groups.withColumn("within", before(Window.partitionBy("block").orderBy("stretch", "source", "task")))
    return (within.join(blocks, "block").withColumn("base", F.col("block_base") + F.col("within") - F.col("first"))
            .groupBy("source", "task").agg(F.collect_list(F.struct("first", "base")).alias("places")))


def pack_documents(documents: DataFrame, mixture: dict[str, float] | None = None, tokenizer_path: str | None = None,
                   length: int = SEQUENCE_LENGTH, end_id: int = 2) -> DataFrame:
    """Pack ``documents`` (doc_id, source, text) into sequences, one row per piece.

    ``mixture`` gives target token proportions by source; sources it leaves out, and
    all when it is None, get their share of the corpus. Columns: ``doc_id``, ``source``,
    ``start`` and ``length`` (of the piece in its document), ``doc_tokens``, ``sequence_id``,
    ``offset`` (of the piece in its sequence) and ``ids`` (little-endian unsigned 32-bit
    integers). A sequence is its pieces in the order of ``offset``.
    """
    spark = documents.sparkSession
    encoded = stored(encode_queues(documents, tokenizer_text(tokenizer_path, "word_bpe_49k.json"), end_id), "encoded")
    parts = encoded.groupBy("source", "task").agg(F.sum("doc_tokens").alias("size"))
    by_source = parts.groupBy("source").agg(F.sum("size").alias("size"))
    largest = by_source.orderBy(F.desc("size"), "source").limit(OWN_QUEUES).collect()
    if small := set(mixture or {}) - {r.source for r in largest}:
        largest += by_source.where(F.col("source").isin(small)).orderBy("source").collect()
    total = parts.agg(F.sum("size")).first()[0] or 0
    # One queue for each of the largest sources and those of the mixture, the last for all others.
    sizes = [r.size for r in largest]
    shares = [(mixture or {}).get(r.source, r.size / total) for r in largest]
    if shares and min(shares) <= 0:
        raise ValueError("every source of a mixture needs a share above 0")
    rest = total - sum(sizes)
    rounds = Rounds(sizes + [rest] * bool(rest), shares + [rest / total] * bool(rest), length) if total else None
    queues = spark.createDataFrame([(r.source, k) for k, r in enumerate(largest)], "source string, queue long")
    parts = parts.join(F.broadcast(queues), "source", "left").fillna(len(largest), ["queue"])
    own = Window.partitionBy("source")
    earlier = own.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "task", "queue", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"),
                         F.sum("size").over(own).alias("source_size"))
    places = parts.where(F.col("queue") < len(largest)).select(
        "source", "task", "queue", F.array(F.struct(F.lit(0).cast("long").alias("first"), "base")).alias("places"))
    if rest:
        shared = parts.where(F.col("queue") == len(largest)).drop("queue")
        places = places.union(shared_places(encoded, shared, rest, length).select(
            "source", "task", F.lit(len(largest)).cast("long"), "places"))
    # Stored, so that Spark knows its size before it plans the join with the ids.
    places = stored(places, "queue-positions")
    place = F.array_max(F.filter("places", lambda x: x["first"] <= F.col("task_start")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, ROWS) for k in range(0, len(whole), ROWS)):
                queue, low, size = (batch.column(k).to_numpy() for k in (2, 3, 4))
                found = rounds.pieces(queue, low, size)
                row = found.pop("document")
                rows, ids = pa.array(row), batch.column(5).to_pylist()
                own = [ids[r][4 * a:4 * (a + n)] for r, a, n in zip(row.tolist(), found["start"].tolist(), found["length"].tolist())]
                yield pa.record_batch(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(found["start"]),
                     pa.array(found["length"]), batch.column(4).take(rows), pa.array(found["sequence_id"]),
                     pa.array(found["offset"]), pa.array(own, pa.binary())],
                    names=["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    return (encoded.join(places, ["source", "task"])
            .select("doc_id", "source", "queue", (place["base"] + F.col("task_start")).alias("low"), "doc_tokens", "ids")
            .mapInArrow(cut, "doc_id long, source string, start long, length long, doc_tokens long, "
                             "sequence_id long, offset long, ids binary"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack the corpus in its natural mixture of sources; every piece with its place and checksum."""
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source")
