"""Tokenised corpora as Arrow files of equal-length sequences.

``write_token_files`` encodes every document, ends each with an end id and
writes the ids in ascending ``doc_id`` order, one after the other, into Arrow
IPC files. Every record batch holds the same number of sequences in two
fixed-size-list columns, ``input_ids`` and ``mask``, so sequence ``i`` of a file
is a plain offset into a memory-mapped buffer: a training loader takes any
sequence without parsing or copying. ``mask``, one bit a token, is false on the
padding behind the last document of a file.

Each task writes one file of consecutive documents under a name of its own. An
index table beside the files says where every document lies and lists only the
files of tasks that ended well, so repeated or lost tasks leave no trace in it.

Nulls and odd rows: a null text counts as empty and yields just the end id; a
null ``doc_id`` sorts first; repeated ids are kept as separate documents; an
empty table gives an empty index. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlake.llm.encoding import tokenizer_text, worker_encoder
from revlake.llm.storage import new_folder

SEQUENCE_LENGTH = 2048
#: Sequences in a record batch.
BATCH_SEQUENCES = 256


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder, and the path there; local files are memory-mapped."""
    system, path = fs.FileSystem.from_uri(folder)
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(system, fs.LocalFileSystem) else system), path


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them in full batches."""

    def __init__(self, folder: str, name: str, kind: pa.DataType, length: int, rows: int):
        self.system, path = file_system(folder)
        self.system.create_dir(path, recursive=True)
        self.length, self.rows, self.dtype = length, rows, kind.to_pandas_dtype()
        self.schema = pa.schema([("input_ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.sink = self.system.open_output_stream(f"{path}/{name}")
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting = np.empty(0, self.dtype)

    def add(self, ids: np.ndarray) -> None:
        ids = np.concatenate([self.waiting, ids.astype(self.dtype)])
        step = self.length * self.rows
        full = len(ids) // step * step
        for at in range(0, full, step):
            self._batch(ids[at:at + step], step)
        self.waiting = ids[full:].copy()

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = np.arange(len(ids)) < real
        self.file.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if real := len(self.waiting):
            self._batch(np.concatenate([self.waiting, np.zeros(-real % self.length, self.dtype)]), real)
        self.file.close()
        self.sink.close()


class SequenceReader:
    """Reads any range of ids from one file, batch by batch."""

    def __init__(self, folder: str, name: str):
        system, path = file_system(folder)
        self.file = pa.ipc.open_file(system.open_input_file(f"{path}/{name}"))
        self.length = self.file.schema.field("input_ids").type.list_size
        self.step = len(self.file.get_batch(0)) * self.length
        self.at, self.ids = -1, np.empty(0)

    def ids_at(self, start: int, count: int) -> np.ndarray:
        parts = []
        for k in range(start // self.step, (start + count - 1) // self.step + 1):
            if k != self.at:
                self.at, self.ids = k, self.file.get_batch(k).column(0).flatten().to_numpy()
            parts.append(self.ids[max(0, start - k * self.step):start + count - k * self.step])
        return parts[0] if len(parts) == 1 else np.concatenate(parts)


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = 0,
                      sequence_length: int = SEQUENCE_LENGTH, batch_sequences: int = BATCH_SEQUENCES) -> None:
    """Encode ``documents`` (doc_id, text) into ``folder``/tokens, with its index in ``folder``/index.

    The ids take two bytes each where the vocabulary allows it, else four. Each
    file covers one range of ``doc_id``; the number of files follows from
    ``spark.sql.shuffle.partitions`` and the data's size.
    """
    tokenizer = tokenizer_text(tokenizer_path, "byte_bpe_50k.json")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, at = worker_encoder(tokenizer), None, 0
        task = TaskContext.get()
        name = f"{task.partitionId():06d}-{task.taskAttemptId()}.arrow"
        for batch in batches:
            if writer is None:
                kind = pa.uint16() if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else pa.uint32()
                writer = SequenceWriter(f"{folder}/tokens", name, kind, sequence_length, batch_sequences)
            ids, counts = encoder.encode(batch.column(1))
            ids, counts = np.insert(ids, np.cumsum(counts), end_id), counts + 1
            writer.add(ids)
            starts = at + np.cumsum(counts) - counts
            at += int(counts.sum())
            yield pa.record_batch([batch.column(0), pa.array([name] * len(batch), pa.string()), pa.array(starts),
                                   pa.array(counts)], names=["doc_id", "file", "file_start", "n_tokens"])
        if writer:
            writer.close()

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(write, "doc_id long, file string, file_start long, n_tokens long")
     .write.parquet(f"{folder}/index"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``write_token_files``, read back from its files.

    Columns: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, the document's ids as little-endian unsigned 32-bit integers.
    """
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("size"))
    # One row for each file: the running total needs no more than one task.
    before = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                ids = []
                for file, start, count in zip(*(part.column(k).to_pylist() for k in (1, 2, 3))):
                    if file != name:
                        name, reader = file, SequenceReader(f"{folder}/tokens", file)
                    ids.append(reader.ids_at(start, count).astype("<u4").tobytes())
                yield pa.record_batch([part.column(0), part.column(4), part.column(3), pa.array(ids, pa.binary())],
                                      names=["doc_id", "start", "n_tokens", "ids"])

    return (index.join(files, "file")
            .select("doc_id", "file", "file_start", "n_tokens", (F.col("base") + F.col("file_start")).alias("start"))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def token_positions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as token files, and list every document's place and checksum as read back."""
    folder = new_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
