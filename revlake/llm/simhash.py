"""Near-duplicate documents by SimHash: all links between fingerprints that differ in few bits.

A text's fingerprint has 64 bits. Each is the majority among that bit of the hashes of all
three-word shingles, repeated ones counted each time. Two documents link when their
fingerprints differ in at most ``differing`` bits. The join is exact:

1. Equal fingerprints go on as one code, however many documents hold them.
2. If the bits are cut into one more part than may differ, two linked codes agree in a whole
   part. So every code joins one group for each part. Groups that are too large for a task
   are cut again by parts of their remaining bits, until none is.
3. A task sorts its groups by Gray rank, which puts codes side by side that share many
   bits, and builds a tree over them. Each node holds the bits that all codes below it
   share and its parent doesn't. A search adds up the differences along its path and leaves a
   whole branch as soon as they are too many.
4. A task returns a spanning forest of its links; components of all forests give the result.

Words are runs of anything but ASCII white space, with A-Z in lower case. A text with fewer
than three words has its whole sequence as one shingle. Texts that are null, empty or
without words have fingerprint zero and link like any other. Texts are read whole, however
long. Repeated rows and repeated ``doc_id`` values each give a row; a row without ``doc_id``
gets the group of its fingerprint but links no others; an empty table gives no rows; further
columns are ignored.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm.joins import FEW_IDS, components, join_entries
from revlake.llm.storage import stored

WORDS, SEED = 3, 42
#: Shingles whose bits are counted at once.
HASHES = 100_000
#: Codes that may meet in one group, and that a task indexes at once, about.
LARGEST, BLOCK = 16_000, 100_000
#: Children of a node in the tree of shared bits.
FAN = 16
#: Pairs of a code and a node that are followed at once.
PAIRS = 1 << 16
#: A fingerprint counts as heavy from one in so many documents on.
HEAVY = 1000


def shingle_hashes(text: str | None) -> list[int]:
    """The XXH64 of every shingle, in order."""
    words = (text or "").encode().lower().split()
    if 0 < len(words) < WORDS:
        return [xxhash.xxh64_intdigest(b" ".join(words), SEED)]
    return [xxhash.xxh64_intdigest(b" ".join(x), SEED) for x in zip(*(words[k:] for k in range(WORDS)))]


def majority_bits(hashes: list[int]) -> int:
    """The bits that are set in over half of ``hashes``, as a signed number."""
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), HASHES):
        part = np.array(hashes[k:k + HASHES], ">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes)).view(">i8")[0])


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as a long."""
    def compute(texts: pa.Array) -> pa.Array:
        return pa.array([majority_bits(shingle_hashes(x.as_py())) for x in texts], pa.int64())

    return F.arrow_udf(compute, "long")(text)


class GrayIndex:
    """Codes in Gray order, under a tree of the bits that they share; each group has a root of its own."""

    def __init__(self, codes: np.ndarray, group: np.ndarray):
        rank = codes.copy()
        for step in (1, 2, 4, 8, 16, 32):
            rank ^= rank >> np.uint64(step)
        self.order = np.lexsort((rank, group))
        self.codes = ones = some = codes[self.order]
        group = group[self.order]
        self.root = np.cumsum(np.append(False, group[1:] != group[:-1]))
        #: For each level: the nodes' bits, and those that all codes below a node share but not all below its parent.
        self.levels = [(ones, ~np.zeros_like(ones))]
        #: For each level but the leaves': where each node's children start in the level below.
        self.children: list[np.ndarray] = []
        while len(group) > self.root[-1] + 1:
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
            start = np.flatnonzero(place % FAN == 0)
            self.children.append(np.append(start, len(group)))
            ones, some, group = np.bitwise_and.reduceat(ones, start), np.bitwise_or.reduceat(some, start), group[start]
            shared = ~(ones ^ some)
            bits, own = self.levels[-1]
            self.levels[-1] = bits, own & ~np.repeat(shared, np.diff(self.children[-1]))
            self.levels.append((ones, shared))

    def links(self, differing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places in ``order`` of all pairs under one root that differ in at most so many bits, in pieces."""
        every = np.arange(len(self.codes))
        yield from self._below(len(self.children), every, self.root, np.zeros(len(every), np.int64), differing)

    def _below(self, level: int, codes: np.ndarray, nodes: np.ndarray, differences: np.ndarray,
               differing: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bits, own = self.levels[level]
        for k in range(0, len(codes), PAIRS):
            code, node = codes[k:k + PAIRS], nodes[k:k + PAIRS]
            sums = differences[k:k + PAIRS] + np.bitwise_count((self.codes[code] ^ bits[node]) & own[node])
            near = sums <= differing
            code, node, sums = code[near], node[near], sums[near]
            if level:
                start = self.children[level - 1]
                n = start[node + 1] - start[node]
                child = np.repeat(start[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield from self._below(level - 1, np.repeat(code, n), child, np.repeat(sums, n), differing)
            else:
                yield code[code < node], node[code < node]


def roots(size: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``size`` places, the smallest place that links connect it with."""
    root = np.arange(size)
    for a, b in links:
        while len(a):
            a, b = root[a], root[b]
            a, b = a[a != b], b[a != b]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    return root


def signed(bits: int) -> int:
    return bits - (1 << 64 if bits >> 63 else 0)


def finer(mask: int, parts: int) -> list[int]:
    """``mask`` joined by each of ``parts`` shares of the bits that it lacks."""
    free = [k for k in range(64) if not mask >> k & 1]
    ends = [len(free) * k // parts for k in range(parts + 1)]
    return [mask | sum(1 << k for k in free[a:b]) for a, b in zip(ends, ends[1:])]


def regrouped(codes: DataFrame, masks: list[int], parts: int) -> DataFrame:
    """``codes`` (code, id, mask) in a group for each mask finer than their own: (code, id, mask, shared)."""
    pairs = [(signed(mask), signed(x)) for mask in masks for x in finer(mask, parts)]
    narrower = codes.sparkSession.createDataFrame(pairs, "mask long, finer long")
    return (codes.join(F.broadcast(narrower), "mask")
            .select("code", "id", F.col("finer").alias("mask"), F.col("code").bitwiseAND(F.col("finer")).alias("shared")))


def group_links(groups: DataFrame, differing: int) -> DataFrame:
    """Links (a, b) that connect the same ids as all links within groups (mask, shared) do."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, shared, codes, ids in whole_groups(batches):
            group = np.cumsum(np.append(False, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])))
            index = GrayIndex(codes.view(np.uint64), group)
            root, ids = roots(len(ids), index.links(differing)), ids[index.order]
            linked = root != np.arange(len(root))
            yield pa.record_batch([pa.array(ids[root[linked]]), pa.array(ids[linked])], names=["a", "b"])

    keys = ["mask", "shared"]
    return groups.repartition(*keys).sortWithinPartitions(*keys).select(*keys, "code", "id").mapInArrow(link, "a long, b long")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted rows, about ``BLOCK`` at once; rows with the same first two values stay together."""
    kept: list[list[np.ndarray]] = []
    for batch in batches:
        kept.append([c.to_numpy() for c in batch.columns])
        if sum(len(x[0]) for x in kept) >= BLOCK:
            columns = [np.concatenate(x) for x in zip(*kept)]
            first, second = columns[:2]
            end = np.flatnonzero((first[1:] != first[:-1]) | (second[1:] != second[:-1]))[-1:] + 1
            if len(end):
                yield [c[:end[0]] for c in columns]
                columns = [c[end[0]:] for c in columns]
            kept = [columns]
    if kept:
        yield [np.concatenate(x) for x in zip(*kept)]


def code_links(codes: DataFrame, differing: int) -> DataFrame:
    """Links (a, b) that connect the ids of distinct ``codes`` (code, id) as all close pairs do."""
    parts, masks, found = differing + 1, [0], []
    codes = codes.withColumn("mask", F.lit(0).cast("long"))
    while True:
        groups = stored(regrouped(codes, masks, parts), "fingerprint-groups")
        large = stored(groups.groupBy("mask", "shared").count().where(F.col("count") > LARGEST).drop("count"), "large-groups")
        n = large.count()
        if not n:
            found.append(group_links(groups, differing))
            return functools.reduce(DataFrame.union, found)
        masks = [r.mask % (1 << 64) for r in large.select("mask").distinct().collect()]
        large = F.broadcast(large) if n <= FEW_IDS else large
        found.append(group_links(groups.join(large, ["mask", "shared"], "left_anti"), differing))
        codes = groups.join(large, ["mask", "shared"], "left_semi").select("code", "id", "mask")


def fingerprint_groups(documents: DataFrame, differing: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of all ``documents`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` reachable by links.
    """
    prints = stored(documents.select("doc_id", fingerprint(F.col("text")).alias("code")), "fingerprints")
    codes = stored(prints.groupBy("code").agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("size")), "codes")
    found = components(code_links(codes.where("id IS NOT NULL").select("code", "id"), differing))
    codes = (codes.join(found, codes.id == found.node, "left")
             .select("code", "size", F.coalesce("component", "id").alias("component_id")))
    rows = max(prints.count(), 2 * HEAVY)
    placed = join_entries(prints, codes, ["code"], F.col("size") * HEAVY >= rows, "doc_id")
    return placed.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
                         F.col("entry.component_id").alias("component_id"))


def near_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of the whole corpus, with groups of those that differ in three bits or fewer."""
    return fingerprint_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
