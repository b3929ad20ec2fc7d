"""Ranked lexical search: the documents that best match each of a set of texts.

Documents are scored by the terms that they share with an item, in the manner of BM25: rare
terms count more, further occurrences of a term less and less, and long documents less than
short ones. All sums are in 64-bit integers, so ties are exact. The search is exact too:

1. A pass over the documents counts the terms of whole texts and keeps, for each document,
   only those that some item holds.
2. A task builds a tree of its documents. Terms are put in order of their frequency, so
   documents that begin with the same terms share a path. Each node knows, for every term, the
   highest count in any document below it, and the least weight of length.
3. These bound the score of all documents below a node. Each item goes through the tree depth
   first, best branch first, and leaves out every branch that can't beat its k-th best document.
4. The best of all tasks are merged.

Items are a stated set of texts. They are read in blocks of bounded size, each with a pass of its
own, so that a task needs the terms of one block only.

Terms are runs of anything but ASCII characters that aren't letters or digits, with A-Z in lower
case. Null texts and texts without terms match nothing; neither do items without terms. Texts
are read whole, however long. Repeated documents rank side by side, ties going to the smaller
``doc_id``; repeated items each get rows if their ``item_id`` differs, which has to be unique.
Documents without a ``doc_id`` are counted but not ranked. Empty tables give no rows; further
columns are ignored.
"""

from __future__ import annotations

import functools
import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlake.llm.storage import stored

#: What each byte becomes before a text is split: lower case for A-Z, a blank for other ASCII signs.
PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
#: Documents below which a branch isn't split further.
TWIG = 32
#: Bytes of items that are looked for in one pass, about.
ITEM_BYTES = 200_000
#: Documents in a tree, at most, and what they and the number of terms may multiply to.
DOCUMENTS, CELLS = 10_000, 200_000_000


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(PLAIN).split()


def saturated(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds for each unit of its weight; grows with ``tf`` and shrinks with ``m``."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


class TermTree:
    """Documents under paths of their terms, with bounds for whole branches.

    ``terms`` and ``counts`` hold each document's terms, in ascending order, and how often they
    occur; ``ends`` says where each document's end, ``m`` is its weight of length, and ``size``
    the number of terms there are. Every document has a term.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, ends: np.ndarray, terms: np.ndarray, counts: np.ndarray, size: int):
        paths = [terms[a:b].astype(">u4").tobytes() for a, b in zip(np.append(0, ends), ends)]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        paths = [paths[k] for k in order]
        self.ids, self.m = ids[order], m[order]
        n = np.diff(ends, prepend=0)
        at = np.repeat((ends - n)[order] - np.cumsum(n[order]) + n[order], n[order]) + np.arange(len(terms))
        self.start = np.append(0, np.cumsum(n[order]))
        doc = np.repeat(np.arange(len(ids)), n[order])
        self.terms, counts = terms[at], counts[at]
        self.gains = saturated(counts, self.m[doc])
        self.children: list[list[int]] = []
        self.span: list[tuple[int, int]] = []
        self._grow(paths)
        twigs = [k for k, below in enumerate(self.children) if not below]
        twig_of = np.empty(len(ids), np.int64)
        for k in twigs:
            twig_of[slice(*self.span[k])] = k
        most = np.zeros((len(self.span), size), np.int32)
        least = np.full(len(self.span), np.iinfo(np.int64).max)
        np.maximum.at(most, (twig_of[doc], self.terms), counts)
        np.minimum.at(least, twig_of, self.m)
        for k in reversed(range(len(self.span))):
            if self.children[k]:
                most[k] = most[self.children[k]].max(axis=0)
                least[k] = least[self.children[k]].min()
        #: The most that each term can add to any document below a node.
        self.bounds = np.stack([saturated(row.astype(np.int64), m).astype(np.int32) for row, m in zip(most, least)])

    def _grow(self, paths: list[bytes]) -> None:
        """Split all documents into branches, from the root down."""
        self.span.append((0, len(paths)))
        self.children.append([])
        for node, (start, end) in enumerate(self.span):  # grows while it is read
            if end - start <= TWIG or paths[start] == paths[end - 1]:
                continue
            first, last, shared = paths[start], paths[end - 1], 0
            while first[shared:shared + 4] == last[shared:shared + 4]:
                shared += 4
            cut, at = [start], start
            while at < end:
                step = paths[at][shared:shared + 4]
                low, high = at, end
                while high - low > 1:  # the last document with this step
                    middle = (low + high) // 2
                    low, high = (middle, high) if paths[middle][shared:shared + 4] == step else (low, middle)
                at = high
                # Steps with few documents share a twig.
                if at == end or at - cut[-1] >= TWIG:
                    cut.append(at)
            if len(cut) == 2:
                cut = [start, (start + end) // 2, end]
            self.children[node] = list(range(len(self.span), len(self.span) + len(cut) - 1))
            self.span += zip(cut, cut[1:])
            self.children += [[] for _ in cut[1:]]

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, found: list[tuple[int, int]]) -> None:
        """Add to ``found``, a heap of the ``k`` best (score, -doc_id), what beats it."""
        open_, weight = [(0, 0)], np.zeros(self.bounds.shape[1], np.int64)
        weight[terms] = weights
        while open_:
            bound, node = open_.pop()
            least = found[0][0] if len(found) == k else 1
            if node and -bound < least:
                continue
            if below := self.children[node]:
                bounds = self.bounds[below][:, terms] @ weights
                open_ += sorted(((-b, c) for b, c in zip(bounds.tolist(), below) if b >= least), reverse=True)
                continue
            first, last = self.span[node]
            start = self.start[first:last + 1]
            own = slice(start[0], start[-1])
            scores = np.add.reduceat(weight[self.terms[own]] * self.gains[own], start[:-1] - start[0])
            for at in np.flatnonzero(scores >= least).tolist():
                hit = int(scores[at]), -int(self.ids[first + at])
                if len(found) < k:
                    heapq.heappush(found, hit)
                elif hit > found[0]:
                    heapq.heapreplace(found, hit)


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """Items (item_id, terms) in blocks of bounded size."""
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // ITEM_BYTES)
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        yield [(item_id, terms_of(text)) for item_id, text in own]


def term_counts(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """How many terms each document has (``n``), and its counts of those in ``numbers``; none without terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {"doc_id": [], "n": [], "terms": [], "counts": []}
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if words := terms_of(text.as_py()):
                    own = Counter(map(numbers.get, words))
                    own.pop(None, None)
                    for name, value in zip(found, (doc_id, len(words), list(own), list(own.values()))):
                        found[name].append(value)
            types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())
            yield pa.record_batch([pa.array(x, t) for x, t in zip(found.values(), types)], names=list(found))

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


def document_counts(counted: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each of ``size`` terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        yield pa.record_batch([pa.array(np.arange(size)), pa.array(total)], names=["term", "n"])

    total = np.zeros(size, np.int64)
    for term, n in counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").sum("n").collect():
        total[term] = n
    return total


def ranked_block(documents: DataFrame, items: list[tuple], k: int) -> DataFrame:
    """The ``k`` best documents for each of ``items``, from every task: (item_id, doc_id, score)."""
    numbers = {term: n for n, term in enumerate(sorted({term for _, terms in items for term in terms}))}
    size = len(numbers)
    counted = stored(term_counts(documents, numbers), "term-counts")
    documents_n, terms_n = counted.agg(F.count(F.lit(1)), F.sum("n")).first()
    holding = document_counts(counted, size)
    weight = np.array([math.floor(1000 * math.log((2 * documents_n + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    place = np.empty(size, np.int64)
    place[np.argsort(-holding, kind="stable")] = np.arange(size)
    asked = []
    for item_id, terms in items:
        own = Counter(numbers[term] for term in terms)
        number = np.array(list(own), np.int64)
        asked.append((item_id, place[number], weight[number] * np.array(list(own.values()), np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple[int, int]]] = [[] for _ in asked]
        for ids, lengths, terms, counts in _document_blocks(batches, min(DOCUMENTS, CELLS // size)):
            ends = np.cumsum(pc.list_value_length(terms).to_numpy())
            terms, counts = place[terms.flatten().to_numpy()], counts.flatten().to_numpy()
            order = np.lexsort((terms, np.repeat(np.arange(len(ids)), np.diff(ends, prepend=0))))
            m = 100 - 75 + 75 * lengths.to_numpy() * documents_n // terms_n
            tree = TermTree(ids.to_numpy(), m, ends, terms[order], counts[order].astype(np.int64), size)
            for (_, own, weights), best in zip(asked, found):
                if len(own):
                    tree.best(own, weights, k, best)
        rows = [(item_id, -doc_id, score) for (item_id, *_), best in zip(asked, found) for score, doc_id in best]
        yield pa.record_batch([pa.array([r[c] for r in rows], pa.int64()) for c in range(3)], names=["item_id", "doc_id", "score"])

    known = counted.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
    return known.select("doc_id", "n", "terms", "counts").mapInArrow(search, "item_id long, doc_id long, score long")


def _document_blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[list[pa.Array]]:
    """Columns of ``batches``, at most ``rows`` rows at once."""
    kept, n = [], 0
    for whole in batches:
        for batch in (whole.slice(k, rows) for k in range(0, len(whole), rows)):
            if n + len(batch) > rows:
                yield [pa.concat_arrays(x) for x in zip(*(b.columns for b in kept))]
                kept, n = [], 0
            kept.append(batch)
            n += len(batch)
    if n:
        yield [pa.concat_arrays(x) for x in zip(*(b.columns for b in kept))]


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``documents`` (doc_id, text) for each of ``items`` (item_id, text).

    Columns: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``, which is above 0.
    """
    nothing = documents.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    found = functools.reduce(DataFrame.union, (ranked_block(documents, block, k) for block in item_blocks(items)
                                               if any(terms for _, terms in block)), nothing)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents of the corpus that best match each benchmark item."""
    return ranked_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
