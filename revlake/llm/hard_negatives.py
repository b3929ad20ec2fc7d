"""Hard negatives for contrastive training: unlike rows that score nearly as high as a positive.

Each anchor looks for its best partners of the same label, its positives. For each of them it
then looks for the best rows of other labels whose score lies between two shares of the
positive's. Both searches are exact and prune by length and by coordinate:

1. Rows are sorted by label and length and cut into blocks. An anchor goes to a block only if
   the block has rows of a fitting label that are long enough for the least score it asks for.
2. A block is cut into buckets of similar length. With the least score that still counts, a
   bucket's length gives the widest angle that a row may have to the anchor.
3. That angle leaves a range of values for each coordinate. The anchor's strongest coordinates,
   its focus, are looked up in the bucket's sorted lists, and the rows found in all ranges are
   scored in full. The scores found raise the least score for the next bucket.

Components are turned into integers, floor(256 * x), so scores are exact; they must fit 64
bits. Ties go to the smaller ``vec_id``, which has to be unique. Rows whose id, label or vector is
null, or whose vector is empty or holds a null or non-finite component, take no part; vectors
of different length don't meet. An anchor without positives, or a positive without negatives,
gives no rows, as does an empty table; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.llm.storage import stored

SCALE = 256
#: Rows in a block, and anchors that meet it at once, about.
ROWS, ANCHORS = 20_000, 20_000
#: Coordinates whose ranges are looked up, and rows that give the first least score.
FOCUS, FIRST = 4, 64
#: The shortest row of a bucket has this share of the longest one's length, at least.
SIMILAR = 0.9
#: Allowance for rounding in the ranges of values.
SLACK = 1e-6
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


class Bucket:
    """Vectors of similar length, and for each coordinate their directions in ascending order."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.vectors, self.longest, self.shortest = rows, vectors, lengths.max(), lengths.min()
        self.direction = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.direction, axis=0)
        self.sorted = np.take_along_axis(self.direction, self.order, axis=0)

    def strongest(self, query: np.ndarray) -> np.ndarray:
        """Some rows that are likely to score high."""
        focus = np.abs(query).argmax()
        return self.order[-FIRST:, focus] if query[focus] > 0 else self.order[:FIRST, focus]

    def feasible(self, query: np.ndarray, length: float, least: int) -> np.ndarray:
        """Rows that may score ``least`` or more; no such row is missing."""
        reach = length * (self.longest if least > 0 else self.shortest)
        if reach <= 0 or least <= -reach:
            return np.arange(len(self.rows) if least <= 0 else 0)
        if least > reach * (1 + SLACK):
            return np.arange(0)
        focus = np.argsort(-np.abs(query))[:FOCUS]
        own, widest = np.arccos(np.clip(query[focus] / length, -1, 1)), np.arccos(min(1.0, least / reach))
        low, high = np.cos(np.minimum(np.pi, own + widest)) - SLACK, np.cos(np.maximum(0, own - widest)) + SLACK
        ends = [(np.searchsorted(self.sorted[:, f], a), np.searchsorted(self.sorted[:, f], b, side="right"))
                for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda k: ends[k][1] - ends[k][0])
        rows = self.order[slice(*ends[first]), focus[first]]
        for k, f in enumerate(focus):
            if k != first:
                value = self.direction[rows, f]
                rows = rows[(value >= low[k]) & (value <= high[k])]
        return rows


class Block:
    """The rows of a block in buckets, the longest first."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        order, start = np.argsort(-lengths, kind="stable"), 0
        self.buckets = []
        while start < len(order):
            end = start + int(np.count_nonzero(lengths[order[start:]] >= SIMILAR * lengths[order[start]]))
            rows = order[start:end]
            self.buckets.append(Bucket(rows, vectors[rows], lengths[rows]))
            start = end

    def best(self, own: int, label: int, same: bool, query: np.ndarray, windows: list[tuple[int, int]],
             k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each window (low, high) of scores, ids and scores of the ``k`` best rows in it."""
        length = float(np.sqrt((query.astype(np.float64) ** 2).sum()))

        def scored(bucket: Bucket, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            rows = bucket.rows[at]
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own)
            return self.ids[rows[fits]], bucket.vectors[at[fits]] @ query

        def least(scores: np.ndarray) -> int:
            ends = []
            for low, high in windows:
                inside = scores[(scores >= low) & (scores <= high)]
                ends.append(int(np.partition(inside, -k)[-k]) if len(inside) >= k else low)
            return min(ends)

        bound = least(scored(self.buckets[0], self.buckets[0].strongest(query))[1])
        ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        for bucket in self.buckets:
            more, values = scored(bucket, bucket.feasible(query, length, bound))
            ids, scores = np.append(ids, more), np.append(scores, values)
            bound = max(bound, least(scores))
        for low, high in windows:
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            top = inside[np.lexsort((ids[inside], -scores[inside]))[:k]]
            yield ids[top], scores[top]


def scaled(embedding: Column) -> Column:
    """Components as integers; null where the vector takes no part."""
    real = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(real & (F.size(embedding) > 0), F.transform(embedding, lambda x: F.floor(SCALE * x.cast("double"))))


def best_partners(anchors: DataFrame, rows: DataFrame, same: bool, k: int) -> DataFrame:
    """The ``k`` best partners of ``anchors`` in each of their ``windows``: (anchor_id, window, vec_id, score).

    ``same`` says whether partners have the anchor's label or any other one.
    """
    blocks = rows.groupBy("block", "size").agg(F.min("label").alias("first"), F.max("label").alias("last"),
                                               F.max("length").alias("longest"))
    label, least = F.col("label"), F.array_min(F.transform("windows", lambda w: w["low"]))
    fits = label.between(F.col("first"), F.col("last")) if same else (label != F.col("first")) | (label != F.col("last"))
    parts = -(-anchors.count() // ANCHORS) or 1
    # One row for every ROWS vectors; anchors are a stated set that meets all fitting blocks.
    asking = (anchors.join(blocks, ["size"]).where(fits & (F.col("length") * F.col("longest") * (1 + SLACK) >= least))
              .select("block", "size", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), "vec_id", "label", "vector", "windows"))
    # Aliases tell these columns from the anchors', which come from the same rows.
    offered = (rows.select([F.col(c).alias(c) for c in ("block", "size", "vec_id", "label", "vector")])
               .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))

    def search(asking: pa.Table, offered: pa.Table) -> pa.Table:
        found = {"anchor_id": [], "window": [], "vec_id": [], "score": []}
        if len(asking) and len(offered):
            matrix = lambda table: table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            block = Block(offered["vec_id"].to_numpy(), offered["label"].to_numpy(), matrix(offered))
            for own, label, query, windows in zip(asking["vec_id"].to_pylist(), asking["label"].to_pylist(), matrix(asking),
                                                  asking["windows"].to_pylist()):
                ends = [(w["low"], w["high"]) for w in windows]
                for window, (ids, scores) in zip(windows, block.best(own, label, same, query, ends, k)):
                    found["anchor_id"] += [own] * len(ids)
                    found["window"] += [window["id"]] * len(ids)
                    found["vec_id"] += ids.tolist()
                    found["score"] += scores.tolist()
        return pa.table({name: pa.array(x, pa.int64()) for name, x in found.items()})

    keys = ["block", "size", "part"]
    found = (asking.groupBy(*keys).cogroup(offered.groupBy(*keys))
             .applyInArrow(search, "anchor_id long, window long, vec_id long, score long"))
    best_first = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low: int = 50, high: int = 95) -> DataFrame:
    """Negatives for every anchor among ``vectors`` (vec_id, embedding, label) and each of its positives.

    A negative scores ``low`` to ``high`` percent of the positive. Columns: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = (vectors.select("vec_id", "label", scaled(F.col("embedding")).alias("vector"), is_anchor.alias("asks"))
            .where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
            .withColumns({"size": F.size("vector"),
                          "length": F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))}))
    blocks = -(-vectors.count() // ROWS) or 1
    rows = stored(rows.repartitionByRange(blocks, "size", "label", F.desc("length"), "vec_id")
                  .withColumn("block", F.spark_partition_id()), "vectors")
    anchors = rows.where("asks").drop("block", "asks")

    def window(*ends: Column) -> Column:
        return F.struct(*[x.cast("long").alias(name) for x, name in zip(ends, ("id", "low", "high"))])

    whole = F.array(window(F.lit(0), F.lit(LOWEST), F.lit(HIGHEST)))
    liked = stored(best_partners(anchors.withColumn("windows", whole), rows, True, positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    score = F.col("positive_score")
    near = window(F.col("positive_id"), F.expr(f"({low} * positive_score + 99) div 100"), F.expr(f"({high} * positive_score) div 100"))
    # No score lies between two shares of a negative one.
    windows = liked.where(score >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(near).alias("windows"))
    found = best_partners(anchors.join(windows, "vec_id"), rows, False, negatives)
    return (found.select("anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
                         F.col("score").alias("negative_score"))
            .join(liked, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
