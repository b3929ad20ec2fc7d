"""Exact top-k search by inner product, with the threshold algorithm.

Vectors are dealt into blocks, and every block of queries meets every block of
candidates. A block keeps one sorted list per dimension. A query reads all lists in
step, from the end that its own component favours, and scores each vector it meets in
full. The components at the reading depth bound the score of everything not met yet:
as soon as that bound is below the k-th best score, no other vector can enter the
result and the query stops. The best of all blocks are merged at the end.

Components are turned into integers, floor(1024 * x), so scores are exact; they must
fit 64 bits. Ties go to the smaller ``vec_id``. Vectors that are null, empty or hold a
null or non-finite component take no part; vectors of different length don't meet; a
query without partners gives no rows, as does an empty table; further columns are
ignored. ``vec_id`` has to be unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
#: Vectors in a block of queries and in one of candidates, about.
QUERIES, CANDIDATES = 4_000, 20_000
#: Depth at which the lists are first looked at; it doubles from there.
FIRST_DEPTH = 32


class SortedLists:
    """The vectors of a block, and each dimension's vectors in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors but ``own``, best first."""
        n, up, down = len(self.ids), np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        met = self.ids == own
        rows, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, FIRST_DEPTH
        while depth < n:
            end = min(n, depth + step)
            new = np.zeros(n, bool)
            new[self.order[n - end:n - depth, up]] = True
            new[self.order[depth:end, down]] = True
            if not len(up) and not len(down):
                new[:], end = True, n
            new = np.flatnonzero(new & ~met)
            met[new] = True
            rows = np.concatenate([rows, new])
            scores = np.concatenate([scores, self.vectors[new] @ query])
            top = np.lexsort((rows, -scores))[:k]
            rows, scores, depth, step = rows[top], scores[top], end, 2 * step
            if depth < n and len(rows) == k:
                bound = self.values[n - depth - 1, up] @ query[up] + self.values[depth, down] @ query[down]
                if bound < scores[-1]:
                    break
        return self.ids[rows], scores


def integers(embedding: Column) -> Column:
    """Components as integers; null where the vector takes no part."""
    real = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(real & (F.size(embedding) > 0), F.transform(embedding, lambda x: F.floor(SCALE * x.cast("double"))))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """For each query among ``vectors`` (vec_id, embedding), its ``k`` best other vectors.

    Columns: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    rows = (vectors.select("vec_id", integers(F.col("embedding")).alias("vector"), is_query.alias("asks"))
            .where("vector IS NOT NULL").withColumn("length", F.size("vector")))
    size = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, query_blocks = -(-size.all // CANDIDATES) or 1, -(-size.asking // QUERIES) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    candidates = rows.select("vec_id", "vector", "length", block(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.where("asks").select("vec_id", "vector", "length", every(blocks).alias("block"),
                                        block(query_blocks).alias("query_block"))

    def search(asking: pa.Table, others: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(asking) and len(others):
            ids, matrix, query_ids, query_matrix = (
                x for table in (others, asking) for x in (
                    table["vec_id"].to_numpy(),
                    table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)))
            lists = SortedLists(ids, matrix)
            for own, query in zip(query_ids.tolist(), query_matrix):
                best, scores = lists.best(own, query, k)
                found["query_id"] += [own] * len(best)
                found["vec_id"] += best.tolist()
                found["score"] += scores.tolist()
        return pa.table({name: pa.array(x, pa.int64()) for name, x in found.items()})

    keys = ["length", "block", "query_block"]
    found = (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
             .applyInArrow(search, "query_id long, vec_id long, score long"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best partners of every hundredth embedding, among all embeddings."""
    return top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
