"""Near-duplicate documents: all links with a shingle similarity of 0.8 or more.

The join is exact. It rests on one global order of shingles, rare ones first, which
is cut into fragments; the overlap of two documents is counted in each fragment by
itself and summed per pair.

1. A first pass counts shingles in ``BUCKETS`` hash ranges. The order puts ranges
   with low counts first, so passages that many documents share come last.
2. Documents with equal sets form one class, which goes on as one set.
3. Two sets as similar as asked for must share shingles among the first fifth of each
   (its prefix). Every shingle that occurs in several prefixes names its smallest document
   as leader, and documents with the same leader meet in one group. This puts each possible
   pair into some group and takes no more rows than there are shingles in the prefixes.
4. A group counts the overlaps of its prefixes. Pairs that share too few to be similar part
   there, which splits the group; what stays together is compared again with full sets.
   Overlaps are counted fragment by fragment, as products of small incidence matrices.
   Large groups are dealt out in pairs of blocks of bounded size. A group returns a spanning
   forest of its links, not all of them.
5. Components of all forests and classes give the result.

No pair above the limit is lost, and no row stands for a pair below it. Null and
empty texts have no shingles and link with nothing; repeated rows share a class; an
empty table gives no rows; further columns are ignored by ``near_copies`` and kept by
``drop_near_copies``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm.joins import components, join_entries, only_ids
from revlake.llm.shingles import shingle_sets
from revlake.llm.storage import stored

#: Hash ranges whose shingles are counted, a power of two.
BUCKETS = 1 << 16
#: Shingles whose overlaps are counted at once within a group.
FRAGMENT = 4096
#: Places in a prefix at which its shingles are noted.
MARKS = 16
#: Size of a block of documents; each counts as its shingles, LEAST at least.
BLOCK, LEAST = 1_000_000, 1000
#: A class counts as heavy from one in so many rows on.
HEAVY = 1000


def count_ranges(documents: DataFrame) -> np.ndarray:
    """How many shingles of all documents fall into each hash range."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            own = np.concatenate([np.empty(0, np.uint64), *shingle_sets(batch.column(0))])
            counts += np.bincount((own >> np.uint64(48)).astype(np.int64), minlength=BUCKETS)
        full = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(full), pa.array(counts[full])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in documents.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").sum("n").collect():
        counts[row[0]] = row[1]
    return counts


def ordered(shingles: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Distinct shingles as numbers in the global order; ``place`` is each range's rank."""
    low = np.uint64(48)
    return np.unique(place[(shingles >> low).astype(np.int64)] << low | shingles & np.uint64((1 << 48) - 1))


def linked(overlap: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with this overlap are similar enough."""
    return 100 * overlap >= percent * (a + b - overlap)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each pair of sets shares, summed over fragments of their order."""
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), seen > 1
    if len(sets) == 2:
        return np.full((2, 2), np.count_nonzero(shared))
    token, owner = np.cumsum(shared)[token[shared[token]]] - 1, owner[shared[token]]
    by_token = np.argsort(token, kind="stable")
    token, owner = token[by_token], owner[by_token]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), FRAGMENT):
        a, b = np.searchsorted(token, [low, low + FRAGMENT])
        part = np.zeros((len(sets), min(FRAGMENT, int(shared.sum()) - low)), np.float32)
        part[owner[a:b], token[a:b] - low] = 1
        total += part @ part.T
    return total


def forest(close: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links (root, member) that join the same members as all links of a square matrix do."""
    left = np.ones(len(close), bool)
    for root in range(len(close)):
        edge = [root] if left[root] else []
        left[root] = False
        while edge:
            near = np.flatnonzero(close[edge.pop()] & left)
            left[near] = False
            edge += near.tolist()
            yield from ((root, k) for k in near.tolist())


def prefix_size(n: np.ndarray, percent: int) -> np.ndarray:
    return n + (percent * -n // 100) + 1


def may_link(shared: np.ndarray, sizes: np.ndarray, marks: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets can be similar enough, given how many prefix shingles they share.

    Up to the end of the shorter-reaching prefix, two sets have nothing in common but what
    their prefixes share. ``marks`` are evenly spread shingles of each prefix and its last
    one; they tell how many shingles a prefix has, at least, up to the end of another.
    """
    size, ends = prefix_size(sizes, percent), marks[:, -1]
    passed = np.stack([np.searchsorted(own[:-1], ends, side="left") for own in marks])
    count = np.where(passed > 0, (passed - 1) * size[:, None] // MARKS + 1, 0)
    count = np.where(ends[None, :] >= ends[:, None], size[:, None], count)
    left = sizes[:, None] - count
    return (shared > 0) & ((100 + percent) * (shared + np.minimum(left, left.T)) >= percent * (sizes[:, None] + sizes[None, :]))


def set_classes(documents: DataFrame, place: np.ndarray, percent: int) -> DataFrame:
    """Every document's number of shingles, a key of its set, and the set's prefix."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                sizes, keys, prefixes, marks = [], [], [], []
                for shingles in shingle_sets(batch.column(1)):
                    own = ordered(shingles, place)
                    prefix = own[:prefix_size(len(own), percent) if len(own) else 0]
                    at = np.append(np.arange(MARKS) * len(prefix) // MARKS, len(prefix) - 1)
                    marks.append((prefix[at] >> np.uint64(1)).astype(np.int64) if len(own) else np.zeros(len(at), np.int64))
                    sizes.append(len(own))
                    keys.append(int((own * (own >> np.uint64(7) | np.uint64(1))).sum().view(np.int64)))
                    prefixes.append(prefix.view(np.int64))
                firsts = [int(p[0]) if len(p) else 0 for p in prefixes]
                ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
                yield pa.record_batch(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(firsts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int64), *prefixes]))),
                     pa.array(marks, pa.list_(pa.int64()))],
                    names=["doc_id", "n_shingles", "key", "first", "prefix", "marks"])

    return documents.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, key long, first long, prefix array<long>, marks array<long>")


def shared_prefixes(postings: DataFrame) -> DataFrame:
    """Of sorted rows (shingle, doc_id), those whose shingle occurs again, with its first document as leader."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader, alone = None, 0, False
        for batch in batches:
            if not len(batch):
                continue
            shingle, doc = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            new = np.append(last is None or shingle[0] != last, shingle[1:] != shingle[:-1])
            at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            leaders = np.where(at < 0, leader, doc[at])
            out = ~new | np.append(~new[1:], False)
            rows = [shingle[out], leaders[out], doc[out]]
            if alone and not new[0]:  # the leader came last in the batch before
                rows = [np.append(x, y) for x, y in zip(rows, (last, leader, leader))]
            last, leader, alone = shingle[-1], leaders[-1], bool(new[-1])
            yield pa.record_batch([pa.array(x, pa.int64()) for x in rows], names=["shingle", "leader", "doc_id"])

    return postings.select("shingle", "doc_id").mapInArrow(lead, "shingle long, leader long, doc_id long")


def link_groups(groups: DataFrame, percent: int, full: bool) -> DataFrame:
    """Links within groups: rows (leader, i, j, part, doc_id, n, shingles, marks) in, (leader, i, j, part, doc_id) out.

    ``part`` becomes the first document of those that links join; single documents drop
    out. ``full`` says whether ``shingles`` are whole sets or the shared part of prefixes; only
    the latter need ``marks``.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sizes, sets, marks = None, [], [], [], []
        found: list[tuple] = []

        def close_group() -> None:
            if len(ids) > 1:
                n = np.array(sizes)
                shared, roots = overlaps(sets), set()
                close = linked(shared, n[:, None], n[None, :], percent) if full else may_link(shared, n, np.array(marks), percent)
                for a, b in forest(close):
                    found.extend((*key[:3], ids[a], ids[k]) for k in ((b,) if a in roots else (a, b)))
                    roots.add(a)

        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                for *own, doc_id, n, shingles, mark in zip(*(c.to_pylist() for c in batch.columns)):
                    if own != key:
                        close_group()
                        key, ids, sizes, sets, marks = own, [], [], [], []
                    ids.append(doc_id)
                    sizes.append(n)
                    marks.append(mark)
                    sets.append(np.frombuffer(shingles, np.uint64) if full else np.array(shingles, np.int64))
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], names=columns)
                found.clear()
        close_group()
        if found:
            yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], names=columns)

    columns = ["leader", "i", "j", "part", "doc_id"]
    keys = columns[:4]
    return (groups.repartition(*keys).sortWithinPartitions(*keys).select(*columns, "n", "shingles", "marks")
            .mapInArrow(link, "leader long, i long, j long, part long, doc_id long"))


def one_of_each(groups: DataFrame) -> DataFrame:
    """``groups`` (leader, i, j, part, doc_id) without those whose members form another group as well.

    Near copies share many shingles, whose leaders differ, and so meet again and again.
    """
    keys = ["leader", "i", "j", "part"]
    members = [F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members")]
    chosen = (groups.groupBy(*keys).agg(*members).groupBy("first", "size", "members")
              .agg(F.min(F.struct(*keys)).alias("group")).select("group.*"))
    return groups.join(chosen, keys, "left_semi")


def near_copies(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` reachable by links.

    Documents link when their shared shingles make up ``percent`` of all theirs.
    """
    counts = count_ranges(documents)
    place = np.empty(BUCKETS, np.uint64)
    place[np.argsort(counts, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    described = stored(set_classes(documents, place, percent), "shingle-sets")
    same = ["n_shingles", "key", "first"]
    classes = stored(described.where("n_shingles > 0").groupBy(*same)
                     .agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("size")), "classes")

    postings = (only_ids(described.select("doc_id", "prefix"), classes.select(F.col("class_id").alias("doc_id")))
                .select(F.explode("prefix").alias("shingle"), "doc_id")
                .repartition("shingle").sortWithinPartitions("shingle", "doc_id"))
    shared = stored(shared_prefixes(postings), "shared-prefixes")
    prefixes = stored(shared.groupBy("doc_id").agg(F.collect_list("shingle").alias("shingles"))
                      .join(classes.select(F.col("class_id").alias("doc_id"), F.col("n_shingles").alias("n")), "doc_id")
                      .join(described.select("doc_id", "marks"), "doc_id"), "prefixes")
    sizes = classes.select(F.col("class_id").alias("doc_id"), F.col("n_shingles").alias("n"))
    members = shared.select("leader", "doc_id").distinct().join(sizes, "doc_id")
    weights = members.groupBy("leader").agg(F.ceil(F.sum(F.greatest("n", F.lit(LEAST))) / BLOCK).alias("blocks"))
    # A group of several blocks meets as all pairs of two blocks. Prefixes join last, so they move once.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("blocks", F.lit(2)) - 1))
    dealt = (members.select("leader", "doc_id").join(weights, "leader")
             .withColumn("own", F.when(F.col("blocks") > 1, block).otherwise(0))
             .withColumn("other", other).where("own <> other")
             .select("leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     F.lit(0).cast("long").alias("part"), "doc_id")
             .join(prefixes, "doc_id"))
    likely = stored(one_of_each(stored(link_groups(dealt, percent, full=False), "likely-groups")), "distinct-groups")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(k, 1000) for k in range(0, len(whole), 1000)):
                sets = [ordered(x, place) for x in shingle_sets(batch.column(1))]
                yield pa.record_batch([batch.column(0), pa.array([len(x) for x in sets], pa.int64()),
                                       pa.array([x.tobytes() for x in sets], pa.binary())], names=["doc_id", "n", "shingles"])

    sets = stored(only_ids(documents.select("doc_id", "text"), likely.select("doc_id").distinct())
                  .mapInArrow(shingles, "doc_id long, n long, shingles binary"), "candidate-sets")
    links = link_groups(likely.join(sets, "doc_id").withColumn("marks", F.lit(None)), percent, full=True)
    found = components(links.select(F.col("part").alias("a"), F.col("doc_id").alias("b")))

    classes = (classes.join(found, classes.class_id == found.node, "left")
               .select(*same, "size", F.coalesce("component", "class_id").alias("component_id")))
    rows = max(described.count(), 2 * HEAVY)
    placed = join_entries(described.select("doc_id", *same), classes, same, F.col("size") * HEAVY >= rows, "doc_id")
    return placed.select("doc_id", "n_shingles", F.coalesce("entry.component_id", "doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with only the first document of every component; all columns kept."""
    kept = stored(near_copies(documents, percent).where("doc_id = component_id").select("doc_id"), "kept")
    return only_ids(documents, kept).select(documents.columns)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups over the whole corpus."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
