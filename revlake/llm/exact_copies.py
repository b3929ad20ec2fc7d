"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are identical after each run of ASCII white space is
replaced by one blank. The index holds one entry for each distinct text, under a
64-bit hash. Its directory maps the leading bits of the hash to buckets: it starts
with a single bucket and doubles while a bucket holds more keys than its capacity, so
buckets stay small and only crowded ranges get deeper. A bucket is one Parquet file and
covers one range of hash values.

The directory comes first, from counts of the keys. Then every text goes to the task that
owns its bucket, and texts with the same hash are compared there: those that differ form a
chain of separate entries, told apart by their SHA-256 digest. A hash that holds
more than one in ``HEAVY`` rows has its rows dealt to several tasks, whose entries are merged
before they are written. To mark the rows, the entries of the commonest texts are joined
without a shuffle and all others by key.

Null counts as the empty text, and empty texts are copies of each other. Texts of any length
are compared whole. An empty table gives no rows; further columns are kept by ``drop_copies``
and ignored by ``copies``.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.llm.joins import join_entries, only_ids
from revlake.llm.storage import new_folder, stored

#: What ``exact_copies`` returns, over a table ``documents``.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM texts
WINDOW same AS (PARTITION BY text)
"""

#: Keys that a bucket may hold before it splits.
CAPACITY = 4000
#: Leading bits that tell buckets apart at most, so that the directory stays small; with more
#: texts than ``CAPACITY`` times 2 to this power, buckets grow instead.
MOST_BITS = 16
#: A text or hash counts as heavy from one in so many rows on; so there are no more than that.
HEAVY = 1000
#: A run of white space that isn't a single blank already.
RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), RUNS, " ")


def leading_bits(key: Column, depth: int) -> Column:
    """The first ``depth`` bits of a 64-bit hash as a number."""
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def directory(keys: DataFrame, capacity: int = CAPACITY) -> bytes:
    """The bucket depth of every slot, for a table of distinct keys.

    A key's slot is given by as many leading bits as the directory has doubled; its bucket is
    shared by all slots that agree in the first bits, as many as the bucket is deep.
    """
    counts = keys.groupBy(leading_bits(F.col("key"), MOST_BITS).alias("bits")).count().collect()
    depths = [0]
    for depth in range(MOST_BITS):
        sizes = Counter()
        for bits, count in counts:
            sizes[bits >> (MOST_BITS - depth)] += count
        crowded = {slot for slot, own in enumerate(depths) if own == depth and sizes[slot] > capacity}
        if not crowded:
            break
        depths = [own + (slot in crowded) for slot, own in enumerate(depths) for _ in range(2)]
    return bytes(depths)


def bucket_of(key: Column, depths: bytes) -> Column:
    """The bucket that a key belongs to: its leading bits, as many as it is deep, after a 1."""
    bits = len(depths).bit_length() - 1
    slot = leading_bits(key, bits)
    depth = F.ascii(F.substring(F.lit(depths), (slot + 1).cast("int"), F.lit(1)).cast("string"))
    return (F.call_function("shiftleft", F.lit(1).cast("long"), depth)
            + F.call_function("shiftrightunsigned", slot, F.lit(bits) - depth))


def text_keys(documents: DataFrame) -> DataFrame:
    """``doc_id``, hash and digest of every document's normalised text, stored."""
    text = normalised(F.col("text"))
    return stored(documents.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256")),
                  "text-keys")


def build_index(documents: DataFrame, capacity: int = CAPACITY, keys: DataFrame | None = None) -> DataFrame:
    """One entry for each distinct text: bucket, key, text_sha256, keep_id and group_size.

    ``keys`` are the ``text_keys`` of the documents, if the caller has them already.
    """
    spark = documents.sparkSession
    counts = stored((text_keys(documents) if keys is None else keys).groupBy("key").agg(F.count(F.lit(1)).alias("n")), "key-counts")
    depths, rows = directory(counts, capacity), counts.agg(F.sum("n")).first()[0] or 0
    heavy = counts.where(F.col("n") * HEAVY >= max(rows, HEAVY * capacity)).select(
        "key", F.ceil(F.col("n") / capacity).alias("shares"))
    text = documents.select("doc_id", normalised(F.col("text")).alias("text")).withColumn("key", F.xxhash64("text"))
    share = F.coalesce(F.pmod(F.xxhash64("doc_id"), F.col("shares")), F.lit(0))
    owned = (text.join(F.broadcast(heavy), "key", "left")
             .select(bucket_of(F.col("key"), depths).alias("bucket"), share.alias("share"), "key", "text", "doc_id")
             .repartition("bucket", "share"))
    # Rows lie with their owners now, so grouping whole texts moves none of them.
    entries = (owned.groupBy("bucket", "share", "key", "text")
               .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
               .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    merged = (entries.repartition("bucket").groupBy("bucket", "key", "text_sha256")
              .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    folder = new_folder(spark, "text-index")
    merged.write.partitionBy("bucket").parquet(folder)
    return spark.read.schema("key long, text_sha256 string, keep_id long, group_size long, bucket long").parquet(folder)


def copies(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Every document with the copy that stays, the one with the smallest ``doc_id``.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (of the normalised text).
    """
    keys = text_keys(documents)
    index = build_index(documents, capacity, keys).drop("bucket")
    # At most HEAVY entries can each hold one in HEAVY rows.
    heavy = F.col("group_size") * HEAVY >= F.lit(max(keys.count(), 2 * HEAVY))
    found = join_entries(keys, index, ["key", "text_sha256"], heavy, "doc_id")
    return found.select("doc_id", "entry.keep_id", "entry.group_size",
                        (F.col("doc_id") == F.col("entry.keep_id")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``documents`` without the copies that don't stay; all columns kept."""
    index = build_index(documents, capacity)
    return only_ids(documents, index.select(F.col("keep_id").alias("doc_id"))).select(documents.columns)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal texts over the whole corpus: which row stays, and how many there are."""
    return copies(spark.read.parquet(f"{sf_dir}/documents.parquet"))
