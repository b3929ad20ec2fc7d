"""Joins and components that stay even when one key holds much of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.storage import stored

#: Ids that take about 30 MB as a broadcast table.
FEW_IDS = 1_000_000


def join_entries(rows: DataFrame, entries: DataFrame, keys: list[str], heavy: Column, spread_by: str) -> DataFrame:
    """Left-join a lookup table of distinct keys to rows that may pile up on a few of them.

    ``heavy`` marks the entries with many rows; the caller makes sure that there are
    at most a fixed number of them. They are broadcast, so their rows aren't moved;
    all other rows are joined by key. The entry's other columns come as struct
    ``entry``. ``spread_by`` names a column with varied values.
    """
    entry = F.struct(*[c for c in entries.columns if c not in keys])
    few = entries.where(heavy).select(*keys, entry.alias("_heavy"))
    rest = entries.where(~heavy).select(F.struct(*keys).alias("_key"), F.lit(0).cast("long").alias("_spread"),
                                        entry.alias("_light"))
    # Rows that have their entry already match nothing more, and spread over all tasks.
    own = F.col("_heavy").isNotNull()
    return (rows.join(F.broadcast(few), keys, "left")
            .withColumn("_key", F.when(~own, F.struct(*keys)))
            .withColumn("_spread", F.when(own, F.xxhash64(spread_by)).otherwise(F.lit(0)))
            .join(rest, ["_key", "_spread"], "left")
            .withColumn("entry", F.coalesce("_heavy", "_light"))
            .drop("_heavy", "_light", "_key", "_spread"))


def only_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``doc_id`` is in ``ids``; up to ``FEW_IDS`` are broadcast, so that texts stay where they are."""
    known = F.broadcast(ids) if ids.count() <= FEW_IDS else ids
    return rows.join(known, "doc_id", "left_semi")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for all nodes in ``links`` (a, b).

    Each round points every node at its smallest neighbour, if that is smaller, follows the
    pointers to their end by doubling their reach, and replaces the ends of all links by what
    they point at. At least half of the linked nodes drop out each time, so the rounds grow with
    the logarithm of the longest chain.
    """
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    found = stored(nodes.select("node", F.col("node").alias("component")), "components")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        lower = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("lower")), "pointers")
        moved = True
        while moved:
            further = lower.select(F.col("a").alias("lower"), F.col("lower").alias("end"))
            lower = stored(lower.join(further, "lower").select("a", F.col("end").alias("lower"), (F.col("end") < F.col("lower")).alias("moved")),
                           "pointers")
            moved = not lower.where("moved").isEmpty()
            lower = lower.drop("moved")
        found = stored(found.join(lower, found.component == lower.a, "left")
                       .select("node", F.coalesce("lower", "component").alias("component")), "components")
        links = stored(links.join(lower, "a").select(F.col("lower").alias("a"), "b")
                       .join(lower.select(F.col("a").alias("b"), F.col("lower").alias("to")), "b")
                       .select("a", F.col("to").alias("b")).where("a <> b").distinct(), "links")
    return found
