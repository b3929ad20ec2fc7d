"""Month-end state of subscriptions per account, without expanding intervals.

A subscription is active on day ``d`` when ``start_date <= d`` and its
``end_date`` is NULL or after ``d``. A month's state is taken on its last
day, or on ``as_of`` when that is earlier. Under that rule the months in
which a subscription counts form one contiguous range ``[first, last]``, so
each subscription contributes two signed deltas (``+v`` at ``first``,
``-v`` after ``last``) and an account's value in month ``m`` is the running
sum of its deltas up to ``m``.

The running sum is a window partitioned by account over one grid row and at
most one summed delta row per month, so no partition grows with the size of
the data set or with an account's number of subscriptions, only with the
date span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_month_range(subscriptions: DataFrame, as_of: Column) -> DataFrame:
    """Subscriptions with ``first_month`` and ``last_month`` they count in.

    Rows that never count on or before ``as_of`` (no start, a start after
    ``as_of``, or an end in the start month or before it) are dropped.
    """
    as_of_month = F.trunc(as_of, "month")
    first = F.trunc(F.col("start_date"), "month")
    last = F.when(F.col("end_date").isNull() | (F.col("end_date") > as_of), as_of_month) \
        .otherwise(F.add_months(F.trunc(F.col("end_date"), "month"), -1))
    return (subscriptions.where(F.col("start_date").isNotNull() & (F.col("start_date") <= as_of))
            .withColumn("first_month", first).withColumn("last_month", last)
            .where(F.col("last_month") >= F.col("first_month")))


def month_deltas(subscriptions: DataFrame, as_of: Column, value: Column) -> DataFrame:
    """Signed changes ``(account_id, month, delta)`` of ``value`` per subscription."""
    ranged = active_month_range(subscriptions, as_of).withColumn("_v", value)
    ends = F.add_months(F.col("last_month"), 1)
    rows = F.array(
        F.struct(F.col("first_month").alias("month"), F.col("_v").alias("delta")),
        F.struct(ends.alias("month"), (-F.col("_v")).alias("delta")))
    exploded = ranged.select("account_id", F.explode(rows).alias("d"))
    return exploded.select("account_id", "d.month", "d.delta").where(
        F.col("month") <= F.trunc(as_of, "month"))


def month_grid(starts: DataFrame, as_of: Column) -> DataFrame:
    """``(account_id, month)`` for every month from ``first_month`` to ``as_of``'s.

    ``starts`` has one row per account with its ``first_month``; accounts
    starting after ``as_of`` get no rows.
    """
    as_of_month = F.trunc(as_of, "month")
    return (starts.where(F.col("first_month") <= as_of_month)
            .select("account_id", F.explode(F.sequence(
                F.col("first_month"), as_of_month, F.expr("INTERVAL 1 MONTH"))).alias("month")))


def running_state(grid: DataFrame, deltas: DataFrame, name: str) -> DataFrame:
    """Grid rows with ``name`` = sum of the account's deltas dated up to the month.

    Grid and deltas are stacked and summed by one window per account; deltas
    dated before the grid starts still count.
    """
    # Deltas are summed per (account, month) first, map-side, so an account's
    # window holds at most two rows per month whatever its number of
    # subscriptions.
    per_month = deltas.groupBy("account_id", "month").agg(
        F.sum(F.col("delta").cast("long")).alias("delta"))
    stacked = grid.select("account_id", "month", F.lit(0).cast("long").alias("delta"),
                          F.lit(True).alias("_grid")).unionByName(
        per_month.select("account_id", "month", "delta", F.lit(False).alias("_grid")))
    w = (Window.partitionBy("account_id").orderBy("month")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (stacked.withColumn(name, F.sum("delta").over(w)).where(F.col("_grid"))
            .select("account_id", "month", name))


def subscription_starts(subscriptions: DataFrame) -> DataFrame:
    """First start month per account, over non-NULL start dates."""
    return (subscriptions.where(F.col("start_date").isNotNull()).groupBy("account_id")
            .agg(F.trunc(F.min("start_date"), "month").alias("first_month")))
