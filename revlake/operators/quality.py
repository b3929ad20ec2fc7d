"""Data-quality operators: each returns the violating rows or their count.

A check fails when its count is not zero. All of them are distributed
queries: ``unique`` is a grouped count that combines map-side, ``not_null``
is a filter, ``relationships`` is an anti join against the parent's keys.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """One row per repeated non-NULL value of ``cols``, with its row count ``n``."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return (df.where(present).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def not_null_violations(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def relationship_violations(child: DataFrame, col: str, parent: DataFrame,
                            field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``parent.field``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull()).distinct()
    return child.where(F.col(col).isNotNull()).join(
        keys, child[col] == keys["_parent_key"], "left_anti")


def duplicate_report(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Repeated keys with their counts, most frequent first."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return unique_violations(df, cols).orderBy(F.desc("n"), *cols)


def null_counts(df: DataFrame, table_name: str,
                columns: Iterable[str] | None = None) -> DataFrame:
    """NULL count and share of every column, from one pass over ``df``.

    One aggregate computes the row count and all NULL counts together; the
    single result row is then unpivoted to one row per column.
    """
    columns = list(columns) if columns is not None else df.columns
    sums = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(columns)]))
    return sums.select(F.col("_rows").alias("row_count"), rows.alias("c")).select(
        F.lit(table_name).alias("table_name"), F.col("c.column_name").alias("column_name"),
        "row_count", F.col("c.null_count").alias("null_count"),
        F.try_divide(F.col("c.null_count").cast("double"), F.col("row_count").cast("double"))
        .alias("null_share"))


def rule_count(model: str, column: str, check: str, violations: DataFrame) -> DataFrame:
    """A one-row report ``(model, column_name, check_name, failures)``."""
    return violations.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"), "failures")


def status_of(failures: Column, warned: Column | None = None) -> Column:
    """``pass`` without failures, else ``fail``, or ``warn`` where ``warned`` holds."""
    failed = F.lit("fail") if warned is None else F.when(warned, "warn").otherwise("fail")
    return F.when(failures == 0, F.lit("pass")).otherwise(failed)
