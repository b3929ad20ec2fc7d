"""Reading the raw source tables with their fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from revlake.sources import schemas


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, stored as Parquet at ``<source_dir>/<name>.parquet``."""
    schema = schemas.ALL_SOURCES[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class RawTables:
    """The five warehouse sources as lazy DataFrames."""

    accounts: DataFrame
    subscriptions: DataFrame
    feature_usage: DataFrame
    support_tickets: DataFrame
    churn_events: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in schemas.WAREHOUSE_SOURCES}


def load_raw(spark: SparkSession, source_dir: str) -> RawTables:
    """Lazily bind the five warehouse sources found in ``source_dir``."""
    return RawTables(**{name: read_source(spark, source_dir, name)
                        for name in schemas.WAREHOUSE_SOURCES})
