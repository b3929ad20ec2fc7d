"""Continuous ingestion of usage deliveries into a clean usage table.

Each (usage_id, subscription_id) is written once: its first delivery, the
one with the earliest ``ingested_at``. A micro-batch first picks the earliest row of
every key it brings and then leaves out keys that earlier batches have written. The
clean table itself tells these, so the stream keeps no state beside it: a batch reads
the table's two key columns and no other.

The sink writes each micro-batch to its own ``batch_id=N`` folder with
overwrite, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlake.sources import schemas

KEY = ["usage_id", "subscription_id"]
PAYLOAD = ["usage_date", "feature_name", "usage_count", "usage_duration_secs", "error_count",
           "is_beta_feature"]


# Version of the stored layout; checkpoints written under another version are not
# resumed, so a layout change starts the stream afresh.
STATE_VERSION = 2
KEYS_SCHEMA = "usage_id string, subscription_id string, batch_id long"


def first_deliveries(batch: DataFrame) -> DataFrame:
    """The earliest row of every key, in the source column order."""
    first = batch.groupBy(*KEY).agg(F.min(F.struct("ingested_at", *PAYLOAD)).alias("_first"))
    return first.select(*KEY, *[F.col(f"_first.{c}").alias(c) for c in PAYLOAD],
                        F.col("_first.ingested_at").alias("ingested_at"))


def start(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int = 4, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) the ingestion stream."""
    stream = (spark.readStream.schema(schemas.FEATURE_USAGE)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        new = first_deliveries(batch)
        if batch_id:
            stored = batch.sparkSession.read.schema(KEYS_SCHEMA).parquet(table_dir)
            new = new.join(stored.where(F.col("batch_id") < batch_id), KEY, "left_anti")
        new.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    writer = (stream.writeStream.foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean usage table as written so far."""
    return spark.read.parquet(table_dir).drop("batch_id")
