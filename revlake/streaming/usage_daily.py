"""Streaming daily usage per feature with a lateness limit.

A usage row is on time when it is loaded before midnight at the start of
day ``usage_date + 1 + L``. Each micro-batch adds up its on-time rows per (day,
feature) and stores these sums under its own ``batch_id=N`` folder beside the
checkpoint. Once load time has passed a day's deadline, the sums of all batches give
its final rows, which are emitted once. Late rows never reach the totals; a second
query appends them to a side table, from which the final view counts them per (day,
feature). Sums and final rows are written with overwrite: a batch replayed after a
failure replaces its own output.

A day closes when the latest load time is ``delay`` past its deadline, so rows with the
same load time may come in different batches; lateness is decided by each row's own
times, so the delay only postpones output. Rows without a day count nowhere but
move the load time: an end-of-input row loaded after all others closes the last
days.

Rows are added up before they are shuffled, so what a task reads grows with the
number of days and features, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from revlake.sources import schemas

DEFAULT_LATENESS_DAYS = 3

OUTPUT_SCHEMA = ("usage_date date, feature_name string, usage_rows long, uses long, "
                 "duration_secs long, errors long")
SUMS_SCHEMA = f"{OUTPUT_SCHEMA}, loaded timestamp_ntz, batch_id long"
MEASURES = {"uses": "usage_count", "duration_secs": "usage_duration_secs", "errors": "error_count"}


# Version of the stored layout (sums per batch); checkpoints written under another
# version are not resumed, so a layout change starts the stream afresh.
STATE_VERSION = 3


def deadline(lateness_days: int) -> Column:
    """Midnight at the start of day ``usage_date + 1 + L``, in load-time terms."""
    return F.date_add(F.col("usage_date"), 1 + lateness_days).cast("timestamp_ntz")


def classified(stream: DataFrame, lateness_days: int) -> DataFrame:
    """Rows with their deadline and whether they are on time; both null without a day."""
    return (stream.withColumn("_deadline", deadline(lateness_days))
            .withColumn("_on_time", F.col("ingested_at") < F.col("_deadline")))


def day_sums(rows: DataFrame) -> DataFrame:
    """On-time rows and their measures per (day, feature), and the latest load time of any row."""
    on_time = F.col("_on_time")
    return rows.groupBy("usage_date", "feature_name").agg(
        F.count_if(on_time).alias("usage_rows"),
        *[F.sum(F.when(on_time, F.col(c))).alias(name) for name, c in MEASURES.items()],
        F.max("ingested_at").alias("loaded"))


def closed_days(sums: DataFrame, batch_id: int, lateness_days: int, delay: str) -> DataFrame:
    """Final rows of the days that ``batch_id`` closes, from the sums of all batches up to it."""
    so_far = sums.where(F.col("batch_id") <= batch_id)
    reached = so_far.agg(F.max("loaded").alias("now"),
                         F.max(F.when(F.col("batch_id") < batch_id, F.col("loaded"))).alias("before"))
    end = deadline(lateness_days) + F.expr(f"INTERVAL {delay}")
    closing = (end <= F.col("now")) & (F.col("before").isNull() | (end > F.col("before")))
    return (so_far.crossJoin(F.broadcast(reached)).where(closing).groupBy("usage_date", "feature_name")
            .agg(*[F.sum(c).alias(c) for c in ("usage_rows", *MEASURES)]).where(F.col("usage_rows") > 0))


def start(spark: SparkSession, landing_dir: str, table_dir: str, late_dir: str,
          checkpoint_dir: str, lateness_days: int = DEFAULT_LATENESS_DAYS,
          max_files_per_trigger: int = 4, available_now: bool = True, delay: str = "1 day"
          ) -> tuple[StreamingQuery, StreamingQuery]:
    """Start (or resume) the daily aggregate and the late-row side table."""
    source = (spark.readStream.schema(schemas.FEATURE_USAGE)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    rows = classified(source, lateness_days)
    late = rows.where(~F.col("_on_time")).drop("_deadline", "_on_time")
    sums_dir = f"{checkpoint_dir}/sums"

    def sink(batch: DataFrame, batch_id: int) -> None:
        day_sums(batch).write.mode("overwrite").parquet(f"{sums_dir}/batch_id={batch_id}")
        sums = batch.sparkSession.read.schema(SUMS_SCHEMA).parquet(sums_dir)
        closed_days(sums, batch_id, lateness_days, delay).write.mode("overwrite").parquet(
            f"{table_dir}/batch_id={batch_id}")

    def run(writer: DataStreamWriter, name: str) -> StreamingQuery:
        writer = writer.option("checkpointLocation", f"{checkpoint_dir}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    return (run(rows.writeStream.foreachBatch(sink), "daily"),
            run(late.writeStream.format("parquet").option("path", late_dir), "late"))


def daily_with_late_counts(spark: SparkSession, table_dir: str, late_dir: str) -> DataFrame:
    """Finalised days with the number of late rows of the same (day, feature)."""
    daily = spark.read.schema(OUTPUT_SCHEMA).parquet(table_dir)
    late = (spark.read.schema(schemas.FEATURE_USAGE).parquet(late_dir)
            .groupBy("usage_date", "feature_name").agg(F.count(F.lit(1)).alias("late_rows")))
    cond = (daily["usage_date"] == late["usage_date"]) & daily["feature_name"].eqNullSafe(
        late["feature_name"])
    return daily.join(late, cond, "left").select(
        daily["usage_date"], daily["feature_name"], "usage_rows", "uses", "duration_secs",
        "errors", F.coalesce(F.col("late_rows"), F.lit(0).cast("long")).alias("late_rows"))
