"""Streaming frustration alerts from the ticket stream, one per account.

On day ``d`` an account's running CSAT is the mean of the satisfaction
scores of its tickets submitted on or before ``d`` and its running
escalations the number of those tickets escalated; it is frustrated when
the CSAT is below 3.0 or escalations exceed 2. The first frustrated day
raises one alert.

Tickets of one day count together, so a streaming aggregation adds them up per
account and day and hands a day on once the watermark on ``submitted_at`` has
passed it. Each micro-batch stores its finished days under its own ``batch_id=N``
folder beside the checkpoint; an account's running values are the sums of its
days in the folders before, so every step is a join or an aggregate over whole
columns. Days and alerts are written with overwrite: a batch replayed after a
failure replaces its own output.

The watermark stays ``delay`` behind the latest ticket day, one day at least,
so tickets of one day may come in any number of batches. Rows without an account
raise no alert but move the watermark: an end-of-input row dated after the
last ticket closes the last day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from revlake.plans.support.kpis import FRUSTRATION_CSAT, FRUSTRATION_ESCALATIONS
from revlake.sources import schemas

OUTPUT_SCHEMA = ("account_id string, alert_day date, running_csat double, "
                 "running_escalations long")
DAY_SCHEMA = "account_id string, day date, score_sum double, scored long, escalated long, batch_id long"
SUMS = ["score_sum", "scored", "escalated"]


# Version of the state layout (finished days of each account); checkpoints written under another
# version are not resumed, so a layout change starts the stream afresh.
STATE_VERSION = 3


def day_totals(tickets: DataFrame) -> DataFrame:
    """Scores and escalations per account and day; ``_event`` is the day as a timestamp."""
    score = F.col("satisfaction_score")
    return tickets.groupBy("account_id", "_event").agg(
        F.coalesce(F.sum(F.when(~F.isnan(score), score)), F.lit(0.0)).alias("score_sum"),
        F.count_if(score.isNotNull() & ~F.isnan(score)).alias("scored"),
        F.count_if("escalation_flag").alias("escalated"))


def first_alerts(days: DataFrame, earlier: DataFrame) -> DataFrame:
    """The alerts of accounts that are first frustrated on one of ``days``, given their ``earlier`` days."""
    both = days.withColumn("new", F.lit(True)).unionByName(
        earlier.join(days.select("account_id").distinct(), "account_id", "left_semi").withColumn("new", F.lit(False)))
    so_far = Window.partitionBy("account_id").orderBy("day")
    running = both.select("account_id", "day", "new", *[F.sum(c).over(so_far).alias(c) for c in SUMS])
    csat = F.try_divide("score_sum", "scored")
    frustrated = F.coalesce(csat < FRUSTRATION_CSAT, F.lit(False)) | (F.col("escalated") > FRUSTRATION_ESCALATIONS)
    first = running.where(frustrated).groupBy("account_id").agg(
        F.min(F.struct("day", csat.alias("csat"), "escalated", "new")).alias("first"))
    return first.where("first.new").select(
        "account_id", F.col("first.day").alias("alert_day"), F.col("first.csat").alias("running_csat"),
        F.col("first.escalated").alias("running_escalations"))


def start(spark: SparkSession, landing_dir: str, alerts_dir: str, checkpoint_dir: str,
          max_files_per_trigger: int = 4, available_now: bool = True,
          delay: str = "1 day") -> StreamingQuery:
    """Start (or resume) the alert stream over ticket deliveries."""
    source = (spark.readStream.schema(schemas.SUPPORT_TICKETS)
              .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing_dir))
    timed = (source.where(F.col("submitted_at").isNotNull())
             .withColumn("_event", F.to_timestamp("submitted_at"))
             .withWatermark("_event", delay))
    days_dir = f"{checkpoint_dir}_days"

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        days = f"{days_dir}/batch_id={batch_id}"
        batch.where(F.col("account_id").isNotNull()).select(
            "account_id", F.to_date("_event").alias("day"), *SUMS).write.mode("overwrite").parquet(days)
        stored = session.read.schema(DAY_SCHEMA).parquet(days_dir)
        alerts = first_alerts(stored.where(F.col("batch_id") == batch_id), stored.where(F.col("batch_id") < batch_id))
        alerts.write.mode("overwrite").parquet(f"{alerts_dir}/batch_id={batch_id}")

    writer = (day_totals(timed).writeStream.outputMode("append").foreachBatch(sink)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    return spark.read.schema(OUTPUT_SCHEMA).parquet(alerts_dir).drop("batch_id")
