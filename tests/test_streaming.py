"""Streaming jobs over landing folders built here from the test tables."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from revlake.reference_sql import reference_sql
from revlake.sources.raw import read_source
from revlake.streaming import churn_alerts, usage_daily, usage_ingest
from tests.conftest import compare_with_sql, duck_for, table_dir


def _deliver_months(df, order_col, landing, months=None):
    """Append ``df`` month by month (optionally only ``months``); returns all months."""
    month = F.trunc(F.col(order_col), "month")
    all_months = [r[0] for r in df.select(month.alias("m")).distinct().orderBy("m").collect()]
    for m in (all_months if months is None else months):
        df.where(month == F.lit(m)).coalesce(1).write.mode("append").parquet(landing)
    return all_months


def test_usage_ingest_keeps_first_delivery_across_restart(spark):
    folder = table_dir("sf0.001")
    usage = read_source(spark, folder, "feature_usage")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    months = [r[0] for r in usage.select(F.trunc("ingested_at", "month").alias("m"))
              .distinct().orderBy("m").collect()]
    half = len(months) // 2
    _deliver_months(usage, "ingested_at", f"{base}/landing", months[:half])
    usage_ingest.start(spark, f"{base}/landing", f"{base}/table", f"{base}/ckpt",
                       max_files_per_trigger=3).awaitTermination()
    # Stopped; the rest of the deliveries arrive and the job resumes.
    _deliver_months(usage, "ingested_at", f"{base}/landing", months[half:])
    usage_ingest.start(spark, f"{base}/landing", f"{base}/table", f"{base}/ckpt",
                       max_files_per_trigger=5).awaitTermination()
    out = usage_ingest.read_clean(spark, f"{base}/table")
    expected = duck_for(folder).sql(
        "SELECT usage_id, subscription_id, min(ingested_at) FROM feature_usage "
        "GROUP BY ALL").fetchall()
    got = [tuple(r) for r in out.select("usage_id", "subscription_id", "ingested_at").collect()]
    assert sorted(got) == sorted(expected)
    assert out.exceptAll(usage).count() == 0
    # A third run finds nothing new and changes nothing.
    usage_ingest.start(spark, f"{base}/landing", f"{base}/table", f"{base}/ckpt").awaitTermination()
    assert usage_ingest.read_clean(spark, f"{base}/table").count() == len(expected)


def test_usage_daily_stream_matches_reference_sql(spark):
    folder = table_dir("sf0.001")
    usage = read_source(spark, folder, "feature_usage")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _deliver_months(usage, "ingested_at", f"{base}/landing")
    # End-of-input clock row, made up for the test: no usage day, loaded well
    # after every row, it only closes the last open days.
    last = usage.agg(F.max("ingested_at")).first()[0]
    clock = spark.createDataFrame(
        [(None, None, None, None, None, None, None, None, last + dt.timedelta(days=60))],
        usage.schema)
    clock.write.mode("append").parquet(f"{base}/landing")
    daily, late = usage_daily.start(spark, f"{base}/landing", f"{base}/daily", f"{base}/late",
                                    f"{base}/ckpt", max_files_per_trigger=7)
    daily.awaitTermination()
    late.awaitTermination()
    out = usage_daily.daily_with_late_counts(spark, f"{base}/daily", f"{base}/late")
    compare_with_sql(out, reference_sql()["usage_daily_stream"], folder)


def test_churn_alert_stream_matches_reference_sql(spark):
    folder = table_dir("odd")
    tickets = read_source(spark, folder, "support_tickets")
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _deliver_months(tickets, "submitted_at", f"{base}/landing")
    # End-of-input clock row, made up for the test: no account, dated after
    # every ticket, it only moves event time forward.
    last = tickets.agg(F.max("submitted_at")).first()[0]
    clock = spark.createDataFrame(
        [(None, None, last + dt.timedelta(days=2), None, None, None, None, None, None)],
        tickets.schema)
    clock.write.mode("append").parquet(f"{base}/landing")
    churn_alerts.start(spark, f"{base}/landing", f"{base}/alerts", f"{base}/ckpt",
                       max_files_per_trigger=5).awaitTermination()
    out = churn_alerts.read_alerts(spark, f"{base}/alerts")
    compare_with_sql(out, reference_sql()["churn_alert_stream"], folder)


def _one_file_per_row(spark, rows, schema, landing):
    for row in rows:
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(landing)


def test_tickets_of_one_day_count_in_any_number_of_batches(spark):
    """Five tickets made up for the test, one per batch, then an end-of-input row."""
    schema = spark.read.parquet(f"{table_dir('sf0.001')}/support_tickets.parquet").schema
    row = lambda k, account, day: tuple({"ticket_id": f"t{k}", "account_id": account, "submitted_at": day, "satisfaction_score": 5.0,
                                         "escalation_flag": True}.get(f.name) for f in schema)
    day = dt.date(2025, 12, 31)
    for files in (1, 100):
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        _one_file_per_row(spark, [row(k, "a", day) for k in range(5)] + [row(9, None, day + dt.timedelta(days=2))], schema, f"{base}/in")
        churn_alerts.start(spark, f"{base}/in", f"{base}/alerts", f"{base}/ckpt", max_files_per_trigger=files).awaitTermination()
        assert [tuple(r) for r in churn_alerts.read_alerts(spark, f"{base}/alerts").collect()] == [("a", day, 5.0, 5)]


def test_usage_of_one_load_time_counts_in_any_number_of_batches(spark):
    """Five usage rows made up for the test, one per batch, then an end-of-input row."""
    schema = spark.read.parquet(f"{table_dir('sf0.001')}/feature_usage.parquet").schema
    day = dt.date(2025, 3, 1)
    row = lambda k, used, loaded: tuple({"usage_id": f"u{k}", "subscription_id": "s", "usage_date": used, "feature_name": "f",
                                         "usage_count": 2, "ingested_at": loaded}.get(f.name) for f in schema)
    loaded = dt.datetime(2025, 3, 1, 12)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _one_file_per_row(spark, [row(k, day, loaded) for k in range(5)] + [row(9, None, loaded + dt.timedelta(days=60))], schema, f"{base}/in")
    for query in usage_daily.start(spark, f"{base}/in", f"{base}/daily", f"{base}/late", f"{base}/ckpt", max_files_per_trigger=1):
        query.awaitTermination()
    found = usage_daily.daily_with_late_counts(spark, f"{base}/daily", f"{base}/late").collect()
    assert [(r.usage_date, r.usage_rows, r.uses, r.late_rows) for r in found] == [(day, 5, 10, 0)]


def _usage(spark, rows):
    """Usage rows made up for the test, from (usage_id, usage_date, usage_count, ingested_at)."""
    schema = spark.read.parquet(f"{table_dir('sf0.001')}/feature_usage.parquet").schema
    names = ("usage_id", "usage_date", "usage_count", "ingested_at")
    return [tuple(({"subscription_id": "s", "feature_name": "f"} | dict(zip(names, r))).get(f.name) for f in schema) for r in rows], schema


def test_clean_usage_needs_no_state_beside_its_table(spark):
    base, loaded = tempfile.mkdtemp(prefix="run-", dir="/tmp"), dt.datetime(2025, 3, 1, 12)
    hour = dt.timedelta(hours=1)
    _one_file_per_row(spark, *_usage(spark, [("a", None, 1, loaded), ("b", None, 2, loaded + hour), ("a", None, 3, loaded + 2 * hour)]), f"{base}/in")
    query = usage_ingest.start(spark, f"{base}/in", f"{base}/table", f"{base}/ckpt", max_files_per_trigger=1)
    query.awaitTermination()
    assert sorted((r.usage_id, r.usage_count) for r in usage_ingest.read_clean(spark, f"{base}/table").collect()) == [("a", 1), ("b", 2)]
    assert query.recentProgress and all(not p.stateOperators for p in query.recentProgress)


def test_usage_is_added_up_before_it_is_shuffled(spark):
    day, loaded = dt.date(2025, 3, 1), dt.datetime(2025, 3, 1, 12)
    rows, schema = _usage(spark, [("u", day, 2, loaded)] * 2000 + [("end", None, None, loaded + dt.timedelta(days=60))])
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/in")
    daily, late = usage_daily.start(spark, f"{base}/in", f"{base}/daily", f"{base}/late", f"{base}/ckpt")
    for query in (daily, late):
        query.awaitTermination()
        assert all(not p.stateOperators for p in query.recentProgress)
    found = usage_daily.daily_with_late_counts(spark, f"{base}/daily", f"{base}/late").collect()
    assert [(r.usage_rows, r.uses, r.errors, r.late_rows) for r in found] == [(2000, 4000, None, 0)]


def test_days_close_once_and_stay_closed(spark):
    """A row of a closed day that comes in a later batch changes nothing, nor does a restart."""
    day, loaded = dt.date(2025, 3, 1), dt.datetime(2025, 3, 1, 12)
    base, days = tempfile.mkdtemp(prefix="run-", dir="/tmp"), lambda n: dt.timedelta(days=n)

    def run():
        for query in usage_daily.start(spark, f"{base}/in", f"{base}/daily", f"{base}/late", f"{base}/ckpt", max_files_per_trigger=1):
            query.awaitTermination()
        return sorted((r.usage_date, r.usage_rows, r.uses, r.late_rows) for r in usage_daily.daily_with_late_counts(
            spark, f"{base}/daily", f"{base}/late").collect())

    _one_file_per_row(spark, *_usage(spark, [("a", day, 1, loaded), ("b", day + days(9), 2, loaded + days(9))]), f"{base}/in")
    assert run() == [(day, 1, 1, 0)]
    _one_file_per_row(spark, *_usage(spark, [("c", day, 4, loaded), ("d", day, 8, loaded + days(9)), ("e", None, None, loaded + days(60))]), f"{base}/in")
    assert run() == [(day, 1, 1, 1), (day + days(9), 1, 2, 0)]
    assert run() == [(day, 1, 1, 1), (day + days(9), 1, 2, 0)]
