"""Change-feed jobs, CSV loading, incremental merge and the warehouse build."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from revlake.plans import jobs
from revlake.plans.warehouse import marts
from revlake.sources import csv_load
from revlake.sources.raw import load_raw
from tests.conftest import assert_same_rows, table_dir


def _feed(folder):
    rows = pq.read_table(os.path.join(folder, "account_updates.parquet")).to_pylist()
    unique = {tuple(sorted(r.items())): r for r in rows}
    return sorted(unique.values(), key=lambda r: (r["account_id"], r["changed_at"], r["change_id"]))


def test_upsert_against_brute_force(spark):
    folder = table_dir("odd")
    accounts = pq.read_table(os.path.join(folder, "accounts.parquet")).to_pylist()
    dim = {a["account_id"]: {**a, "number_of_seats": a["seats"]} for a in accounts}
    last = {}
    for r in _feed(folder):
        last[r["account_id"]] = r
    expected = []
    for acc in sorted(set(dim) | set(last)):
        change = last.get(acc)
        if change and change["op"] == "delete":
            continue
        base = dim.get(acc, {})
        row = {c: base.get(c) for c in ["account_name", "signup_date", "referral_source"]}
        src = change if change else base
        for c in ["industry", "country", "plan_tier", "is_trial", "churn_flag"]:
            row[c] = src.get(c)
        row["number_of_seats"] = change["seats"] if change else base.get("number_of_seats")
        expected.append((acc, row["account_name"], row["industry"], row["country"],
                         row["signup_date"], row["referral_source"], row["plan_tier"],
                         row["number_of_seats"], row["is_trial"], row["churn_flag"]))
    out = jobs.account_dim_upsert(spark, folder)
    assert_same_rows([tuple(r) for r in out.collect()], expected)
    # Applying the same feed again changes nothing.
    again = jobs.account_dim_upsert(spark, folder)
    assert_same_rows([tuple(r) for r in again.collect()], expected)


def test_csv_export_round_trip(spark):
    folder = table_dir("odd")
    raw = load_raw(spark, folder).as_dict()
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, df in raw.items():
        csv_load.export_csv(df, f"{scratch}/exports/{name}")
    report = csv_load.load_exports(spark, f"{scratch}/exports", f"{scratch}/loaded", raw)
    for r in report.collect():
        n = raw[r.table_name].count()
        assert (r.rows_loaded, r.rows_rejected, r.rows_matching) == (n, 0, n), r


def test_warehouse_build_counts_and_report(spark):
    folder = table_dir("sf0.001")
    counts = {r.mart: r.row_count for r in jobs.warehouse_build(spark, folder).collect()}
    assert len(counts) == 7
    for name, n in counts.items():
        assert getattr(jobs, name)(spark, folder).count() == n


def test_build_rerun_after_interrupted_write_gives_same_marts(spark):
    from revlake.plans.warehouse import build

    folder = table_dir("sf0.001")
    raw = load_raw(spark, folder)
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/wh"
    first = {r.mart: r.row_count for r in build.build_warehouse(spark, raw, target).collect()}
    clean_df = spark.read.parquet(f"{target}/marts/account_activity_fct")
    clean, schema = clean_df.collect(), clean_df.schema
    # Leave a half-written mart behind, as a run stopped during its write would.
    mart = f"{target}/marts/account_activity_fct"
    for name in os.listdir(mart):
        if name.startswith("part-") or name == "_SUCCESS":
            os.remove(os.path.join(mart, name))
    spark.createDataFrame(clean[:3], schema).write.mode("append").parquet(mart)
    os.remove(os.path.join(mart, "_SUCCESS"))
    again = {r.mart: r.row_count for r in build.build_warehouse(spark, raw, target).collect()}
    assert again == first
    assert_same_rows([tuple(r) for r in spark.read.parquet(mart).collect()],
                     [tuple(r) for r in clean])


def test_subscription_history_job_is_idempotent(spark):
    folder = table_dir("sf0.001")
    first = [tuple(r) for r in jobs.subscription_history(spark, folder).collect()]
    second = [tuple(r) for r in jobs.subscription_history(spark, folder).collect()]
    assert_same_rows(second, first)
    assert len(first) == load_raw(spark, folder).subscriptions.count()


def _break_table(path):
    """Leave ``path`` as a stopped overwrite would: data files gone, no marker."""
    for root, _, files in os.walk(path):
        for name in files:
            if name.startswith("part-") or name == "_SUCCESS":
                os.remove(os.path.join(root, name))


def test_csv_unparseable_lines_are_quarantined(spark):
    # A made-up export with one line whose seat count is not a number.
    export = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(export, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("account_id,account_name,industry,country,signup_date,referral_source,"
                 "plan_tier,seats,is_trial,churn_flag\n")
        fh.write('a1,"Acme, ""Inc""",DevTools,US,2024-01-01,organic,Pro,10,false,true\n')
        fh.write('a2,"",EdTech,,2024-02-01,ads,Basic,many,true,false\n')
        fh.write("a3,Cedar,DevTools,FR,2024-03-01,partner,Enterprise,,false,false\n")
    parsed = csv_load.read_csv_table(spark, export, "accounts")
    good, bad = csv_load.split_loaded(parsed)
    rows = {r.account_id: r for r in good.collect()}
    assert set(rows) == {"a1", "a3"}
    assert rows["a1"].account_name == 'Acme, "Inc"' and rows["a3"].seats is None
    rejected = [r[csv_load.CORRUPT] for r in bad.collect()]
    assert len(rejected) == 1 and rejected[0].startswith("a2,")
