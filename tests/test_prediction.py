"""Churn features, labels and encoding against independent computations; model quality."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from revlake.plans import jobs
from tests.conftest import table_dir


def test_training_labels_and_splits_brute_force(spark):
    folder = table_dir("sf0.001")
    rows = jobs.churn_training_set(spark, folder).select(
        "account_id", "activity_date", "split", "label").collect()
    churns = defaultdict(list)
    for e in pq.read_table(os.path.join(folder, "churn_events.parquet")).to_pylist():
        if e["is_reactivation"] is False and e["churn_date"] is not None:
            churns[e["account_id"]].append(e["churn_date"])
    as_of, cutoff = dt.date(2025, 12, 31), dt.date(2025, 6, 1)
    assert rows
    for r in rows:
        d = r.activity_date
        assert d + dt.timedelta(days=30) <= as_of
        want = int(any(d < c <= d + dt.timedelta(days=30) for c in churns[r.account_id]))
        assert r.label == want, r
        assert r.split == ("train" if d + dt.timedelta(days=30) < cutoff else "test")
        assert not (cutoff - dt.timedelta(days=30) <= d < cutoff)
    leaking = {"total_churn_events", "churn_reason_code", "refund_amount_usd",
               "preceding_upgrade_flag", "preceding_downgrade_flag", "churn_feedback_text",
               "churned_today", "churn_flag"}
    assert not leaking & set(jobs.churn_training_set(spark, folder).columns)
