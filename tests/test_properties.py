"""Randomised properties on generated rows, checked against brute force.

Every input here is generated for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from revlake.plans.revenue import kpis as revenue

BASE = dt.date(2024, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

activity_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 90), st.integers(0, 50),
              st.integers(0, 3), st.integers(0, 5)),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1]))


def _features_brute(rows):
    out = {}
    for acc, day, uses, tickets, errors in rows:
        def total(idx, lo, hi):
            return sum(r[idx] for r in rows if r[0] == acc and day + lo <= r[1] <= day + hi)
        out[(acc, BASE + dt.timedelta(days=day))] = (
            total(2, -13, 0) / 14.0, total(3, -29, 0), total(3, -14, 0) - total(3, -29, -15),
            total(4, -13, 0))
    return out


subscription_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 400),
              st.one_of(st.none(), st.integers(-30, 400)), st.integers(0, 500)),
    min_size=1, max_size=25)


@SETTINGS
@given(rows=subscription_rows)
def test_month_end_mrr_brute_force(spark, rows):
    as_of = dt.date(2025, 3, 15)
    subs = [(f"s{i}", acc, BASE + dt.timedelta(days=s),
             None if e is None else BASE + dt.timedelta(days=s + e), mrr)
            for i, (acc, s, e, mrr) in enumerate(rows)]
    df = spark.createDataFrame(subs, "subscription_id string, account_id string, "
                                     "start_date date, end_date date, mrr_amount long")
    got = {(r.account_id, r.month): (r.opening_mrr, r.closing_mrr)
           for r in revenue.mrr_movements(df, as_of).collect()}

    def state_day(month):
        nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return min(nxt - dt.timedelta(days=1), as_of)

    def closing(acc, month):
        d = state_day(month)
        return sum(m for _, a, s, e, m in subs if a == acc and s <= d and (e is None or e > d))

    for acc in {s[1] for s in subs}:
        month = min(s[2] for s in subs if s[1] == acc).replace(day=1)
        previous = 0
        while month <= as_of:
            c = closing(acc, month)
            assert got.pop((acc, month)) == (previous, c)
            previous = c
            month = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    assert not got


def test_daily_ticket_counts_reconcile_with_support_fact(spark):
    import os

    from pyspark.sql import functions as F

    from revlake.plans.warehouse import marts
    from revlake.sources.raw import load_raw

    raw = load_raw(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    daily = (marts.account_activity_fct(raw.accounts, raw.subscriptions, raw.feature_usage,
                                        raw.support_tickets, raw.churn_events)
             .groupBy("account_id").agg(F.sum("total_tickets").alias("daily")))
    undated = (raw.support_tickets.where(F.col("submitted_at").isNull())
               .groupBy("account_id").agg(F.count(F.lit(1)).alias("undated")))
    fact = marts.support_tickets_fct(raw.accounts, raw.support_tickets)
    j = (fact.join(daily, "account_id", "left").join(undated, "account_id", "left")
         .select("total_support_tickets",
                 (F.coalesce("daily", F.lit(0)) + F.coalesce("undated", F.lit(0))).alias("sum")))
    assert j.where(F.col("total_support_tickets") != F.col("sum")).count() == 0
    assert j.agg(F.sum("total_support_tickets")).first()[0] > 0
