"""Hand-derived expectations on a tiny input covering NULL and boundary cases.

All rows below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from revlake.plans.warehouse import marts
from revlake.sources import schemas

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat
AS_OF = "2024-06-30"


@pytest.fixture(scope="module")
def tables(spark):
    accounts = [
        ("A1", "Acme", "DevTools", "US", D("2024-01-01"), "organic", "Pro", 10, False, True),
        ("A2", "Birch", "EdTech", "DE", D("2024-02-01"), "ads", "Basic", 3, True, False),
        ("A3", "Cedar", "DevTools", "FR", D("2024-03-01"), "partner", "Enterprise", 50, False,
         False),
    ]
    subscriptions = [
        ("S1", "A1", D("2024-01-31"), D("2024-02-01"), "Basic", 5, 100, 1200, False, False, False,
         True, "monthly", False),
        ("S2", "A1", D("2024-03-15"), None, "Pro", 10, 500, 6000, False, True, False, False,
         "annual", True),
        ("S3", "A2", D("2024-02-01"), D("2024-02-29"), "Basic", 3, 60, 720, True, False, False,
         True, "monthly", True),
    ]
    ts = T("2024-04-01 00:00:00")
    usage = [
        ("U1", "S1", D("2024-02-01"), "export", 2, 60, 0, False, ts),
        ("U1", "S2", D("2024-03-20"), "export", 3, 90, 1, True, ts),
        ("U2", "S2", D("2024-03-20"), "export", 4, 30, 0, True, ts),
        ("U3", "S2", D("2024-03-20"), None, 1, 10, 2, False, ts),
        ("U4", "S3", D("2024-02-10"), "search", 5, 50, 0, False, ts),
    ]
    tickets = [
        ("T1", "A1", D("2024-03-20"), T("2024-03-20 10:00:00"), 10.0, "high", 30, 4.0, True),
        ("T2", "A1", D("2024-03-20"), None, None, "urgent", 10, None, None),
        ("T3", "A2", D("2024-02-12"), T("2024-02-12 06:00:00"), 6.0, "low", 20, None, False),
    ]
    churn = [
        ("C1", "A1", D("2024-02-01"), "pricing", 0.0, False, True, False, "too expensive"),
        ("C2", "A1", D("2024-02-01"), "budget", 30.0, False, False, False, None),
        ("C3", "A1", D("2024-03-15"), "unknown", 0.0, False, False, True, None),
    ]
    return dict(
        accounts=spark.createDataFrame(accounts, schemas.ACCOUNTS),
        subscriptions=spark.createDataFrame(subscriptions, schemas.SUBSCRIPTIONS),
        feature_usage=spark.createDataFrame(usage, schemas.FEATURE_USAGE),
        support_tickets=spark.createDataFrame(tickets, schemas.SUPPORT_TICKETS),
        churn_events=spark.createDataFrame(churn, schemas.CHURN_EVENTS),
    )


def test_revenue_fact(tables):
    rows = marts.revenue_fct(tables["accounts"], tables["subscriptions"], AS_OF).collect()
    got = {(r.account_id, r.subscription_id): (r.plan_tier, r.total_months_subscribed,
                                               r.lifetime_value, r.time_to_churn_days)
           for r in rows}
    assert got == {("A1", "S1"): ("Basic", 1, 100, 1), ("A1", "S2"): ("Pro", 3, 1500, None),
                   ("A2", "S3"): ("Basic", 0, 0, 28), ("A3", None): (None, None, None, None)}


def test_usage_fact(tables):
    rows = marts.feature_usage_fct(tables["subscriptions"], tables["feature_usage"]).collect()
    got = {(r.subscription_id, r.feature_name): (r.total_usage_count, r.total_usage_duration_secs,
                                                 r.total_error_count) for r in rows}
    assert got == {("S1", "export"): (2, 60, 0), ("S2", "export"): (7, 120, 1),
                   ("S3", "search"): (5, 50, 0)}


def test_support_fact(tables):
    rows = marts.support_tickets_fct(tables["accounts"], tables["support_tickets"]).collect()
    got = {r.account_id: (r.total_support_tickets, r.total_resolution_time_hours,
                          r.average_resolution_time_hours, r.average_first_response_time_minutes,
                          r.average_satisfaction_score, r.total_escalated_tickets,
                          r.total_unescalated_tickets) for r in rows}
    assert got == {"A1": (2, 10.0, 5.0, 20.0, 4.0, 1, 0), "A2": (1, 6.0, 6.0, 20.0, None, 0, 1),
                   "A3": (0, None, None, None, None, 0, 0)}


def test_churn_fact(tables):
    rows = marts.churn_events_fct(tables["accounts"], tables["churn_events"]).collect()
    got = {r.account_id: (r.total_churn_events, r.total_refunds, r.total_refund_amount_usd,
                          r.average_refund_amount, r.total_feedback_not_given,
                          r.last_churn_event_date, r.currently_active) for r in rows}
    assert got == {"A1": (3, 3, 30.0, 10.0, 2, D("2024-03-15"), 1),
                   "A2": (0, 0, None, None, 1, None, 0), "A3": (0, 0, None, None, 1, None, 0)}


def test_daily_activity(tables):
    rows = marts.account_activity_fct(**tables).collect()
    got = {(r.account_id, r.activity_date): (
        r.total_features_used, r.total_beta_features_used, r.total_usage_count, r.total_tickets,
        r.avg_resolution_time_hours, r.average_response_satisfaction_score,
        r.total_churn_events, r.churn_reason_code, r.churned_today) for r in rows}
    assert got == {
        ("A1", D("2024-02-01")): (1, 0, 2, 0, 0.0, 0.0, 2, "budget, pricing", True),
        ("A1", D("2024-03-20")): (1, 2, 8, 2, 10.0, 4.0, 0, None, False),
        ("A2", D("2024-02-10")): (1, 0, 5, 0, 0.0, 0.0, 0, None, False),
        ("A2", D("2024-02-12")): (0, 0, 0, 1, 6.0, 0.0, 0, None, False),
    }


def test_null_day_rows_keep_blank_measures(spark, tables):
    # A made-up ticket without a day and usage without a day for the same account.
    extra_ticket = spark.createDataFrame(
        [("T9", "A2", None, None, 5.0, "high", 5, 1.0, True)], schemas.SUPPORT_TICKETS)
    extra_usage = spark.createDataFrame(
        [("U9", "S3", None, "search", 9, 9, 9, True, T("2024-04-01 00:00:00"))],
        schemas.FEATURE_USAGE)
    out = marts.account_activity_fct(
        tables["accounts"], tables["subscriptions"],
        tables["feature_usage"].unionByName(extra_usage),
        tables["support_tickets"].unionByName(extra_ticket), tables["churn_events"])
    nulls = out.where("activity_date IS NULL").collect()
    assert len(nulls) == 1
    r = nulls[0]
    assert r.account_id == "A2" and r.account_name == "Birch"
    assert (r.total_tickets, r.total_usage_count, r.total_features_used, r.churned_today) == (
        0, 0, 0, False)
