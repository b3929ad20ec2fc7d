"""KPI jobs against their reference SQL, and properties of the approximate ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlake.plans import jobs
from tests.conftest import duck_for, table_dir

KPIS = [
    "kpi_mrr", "kpi_arr", "kpi_arpu", "kpi_arpu_rollup", "kpi_ltv", "mrr_movements",
    "mrr_bridge", "mrr_change_drivers", "kpi_nrr",
    "revenue_cohorts", "kpi_revenue_churn", "kpi_logo_churn", "cohort_retention_matrix",
    "subscription_survival", "kpi_involuntary_churn", "kpi_trial_conversion",
    "downgrade_by_billing", "time_to_churn_cohorts", "churn_reasons_by_tier",
    "churn_leading_indicators", "reactivation_value", "upgrade_funnel", "kpi_active_days",
    "kpi_feature_adoption", "beta_adoption", "kpi_error_rate", "activation_threshold",
    "subscription_active_days", "activation_by_duration", "activation_search",
    "beta_usage_correlation", "usage_daily", "feature_usage_by_tier", "usage_spikes",
    "account_summary", "kpi_support_health", "support_tipping_point", "priority_share",
    "support_latency", "support_forecast", "account_health", "ticket_backlog_daily",
    "subscription_engagement", "kpi_expansion_by_feature", "support_backlog_sla", "account_health_score",
]


def test_approx_feature_reach_within_five_percent(spark):
    folder = table_dir("sf0.01")
    got = {(r.feature_name, r.month): (r.approx_accounts, r.rows_seen)
           for r in jobs.approx_feature_reach(spark, folder).collect()}
    exact = duck_for(folder).sql(
        "SELECT u.feature_name, CAST(date_trunc('month', u.usage_date) AS DATE), "
        "count(DISTINCT s.account_id), count(*) FROM feature_usage u "
        "JOIN subscriptions s ON s.subscription_id = u.subscription_id "
        "WHERE u.feature_name IS NOT NULL AND u.usage_date IS NOT NULL GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for name, month, accounts, rows in exact:
        approx, seen = got[(name, month)]
        assert seen == rows
        assert abs(approx - accounts) <= 0.05 * accounts


def test_approx_latency_quantiles_rank_error(spark):
    folder = table_dir("sf0.01")
    values = {}
    for p, v in duck_for(folder).sql(
            "SELECT priority, resolution_time_hours FROM support_tickets "
            "WHERE resolution_time_hours IS NOT NULL").fetchall():
        values.setdefault(p, []).append(v)
    rows = jobs.approx_latency_quantiles(spark, folder).collect()
    assert {r.priority for r in rows} == set(values)
    for r in rows:
        vals = values[r.priority]
        n = len(vals)
        assert r.n == n
        for q, v in [(0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)]:
            assert v in vals
            below = sum(1 for x in vals if x < v)
            above = sum(1 for x in vals if x > v)
            assert below <= (q + 0.01) * n and above <= (1 - q + 0.01) * n


def test_mrr_bridge_closes_every_month(spark):
    rows = jobs.mrr_bridge(spark, table_dir("sf0.01")).orderBy("month").collect()
    previous = None
    for r in rows:
        assert (r.opening_mrr + r.new_mrr + r.reactivation_mrr + r.expansion_mrr
                - r.contraction_mrr - r.churned_mrr) == r.closing_mrr
        if previous is not None:
            assert r.opening_mrr == previous.closing_mrr
        previous = r


def test_reach_sketches_roll_up_to_years(spark):
    from revlake.plans.engagement import kpis as engagement
    from revlake.sources.raw import load_raw

    folder = table_dir("sf0.01")
    raw = load_raw(spark, folder)
    sketches = engagement.feature_reach_sketches(raw.subscriptions, raw.feature_usage)
    yearly = engagement.reach_over(sketches.withColumn("year", F.year("month")),
                                   "feature_name", "year")
    got = {(r.feature_name, r.year): r.approx_accounts for r in yearly.collect()}
    exact = duck_for(folder).sql(
        "SELECT u.feature_name, year(u.usage_date), count(DISTINCT s.account_id) "
        "FROM feature_usage u JOIN subscriptions s ON s.subscription_id = u.subscription_id "
        "WHERE u.feature_name IS NOT NULL AND u.usage_date IS NOT NULL GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for name, year, accounts in exact:
        assert abs(got[(name, year)] - accounts) <= 0.05 * accounts
