"""Physical plans of the batch jobs: no cartesian products, no Python in the plan."""

from __future__ import annotations

import pytest

from revlake.plans import jobs
from tests.conftest import table_dir

# Jobs that only build a plan (the others write tables while they run).
LAZY_JOBS = [
    "account_dim", "subscription_dim", "feature_dim", "stg_feature_usage", "revenue_fct",
    "feature_usage_fct", "support_tickets_fct", "churn_events_fct", "account_activity_fct",
    "account_subscriptions", "subscription_feature_usage", "account_support", "account_churn",
    "activity_spine", "usage_id_duplicates", "null_profile", "orphan_references",
    "temporal_order_violations", "domain_violations", "kpi_mrr", "kpi_arr", "kpi_arpu",
    "kpi_arpu_rollup",
    "kpi_ltv", "mrr_movements", "mrr_bridge", "kpi_nrr", "revenue_cohorts",
    "kpi_revenue_churn", "kpi_logo_churn", "cohort_retention_matrix", "subscription_survival",
    "kpi_involuntary_churn", "kpi_trial_conversion", "downgrade_by_billing",
    "time_to_churn_cohorts", "churn_reasons_by_tier", "churn_leading_indicators",
    "reactivation_value", "upgrade_funnel", "kpi_active_days", "kpi_feature_adoption",
    "beta_adoption", "kpi_error_rate", "activation_threshold", "beta_usage_correlation",
    "subscription_active_days", "activation_by_duration",
    "usage_daily", "feature_usage_by_tier", "usage_spikes", "approx_feature_reach",
    "account_summary", "kpi_support_health", "support_tipping_point", "priority_share",
    "support_latency", "support_forecast", "account_health", "ticket_backlog_daily",
    "approx_latency_quantiles", "churn_features", "churn_training_set",
]

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cartesian_product_or_python(spark, name):
    df = getattr(jobs, name)(spark, table_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, f"{name}: {node}"


def test_filters_and_columns_reach_the_scan(spark):
    df = jobs.kpi_mrr(spark, table_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNull(end_date)" in plan and "IsNotNull(churn_flag)" in plan
    read = plan[plan.index("ReadSchema: struct<"):].split(">", 1)[0]
    assert "subscription_id" not in read and "arr_amount" not in read


def test_usage_is_summed_by_hash_before_it_meets_subscriptions(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = jobs.account_activity_fct(spark, table_dir("sf0.001"))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortAggregate" not in plan
    assert "HashAggregate(keys=[subscription_id" in plan


def test_usage_is_shuffled_once_for_both_sums_of_an_account(spark):
    plan = jobs.account_activity_fct(spark, table_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(account_id" in line and "usage_date" in line]
    assert len(dealt) == 1 and "feature_name" not in dealt[0]
