"""Job entry points: each takes a session and a folder of raw tables.

``source_dir`` holds one Parquet file per raw table (``accounts.parquet``,
``subscriptions.parquet`` and so on). Every job reads the whole of the
tables it needs and returns a lazy DataFrame; jobs that also write tables
place them under the session's shared folder (see ``revlake.session``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlake.plans.engagement import kpis as engagement
from revlake.plans.history import changes
from revlake.plans.prediction import backtest, churn, pipeline
from revlake.plans.quality import checks
from revlake.plans.retention import kpis as retention
from revlake.plans.revenue import kpis as revenue
from revlake.plans.support import kpis as support
from revlake.plans.warehouse import build, marts, staging
from revlake.session import job_dir, layout_tag
from revlake.sources.raw import load_raw, read_source
from revlake.sources.sinks import read_table, store_tables, write_table


# --- warehouse models -------------------------------------------------------

def account_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per raw account, attributes as delivered."""
    return marts.account_dim(read_source(spark, source_dir, "accounts"))


def subscription_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per raw subscription, without the account link."""
    return marts.subscription_dim(read_source(spark, source_dir, "subscriptions"))


def feature_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct feature name (NULL included) with its hashed key."""
    return staging.feature_dim(read_source(spark, source_dir, "feature_usage"))


def stg_feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every usage row, repeats kept, keyed by (usage_id, subscription_id)."""
    return staging.stg_feature_usage(read_source(spark, source_dir, "feature_usage"))


def revenue_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per account and subscription."""
    raw = load_raw(spark, source_dir)
    return marts.revenue_fct(raw.accounts, raw.subscriptions)


def feature_usage_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Usage fact: the per-feature totals without dates, seats, MRR and ARR."""
    raw = load_raw(spark, source_dir)
    return marts.feature_usage_fct(raw.subscriptions, raw.feature_usage)


def support_tickets_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support fact: ``account_support`` without name, signup date and seats."""
    raw = load_raw(spark, source_dir)
    return marts.support_tickets_fct(raw.accounts, raw.support_tickets)


def churn_events_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn fact: ``account_churn`` without name, signup date and seats."""
    raw = load_raw(spark, source_dir)
    return marts.churn_events_fct(raw.accounts, raw.churn_events)


def account_activity_fct(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per account and day with usage, a ticket or a churn event."""
    raw = load_raw(spark, source_dir)
    return marts.account_activity_fct(raw.accounts, raw.subscriptions, raw.feature_usage,
                                      raw.support_tickets, raw.churn_events)


# --- data quality -----------------------------------------------------------

def data_quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 51 declared data tests, stored as a table and returned from it."""
    raw = load_raw(spark, source_dir)
    base = job_dir(spark, "data_quality_suite", source_dir)
    models = checks.store_tested(spark, checks.warehouse_models(raw), f"{base}/models")
    path = write_table(checks.data_quality_suite(models), f"{base}/report")
    return read_table(spark, path)


def usage_id_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """usage_id values on two or more rows, most frequent first."""
    return checks.usage_id_duplicates(read_source(spark, source_dir, "feature_usage"))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count and share of every column of the five raw tables."""
    return checks.null_profile(load_raw(spark, source_dir))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child key values matching no parent row, with the rows carrying each."""
    return checks.orphan_references(load_raw(spark, source_dir))


def temporal_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking signup <= subscription start <= end and signup <= churn."""
    return checks.temporal_order_violations(load_raw(spark, source_dir))


def domain_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values outside the documented domains, per table, column and value."""
    return checks.domain_violations(load_raw(spark, source_dir))


def usage_dedupe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the de-duplicated usage table and return it as stored."""
    cleaned = checks.usage_dedupe(read_source(spark, source_dir, "feature_usage"))
    path = write_table(cleaned, f"{job_dir(spark, 'usage_dedupe', source_dir)}/feature_usage")
    return read_table(spark, path)


def raw_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split each raw table into valid and quarantined rows and count them.

    Each table is written once, partitioned by outcome: ``outcome=valid``
    holds the valid rows and the other partitions the quarantined rows with
    their reason. The report is counted from what was written.
    """
    raw = load_raw(spark, source_dir)
    base = job_dir(spark, "raw_validation", source_dir)
    stored = {}
    for rule in checks.VALIDATION_RULES:
        path = write_table(checks.classify_rows(raw, rule), f"{base}/{rule.table}",
                           partition_by=["outcome"])
        stored[rule.table] = read_table(spark, path)
    report = checks.validation_report(stored)
    return report.select("table_name", "rows_read", "rows_valid", "rows_bad_key",
                         "rows_orphan", "rows_bad_dates")


# --- revenue ----------------------------------------------------------------

def kpi_mrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current MRR, subscriptions and accounts per subscription plan tier."""
    return revenue.kpi_mrr(read_source(spark, source_dir, "subscriptions"))


def kpi_arr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current ARR beside twelve times MRR, and rows where ARR is not 12 x MRR."""
    return revenue.kpi_arr(read_source(spark, source_dir, "subscriptions"))


def kpi_arpu(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR per paying account by account industry and subscription plan tier."""
    raw = load_raw(spark, source_dir)
    return revenue.kpi_arpu(raw.accounts, raw.subscriptions)


def kpi_arpu_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """ARPU per industry and plan tier with industry subtotals and a grand total."""
    raw = load_raw(spark, source_dir)
    return revenue.kpi_arpu_rollup(raw.accounts, raw.subscriptions)


def kpi_ltv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue lifetime value per account plan tier: ARPU x mean lifetime."""
    raw = load_raw(spark, source_dir)
    return revenue.kpi_ltv(raw.accounts, raw.subscriptions)


def mrr_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening and closing MRR per account and month, with the movement class."""
    return revenue.mrr_movements(read_source(spark, source_dir, "subscriptions"))


def mrr_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly expansion and contraction, split into changes in seats and in price per seat."""
    return revenue.mrr_change_drivers(read_source(spark, source_dir, "subscriptions"))


def mrr_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly MRR waterfall built from ``mrr_movements`` rows."""
    return revenue.mrr_bridge(mrr_movements(spark, source_dir))


def kpi_nrr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue retention of existing accounts per month, tier and industry."""
    return revenue.kpi_nrr(mrr_movements(spark, source_dir),
                           read_source(spark, source_dir, "accounts"))


def revenue_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR and paying accounts per signup cohort, channel and age in months."""
    return revenue.revenue_cohorts(mrr_movements(spark, source_dir),
                                   read_source(spark, source_dir, "accounts"))


def kpi_revenue_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly MRR lost to ended subscriptions and downgrades over opening MRR."""
    return revenue.kpi_revenue_churn(read_source(spark, source_dir, "subscriptions"))


# --- retention --------------------------------------------------------------

def kpi_logo_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts active at the previous month-end that have nothing active now."""
    return retention.kpi_logo_churn(read_source(spark, source_dir, "subscriptions"))


def cohort_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each signup cohort holding an active subscription k months on."""
    raw = load_raw(spark, source_dir)
    return retention.cohort_retention_matrix(raw.accounts, raw.subscriptions)


def subscription_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kaplan-Meier survival of subscriptions per plan tier."""
    return retention.subscription_survival(read_source(spark, source_dir, "subscriptions"))


def kpi_involuntary_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of churn events with a billing reason, by the then-current auto-renew flag."""
    raw = load_raw(spark, source_dir)
    return retention.kpi_involuntary_churn(raw.subscriptions, raw.churn_events)


def kpi_trial_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that took a paid subscription on or after their first trial."""
    raw = load_raw(spark, source_dir)
    return retention.kpi_trial_conversion(raw.accounts, raw.subscriptions)


def downgrade_by_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downgrade and upgrade rates per billing frequency."""
    return retention.downgrade_by_billing(read_source(spark, source_dir, "subscriptions"))


def time_to_churn_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean days from signup to first churn per signup-month cohort."""
    raw = load_raw(spark, source_dir)
    return retention.time_to_churn_cohorts(raw.accounts, raw.churn_events)


def churn_reasons_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, share and rank of each churn reason within each account plan tier."""
    raw = load_raw(spark, source_dir)
    return retention.churn_reasons_by_tier(raw.accounts, raw.churn_events)


def churn_leading_indicators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of churn events preceded by an upgrade or downgrade, against its base rate."""
    raw = load_raw(spark, source_dir)
    return retention.churn_leading_indicators(raw.subscriptions, raw.churn_events)


def reactivation_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reactivated accounts against the rest: count, open share, mean lifetime value."""
    raw = load_raw(spark, source_dir)
    return retention.reactivation_value(raw.accounts, raw.subscriptions, raw.churn_events)


def upgrade_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts that subscribed, then paid, then upgraded, then reached Enterprise."""
    raw = load_raw(spark, source_dir)
    return retention.upgrade_funnel(raw.accounts, raw.subscriptions)


# --- engagement -------------------------------------------------------------

def kpi_active_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct usage days, subscriptions and rows per account and Monday week."""
    raw = load_raw(spark, source_dir)
    return engagement.kpi_active_days(raw.subscriptions, raw.feature_usage)


def subscription_active_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct usage days and rows per subscription and Monday week."""
    return engagement.subscription_active_days(read_source(spark, source_dir, "feature_usage"))


def kpi_feature_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of all accounts that have used each feature."""
    raw = load_raw(spark, source_dir)
    return engagement.kpi_feature_adoption(raw.accounts, raw.subscriptions, raw.feature_usage)


def beta_adoption(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts using each feature per month, and those using it while flagged beta."""
    raw = load_raw(spark, source_dir)
    return engagement.beta_adoption(raw.subscriptions, raw.feature_usage)


def kpi_error_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Errors over uses per feature, as a ratio of sums."""
    return engagement.kpi_error_rate(read_source(spark, source_dir, "feature_usage"))


def activation_threshold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by usage volume in an account's first 30 days."""
    raw = load_raw(spark, source_dir)
    return engagement.activation_threshold(raw.accounts, raw.subscriptions, raw.feature_usage,
                                           raw.churn_events)


def activation_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The early usage that best tells accounts that stay from those that churn."""
    raw = load_raw(spark, source_dir)
    return engagement.activation_search(raw.accounts, raw.subscriptions, raw.feature_usage, raw.churn_events)


def activation_by_duration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn rate by time of use in an account's first 30 days."""
    raw = load_raw(spark, source_dir)
    return engagement.activation_threshold(raw.accounts, raw.subscriptions, raw.feature_usage,
                                           raw.churn_events, engagement.DURATION_EDGES,
                                           "usage_duration_secs")


def beta_usage_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation over accounts of beta-usage share with CSAT and with upgrade rate."""
    raw = load_raw(spark, source_dir)
    return engagement.beta_usage_correlation(raw.subscriptions, raw.feature_usage,
                                             raw.support_tickets)


def usage_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily uses, seconds, errors and distinct accounts per feature."""
    raw = load_raw(spark, source_dir)
    return engagement.usage_daily(raw.subscriptions, raw.feature_usage)


def feature_usage_by_tier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uses of each feature per subscription plan tier and its share of the tier."""
    raw = load_raw(spark, source_dir)
    return engagement.feature_usage_by_tier(raw.subscriptions, raw.feature_usage)


def usage_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature-days whose uses exceed the trailing four-week mean by three deviations."""
    return engagement.usage_spikes(read_source(spark, source_dir, "feature_usage"))


def approx_feature_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct accounts per feature and month, with exact row counts."""
    raw = load_raw(spark, source_dir)
    return engagement.approx_feature_reach(raw.subscriptions, raw.feature_usage)


def subscription_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recent active days and idle time of every paying subscription."""
    raw = load_raw(spark, source_dir)
    return engagement.subscription_engagement(raw.subscriptions, raw.feature_usage)


def kpi_expansion_by_feature(spark: SparkSession, source_dir: str) -> DataFrame:
    """MRR gained by accounts in the 90 days after first using each feature."""
    raw = load_raw(spark, source_dir)
    return engagement.expansion_by_feature(raw.subscriptions, raw.feature_usage)


# --- support ----------------------------------------------------------------

def account_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets, lifetime spend and open-subscription status per account."""
    raw = load_raw(spark, source_dir)
    return support.account_summary(raw.accounts, raw.subscriptions, raw.support_tickets)


def kpi_support_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean resolution time, first response and CSAT over tickets, per plan tier."""
    raw = load_raw(spark, source_dir)
    return support.kpi_support_health(raw.accounts, raw.support_tickets)


def support_tipping_point(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn within ``window_days`` for frustrated accounts against the others."""
    raw = load_raw(spark, source_dir)
    return support.support_tipping_point(raw.support_tickets, raw.churn_events)


def priority_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """High-priority share per industry and tier against the overall share."""
    raw = load_raw(spark, source_dir)
    return support.priority_share(raw.accounts, raw.support_tickets)


def support_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean, median and 90th percentile of response and resolution times."""
    raw = load_raw(spark, source_dir)
    return support.support_latency(raw.accounts, raw.support_tickets)


def support_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of weekly ticket counts per priority, projected ahead."""
    return support.support_forecast(read_source(spark, source_dir, "support_tickets"))


def account_health(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support and product-usage totals side by side for every account."""
    raw = load_raw(spark, source_dir)
    return support.account_health(raw.accounts, raw.subscriptions, raw.feature_usage,
                                  raw.support_tickets)


def ticket_backlog_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets opened, closed and still open at each day's end, per priority."""
    return support.ticket_backlog_daily(read_source(spark, source_dir, "support_tickets"))


def approx_latency_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate resolution-time percentiles per priority, in one pass."""
    return support.approx_latency_quantiles(read_source(spark, source_dir, "support_tickets"))


def support_backlog_sla(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of tickets answered and resolved within their targets, per week and priority."""
    return support.support_backlog_sla(read_source(spark, source_dir, "support_tickets"))


def account_health_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """One health score per account and month from usage, tickets, CSAT and MRR."""
    raw = load_raw(spark, source_dir)
    return support.account_health_score(mrr_movements(spark, source_dir), raw.subscriptions,
                                        raw.feature_usage, raw.support_tickets)


# --- warehouse build and change history -------------------------------------

def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store every mart and the data-test report; mart sizes out."""
    return build.build_warehouse(spark, load_raw(spark, source_dir),
                                 job_dir(spark, "warehouse_build", source_dir))


def account_dim_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the account change feed into the stored account dimension."""
    path = f"{job_dir(spark, 'account_dim_upsert', source_dir)}/account_dim"
    return changes.apply_account_feed(spark, read_source(spark, source_dir, "accounts"),
                                      read_source(spark, source_dir, "account_updates"), path)


def account_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the type-2 account history from the whole feed and store it."""
    base = job_dir(spark, "account_scd2", source_dir)
    feed = read_table(spark, write_table(
        changes.distinct_changes(read_source(spark, source_dir, "account_updates")), f"{base}/changes"))
    path = write_table(changes.account_versions(feed), f"{base}/account_history")
    return read_table(spark, path)


def activity_point_in_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store daily activity with the attributes each account had on that day."""
    base = job_dir(spark, "activity_point_in_time", source_dir)
    feed = read_table(spark, write_table(
        changes.distinct_changes(read_source(spark, source_dir, "account_updates")), f"{base}/changes"))
    path = write_table(changes.activity_point_in_time(
        account_activity_fct(spark, source_dir), read_source(spark, source_dir, "accounts"), feed,
        changes.account_versions(feed)), f"{base}/activity")
    return read_table(spark, path)


def account_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all tables without the rows of deleted accounts; rows erased per table."""
    tables = load_raw(spark, source_dir).as_dict() | {
        "account_updates": read_source(spark, source_dir, "account_updates")}
    return changes.erase_accounts(spark, tables, job_dir(spark, "account_erasure", source_dir))


def gated_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and test the warehouse and publish the marts whose data tests pass."""
    return build.publish_tested(spark, load_raw(spark, source_dir),
                                job_dir(spark, "gated_publish", source_dir))


# --- churn prediction -------------------------------------------------------

def models_dir(spark: SparkSession, source_dir: str) -> str:
    """Where the labelled set, encoding, models and scores of a layout live."""
    tag = layout_tag(churn.FEATURE_COLUMNS, churn.CATEGORICAL, churn.MODEL_PARAMS)
    return job_dir(spark, f"churn_models_{tag}", source_dir)


def churn_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling churn features per account-day (see ``with_rolling_features``)."""
    return churn.churn_features(pipeline.activity(load_raw(spark, source_dir)))


def churn_training_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labelled account-days split by time, with a 30-day gap between the splits."""
    raw = load_raw(spark, source_dir)
    return churn.churn_training_set(pipeline.activity(raw))


def churn_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Target encoding of the categorical columns from training rows only."""
    return churn.churn_encoding(churn_training_set(spark, source_dir))


def churn_random_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train the baseline forest, store its test metrics, return importances."""
    return pipeline.random_forest(spark, load_raw(spark, source_dir),
                                  models_dir(spark, source_dir))


def churn_gbt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train and save the boosted model, store test metrics, return test probabilities."""
    return pipeline.gradient_boosted(spark, load_raw(spark, source_dir),
                                     models_dir(spark, source_dir))


def churn_scoring(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each account's latest day with the saved boosted model."""
    return pipeline.score_accounts(spark, load_raw(spark, source_dir),
                                   models_dir(spark, source_dir))


def churn_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each month, how well a churn model of its past ranks the month's account-days."""
    return backtest.backtest(spark, pipeline.activity(load_raw(spark, source_dir)),
                             job_dir(spark, "churn_backtest", source_dir))


def churn_past_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories of every labelled account-day, encoded from outcomes known by its day."""
    base = job_dir(spark, "churn_past_encoding", source_dir)
    return backtest.past_encoding(read_table(spark, write_table(churn_training_set(spark, source_dir), f"{base}/training_set")))


def churn_permutation_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loss of ranking quality of the boosted model when one feature at a time is shuffled."""
    models = models_dir(spark, source_dir)
    pipeline.ensure_model(spark, load_raw(spark, source_dir), models)
    test = read_table(spark, f"{models}/gbt/encoded").where("split = 'test'")
    return backtest.permutation_importance(spark, churn.load_model(f"{models}/gbt/model"), test,
                                           job_dir(spark, "churn_permutation_importance", source_dir))


# --- staging and intermediate models ----------------------------------------

def stg_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with ``seats`` named ``number_of_seats``."""
    return staging.stg_accounts(read_source(spark, source_dir, "accounts"))


def stg_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions with ``seats`` named ``number_of_seats``."""
    return staging.stg_subscriptions(read_source(spark, source_dir, "subscriptions"))


def stg_support_tickets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tickets as delivered, in the staged column order."""
    return staging.stg_support_tickets(read_source(spark, source_dir, "support_tickets"))


def stg_churn_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn events as delivered, in the staged column order."""
    return staging.stg_churn_events(read_source(spark, source_dir, "churn_events"))


def account_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each account with each of its subscriptions (left join, 20 columns)."""
    raw = load_raw(spark, source_dir)
    return marts.account_subscriptions(raw.accounts, raw.subscriptions)


def subscription_feature_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uses, seconds and errors per subscription and named feature, all subscription columns."""
    raw = load_raw(spark, source_dir)
    return marts.subscription_feature_usage(raw.subscriptions, raw.feature_usage)


def account_support(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ticket counts, totals and averages per account, with all account columns."""
    raw = load_raw(spark, source_dir)
    return marts.account_support(raw.accounts, raw.support_tickets)


def account_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn counts per account, the latest event's date and state, all account columns."""
    raw = load_raw(spark, source_dir)
    return marts.account_churn(raw.accounts, raw.churn_events)


def activity_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct (account_id, day) with usage, a ticket or a churn event."""
    raw = load_raw(spark, source_dir)
    return marts.activity_spine(raw.subscriptions, raw.feature_usage, raw.support_tickets,
                                raw.churn_events)


def subscription_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the run date's subscriptions snapshot into their stored type-2 history."""
    tag = layout_tag("subscription_id", changes.SUBSCRIPTION_TRACKED, "seen_on")
    path = f"{job_dir(spark, f'subscription_history_{tag}', source_dir)}/history"
    return changes.apply_snapshot(
        spark, read_source(spark, source_dir, "subscriptions"), "subscription_id",
        changes.SUBSCRIPTION_TRACKED, marts.as_of_literal(None), path).drop("seen_on")
