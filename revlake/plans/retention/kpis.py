"""Retention and churn KPIs: logo churn, cohorts, survival, churn drivers.

A churn event counts as a churn when ``is_reactivation`` is exactly false;
reactivations and events with a NULL flag do not.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlake.functions import month_diff, safe_ratio
from revlake.operators import monthly
from revlake.operators.sequence import carry_forward
from revlake.plans.warehouse.marts import as_of_literal, revenue_fct


def churns(churn_events: DataFrame) -> DataFrame:
    """Churn events that are not reactivations."""
    return churn_events.where(F.col("is_reactivation") == F.lit(False))


def _active_counts(subscriptions: DataFrame, grid: DataFrame, day: Column) -> DataFrame:
    deltas = monthly.month_deltas(subscriptions, day, F.lit(1).cast("long"))
    return monthly.running_state(grid, deltas, "active")


def kpi_logo_churn(subscriptions: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Accounts active at the previous month-end that have nothing active now."""
    day = as_of_literal(as_of)
    grid = monthly.month_grid(monthly.subscription_starts(subscriptions), day)
    state = _active_counts(subscriptions, grid, day)
    w = Window.partitionBy("account_id").orderBy("month")
    opened = F.coalesce(F.lag("active").over(w), F.lit(0).cast("long")) > 0
    s = state.select("month", opened.alias("_open"), (F.col("active") > 0).alias("_close"))
    g = s.groupBy("month").agg(
        F.count_if(F.col("_open")).alias("active_base"),
        F.count_if(F.col("_open") & ~F.col("_close")).alias("lost"))
    return g.withColumn("logo_churn", safe_ratio("lost", "active_base"))


def cohort_retention_matrix(accounts: DataFrame, subscriptions: DataFrame,
                            as_of: dt.date | str | None = None) -> DataFrame:
    """Share of each signup cohort holding an active subscription k months on."""
    day = as_of_literal(as_of)
    cohorts = (accounts.where(F.col("signup_date").isNotNull())
               .select("account_id", F.trunc("signup_date", "month").alias("first_month")))
    grid = monthly.month_grid(cohorts, day)
    subs = subscriptions.join(accounts.select("account_id"), "account_id", "left_semi")
    state = _active_counts(subs, grid, day).join(cohorts, "account_id")
    g = state.groupBy(F.col("first_month").alias("cohort_month"),
                      month_diff("month", "first_month").cast("int").alias("months_since_signup")
                      ).agg(F.count(F.lit(1)).alias("cohort_accounts"),
                            F.count_if(F.col("active") > 0).alias("retained_accounts"))
    return g.withColumn("retention", safe_ratio("retained_accounts", "cohort_accounts"))


def subscription_survival(subscriptions: DataFrame,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """Kaplan-Meier survival of subscriptions per plan tier.

    Subscriptions still running at ``as_of`` are censored there. Counts are
    reduced to one row per (tier, duration) before the per-tier windows, so a
    window partition holds at most one row per distinct lifetime.
    """
    day = as_of_literal(as_of)
    ok = (F.col("start_date").isNotNull() & (F.col("start_date") <= day)
          & ~F.coalesce(F.col("end_date") < F.col("start_date"), F.lit(False)))
    ended = F.col("end_date").isNotNull() & (F.col("end_date") <= day)
    dur = F.when(ended, F.datediff("end_date", "start_date")).otherwise(
        F.datediff(day, "start_date"))
    per = (subscriptions.where(ok).groupBy("plan_tier", dur.alias("duration_days"))
           .agg(F.count(F.lit(1)).alias("_n"), F.count_if(ended).alias("ended")))
    at_risk_w = (Window.partitionBy("plan_tier").orderBy(F.desc("duration_days"))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    with_risk = per.withColumn("at_risk", F.sum("_n").over(at_risk_w)).where(F.col("ended") > 0)
    factor = 1 - F.col("ended") / F.col("at_risk")
    km = (Window.partitionBy("plan_tier").orderBy("duration_days")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    zeros = F.count_if(factor <= 0).over(km)
    survival = F.when(zeros > 0, F.lit(0.0)).otherwise(F.exp(F.sum(F.log(factor)).over(km)))
    return with_risk.select("plan_tier", F.col("duration_days").cast("int"), "at_risk",
                            "ended", survival.alias("survival"))


# Reason codes treated as billing-driven churn unless a caller says otherwise.
DEFAULT_BILLING_REASONS = ("budget", "pricing")


def kpi_involuntary_churn(subscriptions: DataFrame, churn_events: DataFrame,
                          billing_reasons: Iterable[str] = DEFAULT_BILLING_REASONS) -> DataFrame:
    """Share of churn events with a billing reason, by the then-current auto-renew flag.

    The then-current subscription is found by an as-of merge: subscriptions
    and events of an account are stacked in time order and each event takes
    the last subscription seen before it (``carry_forward`` over month
    buckets), so no event is paired with every subscription of its account
    and no account's rows all land in one task.
    """
    subs = subscriptions.where(F.col("start_date").isNotNull()).select(
        "account_id", F.col("start_date").alias("t"), F.lit(0).alias("kind"),
        F.col("subscription_id").alias("tie"),
        F.struct(F.col("auto_renew_flag").alias("flag")).alias("sub"),
        F.lit(None).cast("string").alias("reason_code"))
    events = churns(churn_events).select(
        "account_id", F.col("churn_date").alias("t"), F.lit(1).alias("kind"),
        F.col("churn_event_id").alias("tie"),
        F.lit(None).cast("struct<flag:boolean>").alias("sub"), "reason_code")
    merged = carry_forward(subs.unionByName(events), ["account_id"], ["t", "kind", "tie"], "sub",
                           F.trunc("t", "month"), "_current", include_current=True)
    ev = merged.where(F.col("kind") == 1).select(
        F.when(F.col("t").isNotNull(), F.col("_current.flag")).alias("auto_renew_flag"),
        "reason_code")
    reasons = list(billing_reasons)
    g = ev.groupBy("auto_renew_flag").agg(
        F.count(F.lit(1)).alias("churn_events"),
        F.count_if(F.col("reason_code").isin(reasons)).alias("billing_events"))
    return g.withColumn("billing_share", safe_ratio("billing_events", "churn_events"))


def kpi_trial_conversion(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accounts that took a paid subscription on or after their first trial.

    One aggregate per account: converted when the latest non-trial start is
    on or after the earliest trial start.
    """
    s = subscriptions.where(F.col("start_date").isNotNull())
    per = s.groupBy("account_id").agg(
        F.min(F.when(F.col("is_trial") == F.lit(True), F.col("start_date"))).alias("_trial"),
        F.max(F.when(F.col("is_trial") == F.lit(False), F.col("start_date"))).alias("_paid"))
    j = accounts.select("account_id", "referral_source").join(per, "account_id", "left")
    g = j.groupBy("referral_source").agg(
        F.count_if(F.col("_trial").isNotNull()).alias("trial_accounts"),
        F.count_if(F.col("_paid") >= F.col("_trial")).alias("converted_accounts"))
    return g.where(F.col("trial_accounts") > 0).withColumn(
        "conversion_rate", safe_ratio("converted_accounts", "trial_accounts"))


def downgrade_by_billing(subscriptions: DataFrame) -> DataFrame:
    """Downgrade and upgrade rates per billing frequency."""
    g = subscriptions.groupBy("billing_frequency").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("downgrade_flag")).alias("downgrades"),
        F.count_if(F.col("upgrade_flag")).alias("upgrades"))
    return g.select("billing_frequency", "subscriptions", "downgrades", "upgrades",
                    safe_ratio("downgrades", "subscriptions").alias("downgrade_rate"),
                    safe_ratio("upgrades", "subscriptions").alias("upgrade_rate"))


def time_to_churn_cohorts(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Mean days from signup to first churn per signup-month cohort."""
    first = (churns(churn_events).where(F.col("churn_date").isNotNull()).groupBy("account_id")
             .agg(F.min("churn_date").alias("_churn")))
    acc = accounts.where(F.col("signup_date").isNotNull()).select("account_id", "signup_date")
    j = acc.join(first, "account_id", "left")
    return j.groupBy(F.trunc("signup_date", "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_accounts"),
        F.count("_churn").alias("churned_accounts"),
        F.avg(F.datediff("_churn", "signup_date")).alias("mean_days_to_churn"))


def churn_reasons_by_tier(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Count, share and rank of each churn reason within each account plan tier."""
    ev = churns(churn_events).select("account_id", "reason_code").join(
        accounts.select("account_id", "plan_tier"), "account_id", "inner")
    g = ev.groupBy("plan_tier", "reason_code").agg(F.count(F.lit(1)).alias("events"))
    tier = Window.partitionBy("plan_tier")
    return g.select("plan_tier", "reason_code", "events",
                    safe_ratio(F.col("events"), F.sum("events").over(tier)).alias("share"),
                    F.rank().over(tier.orderBy(F.desc("events"))).cast("int").alias("reason_rank"))


def churn_leading_indicators(subscriptions: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Share of churn events preceded by an upgrade or downgrade, against its base rate."""
    rates = subscriptions.agg(
        safe_ratio(F.count_if(F.col("upgrade_flag")), F.count(F.lit(1))).alias("up"),
        safe_ratio(F.count_if(F.col("downgrade_flag")), F.count(F.lit(1))).alias("down"))
    up_rate, down_rate = rates.select("up").scalar(), rates.select("down").scalar()
    ev = churns(churn_events).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("preceding_upgrade_flag")).alias("up"),
        F.count_if(F.col("preceding_downgrade_flag")).alias("down"))
    rows = F.explode(F.array(
        F.struct(F.lit("upgrade").alias("indicator"), F.col("up").alias("flagged"),
                 up_rate.alias("rate")),
        F.struct(F.lit("downgrade").alias("indicator"), F.col("down").alias("flagged"),
                 down_rate.alias("rate"))))
    r = ev.select("n", rows.alias("r"))
    share = safe_ratio("r.flagged", "n")
    return r.select(F.col("r.indicator").alias("indicator"), F.col("n").alias("churn_events"),
                    F.col("r.flagged").alias("flagged_events"), share.alias("event_share"),
                    F.col("r.rate").alias("subscription_rate"),
                    F.try_divide(share, F.col("r.rate")).alias("lift"))


def reactivation_value(accounts: DataFrame, subscriptions: DataFrame,
                       churn_events: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Reactivated accounts against the rest: count, open share, mean lifetime value."""
    react = (churn_events.groupBy("account_id")
             .agg(F.bool_or(F.col("is_reactivation") == F.lit(True)).alias("_react")))
    value = (revenue_fct(accounts, subscriptions, as_of).groupBy("account_id")
             .agg(F.sum("lifetime_value").alias("_ltv"),
                  F.count_if(F.col("subscription_id").isNotNull()
                             & F.col("subscription_end_date").isNull()).alias("_open")))
    j = accounts.select("account_id").join(react, "account_id", "left").join(
        value, "account_id", "left")
    g = j.groupBy(F.coalesce(F.col("_react"), F.lit(False)).alias("reactivated")).agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("_open") > 0).alias("_with_open"),
        F.avg("_ltv").alias("mean_lifetime_value"))
    return g.select("reactivated", "accounts",
                    safe_ratio("_with_open", "accounts").alias("open_share"),
                    "mean_lifetime_value")


def upgrade_funnel(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accounts that subscribed, then paid, then upgraded, then reached Enterprise."""
    per = subscriptions.groupBy("account_id").agg(
        F.bool_or((F.col("is_trial") == F.lit(False)) & (F.col("mrr_amount") > 0)).alias("_paid"),
        F.bool_or(F.col("upgrade_flag") == F.lit(True)).alias("_up"),
        F.bool_or(F.col("plan_tier") == F.lit("Enterprise")).alias("_ent"),
        F.max(F.lit(True)).alias("_sub"))
    j = accounts.select("account_id", "industry").join(per, "account_id", "left")
    sub = F.coalesce(F.col("_sub"), F.lit(False))
    paid = sub & F.coalesce(F.col("_paid"), F.lit(False))
    up = paid & F.coalesce(F.col("_up"), F.lit(False))
    ent = up & F.coalesce(F.col("_ent"), F.lit(False))
    return j.groupBy("industry").agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(sub).alias("subscribed"),
        F.count_if(paid).alias("paid"), F.count_if(up).alias("upgraded"),
        F.count_if(ent).alias("enterprise"))
