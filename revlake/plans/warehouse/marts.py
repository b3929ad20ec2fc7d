"""Dimensions and fact tables of the warehouse.

Shape of the plans: wherever a fact groups child rows per parent, the child
is aggregated by its key first and the parent joined once afterwards. Map
tasks combine partial aggregates before the shuffle, so a single very hot
subscription or account costs one row per task instead of a third of the
data in one reducer, and the join only ever sees one row per key.

Joins are left to Catalyst and adaptive execution: ``accounts`` and
``subscriptions`` grow with the data, so no side is forced to broadcast;
Spark broadcasts at run time only when the measured size is under its
threshold, and splits skewed join partitions otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlake.functions import (
    category_counts,
    count_when,
    joined_distinct,
    month_diff,
    safe_ratio,
    surrogate_key,
)
from revlake.plans.warehouse import staging

DEFAULT_AS_OF = dt.date(2025, 12, 31)
# Session setting that gives all dated jobs their run date.
AS_OF_SETTING = "revlake.as_of"

# Ticket priorities and churn reason codes that get a count column of their
# own, in the order the columns appear; other spellings count nowhere.
PRIORITIES = ["high", "low", "medium", "urgent"]
REASON_CODES = ["budget", "competitor", "features", "pricing", "support", "unknown"]

# Stock feedback phrases that get a count column, with the column suffix.
FEEDBACK_PHRASES = [
    ("missing features", "missing_features"),
    ("switched to competitor", "switched_to_competitor"),
    ("too expensive", "to_expensive"),
]

# Account attributes carried by the support and churn facts.
FACT_ACCOUNT_COLUMNS = [
    "account_id", "industry", "country", "referral_source", "plan_tier", "is_trial",
    "churn_flag",
]


def as_of_literal(as_of: dt.date | str | None) -> Column:
    """The run date as a DATE literal.

    ``None`` means the session's ``revlake.as_of`` setting, or the default run date.
    """
    if as_of is None:
        as_of = SparkSession.active().conf.get(AS_OF_SETTING, str(DEFAULT_AS_OF))
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def account_dim(accounts: DataFrame) -> DataFrame:
    """One row per raw account, attributes as delivered."""
    return staging.stg_accounts(accounts)


def subscription_dim(subscriptions: DataFrame) -> DataFrame:
    """One row per raw subscription, without the account link."""
    return staging.stg_subscriptions(subscriptions).drop("account_id")


def account_subscriptions(accounts: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each account with each of its subscriptions (left join, 20 columns)."""
    a = staging.stg_accounts(accounts).select(
        "account_id", "account_name", "industry", "country",
        F.col("signup_date").alias("account_signup_date"), "referral_source")
    s = staging.stg_subscriptions(subscriptions).select(
        "account_id", "subscription_id", "plan_tier", "number_of_seats", "is_trial",
        "churn_flag", F.col("start_date").alias("subscription_start_date"),
        F.col("end_date").alias("subscription_end_date"), "mrr_amount", "arr_amount",
        "upgrade_flag", "downgrade_flag", "billing_frequency", "auto_renew_flag")
    joined = a.join(s, "account_id", "left")
    return joined.select(
        surrogate_key("account_id", "subscription_id").alias("account_subscription_pk"),
        "account_id", "subscription_id", "account_name", "industry", "country",
        "account_signup_date", "referral_source", "plan_tier", "number_of_seats", "is_trial",
        "churn_flag", "subscription_start_date", "subscription_end_date", "mrr_amount",
        "arr_amount", "upgrade_flag", "downgrade_flag", "billing_frequency", "auto_renew_flag")


def revenue_fct(accounts: DataFrame, subscriptions: DataFrame,
                as_of: dt.date | str | None = None) -> DataFrame:
    """Revenue per account and subscription.

    ``total_months_subscribed`` counts month boundaries from the start to the
    end, or to ``as_of`` while open; ``lifetime_value`` is MRR times that;
    ``time_to_churn_days`` follows the end date alone, whatever the churn flag.
    """
    j = account_subscriptions(accounts, subscriptions)
    months = month_diff(F.coalesce(F.col("subscription_end_date"), as_of_literal(as_of)),
                        F.col("subscription_start_date"))
    return j.select(
        "account_id", "subscription_id", "account_name", "industry", "country",
        "account_signup_date", "referral_source", "plan_tier", "number_of_seats",
        "is_trial", "churn_flag", "subscription_start_date", "subscription_end_date",
        months.alias("total_months_subscribed"), "mrr_amount", "arr_amount",
        "upgrade_flag", "downgrade_flag", "billing_frequency", "auto_renew_flag",
        (F.col("mrr_amount") * months).alias("lifetime_value"),
        F.when(F.col("subscription_end_date").isNotNull(),
               F.datediff("subscription_end_date", "subscription_start_date").cast("long"))
        .alias("time_to_churn_days"),
    )


def subscription_feature_usage(subscriptions: DataFrame, feature_usage: DataFrame) -> DataFrame:
    """Uses, seconds and errors per subscription and named feature, all subscription columns.

    Usage is summed per (subscription, feature) before it meets the
    subscriptions, so the join sees one row per pair however hot a
    subscription is. Rows without a feature name or a known subscription
    drop out; repeated deliveries count every time.
    """
    per_pair = (feature_usage.where(F.col("feature_name").isNotNull())
                .groupBy("subscription_id", "feature_name")
                .agg(F.sum("usage_count").alias("total_usage_count"),
                     F.sum("usage_duration_secs").alias("total_usage_duration_secs"),
                     F.sum("error_count").alias("total_error_count")))
    joined = per_pair.join(staging.stg_subscriptions(subscriptions), "subscription_id", "inner")
    feature_fk = F.md5(F.col("feature_name"))
    return joined.select(
        surrogate_key(F.col("subscription_id"), feature_fk).alias("subscription_feature_usage_pk"),
        "subscription_id", "account_id", feature_fk.alias("feature_fk"), "feature_name",
        "start_date", "end_date", "plan_tier", "number_of_seats", "mrr_amount", "arr_amount",
        "is_trial", "upgrade_flag", "downgrade_flag", "churn_flag", "billing_frequency",
        "auto_renew_flag", "total_usage_count", "total_usage_duration_secs", "total_error_count")


def feature_usage_fct(subscriptions: DataFrame, feature_usage: DataFrame) -> DataFrame:
    """Usage fact: the per-feature totals without dates, seats, MRR and ARR."""
    return subscription_feature_usage(subscriptions, feature_usage).select(
        "subscription_feature_usage_pk", "subscription_id", "account_id", "feature_fk",
        "feature_name", "plan_tier", "is_trial", "upgrade_flag", "downgrade_flag", "churn_flag",
        "billing_frequency", "auto_renew_flag", "total_usage_count",
        "total_usage_duration_secs", "total_error_count")


def _ticket_totals(support_tickets: DataFrame) -> DataFrame:
    """Per-account ticket counts and sums (ticket ids are unique per the source)."""
    return (support_tickets.groupBy("account_id").agg(
        F.count("satisfaction_score").alias("total_satisfaction_scores"),
        F.count("ticket_id").alias("total_support_tickets"),
        F.sum("resolution_time_hours").alias("total_resolution_time_hours"),
        F.sum("first_response_time_minutes").alias("total_first_response_time_minutes"),
        F.sum("satisfaction_score").alias("total_satisfaction_score"),
        count_when(F.col("escalation_flag")).alias("total_escalated_tickets"),
        count_when(~F.col("escalation_flag")).alias("total_unescalated_tickets"),
        *category_counts("priority", PRIORITIES, "total_{}_priority"),
    ))


SUPPORT_MEASURES = [
    "total_satisfaction_scores", "total_support_tickets", "total_resolution_time_hours",
    "total_first_response_time_minutes", "total_satisfaction_score", "total_escalated_tickets",
    "total_unescalated_tickets", *[f"total_{p}_priority" for p in PRIORITIES],
    "average_resolution_time_hours", "average_first_response_time_minutes",
    "average_satisfaction_score",
]


def account_support(accounts: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """Ticket counts, totals and averages per account, with all account columns.

    Accounts without tickets are kept with zero counts. Time averages divide
    by all tickets (open ones too); the satisfaction average divides by the
    scored tickets only.
    """
    totals = _ticket_totals(support_tickets)
    counts = ["total_satisfaction_scores", "total_support_tickets",
              "total_escalated_tickets", "total_unescalated_tickets",
              *[f"total_{p}_priority" for p in PRIORITIES]]
    j = staging.stg_accounts(accounts).join(totals, "account_id", "left").fillna(
        0, subset=counts)
    return j.select(
        *staging.ACCOUNT_COLUMNS, *SUPPORT_MEASURES[:-3],
        safe_ratio("total_resolution_time_hours", "total_support_tickets")
        .alias("average_resolution_time_hours"),
        safe_ratio("total_first_response_time_minutes", "total_support_tickets")
        .alias("average_first_response_time_minutes"),
        safe_ratio("total_satisfaction_score", "total_satisfaction_scores")
        .alias("average_satisfaction_score"),
    )


def support_tickets_fct(accounts: DataFrame, support_tickets: DataFrame) -> DataFrame:
    """Support fact: ``account_support`` without name, signup date and seats."""
    return account_support(accounts, support_tickets).select(
        *FACT_ACCOUNT_COLUMNS, *SUPPORT_MEASURES)


def _churn_totals(churn_events: DataFrame) -> DataFrame:
    """Per-account churn counts plus the latest event, in one aggregate.

    The latest event is the maximum of (churn_date, reactivation flag): a
    NULL date sorts below every date, so the latest non-NULL date wins, and
    the aggregate stays combinable map-side instead of needing a window.
    """
    flag = F.when(F.col("is_reactivation"), 1).otherwise(0)
    return churn_events.groupBy("account_id").agg(
        F.count("churn_event_id").alias("total_churn_events"),
        F.count("refund_amount_usd").alias("total_refunds"),
        count_when(F.col("is_reactivation")).alias("total_reactivations"),
        F.sum("refund_amount_usd").alias("total_refund_amount_usd"),
        count_when(F.col("preceding_downgrade_flag")).alias("total_preceding_downgrade_flags"),
        count_when(F.col("preceding_upgrade_flag")).alias("total_preceding_upgrade_flags"),
        *category_counts("reason_code", REASON_CODES, "total_{}_reason_code"),
        *[count_when(F.col("feedback_text") == F.lit(text)).alias(f"total_feedback_{name}")
          for text, name in FEEDBACK_PHRASES],
        count_when(F.col("feedback_text").isNull()).alias("total_feedback_not_given"),
        F.max(F.struct(F.col("churn_date").alias("d"), flag.alias("r"))).alias("latest"),
    )


CHURN_MEASURES = [
    "total_churn_events", "total_refunds", "total_reactivations", "total_refund_amount_usd",
    "total_preceding_downgrade_flags", "total_preceding_upgrade_flags",
    *[f"total_{r}_reason_code" for r in REASON_CODES],
    *[f"total_feedback_{name}" for _, name in FEEDBACK_PHRASES], "total_feedback_not_given",
    "average_refund_amount", "last_churn_event_date", "currently_active",
]


def account_churn(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Churn counts per account, the latest event's date and state, all account columns.

    An account without events behaves as one all-NULL event: its counts are
    0, except ``total_feedback_not_given`` which is 1, and
    ``currently_active`` is 0.
    """
    totals = _churn_totals(churn_events)
    counts = ["total_churn_events", "total_refunds", "total_reactivations",
              "total_preceding_downgrade_flags", "total_preceding_upgrade_flags",
              *[f"total_{r}_reason_code" for r in REASON_CODES],
              *[f"total_feedback_{name}" for _, name in FEEDBACK_PHRASES]]
    j = staging.stg_accounts(accounts).join(totals, "account_id", "left")
    return j.select(
        *staging.ACCOUNT_COLUMNS,
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts[:3]],
        "total_refund_amount_usd",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts[3:]],
        F.coalesce(F.col("total_feedback_not_given"), F.lit(1).cast("long"))
        .alias("total_feedback_not_given"),
        safe_ratio("total_refund_amount_usd", "total_refunds").alias("average_refund_amount"),
        F.col("latest.d").alias("last_churn_event_date"),
        F.coalesce(F.col("latest.r"), F.lit(0)).cast("long").alias("currently_active"),
    )


def churn_events_fct(accounts: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Churn fact: ``account_churn`` without name, signup date and seats."""
    return account_churn(accounts, churn_events).select(*FACT_ACCOUNT_COLUMNS, *CHURN_MEASURES)


# --- daily account activity -------------------------------------------------

_TICKET_DAY_MEASURES = {
    "total_resolution_time_hours": 0.0,
    "avg_resolution_time_hours": 0.0,
    "total_first_response_time_minutes": 0,
    "avg_first_response_time_minutes": 0.0,
    "total_tickets": 0,
    "total_high_priority_tickets": 0,
    "total_low_priority_tickets": 0,
    "total_medium_priority_tickets": 0,
    "total_urgent_priority_tickets": 0,
    "total_escalated_ticket": 0,
    "total_response_satisfaction_score": 0.0,
    "average_response_satisfaction_score": 0.0,
}
_USAGE_DAY_MEASURES = {
    "total_features_used": 0,
    "total_beta_features_used": 0,
    "total_usage_count": 0,
    "total_usage_duration_secs": 0,
    "total_error_count": 0,
}
_CHURN_DAY_MEASURES = {
    "total_churn_events": 0,
    "churn_reason_code": None,
    "refund_amount_usd": 0.0,
    "preceding_upgrade_flag": None,
    "preceding_downgrade_flag": None,
    "churn_feedback_text": None,
}


def ticket_days(support_tickets: DataFrame) -> DataFrame:
    """Ticket measures per (account_id, submitted day)."""
    return (support_tickets.groupBy("account_id", F.col("submitted_at").alias("activity_date"))
            .agg(F.sum("resolution_time_hours").alias("total_resolution_time_hours"),
                 F.avg("resolution_time_hours").alias("avg_resolution_time_hours"),
                 F.sum("first_response_time_minutes").alias("total_first_response_time_minutes"),
                 F.avg("first_response_time_minutes").alias("avg_first_response_time_minutes"),
                 F.count("ticket_id").alias("total_tickets"),
                 *category_counts("priority", PRIORITIES, "total_{}_priority_tickets"),
                 count_when(F.col("escalation_flag")).alias("total_escalated_ticket"),
                 F.sum("satisfaction_score").alias("total_response_satisfaction_score"),
                 F.avg("satisfaction_score").alias("average_response_satisfaction_score")))


def usage_days(subscriptions: DataFrame, feature_usage: DataFrame) -> DataFrame:
    """Usage measures per (account_id, usage day), through the subscription.

    Usage is summed per (subscription, day, feature) before it meets the
    subscriptions, so a subscription carrying a large share of all usage
    brings at most one row per day and feature into the join. Two hash
    aggregates follow, first per (account, day, feature), which makes the
    distinct feature count a plain count, then per (account, day). Rows are
    dealt by account and day for both, so they are shuffled once.
    """
    sums = ["beta_rows", "usage_count", "usage_duration_secs", "error_count"]
    per_subscription = feature_usage.groupBy("subscription_id", "usage_date", "feature_name").agg(
        count_when(F.col("is_beta_feature")).alias("beta_rows"),
        *[F.sum(c).alias(c) for c in sums[1:]])
    joined = per_subscription.join(subscriptions.select("subscription_id", "account_id"),
                                   "subscription_id", "inner")
    per_feature = joined.repartition("account_id", "usage_date").groupBy("account_id", "usage_date", "feature_name").agg(
        *[F.sum(c).alias(c) for c in sums])
    return (per_feature.groupBy("account_id", F.col("usage_date").alias("activity_date"))
            .agg(F.count("feature_name").alias("total_features_used"),
                 F.sum("beta_rows").alias("total_beta_features_used"),
                 F.sum("usage_count").alias("total_usage_count"),
                 F.sum("usage_duration_secs").alias("total_usage_duration_secs"),
                 F.sum("error_count").alias("total_error_count")))


def churn_days(churn_events: DataFrame) -> DataFrame:
    """Churn measures per (account_id, churn day), reactivations excluded."""
    return (churn_events.where(F.col("is_reactivation") == F.lit(False))
            .groupBy("account_id", F.col("churn_date").alias("activity_date"))
            .agg(F.count(F.lit(1)).alias("total_churn_events"),
                 joined_distinct("reason_code").alias("churn_reason_code"),
                 F.sum("refund_amount_usd").alias("refund_amount_usd"),
                 F.bool_or("preceding_upgrade_flag").alias("preceding_upgrade_flag"),
                 F.bool_or("preceding_downgrade_flag").alias("preceding_downgrade_flag"),
                 joined_distinct("feedback_text").alias("churn_feedback_text")))


def activity_spine(subscriptions: DataFrame, feature_usage: DataFrame,
                   support_tickets: DataFrame, churn_events: DataFrame) -> DataFrame:
    """Every distinct (account_id, day) with usage, a ticket or a churn event.

    Usage days count when the subscription exists; churn days exclude
    reactivations; a NULL day is kept as a value of its own. Each source is
    reduced to distinct keys before the union, so the final distinct only
    sees one row per source and key.
    """
    usage = (feature_usage.select("subscription_id", "usage_date").distinct()
             .join(subscriptions.select("subscription_id", "account_id"), "subscription_id")
             .select("account_id", F.col("usage_date").alias("activity_date")))
    tickets = support_tickets.select("account_id", F.col("submitted_at").alias("activity_date"))
    churn = (churn_events.where(F.col("is_reactivation") == F.lit(False))
             .select("account_id", F.col("churn_date").alias("activity_date")))
    return usage.union(tickets.distinct()).union(churn.distinct()).distinct()


ACTIVITY_COLUMNS = [
    "account_date_pk", "account_id", "activity_date", "account_name", "industry", "country",
    "signup_date", "referral_source", "plan_tier", "number_of_seats", "is_trial",
    *_TICKET_DAY_MEASURES, *_USAGE_DAY_MEASURES, *_CHURN_DAY_MEASURES, "churned_today",
]


def account_activity_fct(accounts: DataFrame, subscriptions: DataFrame,
                         feature_usage: DataFrame, support_tickets: DataFrame,
                         churn_events: DataFrame) -> DataFrame:
    """One row per account and day with usage, a ticket or a churn event.

    The ticket and usage rollups and the churn days are stacked and combined
    by one hash aggregate on (account_id, day) instead of being joined to a
    separately built spine; each has at most one row per key, so ``max`` just
    picks it. The few churn measures, text among them, are joined afterwards.
    A NULL day is kept as a row of its own whose measures are blank, as it
    could never match any rollup in an equi-join.
    """
    churn = churn_days(churn_events)
    stacked = (ticket_days(support_tickets)
               .unionByName(usage_days(subscriptions, feature_usage), allowMissingColumns=True)
               .unionByName(churn.select("account_id", "activity_date"), allowMissingColumns=True))
    measures = {**_TICKET_DAY_MEASURES, **_USAGE_DAY_MEASURES, **_CHURN_DAY_MEASURES}
    combined = stacked.groupBy("account_id", "activity_date").agg(
        *[F.max(c).alias(c) for c in (*_TICKET_DAY_MEASURES, *_USAGE_DAY_MEASURES)])
    of_churn = churn.withColumnsRenamed({"account_id": "_account", "activity_date": "_day"})
    combined = combined.join(of_churn, F.col("account_id").eqNullSafe(F.col("_account"))
                             & (F.col("activity_date") == F.col("_day")), "left")
    keyed = F.col("activity_date").isNotNull()

    def measure(name: str, zero) -> Column:
        value = F.when(keyed, F.col(name))
        if zero is None:
            return value.alias(name)
        return F.coalesce(value, F.lit(zero)).alias(name)

    attrs = accounts.select("account_id", "account_name", "industry", "country", "signup_date",
                            "referral_source", "plan_tier",
                            F.col("seats").alias("number_of_seats"), "is_trial")
    out = combined.join(attrs, "account_id", "left")
    return out.select(
        surrogate_key("account_id", "activity_date").alias("account_date_pk"),
        "account_id", "activity_date", "account_name", "industry", "country",
        "signup_date", "referral_source", "plan_tier", "number_of_seats", "is_trial",
        *[measure(c, z) for c, z in measures.items()],
        F.col("_day").isNotNull().alias("churned_today"),
    )
