"""Staging: the raw tables, renamed and keyed, nothing cleaned.

Staging never casts, trims, de-duplicates or repairs a value; dirty rows
flow through unchanged so that the marts and the data tests see them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from revlake.functions import surrogate_key

ACCOUNT_COLUMNS = [
    "account_id", "account_name", "industry", "country", "signup_date",
    "referral_source", "plan_tier", "number_of_seats", "is_trial", "churn_flag",
]

SUBSCRIPTION_COLUMNS = [
    "subscription_id", "account_id", "start_date", "end_date", "plan_tier",
    "number_of_seats", "mrr_amount", "arr_amount", "is_trial", "upgrade_flag",
    "downgrade_flag", "churn_flag", "billing_frequency", "auto_renew_flag",
]

USAGE_COLUMNS = [
    "usage_id", "subscription_id", "usage_date", "feature_name", "usage_count",
    "usage_duration_secs", "error_count", "is_beta_feature",
]

TICKET_COLUMNS = [
    "ticket_id", "account_id", "submitted_at", "closed_at", "resolution_time_hours",
    "priority", "first_response_time_minutes", "satisfaction_score", "escalation_flag",
]

CHURN_COLUMNS = [
    "churn_event_id", "account_id", "churn_date", "reason_code", "refund_amount_usd",
    "preceding_upgrade_flag", "preceding_downgrade_flag", "is_reactivation", "feedback_text",
]


def _with_seats_renamed(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumnRenamed("seats", "number_of_seats").select(*columns)


def stg_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts with ``seats`` named ``number_of_seats``."""
    return _with_seats_renamed(accounts, ACCOUNT_COLUMNS)


def stg_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Subscriptions with ``seats`` named ``number_of_seats``."""
    return _with_seats_renamed(subscriptions, SUBSCRIPTION_COLUMNS)


def stg_feature_usage(feature_usage: DataFrame) -> DataFrame:
    """Every usage row, repeats kept, keyed by (usage_id, subscription_id).

    The key is not unique: a row delivered twice yields the same key twice,
    which the data tests report instead of hiding.
    """
    return feature_usage.select(
        surrogate_key("usage_id", "subscription_id").alias("feature_usage_pk"),
        *USAGE_COLUMNS)


def stg_support_tickets(support_tickets: DataFrame) -> DataFrame:
    """Tickets as delivered, in the staged column order."""
    return support_tickets.select(*TICKET_COLUMNS)


def stg_churn_events(churn_events: DataFrame) -> DataFrame:
    """Churn events as delivered, in the staged column order."""
    return churn_events.select(*CHURN_COLUMNS)


def feature_dim(feature_usage: DataFrame) -> DataFrame:
    """Each distinct feature name (NULL included) with its hashed key.

    The distinct runs as a partial aggregate on every map task first, so a
    feature used by a very hot subscription costs one row per task.
    """
    names = feature_usage.select("feature_name").distinct()
    return names.select(surrogate_key("feature_name").alias("feature_pk"), "feature_name")

